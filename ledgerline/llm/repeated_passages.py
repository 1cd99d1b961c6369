"""Remove every byte that lies in a long passage which occurs more than once.

Suffixes are sampled by content: of all 48-byte strings inside a 200-byte window the
one with the least fingerprint is the window's anchor, so equal windows have equal
anchors at the same place.  A batch of documents gets a suffix array of its anchors,
held as the sorted fingerprints of their first 48 bytes.  It is merge-scanned against
the arrays of earlier batches for common suffixes, and arrays of equal size are merged,
so their number grows with the logarithm of the number of batches.

The windows at each common suffix are then compared whole.  All windows with one anchor
form a stretch; equal stretches are grouped by fingerprint, and only different
stretches with a common suffix need their bytes compared.  A passage that very many
documents hold in different surroundings gives one suffix very many stretches; their
windows are dealt by fingerprint, so no task takes them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.filters import is_among
from ledgerline.llm.texts import TextSlice, mix, repeated, slices
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import read_table

MIN_BYTES = 200
SUFFIX_BYTES = 48
BATCHES = 4
#: Texts are read in slices of this size; the work on one takes about 200 times that.
SLICE_BYTES = 1 << 19
ROWS_AT_ONCE = 1_000
#: Up to so many different stretches with one common suffix are compared by one task;
#: the windows of more are dealt over all tasks.
GROUP_STRETCHES = 5_000

STRETCH = ("doc_id bigint, start bigint, windows int, suffix bigint, stretch bigint")


class SuffixLevels:
    """Sorted suffix arrays of the batches seen so far; array sizes are powers of two
    batches and no two are alike."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.levels: dict[int, DataFrame] = {}
        self.written = 0

    def _write(self, suffixes: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.written}"
        self.written += 1
        suffixes.repartition("suffix").sortWithinPartitions("suffix").write.parquet(path)
        return self.spark.read.parquet(path)

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Take in the suffixes of a batch and return those that occur in it twice or
        in an earlier batch."""
        array = self._write(suffixes.groupBy("suffix").agg((F.count("*") > 1).alias("again")))
        common = array.filter("again").select("suffix")
        for level in self.levels.values():
            common = common.union(array.select("suffix").join(level, "suffix", "left_semi"))
        path = f"{self.folder}/common-{self.written}"
        common.distinct().write.parquet(path)
        size, array = 1, array.select("suffix")
        while size in self.levels:
            array = self._write(array.union(self.levels.pop(size)).distinct())
            size *= 2
        self.levels[size] = array
        return self.spark.read.parquet(path)


def _pieces(part: TextSlice, min_bytes: int) -> Iterator[tuple[int, TextSlice]]:
    """A long text in overlapping pieces that together hold every window once, with the
    position where each begins; other slices whole."""
    if part.rows > 1 or len(part.data) < 2 * SLICE_BYTES:
        yield 0, part
        return
    for begin in range(0, len(part.data) - min_bytes + 1, SLICE_BYTES):
        data = part.data[begin:begin + SLICE_BYTES + min_bytes - 1]
        yield begin, TextSlice(part.first, data, np.array([0, len(data)]))


def _anchors(part: TextSlice, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows that stay inside a text, and their anchors."""
    data, reach = part.data, min_bytes - SUFFIX_BYTES + 1
    if len(data) < min_bytes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(len(data) - SUFFIX_BYTES + 1)
    prints = part.fingerprints(starts, starts + SUFFIX_BYTES)
    least = (prints & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    room = np.zeros(len(data) + 1, np.int64)
    long = np.flatnonzero(np.diff(part.offsets) >= min_bytes)
    np.add.at(room, part.offsets[long], 1)
    np.subtract.at(room, part.offsets[long + 1] - min_bytes + 1, 1)
    windows = np.flatnonzero(np.cumsum(room[:len(least)]))
    return windows, (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, part in (piece for whole in slices(batch.column(1), SLICE_BYTES)
                             for piece in _pieces(whole, min_bytes)):
            windows, anchors = _anchors(part, min_bytes)
            rows = part.row_of(windows)
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))
            first = np.flatnonzero(new[:len(windows)])
            last = np.append(first[1:], len(windows))[:len(first)] - 1
            begin, at, rows = windows[first], anchors[first], rows[first]
            whole = part.fingerprints(begin, windows[last] + min_bytes)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(rows + part.first)),
                "start": before + begin - part.offsets[rows],
                "windows": (last - first + 1).astype(np.int32),
                "suffix": part.fingerprints(at, at + SUFFIX_BYTES).view(np.int64),
                "stretch": mix(whole + (at - begin).astype(np.uint64)).view(np.int64)})


def _listed(batches: Iterator[pa.RecordBatch]
            ) -> Iterator[tuple[pa.Scalar, bytes, dict[str, np.ndarray]]]:
    """Id and text of each document with the columns of its listed stretches, a bounded
    number of them at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            text, listed = batch.column(1)[i].as_py().encode(), batch.column(2)[i].values
            for at in range(0, len(listed), ROWS_AT_ONCE):
                own = listed.slice(at, ROWS_AT_ONCE)
                yield batch.column(0)[i], text, {
                    field.name: pc.struct_field(own, field.name).to_numpy(zero_copy_only=False)
                    for field in own.type}


def _cut(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed stretches of each document."""
    for doc_id, text, own in _listed(batches):
        ends = own["start"] + own["windows"] - 1 + min_bytes
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.repeat(doc_id, len(ends)), "start": own["start"],
            "suffix": own["suffix"], "copied": own["copied"],
            "bytes": pa.array([text[start:end] for start, end in zip(
                own["start"].tolist(), ends.tolist(), strict=True)], pa.binary())})


def _windows(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Every window of the listed stretches of each document, with its fingerprint."""
    for doc_id, text, own in _listed(batches):
        counts = own["windows"].astype(np.int64)
        sizes = counts - 1 + min_bytes
        data = np.frombuffer(b"".join(text[start:start + size] for start, size in zip(
            own["start"].tolist(), sizes.tolist(), strict=True)), np.uint8)
        part = TextSlice(0, data, np.append(0, np.cumsum(sizes)))
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(part.offsets[:-1], counts) + within
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.repeat(doc_id, len(at)), "start": np.repeat(own["start"], counts) + within,
            "copied": np.repeat(own["copied"], counts),
            "window": part.fingerprints(at, at + min_bytes).view(np.int64)})


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of rows sorted by suffix that never split the rows of one."""
    held: list[pa.RecordBatch] = []
    for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches
                  for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
        suffix = batch.column("suffix").to_numpy()
        tail = int((suffix == suffix[-1]).argmax())
        if held and held[-1].column("suffix")[-1].as_py() != suffix[0]:
            yield pa.Table.from_batches(held)
            held = []
        if tail:
            yield pa.Table.from_batches([*held, batch.slice(0, tail)])
            held = []
        held.append(batch.slice(tail))
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges of stretches that occur once, where another stretch of their group
    holds the same window."""
    for table in _groups(batches):
        column = table.column("bytes").combine_chunks()
        sizes = np.diff(np.frombuffer(column.buffers()[1], np.int32)[
            column.offset:column.offset + len(column) + 1].astype(np.int64))
        data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        part = TextSlice(0, data, np.append(0, np.cumsum(sizes)))
        counts = sizes - min_bytes + 1
        rows = np.repeat(np.arange(len(sizes)), counts)
        begin = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = part.offsets[rows] + begin
        prints = part.fingerprints(at, at + min_bytes)
        suffixes = table.column("suffix").to_numpy().view(np.uint64)
        again = repeated(mix(prints + mix(suffixes)[rows]))
        again &= ~table.column("copied").to_numpy()[rows]
        rows, begin = rows[again], begin[again]
        new = np.append(True, (rows[1:] != rows[:-1]) | (begin[1:] != begin[:-1] + 1))
        first = np.flatnonzero(new[:len(rows)])
        last = np.append(first[1:], len(rows))[:len(first)] - 1
        start = table.column("start").to_numpy()[rows[first]]
        yield pa.RecordBatch.from_pydict({
            "doc_id": table.column("doc_id").take(pa.array(rows[first])).combine_chunks(),
            "start": start + begin[first], "end": start + begin[last] + min_bytes})


def _dealt_windows(cut: DataFrame, min_bytes: int, folder: str) -> DataFrame:
    """Byte ranges of the windows that occur more than once in the listed stretches,
    without those of stretches that occur as a whole again."""
    spark = cut.sparkSession
    (cut.mapInArrow(lambda it: _windows(it, min_bytes),
                    "doc_id bigint, start bigint, copied boolean, window bigint")
     .write.parquet(f"{folder}/windows"))
    windows = spark.read.parquet(f"{folder}/windows")
    # A table of its own leaves the join free to split windows with very many rows.
    (windows.groupBy("window").count().filter("count > 1").select("window")
     .write.parquet(f"{folder}/windows-again"))
    return (windows.filter("not copied")
            .join(spark.read.parquet(f"{folder}/windows-again"), "window", "left_semi")
            .select("doc_id", "start", (F.col("start") + min_bytes).alias("end")))


def repeated_ranges(documents: DataFrame, min_bytes: int = MIN_BYTES, batches: int = BATCHES,
                    group_stretches: int = GROUP_STRETCHES) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``end``) of the UTF-8 texts that together
    cover every string of ``min_bytes`` bytes which also starts anywhere else.  Ranges
    may overlap.  Rows without an id are left out; shorter, empty and null texts have no
    range, and repeated rows count as copies of each other."""
    spark = documents.sparkSession
    folder = scratch_folder(spark, "passages")
    texts = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    (texts.mapInArrow(lambda it: _stretches(it, min_bytes), STRETCH)
     .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))
     .write.parquet(f"{folder}/stretches"))
    stretches = spark.read.parquet(f"{folder}/stretches")

    levels = SuffixLevels(spark, f"{folder}/levels")
    found = [levels.add(stretches.filter(F.col("batch") == i).select("suffix"))
             for i in range(batches)]
    common = found[0]
    for more in found[1:]:
        common = common.union(more)
    # A table of its own leaves the join free to split suffixes with very many rows.
    common.distinct().write.parquet(f"{folder}/suffixes")
    (stretches.drop("batch").join(spark.read.parquet(f"{folder}/suffixes"), "suffix", "left_semi")
     .write.parquet(f"{folder}/common"))
    shared = spark.read.parquet(f"{folder}/common")

    kinds = shared.groupBy("suffix", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("first"))
    copied = (shared.join(kinds.filter("n > 1").select("suffix", "stretch"),
                          ["suffix", "stretch"], "left_semi")
              .select("doc_id", "start",
                      (F.col("start") + F.col("windows") - 1 + min_bytes).alias("end")))

    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    (kinds.groupBy("suffix").count().filter("count > 1")
     .select("suffix", (F.col("count") > group_stretches).alias("dealt"))
     .write.parquet(f"{folder}/mixed"))
    (kinds.join(spark.read.parquet(f"{folder}/mixed"), "suffix")
     .select("first.*", "suffix", "dealt", (F.col("n") > 1).alias("copied"))
     .groupBy("doc_id", "dealt").agg(F.collect_list(
         F.struct("start", "windows", "suffix", "copied")).alias("own"))
     .write.parquet(f"{folder}/wanted"))
    wanted = spark.read.parquet(f"{folder}/wanted")

    def with_text(own: DataFrame) -> DataFrame:
        return (texts.filter(is_among(F.col("doc_id"), own.select("doc_id")))
                .join(own, "doc_id").select("doc_id", "text", "own"))

    compared = (with_text(wanted.filter("not dealt"))
                .mapInArrow(lambda it: _cut(it, min_bytes), "doc_id bigint, start bigint, "
                            "suffix bigint, copied boolean, bytes binary")
                .repartition("suffix").sortWithinPartitions("suffix")
                .mapInArrow(lambda it: _compare(it, min_bytes),
                            "doc_id bigint, start bigint, end bigint"))
    dealt = _dealt_windows(with_text(wanted.filter("dealt")), min_bytes, folder)
    return copied.union(compared).union(dealt)


def _remove(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
            data = (text.as_py() or "").encode()
            edges = np.zeros(len(data) + 1, np.int64)
            for one in ranges.as_py() or ():
                edges[one["start"]] += 1
                edges[one["end"]] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(),
                         kept if with_text else None))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]),
             pa.array(columns[3], pa.string()), pa.array(columns[4], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated(documents: DataFrame, min_bytes: int = MIN_BYTES,
                    with_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and, on request, ``kept`` (the remaining bytes) of every document."""
    spark = documents.sparkSession
    folder = scratch_folder(spark, "ranges")
    (repeated_ranges(documents, min_bytes).groupBy("doc_id")
     .agg(F.collect_list(F.struct("start", "end")).alias("ranges")).write.parquet(folder))
    ranges = spark.read.parquet(folder)
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                             is_among(F.col("doc_id").cast("bigint"), ranges.select("doc_id"))
                             .alias("touched"))
    # Only texts that lose something are shuffled.
    none = F.lit(None).cast("array<struct<start:bigint,end:bigint>>").alias("ranges")
    touched = texts.filter("touched").join(ranges, "doc_id", "left").select(
        "doc_id", "text", "ranges")
    both = texts.filter("not touched").select("doc_id", "text", none).union(touched)
    removed = both.mapInArrow(lambda it: _remove(it, with_text), (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
        "kept binary"))
    return removed if with_text else removed.drop("kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 200 repeated bytes."""
    return remove_repeated(read_table(spark, tables_dir, "documents"))
