"""Similarity join of documents on the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class and are compared once.  Bands of
MinHash values bring candidate classes together.  A pair is handled only in the first
band where it agrees: its MinHash values are compared a few at a time, it is dropped
once the posterior probability of reaching the threshold falls below a tolerance, and
the rest is verified on the whole sets.

Large candidate groups are cut into blocks and each pair of blocks is a group of its
own, so no task holds a whole group.  Tasks return a row per class, its number of
links and one class it is connected to, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.components import connected_components
from ledgerline.llm.filters import key_bits, may_hold
from ledgerline.llm.texts import BASE, WHITE_SPACE, TextSlice, combine, in_row, mix, shingles, slices
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 values find a pair at the threshold with probability 0.99995.
HASHES, BANDS, BAND_VALUES = 128, 25, 5
HASHES_AT_ONCE = 32
TOLERANCE = 1e-6
BLOCK_CLASSES = 768
#: Rows whose pairs a task holds at once, besides the rest of one group.
ROWS_AT_ONCE = 1_000

_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def least_matches(compared: int, similarity: float, tolerance: float) -> int:
    """Fewest equal values among ``compared`` that keep the posterior probability of
    ``similarity`` at or above the tolerance, from a uniform prior."""
    total = 0.0
    for equal in range(compared + 1):
        total += comb(compared + 1, equal) * similarity**equal * (
            1 - similarity)**(compared + 1 - equal)
        if total >= tolerance:
            return equal
    return compared


def _sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their rows.  A text of fewer than five words is one
    shingle, a text without words has none."""
    starts, ends = part.runs(WHITE_SPACE)
    words, rows = part.fingerprints(starts, ends), part.row_of(starts)
    keys, first = shingles(words, rows, SHINGLE_WORDS)
    first, last = np.searchsorted(rows, np.arange(part.rows)), rows[first]
    sizes = np.bincount(rows, minlength=part.rows)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    keys = np.append(keys, combine(words, first[short], first[short] + sizes[short], BASE))
    rows = np.append(last, short)
    _, distinct = np.unique(in_row(keys, rows), return_index=True)
    keys, rows = keys[distinct], rows[distinct]
    order = np.argsort(rows, kind="stable")
    return keys[order], rows[order]


def _binary(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    width = values.shape[1] * values.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            keys, rows = _sets(part)
            filled, first = np.unique(rows, return_index=True)
            values = np.empty((HASHES, len(filled)), np.uint16)
            short = (keys >> np.uint64(32)).astype(np.uint32)
            sums = [np.zeros(0, np.uint64)] * 2
            if len(filled):
                for i in range(HASHES):
                    values[i] = np.minimum.reduceat(short * FACTORS[i] + SHIFTS[i], first)
                sums = [np.add.reduceat(k, first) for k in (keys, mix(keys))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(filled + part.first)),
                 pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 _binary(values.T)], ["doc_id", "set_key", "set_check", "signature"])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Signatures as a matrix of 16-bit values."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, HASHES)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _matrix(batch.column(1)).astype(np.uint64)
        for band in range(BANDS):
            key = np.full(len(values), band + 1, np.uint64)
            for i in range(band * BAND_VALUES, (band + 1) * BAND_VALUES):
                key = mix(key * np.uint64(BASE) + values[:, i])
            yield pa.RecordBatch.from_pydict({
                "class_id": batch.column(0), "band": np.full(len(key), band, np.int32),
                "key": key.view(np.int64)})


GROUP = ["key", "band", "low_block", "high_block"]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that never split a group."""
    held: pa.Table | None = None
    for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches
                  for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        same = np.ones(table.num_rows, bool)
        for name in GROUP:
            values = table.column(name).to_numpy()
            same &= values == values[-1]
        begin = int(same.argmax())
        if begin:
            yield table.slice(0, begin)
        held = table.slice(begin)
    if held is not None:
        yield held


def _surviving_pairs(table: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs that this group owns and MinHash can't rule out."""
    signatures = _matrix(table.column("signature"))
    group = np.cumsum(np.append(True, np.logical_or.reduce(
        [np.diff(table.column(name).to_numpy()) != 0 for name in GROUP]))[:table.num_rows])
    band, block = table.column("band").to_numpy(), table.column("block").to_numpy()
    crossing = table.column("low_block").to_numpy() != table.column("high_block").to_numpy()
    limits = [(n, least_matches(n, similarity, TOLERANCE))
              for n in range(HASHES_AT_ONCE, HASHES + 1, HASHES_AT_ONCE)]
    found = []
    for distance in range(1, table.num_rows):
        left = np.flatnonzero(group[:-distance] == group[distance:])
        if not len(left):
            break
        left = left[~crossing[left] | (block[left] != block[left + distance])]
        equal = np.zeros(len(left), np.int64)
        for n, least in limits:
            part = slice(n - HASHES_AT_ONCE, n)
            equal += (signatures[left, part] == signatures[left + distance, part]).sum(1)
            left, equal = left[equal >= least], equal[equal >= least]
        agree = signatures[left] == signatures[left + distance]
        bands = agree[:, :BANDS * BAND_VALUES].reshape(-1, BANDS, BAND_VALUES).all(2)
        left = left[bands.argmax(1) == band[left]]
        found.append(np.stack([left, left + distance]))
    return tuple(np.concatenate(found, 1)) if found else (np.zeros(0, np.int64),) * 2


def _members(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The rows that have a surviving pair in their group."""
    for table in _whole_groups(batches):
        rows = np.unique(np.concatenate(_surviving_pairs(table, similarity)))
        yield from table.take(pa.array(rows)).combine_chunks().to_batches()


def _wanted_sets(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the documents that the bit map may hold."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        batch = batch.filter(pa.array(may_hold(bits, ids)))
        for part in slices(batch.column(1)):
            keys, rows = _sets(part)
            offsets = np.searchsorted(rows, np.arange(part.rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, part.rows),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64)))],
                ["class_id", "shingles"])


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
           similarity: float) -> np.ndarray:
    """Which pairs of sets reach the similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1  # a shingle of one set is in no intersection
    shared = counts[inverse] > 1
    column, owner = column[inverse[shared]], owner[shared]
    bits = np.zeros((len(sets), int(column.max(initial=0)) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    linked = np.zeros(len(left), bool)
    order = np.argsort(left, kind="stable")
    cuts = np.flatnonzero(np.diff(left[order])) + 1
    for own in np.split(order, cuts):
        common = np.bitwise_count(bits[left[own[0]]] & bits[right[own]]).sum(1, dtype=np.int64)
        linked[own] = common >= similarity * (sizes[left[own[0]]] + sizes[right[own]] - common)
    return linked


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """For each class of a group, its number of linked documents here and the smallest
    class that these links connect it to."""
    for table in _whole_groups(batches):
        left, right = _surviving_pairs(table, similarity)
        ids, copies = (table.column(n).to_numpy() for n in ("class_id", "n_copies"))
        lists = table.column("shingles").combine_chunks()
        offsets, keys = lists.offsets.to_numpy(), lists.values.to_numpy()
        same = np.logical_or.reduce([np.diff(table.column(n).to_numpy()) != 0 for n in GROUP])
        edges = np.append(np.flatnonzero(same) + 1, table.num_rows)
        which = np.searchsorted(edges, left, side="right")
        linked = np.zeros(len(left), bool)
        order = np.argsort(which, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(which[order])) + 1):
            if len(own):
                begin = edges[which[own[0]] - 1] if which[own[0]] else 0
                sets = [keys[offsets[i]:offsets[i + 1]] for i in range(begin, edges[which[own[0]]])]
                linked[own] = _links(sets, left[own] - begin, right[own] - begin, similarity)
        left, right = left[linked], right[linked]
        n_links = (np.bincount(left, copies[right], len(ids))
                   + np.bincount(right, copies[left], len(ids))).astype(np.int64)
        least = ids.copy()
        while len(left):
            before = least.copy()
            np.minimum.at(least, left, least[right])
            np.minimum.at(least, right, least[left])
            if (least == before).all():
                break
        some = n_links > 0
        yield pa.RecordBatch.from_pydict({
            "class_id": ids[some], "n_links": n_links[some], "linked_to": least[some]})


def join_similar(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id among the
    documents that links connect it to, itself included) and ``n_links``, the number of
    other documents whose similarity to it reaches the threshold.

    Documents without words have no links.  Rows without an id are left out; repeated
    rows count as copies.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "similar")
    texts = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    (texts.mapInArrow(_signatures, "doc_id bigint, set_key bigint, set_check bigint, "
                                   "signature binary").write.parquet(f"{folder}/signatures"))
    signed = spark.read.parquet(f"{folder}/signatures")
    (signed.groupBy("set_key", "set_check")
     .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_copies"),
          F.min_by("signature", "doc_id").alias("signature"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    keys = classes.select("class_id", "signature").mapInArrow(
        _band_keys, "class_id bigint, band int, key bigint")
    sizes = keys.groupBy("key").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_CLASSES).cast("int")
    grouped = (keys.join(sizes, "key")
               .withColumn("block", F.pmod(F.xxhash64("class_id"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("class_id", "key", "band", "block",
                       F.least("block", "other").alias("low_block"),
                       F.greatest("block", "other").alias("high_block")))
    shape = "class_id bigint, key bigint, band int, block int, low_block int, high_block int"

    def by_group(rows: DataFrame) -> DataFrame:
        return rows.repartition(*GROUP).sortWithinPartitions(*GROUP)

    (by_group(grouped.join(classes.select("class_id", "signature"), "class_id"))
     .mapInArrow(lambda it: _members(it, similarity), f"{shape}, signature binary")
     .write.parquet(f"{folder}/members"))
    members = spark.read.parquet(f"{folder}/members")
    bits = spark.sparkContext.broadcast(key_bits(members.select("class_id").distinct()))
    sets = texts.mapInArrow(lambda it: _wanted_sets(it, bits.value),
                            "class_id bigint, shingles array<bigint>")
    (by_group(members.join(classes.select("class_id", "n_copies"), "class_id")
              .join(sets, "class_id"))
     .mapInArrow(lambda it: _verify(it, similarity),
                 "class_id bigint, n_links bigint, linked_to bigint")
     .write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")

    components = connected_components(links.select("class_id", "linked_to")).toDF(
        "class_id", "component")
    linked = (classes.select("set_key", "set_check", "class_id", "n_copies")
              .join(links.groupBy("class_id").agg(F.sum("n_links").alias("n_links")), "class_id",
                    "left")
              .join(components, "class_id", "left")
              .select("set_key", "set_check", F.coalesce("component", "class_id").alias("class_id"),
                      (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links")))
    found = signed.select("doc_id", "set_key", "set_check").join(
        linked, ["set_key", "set_check"]).select("doc_id", "class_id", "n_links")
    wordless = texts.filter(F.coalesce(F.regexp_replace("text", r"[\x20\x09-\x0D]+", ""),
                                       F.lit("")) == "")
    return found.union(wordless.select("doc_id", F.col("doc_id").alias("class_id"),
                                       F.lit(0).cast("bigint").alias("n_links")))


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Of each group of similar documents the one with the smallest id, and of its
    repeated rows one; all columns stay, and so do documents without an id."""
    spark = documents.sparkSession
    folder = scratch_folder(spark, "not-alone")
    (join_similar(documents, similarity).groupBy("doc_id")
     .agg((F.min("class_id") < F.col("doc_id")).alias("replaced"), F.count("*").alias("n"))
     .filter("replaced or n > 1").write.parquet(folder))
    found = spark.read.parquet(folder)
    kept = documents.join(found.select("doc_id"), "doc_id", "left_anti").select(documents.columns)
    repeated = found.filter("not replaced").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.union(documents.join(repeated, "doc_id", "left_semi")
                      .select(documents.columns).dropDuplicates(["doc_id"]))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return join_similar(read_table(spark, tables_dir, "documents"))
