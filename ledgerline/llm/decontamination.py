"""Find benchmark items inside documents by greedy string tiling.

Rolling fingerprints of five-word windows are the seeds that a document must share
with an item.  Pairs with enough shared seeds are tiled: the longest common run of
words not yet covered is marked again and again until none of five words is left, so
passages count in any order.  An item is found when the tiles cover enough of it.  Items of
fewer than five words have no seed and are found where all their words follow each other.

Words are runs of letters and digits; upper and lower case are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.filters import is_among, key_bits, may_hold
from ledgerline.llm.texts import NOT_ALPHANUMERIC, TextSlice, in_row, shingles, slices
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import read_table

MIN_MATCH = 5
MIN_COVERAGE = 0.5


def _seeds(part: TextSlice, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their rows, and the seeds with the index of their first word."""
    starts, ends = part.runs(NOT_ALPHANUMERIC)
    words, rows = part.fingerprints(starts, ends), part.row_of(starts)
    return words, rows, *shingles(words, rows, n)


def _lists(values: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> pa.Array:
    """The values of each wanted row as one list."""
    first, last = np.searchsorted(rows, wanted), np.searchsorted(rows, wanted, side="right")
    keep = np.zeros(len(values) + 1, np.int64)
    np.add.at(keep, first, 1)
    np.subtract.at(keep, last, 1)
    kept = values[np.cumsum(keep[:-1]) > 0].view(np.int64)
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(last - first)), pa.int32()), pa.array(kept))


def _matching_texts(batches: Iterator[pa.RecordBatch], n: int,
                    bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Words and seeds of each text: the distinct seeds in the bit map, or without one
    all seeds, as often as they occur."""
    for batch in batches:
        for part in slices(pc.utf8_lower(batch.column(1))):
            words, rows, seeds, first = _seeds(part, n)
            if bits is not None:
                found = may_hold(bits, seeds)
                seeds, first = seeds[found], first[found]
                _, own = np.unique(in_row(seeds, rows[first]), return_index=True)
                own.sort()
                seeds, first = seeds[own], first[own]
            seed_rows = rows[first]
            wanted = np.unique(seed_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(wanted + part.first)),
                 _lists(words, rows, wanted), _lists(seeds, seed_rows, wanted)],
                ["id", "words", "seeds"])


def tile_coverage(item: np.ndarray, text: np.ndarray, min_match: int) -> int:
    """Words of ``item`` that greedy tiles of at least ``min_match`` words cover."""
    # A common run only holds words whose window is common, so the rest of the text
    # shrinks to breaks.
    own, _ = shingles(item, np.zeros(len(item), np.int64), min_match)
    windows, first = shingles(text, np.zeros(len(text), np.int64), min_match)
    first = first[np.isin(windows, own)]
    near = np.zeros(len(text) + 1, bool)
    for i in range(min_match):
        near[first + i] = True
    kept = np.flatnonzero(near[:-1] | np.append(False, near[:-2]))
    text, open_text = text[kept], near[kept]
    open_item = np.ones(len(item), bool)
    while True:
        run, best, at = np.zeros(len(text) + 1, np.int64), 0, (0, 0)
        for i, word in enumerate(item):
            run[1:] = np.where((text == word) & open_text & open_item[i], run[:-1] + 1, 0)
            end = int(run.argmax())
            if run[end] > best:
                best, at = int(run[end]), (i + 1, end)
        if best < min_match:
            return int((~open_item).sum())
        open_item[at[0] - best:at[0]] = False
        open_text[at[1] - best:at[1]] = False


def _tile(batches: Iterator[pa.RecordBatch], min_match: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, texts = batch.column(2), batch.column(3)
        covered = [tile_coverage(item.values.to_numpy().view(np.uint64),
                                 text.values.to_numpy().view(np.uint64), min_match)
                   for item, text in zip(items, texts, strict=True)]
        sizes = [len(item) for item in items]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
             pa.array(covered, pa.int64())], ["doc_id", "item_id", "item_words", "covered_words"])


def _short_texts(batches: Iterator[pa.RecordBatch], sizes: Iterable[int],
                 bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Runs of so many words: those in the bit map, or without one whole texts only."""
    for batch in batches:
        for part in slices(pc.utf8_lower(batch.column(1))):
            starts, ends = part.runs(NOT_ALPHANUMERIC)
            words, rows = part.fingerprints(starts, ends), part.row_of(starts)
            n_words = np.bincount(rows, minlength=part.rows)
            for size in sizes:
                runs, first = shingles(words, rows, size)
                found = (n_words[rows[first]] == size if bits is None else may_hold(bits, runs))
                runs, own = runs[found], rows[first[found]]
                _, one = np.unique(in_row(runs, own), return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).take(pa.array(own[one] + part.first)),
                    "size": np.full(len(one), size), "run": runs[one].view(np.int64)})


def _short_leaks(documents: DataFrame, benchmark: DataFrame, min_match: int) -> DataFrame | None:
    """Documents with items of fewer than ``min_match`` words; None without such items."""
    schema = "id bigint, size bigint, run bigint"
    items = benchmark.mapInArrow(lambda it: _short_texts(it, range(1, min_match), None), schema)
    sizes = [row.size for row in items.select("size").distinct().collect()]
    if not sizes:
        return None
    shared = documents.sparkSession.sparkContext.broadcast(key_bits(items.select("run")))
    return (documents.mapInArrow(lambda it: _short_texts(it, sizes, shared.value), schema)
            .withColumnRenamed("id", "doc_id")
            .join(items.withColumnRenamed("id", "item_id"), ["size", "run"])
            .select("doc_id", "item_id", F.col("size").alias("item_words"),
                    F.col("size").alias("covered_words"), F.lit(1.0).alias("coverage")).distinct())


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
               min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and benchmark item it holds: ``doc_id``, ``item_id``,
    ``item_words``, ``covered_words`` and ``coverage``.

    Items with equal texts count once, under their smallest id.  Null or empty texts match
    nothing, and neither do documents or items without an id.  Repeated rows of a document
    count as one.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "leaks")
    schema = "id bigint, words array<bigint>, seeds array<bigint>"
    wanted = (benchmark.filter("text is not null and item_id is not null")
              .groupBy("text").agg(F.min("item_id").cast("bigint").alias("id"))
              .select("id", "text"))
    documents = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    (wanted.mapInArrow(lambda it: _matching_texts(it, min_match, None), schema)
     .write.parquet(f"{folder}/items"))
    items = spark.read.parquet(f"{folder}/items")

    item_seeds = (items.select(F.col("id").alias("item_id"), F.size("words").alias("item_words"),
                               F.explode("seeds").alias("seed"))
                  .groupBy("item_id", "item_words", "seed").agg(F.count("*").alias("places")))
    shared = spark.sparkContext.broadcast(key_bits(item_seeds.select("seed")))

    (documents.mapInArrow(lambda it: _matching_texts(it, min_match, shared.value), schema)
     .write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")

    # A tile of n words holds the seeds of n - min_match + 1 places of the item, so each
    # place with a shared seed stands for at most min_match covered words.
    pairs = (texts.select(F.col("id").alias("doc_id"), F.explode("seeds").alias("seed"))
             .join(item_seeds, "seed").groupBy("doc_id", "item_id", "item_words")
             .agg(F.sum("places").alias("places"))
             .filter(F.col("places") * min_match >= F.col("item_words") * min_coverage))
    tiled = (pairs.join(items.select(F.col("id").alias("item_id"), F.col("words").alias("item")),
                        "item_id")
             .join(texts.select(F.col("id").alias("doc_id"), F.col("words").alias("text")),
                   "doc_id")
             .select("doc_id", "item_id", "item", "text")
             .mapInArrow(lambda it: _tile(it, min_match),
                         "doc_id bigint, item_id bigint, item_words bigint, covered_words bigint"))
    found = (tiled.groupBy("doc_id", "item_id", "item_words")
             .agg(F.max("covered_words").alias("covered_words"))
             .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
             .filter(F.col("coverage") >= min_coverage))
    short = _short_leaks(documents, wanted, min_match)
    return found if short is None else found.union(short)


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay.

    Texts are judged by what they hold, so a document without an id or with a shared one
    goes only for its own text."""
    spark = documents.sparkSession
    key, folder = F.xxhash64(F.col("text").cast("string")), scratch_folder(spark, "leaking")
    (find_leaks(documents.select(key.alias("doc_id"), "text"), benchmark)
     .select(F.col("doc_id").alias("__text")).distinct().write.parquet(folder))
    leaking = spark.read.parquet(folder)
    suspect = is_among(key, leaking)
    # Only texts that may leak are shuffled.
    return documents.filter(~suspect).union(
        documents.filter(suspect).join(leaking, key == F.col("__text"), "left_anti"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"),
                      read_table(spark, tables_dir, "benchmark"))
