"""Ranked word search over an index of documents in strata of equal length.

A document's score for an item adds up one impact per word of the item, which depends on
the word's weight, on how often the document holds it, and on the document's length
normaliser.  The index therefore groups documents by equal normaliser.  In each stratum a
word has one list of documents per number of occurrences, so an impact is computed once
for all of them, and the highest number bounds what the stratum can add.  A search visits
the strata by falling bound and stops where none can reach the best documents found.

Every task indexes the documents it reads, so no list of a frequent word is gathered
anywhere, and a search brings together only each task's best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import NOT_ALPHANUMERIC, TextSlice, slices
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import read_table

TOP = 10
#: Items are searched in blocks that hold about so many words.
WORDS_AT_ONCE = 1 << 18
#: A task closes its strata when their documents hold about so many different words each.
POSTINGS_AT_ONCE = 1 << 19
#: Strata visited at first; each further visit takes twice as many.
FIRST_VISIT = 8
#: A normaliser is 10 for an endless text of no words, and 100 at average length.
LENGTH_SHARE = 90
IMPACT = 1_000_000_000

UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)

#: Lists of numbers are stored as bytes: Spark only hands them on.
STRATA = ("normaliser bigint, documents binary, words binary, occurrences binary, sizes binary, "
          "members binary")


def _terms(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and fingerprint of every word, ASCII capitals lower-cased."""
    starts, ends = part.runs(NOT_ALPHANUMERIC)
    lowered = TextSlice(0, part.data + np.where(UPPER[part.data], 32, 0).astype(np.uint8),
                        part.offsets)
    return part.row_of(starts), lowered.fingerprints(starts, ends).view(np.int64)


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Positions where any of the sorted columns changes."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    new = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(np.append(True, new))


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0)):
            starts, _ = part.runs(NOT_ALPHANUMERIC)
            words = np.bincount(part.row_of(starts), minlength=part.rows)
            yield pa.RecordBatch.from_pydict({"documents": [int((words > 0).sum())],
                                              "words": [int(words.sum())]})


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The values as one byte string for each part that begins at ``starts``."""
    edges = (np.append(starts, len(values)) * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _strata(postings: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row per stratum of the collected postings: normaliser, number of the document
    within the task, its id, word, and occurrences."""
    levels, numbers, ids, words, occurrences = (
        np.concatenate(column) for column in zip(*postings, strict=True))
    _, one, document = np.unique(numbers, return_index=True, return_inverse=True)
    order = np.argsort(levels[one], kind="stable")
    place = np.empty(len(one), np.int64)
    place[order] = np.arange(len(one))
    one = one[order]
    first_document = _firsts(levels[one])
    normalisers = levels[one[first_document]]
    members = place[document] - first_document[np.searchsorted(normalisers, levels)]
    order = np.lexsort((members, occurrences, words, levels))
    levels, words, occurrences, members = (
        column[order] for column in (levels, words, occurrences, members))
    lists = _firsts(levels, words, occurrences)
    first_list = _firsts(levels[lists])
    sizes = np.diff(np.append(lists, len(levels)))
    return pa.RecordBatch.from_pydict({
        "normaliser": normalisers, "documents": _packed(ids[one], first_document),
        "words": _packed(words[lists], first_list),
        "occurrences": _packed(occurrences[lists].astype(np.int32), first_list),
        "sizes": _packed(sizes.astype(np.int32), first_list),
        "members": _packed(members.astype(np.int32), lists[first_list])})


def _index(batches: Iterator[pa.RecordBatch], documents: int, total: int,
           at_once: int) -> Iterator[pa.RecordBatch]:
    held, n, seen = [], 0, 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for part in slices(batch.column(1)):
            rows, words = _terms(part)
            lengths = np.bincount(rows, minlength=part.rows)
            levels = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // max(total, 1)
            order = np.lexsort((words, rows))
            rows, words = rows[order], words[order]
            first = _firsts(rows, words)
            counts = np.diff(np.append(first, len(rows)))
            rows = rows[first]
            held.append((levels[rows], seen + rows, ids[rows + part.first], words[first], counts))
            n, seen = n + len(first), seen + part.rows
            if n >= at_once:
                yield _strata(held)
                held, n = [], 0
    if n:
        yield _strata(held)


class SearchIndex:
    """Strata of all documents with a word, and how many there are."""

    def __init__(self, strata: DataFrame, documents: int) -> None:
        self.strata, self.documents = strata, documents


def build_index(documents: DataFrame, folder: str,
                at_once: int = POSTINGS_AT_ONCE) -> SearchIndex:
    """Index the whole ``text`` of every document with a ``doc_id`` in a new folder.

    Null and empty texts have no words and are found by no search.  Repeated rows of one
    id are documents of their own."""
    spark = documents.sparkSession
    texts = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counts = (texts.select("text").mapInArrow(_lengths, "documents bigint, words bigint")
              .agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0)))
              .first())
    texts.mapInArrow(lambda it: _index(it, *counts, at_once), STRATA).write.parquet(folder)
    return SearchIndex(spark.read.parquet(folder), counts[0])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            rows, words = _terms(part)
            yield pa.RecordBatch.from_pydict({
                "item": batch.column(0).take(pa.array(rows + part.first)), "word": words})


def _flat(column: pa.Array, kind: type = np.int32) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of lists, and where each row's begin and the last ones end."""
    column = column.cast(pa.large_binary())
    _, edges, data = column.buffers()
    edges = np.frombuffer(edges, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]].view(kind)
    return values, (edges - edges[0]) // values.itemsize


def _positions(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted array ``among``, or -1."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def _document_counts(batches: Iterator[pa.RecordBatch],
                     words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many documents hold each of the sorted ``words``."""
    total = np.zeros(len(words) + 1)
    for batch in batches:
        at = _positions(_flat(batch.column(0), np.int64)[0], words)
        total += np.bincount(at + 1, _flat(batch.column(1))[0], len(total))
    yield pa.RecordBatch.from_pydict({"place": np.arange(len(words)),
                                      "documents": total[1:].astype(np.int64)})


class _Lists:
    """A batch of strata as flat arrays: lists of documents that hold a searched word
    equally often, in the order of words."""

    def __init__(self, batch: pa.RecordBatch, words: np.ndarray, weights: np.ndarray) -> None:
        levels = batch.column(0).to_numpy()
        self.strata = len(levels)
        self.ids, first_document = _flat(batch.column(1), np.int64)
        listed, first_list = _flat(batch.column(2), np.int64)
        sizes = _flat(batch.column(4))[0].astype(np.int64)
        members, first_member = _flat(batch.column(5))
        self.members = members + np.repeat(first_document[:-1], np.diff(first_member))
        places = _positions(listed, words)
        own = np.flatnonzero(places >= 0)
        own = own[np.argsort(places[own], kind="stable")]
        places = places[own]
        self.of_word = np.searchsorted(places, np.arange(len(words) + 1))
        self.stratum = np.repeat(np.arange(self.strata), np.diff(first_list))[own]
        occurrences = _flat(batch.column(3))[0][own].astype(np.int64)
        self.value = weights[places] * (
            IMPACT * occurrences // (1000 * occurrences + 8 * levels[self.stratum]))
        self.size, self.start = sizes[own], (np.cumsum(sizes) - sizes)[own]
        # The last list of a word in a stratum has the highest number of occurrences.
        self.highest = np.ones(len(own), bool)
        self.highest[:-1] = (places[1:] != places[:-1]) | (self.stratum[1:] != self.stratum[:-1])

    def scores(self, lists: np.ndarray) -> np.ndarray:
        """Sum of the lists' values for every document of the batch.  The sums are whole
        numbers that doubles hold exactly."""
        sizes = self.size[lists]
        skipped = np.repeat(self.start[lists] - (np.cumsum(sizes) - sizes), sizes)
        found = self.members[skipped + np.arange(len(skipped))]
        return np.bincount(found, np.repeat(self.value[lists], sizes), len(self.ids))


def _visit(lists: _Lists, words: np.ndarray, best: np.ndarray, top: int) -> np.ndarray:
    """Merge the documents of a batch into an item's ``best``: two rows with scores and
    ids, highest score and then lowest id first."""
    own = np.concatenate([np.arange(lists.of_word[w], lists.of_word[w + 1]) for w in words])
    strata, highest = lists.stratum[own], lists.highest[own]
    bounds = np.bincount(strata[highest], lists.value[own[highest]], lists.strata)
    order = np.argsort(-bounds, kind="stable")
    begin, step = 0, FIRST_VISIT
    while begin < len(order):
        least = best[0, -1] if best.shape[1] == top else 1
        if bounds[order[begin]] < least:
            break
        visited = np.zeros(lists.strata, bool)
        visited[order[begin:begin + step]] = True
        scores = lists.scores(own[visited[strata]])
        found = np.flatnonzero(scores >= least)
        best = np.concatenate([best, [scores[found].astype(np.int64), lists.ids[found]]], axis=1)
        best = best[:, np.lexsort((best[1], -best[0]))[:top]]
        begin, step = begin + step, 2 * step
    return best


def _search(batches: Iterator[pa.RecordBatch], items: dict[int, np.ndarray], words: np.ndarray,
            weights: np.ndarray, top: int) -> Iterator[pa.RecordBatch]:
    best = {item: np.zeros((2, 0), np.int64) for item in items}
    for batch in batches:
        lists = _Lists(batch, words, weights)
        for item, own in items.items():
            best[item] = _visit(lists, own, best[item], top)
    for item, (scores, ids) in best.items():
        yield pa.RecordBatch.from_pydict({"item_id": np.full(len(ids), item), "doc_id": ids,
                                          "score": scores})


def search(index: SearchIndex, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's best documents.

    ``items`` has ``item_id`` and ``text``; rows that share an id are searched as one, and
    rows without an id are left out.  Every word counts once.  Documents with equal scores
    rank by id, and those that score 0 are not returned; an item without words finds none.
    """
    strata = index.strata
    pairs = (items.filter("item_id is not null")
             .select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
             .mapInArrow(_item_words, "item bigint, word bigint").distinct())
    blocks = 1 + pairs.count() // WORDS_AT_ONCE
    found = strata.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in range(blocks):
        own = pairs.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            found = found.union(_block(index, own, top))
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def _block(index: SearchIndex, pairs: pa.Table, top: int) -> DataFrame:
    """Each task's best documents for the items of one block."""
    words, places = np.unique(pairs.column("word").to_numpy(), return_inverse=True)
    counted = (index.strata.select("words", "sizes")
               .mapInArrow(lambda it: _document_counts(it, words), "place bigint, documents bigint")
               .groupBy("place").agg(F.sum("documents").alias("documents")).toArrow())
    holding = np.zeros(len(words), np.int64)
    holding[counted.column("place").to_numpy()] = counted.column("documents").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1)))
                        for n in holding.tolist()])
    order = np.argsort(pairs.column("item").to_numpy(), kind="stable")
    ids = pairs.column("item").to_numpy()[order]
    first = _firsts(ids)
    items = dict(zip(ids[first].tolist(), np.split(places[order], first[1:]), strict=True))
    return index.strata.mapInArrow(lambda it: _search(it, items, words, weights, top),
                                   "item_id bigint, doc_id bigint, score bigint")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = build_index(read_table(spark, tables_dir, "documents"),
                        scratch_folder(spark, "search-index"))
    return search(index, read_table(spark, tables_dir, "benchmark"))
