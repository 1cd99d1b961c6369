"""Remove lines, paragraphs or passages inside them that occurred before, anywhere in the corpus.

Units are normalised: white space between words and the case of ASCII letters don't
count.  A short line repeats by chance all the time, so units are judged in runs: from
each one on, the fewest whole units that hold enough words.  A long line is a run of its
own, and short lines count together with their neighbours.  Longer lines are cut into
pieces at places that the words around them decide, so a passage that stands inside
different lines has the same pieces in each; up to a piece at either end of it can stay.
A long stretch of one repeated word has no such places and counts as one piece.

The runs' digests are grouped over all documents.  The earliest occurrence by document id
and position stays, and every later one goes with all its units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.spans import replace_spans
from ledgerline.llm.texts import BASE, INVERSE, WHITE_SPACE, TextSlice, combine, mix, slices
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import read_table

#: Least words of a run that counts as repeated.
MIN_WORDS = 15
#: A word counts once more for each so many bytes, as some scripts have no spaces.
WORD_BYTES = 16
#: Lines of more words are cut into pieces, at words that come first among this many
#: neighbours on either side.
WHOLE_WORDS, REACH = 20, 6
UPPER_CASE = (np.arange(256) >= 65) & (np.arange(256) <= 90)

RUNS = ("doc_id bigint, text_hash bigint, digest bigint, check bigint, starts array<bigint>, "
        "ends array<bigint>")


def _units(part: TextSlice, paragraphs: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of lines, or of runs of lines without an empty one."""
    newline = part.data == 10
    if not paragraphs:
        return part.runs(np.arange(256) == 10)
    beside = np.zeros(len(newline) + 2, bool)
    beside[1:-1] = newline
    marked = TextSlice(part.first, (newline & (beside[:-2] | beside[2:])).view(np.uint8),
                       part.offsets)
    return marked.runs(np.arange(256) == 1)


def _cuts(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Words at which units of the words [first, last) are cut.  Only the words around a
    place decide, so a passage has the same cuts wherever it stands."""
    order = mix(words + np.uint64(BASE) * np.roll(words, -1))
    inside = np.zeros(len(words) + 1, np.int8)
    long = last - first > WHOLE_WORDS
    inside[first[long] + REACH] = 1
    inside[last[long] - REACH - 1] = -1
    cut = np.cumsum(inside[:-1], dtype=np.int8) > 0
    for step in range(1, REACH + 1):
        cut[step:] &= order[step:] < order[:-step]
        cut[:-step] &= order[:-step] <= order[step:]
    return np.flatnonzero(cut)


def _lists(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """A list of the values [first, last) for each pair."""
    sizes = last - first
    ends = np.cumsum(sizes)
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, ends).astype(np.int32)),
        pa.array(values[np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())]))


def _runs(batches: Iterator[pa.RecordBatch], paragraphs: bool,
          min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(2)):
            lowered = TextSlice(0, part.data + np.where(UPPER_CASE[part.data], 32, 0).astype(
                np.uint8), part.offsets)
            word_starts, word_ends = part.runs(WHITE_SPACE)
            words = lowered.fingerprints(word_starts, word_ends)
            starts, ends = _units(part, paragraphs)
            first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
            some = last > first
            starts, ends, first, last = starts[some], ends[some], first[some], last[some]
            cuts, line_first, line_last = _cuts(words, first, last), first, last
            own = np.searchsorted(first, cuts)
            starts, first = (np.insert(starts, own, word_starts[cuts]), np.insert(first, own, cuts))
            own = np.searchsorted(last, cuts, side="right")
            ends, last = np.insert(ends, own, word_starts[cuts]), np.insert(last, own, cuts)
            # Runs are equal only if their words form the same units.
            words[first] = mix(words[first] + np.uint64(1))
            weight = np.append(0, np.cumsum(1 + (word_ends - word_starts) // WORD_BYTES))
            rows = part.row_of(starts)
            unit = np.arange(len(starts))
            end = 1 + np.searchsorted(weight[last], weight[first] + min_words)
            whole = end <= np.searchsorted(rows, rows, side="right")
            # A cut line is also a run as a whole, so that no piece at its end is left over.
            head, tail = np.searchsorted(first, line_first), 1 + np.searchsorted(last, line_last)
            more = tail > end[head]
            unit, end = np.append(unit[whole], head[more]), np.append(end[whole], tail[more])
            rows = rows[unit]
            chars = np.zeros(len(part.data) + 1, np.int64)
            np.cumsum((part.data & 0xC0) != 0x80, out=chars[1:])
            origin = np.repeat(chars[part.offsets[rows]], end - unit)
            at, to = (_lists(chars[edge], unit, end) for edge in (starts, ends))
            own = pa.array(rows + part.first)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(own), "text_hash": batch.column(1).take(own),
                "digest": combine(words, first[unit], last[end - 1], BASE).view(np.int64),
                "check": combine(words, first[unit], last[end - 1], INVERSE).view(np.int64),
                "starts": pa.ListArray.from_arrays(at.offsets, pa.array(
                    at.values.to_numpy() - origin)),
                "ends": pa.ListArray.from_arrays(to.offsets, pa.array(
                    to.values.to_numpy() - origin))})


def repeated_units(documents: DataFrame, paragraphs: bool = False,
                   min_words: int = MIN_WORDS) -> DataFrame:
    """One row per unit (a line, or a piece of a long one) of a repeated run: ``doc_id``, ``start`` and ``end`` in code points
    of the original text, ``removed``, and where the unit stands in the run's earliest
    occurrence (``kept_doc_id``, ``kept_start``).

    ``removed`` is false for the units of earliest occurrences, which stay.  ``text_hash``
    tells texts that share an id apart.  A null or empty text has no units, and a text of
    fewer than ``min_words`` words no run.  Rows without a document id rank before all
    others.  Rows that repeat as a whole rank alike, so all keep the same units.
    """
    spark = documents.sparkSession
    folder, kept = scratch_folder(spark, "runs"), scratch_folder(spark, "kept-runs")
    text = F.col("text").cast("string")
    (documents.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_hash"), text)
     .mapInArrow(lambda it: _runs(it, paragraphs, min_words), RUNS).write.parquet(folder))
    runs = spark.read.parquet(folder)
    # A table of its own leaves the join free to split runs with very many copies.
    (runs.groupBy("digest", "check")
     .agg(F.min(F.struct("doc_id", "starts")).alias("kept"), F.count("*").alias("n"))
     .filter("n > 1").write.parquet(kept))
    copies = runs.join(spark.read.parquet(kept), ["digest", "check"])
    first = F.struct("doc_id", "starts").eqNullSafe(F.col("kept"))
    units = copies.select(
        "doc_id", "text_hash", (~first).alias("removed"), F.col("kept.doc_id").alias("kept_doc_id"),
        F.explode(F.arrays_zip("starts", "ends", F.col("kept.starts").alias("kept"))).alias("unit"))
    return (units.groupBy("doc_id", "text_hash", F.col("unit.starts").alias("start"),
                          F.col("unit.ends").alias("end"))
            .agg(F.bool_or("removed").alias("removed"),
                 F.min(F.struct("kept_doc_id", F.col("unit.kept").alias("kept_start"))).alias("kept"))
            .select("doc_id", "start", "end", "removed", "kept.*", "text_hash"))


def remove_units(documents: DataFrame, units: DataFrame) -> DataFrame:
    """The documents without the units marked ``removed``; all columns stay."""
    spans = units.filter("removed").groupBy(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("__units"))
    same = (F.col("doc_id").cast("bigint").eqNullSafe(F.col("__id"))
            & (F.xxhash64(F.col("text").cast("string")) == F.col("__hash")))
    return (documents.join(spans, same, "left")
            .withColumn("text", replace_spans(F.col("text"), F.col("__units"),
                                              lambda _: F.lit("")))
            .select(documents.columns))


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of passages that occur more than once in the corpus."""
    return repeated_units(read_table(spark, tables_dir, "documents"))
