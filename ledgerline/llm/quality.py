"""Line-first cleaning: judge every line, drop the failing ones, then reject
documents that lost too much of their text.

Line rules:

* punctuation: more than one ASCII punctuation mark per word, or fewer than three
  words and no mark that ends a sentence;
* navigation: at least two separators (``|``, ``>``) and one for every five words;
* boilerplate: at least half of the line's words belong to phrases of ``BOILERPLATE``,
  upper or lower case; prose that mentions one stays.

A document is rejected outright when it has under 50 words or when over half of its
words lie in repeated three-word windows, and by its lines when less than half of
its word characters remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import WHITE_SPACE, TextSlice, in_row, repeated, shingles, slices
from ledgerline.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_KEPT_SHARE = 0.5
MAX_MARKS_PER_WORD = 1.0
SHORT_LINE_WORDS = 3
SEPARATORS_PER_WORD = 0.2
BOILERPLATE_SHARE = 0.5

BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "lorem ipsum", "privacy policy", "sign in", "subscribe to our newsletter", "terms of use",
)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SEPARATORS = np.isin(np.arange(256), list(b"|>"))
PUNCTUATION = np.array([b < 128 and chr(b).isprintable() and not chr(b).isalnum() and b != 32
                        for b in range(256)])
SENTENCE_END = np.isin(np.arange(256), list(b".!?:;\"')")) | (np.arange(256) >= 128)
NEWLINE = np.arange(256) == 10
#: Bytes that begin a code point.
LEADING = (np.arange(256) & 0xC0) != 0x80

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_failed_lines")


def _running(marked: np.ndarray) -> np.ndarray:
    total = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=total[1:])
    return total


def _boilerplate_words(part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words of each line belong to boilerplate phrases."""
    lowered = part.data.tobytes().lower()
    words = np.zeros(len(starts), np.int64)
    for phrase in map(str.encode, BOILERPLATE):
        at = lowered.find(phrase)
        while at >= 0:
            line, end = np.searchsorted(starts, at, side="right") - 1, at + len(phrase)
            # A code point has four bytes at most.
            before = lowered[max(at - 4, starts[line]):at].decode(errors="ignore")[-1:]
            after = lowered[end:min(end + 4, ends[line])].decode(errors="ignore")[:1]
            if end <= ends[line] and not before.isalnum() and not after.isalnum():
                words[line] += len(phrase.split())
            at = lowered.find(phrase, at + 1)
    return words


def _measure(part: TextSlice) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Counts of each row, its verdict, and the bytes that the line rules keep."""
    data, rows = part.data, part.rows
    starts, ends = part.runs(WHITE_SPACE)
    word_rows = part.row_of(starts)
    counts = {"n_words": np.bincount(word_rows, minlength=rows)}
    word_char = LEADING[data] & ~WHITE_SPACE[data]
    counts["word_chars"] = part.count(word_char)
    counts["n_symbols"] = part.count(SYMBOLS[data])

    windows, first = shingles(part.fingerprints(starts, ends), word_rows, 3)
    again = first[repeated(in_row(windows, word_rows[first]))]
    covered = np.zeros(len(starts), bool)
    for i in range(3):
        covered[again + i] = True
    counts["n_repeat_words"] = np.bincount(word_rows[covered], minlength=rows)

    line_starts, line_ends = part.runs(NEWLINE)
    words_before = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    line_words = words_before[1] - words_before[0]
    filled = line_words > 0
    line_starts, line_ends, line_words = line_starts[filled], line_ends[filled], line_words[filled]
    last_byte = data[ends[words_before[1][filled] - 1] - 1] if len(line_words) else data[:0]
    line_rows = part.row_of(line_starts)
    keys = in_row(part.fingerprints(line_starts, line_ends), line_rows)
    order = np.argsort(keys)
    same = order[1:][keys[order[1:]] == keys[order[:-1]]]
    counts["n_dup_lines"] = np.bincount(line_rows[same], minlength=rows)

    marks, separators = _running(PUNCTUATION[data]), _running(SEPARATORS[data])
    line_marks = marks[line_ends] - marks[line_starts]
    line_separators = separators[line_ends] - separators[line_starts]
    failed = line_marks > MAX_MARKS_PER_WORD * line_words
    failed |= (line_words < SHORT_LINE_WORDS) & ~SENTENCE_END[last_byte]
    failed |= (line_separators >= 2) & (line_separators >= SEPARATORS_PER_WORD * line_words)
    if len(line_starts):
        boilerplate = _boilerplate_words(part, line_starts, line_ends)
        failed |= (boilerplate > 0) & (boilerplate >= BOILERPLATE_SHARE * line_words)
    counts["n_failed_lines"] = np.bincount(line_rows[failed], minlength=rows)

    # A failing line goes together with the line feed after it.
    edges = np.zeros(len(data) + 2, np.int8)
    edges[line_starts[failed]] += 1
    stops = line_ends[failed] + 1
    stops = np.minimum(stops, part.offsets[line_rows[failed] + 1])
    np.subtract.at(edges, stops, 1)
    kept_bytes = np.cumsum(edges[:len(data)], dtype=np.int8) == 0

    base_failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
    enough = part.count(word_char & kept_bytes) >= MIN_KEPT_SHARE * counts["word_chars"]
    return counts | {"base_failed": base_failed, "kept": ~base_failed & enough}, kept_bytes


def line_quality(text: Column, with_text: bool = False) -> Column:
    """Struct of the counts, ``base_failed`` and ``kept`` of each text and, on
    request, ``clean_text``: the text without its failing lines.

    Words are runs of characters other than ASCII white space.  ``n_repeat_words``
    counts the words inside three-word windows that occur more than once in the text,
    ``n_dup_lines`` the lines equal to an earlier line.  A null or empty text has no
    words and is rejected; its clean text is empty.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNTS) + ", base_failed boolean, kept boolean"
    if with_text:
        schema += ", clean_text string"

    @F.arrow_udf(f"struct<{schema}>")
    def measure(texts: pa.Array) -> pa.Array:
        columns: dict[str, list[np.ndarray]] = {}
        cleaned = []
        for part in slices(texts):
            values, kept_bytes = _measure(part)
            for name, column in values.items():
                columns.setdefault(name, []).append(column)
            if with_text:
                ends = _running(kept_bytes)[part.offsets]
                cleaned.append(pa.LargeStringArray.from_buffers(
                    part.rows, pa.py_buffer(ends), pa.py_buffer(part.data[kept_bytes])))
        names = [*COUNTS, "base_failed", "kept"]
        arrays = [pa.array(np.concatenate(columns[name])) if columns
                  else pa.array([], pa.bool_() if name in ("base_failed", "kept") else pa.int64())
                  for name in names]
        if with_text:
            names.append("clean_text")
            arrays.append(pa.chunked_array(cleaned, pa.large_string()).cast(pa.string())
                          .combine_chunks())
        return pa.StructArray.from_arrays(arrays, names)

    # Else a filter on the verdict would measure every text a second time.
    return measure.asNondeterministic()(text)


def clean_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines; all columns stay."""
    verdict = "__line_quality"
    return (documents.withColumn(verdict, line_quality(F.col(text_column), with_text=True))
            .filter(F.col(verdict)["kept"])
            .withColumn(text_column, F.col(verdict)["clean_text"])
            .drop(verdict))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = read_table(spark, tables_dir, "documents")
    return (documents.select("doc_id", line_quality(F.col("text")).alias("quality"))
            .select("doc_id", "quality.*"))
