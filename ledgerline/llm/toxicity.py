"""Toxicity scores: boosted trees over a few dense features, isotonic calibration.

The lexicon is learned from labelled texts: words and word beginnings (inflected and
compound forms share them) that stand in toxic texts far more often than in others.  Only
toxic texts are listed term by term; of all others only their rare terms that toxic texts
hold too.  The labels that fit the trees have no part in the lexicon, where their own rare
terms would look better than they are.
Features are the lexicon's density and count, its density near second-person
pronouns, and the shares of capitals, exclamation and question marks, and words that
mix letters with digits or symbols.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.boosting import fit_trees
from ledgerline.llm.filters import is_among, key_bits, may_hold
from ledgerline.llm.texts import WHITE_SPACE, TextSlice, slices
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import read_table

#: About so many labelled rows fit the trees and the calibration, half of all at most.
TRAINING_ROWS = 20_000
#: A lexicon term's least number of toxic texts among up to TERM_LABELS labels.  Each
#: doubling of the labels asks for one more, as more terms reach a number by chance.
TERM_TEXTS = 4
TERM_LABELS = 20_000
#: A lexicon term's least log-odds.
TERM_LOG_ODDS = 3.0
#: A term is common if so many clean training rows hold it and its log-odds there are lower
#: than this; a lexicon term is never so common by more than a chance of about 1 in 10**5.
COMMON_TEXTS, COMMON_LOG_ODDS = 10, 1.5
#: Bytes of a word's beginning that are terms too.
BEGINNINGS = (4, 5, 6)
NEAR_WORDS = 5
CALIBRATION_SHARE = 0.25

SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein",
                 "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre",
                 "tú", "ti", "tus", "usted", "ustedes", "vosotros")

LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LOUD = np.isin(np.arange(256), list(b"!?"))
INNER_SYMBOL = np.isin(np.arange(256), list(b"0123456789*@$#%&!"))

FEATURES = ("lexicon_density", "lexicon_hits", "lexicon_words", "near_you_density",
            "capital_share", "loud_share", "obfuscated_share")


def _words(part: TextSlice) -> tuple[TextSlice, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and words without the symbols around them."""
    lowered = TextSlice(0, part.data + np.where(UPPER[part.data], 32, 0).astype(np.uint8),
                        part.offsets)
    starts, ends = part.runs(WHITE_SPACE)
    letters = np.flatnonzero(LETTER[part.data])
    first, last = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
    some = last > first
    return lowered, letters[first[some]], letters[last[some] - 1] + 1


def _terms(lowered: TextSlice, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Fingerprints of each word and of its beginnings; 0 where a word is too short."""
    terms = [lowered.fingerprints(starts, ends)]
    for size in BEGINNINGS:
        long = ends - starts > size
        term = lowered.fingerprints(starts, np.where(long, starts + size, ends))
        terms.append(np.where(long, term ^ np.uint64(size), np.uint64(0)))
    return terms


class TermFilter:
    """A set of terms in two bit maps of fixed size, however many they are.  A stranger
    passes both with a chance of (terms / 2**25)**2."""

    def __init__(self, terms: DataFrame) -> None:
        turned = F.shiftleft("term", 32).bitwiseOR(F.shiftrightunsigned("term", 32))
        self.bits = terms.sparkSession.sparkContext.broadcast(
            (key_bits(terms.select("term")), key_bits(terms.select(turned))))

    def holds(self, terms: np.ndarray) -> np.ndarray:
        plain, turned = self.bits.value
        swapped = (terms << np.uint64(32)) | (terms >> np.uint64(32))
        return (terms != 0) & may_hold(plain, terms) & may_hold(turned, swapped)


def _pronouns() -> np.ndarray:
    part = next(slices(pa.array([" ".join(SECOND_PERSON)])))
    return part.fingerprints(*part.runs(WHITE_SPACE))


def _text_terms(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and term for each different term of each text."""
    lowered, starts, ends = _words(part)
    terms = np.concatenate(_terms(lowered, starts, ends))
    rows = np.tile(part.row_of(starts), 1 + len(BEGINNINGS))
    rows, terms = rows[terms != 0], terms[terms != 0]
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1]))[:len(rows)]
    return rows[new], terms[new]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, how many of them hold each term."""
    for batch in batches:
        for part in slices(batch.column(0)):
            terms, texts = np.unique(_text_terms(part)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "texts": texts})


def _held_terms(batches: Iterator[pa.RecordBatch],
                wanted: TermFilter) -> Iterator[pa.RecordBatch]:
    """The wanted terms of each text that has some."""
    for batch in batches:
        for part in slices(batch.column(1)):
            rows, terms = _text_terms(part)
            found = wanted.holds(terms)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(rows[found] + part.first)),
                "term": terms[found].view(np.int64)})


def _term_counts(texts: DataFrame, name: str) -> DataFrame:
    return (texts.select("text").mapInArrow(_count_terms, "term bigint, texts bigint")
            .groupBy("term").agg(F.sum("texts").alias(name)))


def _log_odds(toxic: Column, all_toxic: int, clean: Column, all_clean: int) -> Column:
    return (F.log((toxic + 0.5) / (float(all_toxic) - toxic + 0.5))
            - F.log((clean + 0.5) / (float(all_clean) - clean + 0.5)))


def learn_lexicon(documents: DataFrame, labels: DataFrame, training: DataFrame,
                  folder: str) -> DataFrame:
    """``term``: fingerprints of the terms that mark toxic texts.

    ``labels`` (``doc_id``, ``label``) are counted whole.  ``training`` (``text``,
    ``label``) only tells which terms are too common to be worth counting."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")

    def labelled(label: int) -> tuple[int, DataFrame, DataFrame]:
        own = labels.filter(F.col("label") == label).select(F.col("doc_id").cast("bigint"))
        return own.count(), own, texts.filter(is_among(F.col("doc_id"), own))

    all_toxic, toxic_ids, toxic_texts = labelled(1)
    all_clean, clean_ids, clean_texts = labelled(0)
    least = TERM_TEXTS + math.log2(max(1.0, (all_toxic + all_clean) / TERM_LABELS))
    seen = training.filter("label = 0")
    common = ((F.col("seen") >= COMMON_TEXTS)
              & (_log_odds(F.col("toxic"), all_toxic, F.col("seen"), seen.count())
                 < COMMON_LOG_ODDS))
    (_term_counts(toxic_texts.join(toxic_ids, "doc_id", "left_semi"), "toxic")
     .filter(F.col("toxic") >= least).join(_term_counts(seen, "seen"), "term", "left")
     .filter(~F.coalesce(common, F.lit(False))).select("term", "toxic")
     .write.parquet(f"{folder}/candidates"))
    candidates = spark.read.parquet(f"{folder}/candidates")
    wanted = TermFilter(candidates)
    clean = (clean_texts.mapInArrow(lambda it: _held_terms(it, wanted),
                                    "doc_id bigint, term bigint")
             .join(clean_ids, "doc_id", "left_semi")
             .groupBy("term").agg(F.count("*").alias("clean")))
    odds = _log_odds(F.col("toxic"), all_toxic, F.coalesce("clean", F.lit(0)), all_clean)
    (candidates.join(clean, "term", "left").filter(odds >= TERM_LOG_ODDS).select("term")
     .write.parquet(f"{folder}/lexicon"))
    return spark.read.parquet(f"{folder}/lexicon")


def toxicity_features(text: Column, lexicon: TermFilter) -> Column:
    """Struct of FEATURES; all 0 for a null or empty text."""
    @F.arrow_udf("struct<" + ", ".join(f"{name} double" for name in FEATURES) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        pronouns = _pronouns()
        columns: list[list[np.ndarray]] = [[] for _ in FEATURES]
        for part in slices(texts):
            lowered, starts, ends = _words(part)
            rows, n = part.row_of(starts), part.rows
            keys = _terms(lowered, starts, ends)
            hit = np.logical_or.reduce([lexicon.holds(k) for k in keys])
            person = np.flatnonzero(np.isin(keys[0], pronouns))
            near = np.zeros(len(starts) + 1, np.int64)
            np.add.at(near, np.maximum(person - NEAR_WORDS, 0), 1)
            np.subtract.at(near, np.minimum(person + NEAR_WORDS + 1, len(starts)), 1)
            near = np.cumsum(near[:-1]) > 0
            symbols = np.zeros(len(part.data) + 1, np.int64)
            np.cumsum(INNER_SYMBOL[part.data], out=symbols[1:])
            words = np.maximum(np.bincount(rows, minlength=n), 1)
            letters = np.maximum(part.count(LETTER[part.data]), 1)
            hits = np.bincount(rows[hit], minlength=n)
            distinct = np.unique(np.stack([rows[hit], keys[0][hit].view(np.int64)]), axis=1)
            values = (hits / words, hits, np.bincount(distinct[0], minlength=n),
                      np.bincount(rows[hit & near], minlength=n) / words,
                      part.count(UPPER[part.data]) / letters,
                      part.count(LOUD[part.data]) / words,
                      np.bincount(rows[symbols[ends] > symbols[starts]], minlength=n) / words)
            for column, value in zip(columns, values, strict=True):
                column.append(value.astype(np.float64))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0), *column])) for column in columns],
            list(FEATURES))

    return measure(text)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document.

    ``labels`` (``doc_id``, ``toxic``) are the rows to learn from; an id with both labels
    counts as toxic.  About TRAINING_ROWS of them, half at most, fit the trees and the
    calibration, picked by a hash of the id.  All others count for the lexicon.  Without
    labels of both kinds all scores are the share of toxic ones.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "toxicity")
    labels = (labels.filter("doc_id is not null and toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    share = min(0.5, TRAINING_ROWS / max(1, labels.count()))
    trains = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    # The sample's size is bounded, so each executor can hold its ids.
    (documents.select("doc_id", "text").join(F.broadcast(labels.filter(trains)), "doc_id")
     .write.parquet(f"{folder}/training"))
    training = spark.read.parquet(f"{folder}/training")
    lexicon = TermFilter(learn_lexicon(documents, labels.filter(~trains), training, folder))
    measured = f"{folder}/features"
    (training.select("doc_id", "label", toxicity_features(F.col("text"), lexicon).alias("f"))
     .select("doc_id", "label", "f.*").coalesce(4).write.parquet(measured))
    rows = spark.read.parquet(measured)
    for_calibration = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(100)) < 100 * CALIBRATION_SHARE
    model = fit_trees(rows.filter(~for_calibration), FEATURES)
    columns = [F.col(name) for name in FEATURES]
    fitted = rows.filter(for_calibration).select(
        F.col("label").cast("double").alias("label"), model.probability(columns).alias("raw"))
    scored = (documents.select("doc_id", toxicity_features(F.col("text"), lexicon).alias("f"))
              .select("doc_id", "f.*")
              .select("doc_id", model.probability(columns).alias("raw")))
    if not model.trees or fitted.select("label").distinct().count() < 2:
        return scored.select("doc_id", F.col("raw").alias("score"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(fitted)
    # A hundredth of the raw score keeps the order inside the steps of the calibration.
    return calibration.transform(scored).select(
        "doc_id", (0.99 * F.col("calibrated") + 0.01 * F.col("raw")).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
