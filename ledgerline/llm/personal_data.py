"""Find and redact personal data, with SQL functions only.

Strict patterns with checks (address parts, Luhn sums, digit counts) give the certain
spans.  Looser patterns propose further candidates, overlapping ones included; boosted
trees score each from its format and the text around it, and those above a calibrated
threshold are added where they overlap nothing chosen before.

The trees learn from the texts themselves.  Certain addresses and phone numbers are
rewritten without the marks that the strict patterns need, and what the looser patterns
propose there, amid the same text, is a positive example; a candidate that overlaps no
certain span is a negative one.  The threshold is the lowest score at which nearly all
candidates kept for calibration are positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.boosting import BoostedTrees, fit_trees
from ledgerline.llm.spans import replace_spans
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

#: \G and the lookbehind let a search start only where a run of characters starts or the
#: last match ended, which finds the same matches in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: High-recall candidates: anything around an @, spelled-out addresses, and numbers
#: with the separators people use.
LOOSE_PATTERNS = {
    "email": (r"(?:\G|(?<=\s)|^)[^\s@]{1,64}+@[^\s@]{1,255}+"
              r"|[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9.-]{1,255}"),
    "card": r"(?:\G|(?<![0-9]))[0-9]{4}(?:[\x20./-]?[0-9]{2,6}){2,4}+",
    "phone": r"[(+]?[0-9]{1,4}(?:[\x20()./-]{1,3}[0-9]{2,5}){2,5}+",
}

#: Words that announce a kind, in the text before a candidate.
HINTS = r"(?i)mail|contact|phone|tel|mobile|call|fax|card|visa|kart|tarjeta|carte"
CONTEXT_CHARS = 24

FEATURES = ("length", "digits", "letters", "separators", "has_at", "has_plus", "brackets",
            "dots", "hinted", "joined_before", "joined_after")

#: About so many candidates fit the trees; all others calibrate the threshold.
TRAINING_CANDIDATES = 20_000
CALIBRATION_SHARE = 0.25
#: Share of positives that the candidates above the threshold must have.
PRECISION = 0.99

SPAN = "struct<start:int,end:int,kind:string>"


def find_matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, match) of the leftmost non-overlapping matches, in code
    points.  The parts between matches and the matches alternate, so running sums of
    their lengths give the positions."""
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["match"].alias("match")))).alias("spans"))

    empty = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,match:string>>")
    pairs = F.filter(F.arrays_zip(between.alias("between"), matches.alias("match")),
                     lambda pair: pair["match"].isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add,
                       lambda found: found["spans"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn sum."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda digit, i: F.when(
        i % 2 == 0, digit.cast("int")).otherwise(
            2 * digit.cast("int") - F.when(digit >= "5", 9).otherwise(0)))
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + number) % 10 == 0


def _passes(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        # A part may have any number of leading zeros.
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(
            part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    size = F.length(_digits(match))
    if kind == "phone":
        return size.between(10, 15)
    return F.when(size.between(14, 19), luhn_valid(_digits(match))).otherwise(False)


def _needs(kind: str, text: Column) -> Column:
    """A cheap test that texts without the kind fail."""
    return {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(
        kind, text.rlike("[0-9]"))


def certain_spans(text: Column) -> Column:
    """Spans of the strict patterns, by start and then kind in the order of KINDS."""
    found = []
    for rank, kind in enumerate(KINDS):
        spans = F.transform(
            F.filter(find_matches(text, PATTERNS[kind]),
                     lambda m: _passes(kind, m["match"])),
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                F.lit(kind).alias("kind")))
        found.append(F.when(_needs(kind, text), spans).otherwise(F.array().cast(
            "array<struct<start:int,rank:int,end:int,kind:string>>")))
    return F.transform(F.array_sort(F.concat(*found)),
                       lambda s: F.struct(s["start"], s["end"], s["kind"]))


def _candidate(text: Column, kind: str, match: Column) -> Column:
    """Span and features of one candidate."""
    value = match["match"]
    begin = F.greatest(match["start"] - CONTEXT_CHARS, F.lit(0))
    before = F.substring(text, begin + 1, match["start"] - begin)
    after = F.substring(text, match["end"] + 1, F.lit(1))

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)).cast("double")

    features = (F.length(value), count("[0-9]"), count("[A-Za-z]"), count(r"[\x20/()-]"),
                count("@"), count(r"\+"), count(r"[()\[\]]"), count(r"\."), before.rlike(HINTS),
                before.rlike("[A-Za-z0-9]$"), after.rlike("[A-Za-z0-9]"))
    return F.struct(match["start"].alias("start"), match["end"].alias("end"),
                    F.lit(kind).alias("kind"),
                    *(f.cast("double").alias(n) for f, n in zip(features, FEATURES, strict=True)))


def candidate_spans(text: Column) -> Column:
    """Candidates of the loose patterns with their features; they may overlap."""
    found = []
    for kind, pattern in LOOSE_PATTERNS.items():
        needed = text.rlike(r"@|[\[(]at[\])]") if kind == "email" else text.rlike("[0-9]{2}")
        found.append(F.when(needed, F.transform(
            find_matches(text, pattern), lambda m: _candidate(text, kind, m))))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,"
                          + ",".join(f"{name}:double" for name in FEATURES) + ">>")
    return F.concat(*(F.coalesce(spans, none) for spans in found))


def _unmarked(text: Column, certain: Column) -> Column:
    """Certain addresses and phone numbers without their strict marks, and the text
    beside them.  Every other phone number loses its country code too."""
    def rewrite(span: Column) -> Column:
        start, end = span["start"], span["end"]
        value = F.substring(text, start + 1, end - start)
        begin = F.greatest(start - CONTEXT_CHARS, F.lit(0))
        plain = (F.when(span["kind"] == "email", F.replace(value, F.lit("@"), F.lit(" [at] ")))
                 .when(start % 2 == 0, F.substring(value, F.lit(2), F.length(value)))
                 .otherwise(F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]*", "")))
        return F.struct(span["kind"].alias("kind"), plain.alias("value"),
                        F.substring(text, begin + 1, start - begin).alias("before"),
                        F.substring(text, end + 1, F.lit(CONTEXT_CHARS)).alias("after"))

    return F.transform(F.filter(certain, lambda s: s["kind"].isin("email", "phone")), rewrite)


def _overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def _probability(model: BoostedTrees, candidate: Column) -> Column:
    return model.probability([candidate[name] for name in FEATURES])


def fit_candidates(found: DataFrame) -> tuple[BoostedTrees, float]:
    """Trees and threshold from ``certain``, ``candidates`` and ``unmarked`` of the texts;
    a hash picks the candidates that fit the trees."""
    total = found.agg(F.coalesce(F.sum(F.size("candidates") + F.size("unmarked")), F.lit(0))
                      ).first()[0]
    others = (found.select("certain", F.explode("candidates").alias("candidate"))
              .filter(~_overlaps(F.col("certain"), F.col("candidate")))
              .select("candidate", F.xxhash64("candidate").alias("key"), F.lit(0).alias("label")))
    begin = F.length("before")
    rewritten = F.array(F.struct(begin.alias("start"), (begin + F.length("value")).alias("end")))
    positive = (found.select(F.explode("unmarked").alias("own")).select("own.*")
                .select("kind", rewritten.alias("own"),
                        F.xxhash64("before", "value", "after").alias("key"),
                        F.explode(candidate_spans(F.concat("before", "value", "after")))
                        .alias("candidate"))
                .filter((F.col("kind") == F.col("candidate.kind"))
                        & _overlaps(F.col("own"), F.col("candidate")))
                .select("candidate", "key", F.lit(1).alias("label")))
    share = min(1 - CALIBRATION_SHARE, TRAINING_CANDIDATES / max(total, 1))
    examples = others.union(positive).select(
        "candidate.*", "label",
        (F.pmod("key", F.lit(1 << 20)) >= share * (1 << 20)).alias("calibrates"))
    # A shuffle, so that parallel tasks pick the sample and one task reads only that.
    training = examples.filter("not calibrates").repartition(1).persist()
    model = fit_trees(training, FEATURES)
    training.unpersist()
    scores = (examples.filter("calibrates")
              .select(F.round(model.probability([F.col(n) for n in FEATURES]), 3).alias("score"),
                      "label").groupBy("score").agg(F.sum("label"), F.count("*"))
              .orderBy(F.desc("score")).collect())
    threshold, right, seen = 2.0, 0, 0
    for score, positive, n in scores:
        right, seen = right + positive, seen + n
        if right < PRECISION * seen:
            break
        threshold = max(score - 0.0005, 0.5)
    return model, threshold


def _add_candidates(certain: Column, candidates: Column, model: BoostedTrees,
                    threshold: float) -> Column:
    chosen = F.filter(candidates, lambda c: ~_overlaps(certain, c))
    chosen = F.filter(chosen, lambda c: _probability(model, c) >= threshold)
    spans = F.transform(F.array_sort(chosen), lambda c: F.struct(c["start"], c["end"], c["kind"]))
    return F.aggregate(spans, certain, lambda kept, span: F.when(
        _overlaps(kept, span), kept).otherwise(F.concat(kept, F.array(span))))


def _in_order(spans: Column) -> Column:
    ranked = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(list(KINDS)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["end"], s["kind"]))


def personal_spans(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of each document, ``certain`` and ``spans``: arrays of start,
    end (code points, end exclusive) and kind, by start.  ``spans`` holds the certain
    ones and those that the trees add.  Null and empty texts have none."""
    spark = documents.sparkSession
    folder = scratch_folder(spark, "personal")
    text = F.coalesce(F.col("text"), F.lit(""))
    (documents.select(*keep, text.alias("__text"), certain_spans(text).alias("certain"))
     .select(*keep, "certain", candidate_spans(F.col("__text")).alias("candidates"),
             _unmarked(F.col("__text"), F.col("certain")).alias("unmarked"))
     .write.parquet(folder))
    found = spark.read.parquet(folder)
    model, threshold = fit_candidates(found)
    added = _add_candidates(F.col("certain"), F.col("candidates"), model, threshold)
    return found.select(*keep, "certain", _in_order(added).alias("spans"))


def _merged(spans: Column) -> Column:
    """Join overlapping spans, which are in order of their starts."""
    def add(kept: Column, span: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        joined = F.struct(last["start"].alias("start"),
                          F.greatest(last["end"], span["end"]).alias("end"),
                          last["kind"].alias("kind"))
        return F.when(span["start"] < last["end"], F.concat(
            F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(joined))).otherwise(
                F.concat(kept, F.array(span)))

    return F.aggregate(spans, F.array().cast(f"array<{SPAN}>"), add)


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in brackets; all columns stay.

    Spans are cut from the row they were found in, so no text is shuffled, and documents
    without an id or with a shared one lose exactly their own."""
    row = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("__document")
    found = personal_spans(documents.select("text", row), keep=("__document",))
    text = F.col("__document.text").cast("string")
    redacted = replace_spans(text, _merged(F.col("spans")), lambda span: F.concat(
        F.lit("["), F.upper(span["kind"]), F.lit("]")))
    return found.select(*[redacted.alias(name) if name == "text"
                          else F.col("__document").getField(name).alias(name)
                          for name in documents.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = personal_spans(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("bigint")
              .alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("certain")), 256)
                        .alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
