"""Find credentials in texts: known formats, and strings that look random.

Patterns give the certain spans: values assigned to a name such as ``password``, access
key ids, and long lower-case hexadecimal strings.  Other unbroken strings are candidates.
A window slides over each one, and its Shannon entropy is kept up to date from the counts
of the character that enters and the one that leaves.  Windows above the limit of the
character class give further spans, unless the allow-list knows the string as harmless:
words, numbers, UUIDs, alphabets.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

#: Kinds of certain spans, and the kind of those found by their entropy.
KINDS = ("assign", "access", "hex")
RANDOM = "random"

ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII)
ASSIGNED_CHARS = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")


@dataclass(frozen=True)
class CharacterClass:
    """Strings of these characters whose windows of ``width`` are random from ``bits`` of
    entropy on; a window of different characters only would have ``log2(width)``."""

    pattern: re.Pattern
    width: int
    bits: float


CLASSES = (CharacterClass(re.compile(r"[0-9A-Fa-f]{16,}"), 16, 2.8),
           CharacterClass(re.compile(r"[A-Za-z0-9+/=_-]{20,}"), 20, 3.7))
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{16,}")

#: Whole strings that are no secrets, however mixed their characters are.
ALLOWED = (
    r"[A-Za-z=+/_-]+",                                            # words and paths
    r"[0-9=+/_-]+",                                               # numbers and dates
    r"[/_=+-]*(?:(?:[A-Za-z]{3,}+[0-9]{0,4}|[0-9]{1,4})(?:[/_=+-]++|$))+",  # with numbers
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",       # UUIDs
)

SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Entropies are compared as whole numbers of this fraction of a bit, so that running
#: sums never drift.
FRACTION = 1 << 20
_weighted: list[int] = [0]


def _weights(width: int) -> list[int]:
    """c * log2(c) for every count c up to ``width``."""
    while len(_weighted) <= width:
        c = len(_weighted)
        _weighted.append(round(FRACTION * c * math.log2(c)))
    return _weighted


def random_ranges(value: str, width: int, bits: float) -> Iterator[tuple[int, int]]:
    """Maximal ranges of ``value`` covered by windows with at least ``bits`` of entropy."""
    weight = _weights(width)
    most = round(FRACTION * width * (math.log2(width) - bits))
    counts: dict[str, int] = {}
    total, begin, end = 0, 0, -1
    for i, entering in enumerate(value):
        n = counts.get(entering, 0)
        counts[entering] = n + 1
        total += weight[n + 1] - weight[n]
        if i >= width:
            leaving = value[i - width]
            n = counts[leaving]
            counts[leaving] = n - 1
            total -= weight[n] - weight[n - 1]
        if i >= width - 1 and total <= most:
            if end < i - width + 1:
                if end > 0:
                    yield begin, end
                begin = i - width + 1
            end = i + 1
    if end > 0:
        yield begin, end


def _is_alphabet(value: str) -> bool:
    """Whether most characters follow their predecessor in the alphabet."""
    steps = sum(ord(b) - ord(a) == 1 for a, b in zip(value, value[1:], strict=False))
    return 2 * steps > len(value)


def _certain(text: str) -> list[tuple[int, int, int]]:
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text)
                  if m.end() - m.start(1) >= ASSIGNED_CHARS]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _harmless(value: str, allowed: re.Pattern) -> bool:
    return bool(allowed.fullmatch(value)) or _is_alphabet(value)


def _random(text: str, allowed: re.Pattern) -> Iterator[tuple[int, int, int]]:
    """Ranges that are random in any class, joined where they overlap."""
    for candidate in CANDIDATE.finditer(text):
        if _harmless(candidate[0], allowed):
            continue
        ranges = deque(sorted(
            (own.start() + start, own.start() + end) for kind in CLASSES
            for own in kind.pattern.finditer(text, *candidate.span())
            if not _harmless(own[0], allowed)
            for start, end in random_ranges(own[0], kind.width, kind.bits)))
        while ranges:
            start, end = ranges.popleft()
            while ranges and ranges[0][0] < end:
                end = max(end, ranges.popleft()[1])
            yield start, len(KINDS), end


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Struct of ``certain`` and ``spans``: arrays of kind, start and end (code points,
    end exclusive) by start, then kind.

    ``spans`` holds the certain ones and random strings that no certain span covers.
    ``allowed`` are patterns of whole strings that count as harmless; certain spans don't
    depend on them.  Null and empty texts have no spans."""
    names, harmless = (*KINDS, RANDOM), "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"

    @F.arrow_udf(f"struct<certain:{SPANS},spans:{SPANS}>")
    def scan(texts: pa.Array) -> pa.Array:
        known, rows = re.compile(harmless), []
        for value in texts:
            text = value.as_py() or ""
            certain = sorted(_certain(text))
            added = [span for span in _random(text, known)
                     if not any(c[0] <= span[0] and span[2] <= c[2] for c in certain)]
            rows.append({name: [{"kind": names[kind], "start": start, "end": end}
                                for start, kind, end in spans]
                         for name, spans in (("certain", certain),
                                             ("spans", sorted(certain + added)))})
        span = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))
        return pa.array(rows, pa.struct({"certain": span, "spans": span}))

    return scan(text)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``certain`` and ``spans`` of every document, repeated rows included."""
    return documents.select(
        "doc_id", secret_spans(F.col("text").cast("string")).alias("found")
    ).select("doc_id", "found.*")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("bigint")
              .alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("certain")), 256)
                        .alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
