"""Text forms of values, as the sync compares and sends them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(col: Column, data_type: T.DataType) -> Column:
    """A value as the CRM stores it: integers as decimal digits, booleans as
    'true'/'false', strings unchanged, NULL kept NULL."""
    if isinstance(data_type, T.StringType):
        return col
    return col.cast("string")


def differs_as_text(left: Column, right: Column) -> Column:
    """True when two text values differ, NULL counting as ''.  Exact otherwise:
    case, spaces and accents count."""
    return F.coalesce(left, F.lit("")) != F.coalesce(right, F.lit(""))


def digits_only(col: Column) -> Column:
    """Keep ASCII digits 0-9 only; NULL when none remain."""
    return F.nullif(F.regexp_replace(col, r"[^0-9]", ""), F.lit(""))


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
