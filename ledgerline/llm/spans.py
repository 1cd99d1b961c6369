"""Cut character spans out of texts with SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column,
                  replacement: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced.

    ``spans`` is an array of structs with ``start`` and ``end`` (code points, end
    exclusive), in order and without overlap; null or empty leaves the text as it is.
    """
    def before(span: Column, i: Column) -> Column:
        last = F.when(i == 0, F.lit(0)).otherwise(F.try_element_at(spans, i)["end"])
        kept = F.substring(text, (last + 1).cast("int"), (span["start"] - last).cast("int"))
        return F.concat(kept, replacement(span))

    rest = F.substring(text, (F.element_at(spans, -1)["end"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(spans, before), ""), rest)
                  ).otherwise(text)
