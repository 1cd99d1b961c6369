"""Column defaults that belong to a table, not to the jobs that load it.

A default is a SQL expression kept with the column.  A load hands over the columns it
has, and the table's defaults fill the ones it omits.  Besides constants an expression
may use ``run_time``, the load's own time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.literals import ts_literal

DEFAULT = "default"
RUN_TIME = "run_time"


def with_defaults(schema: T.StructType, defaults: dict[str, str]) -> T.StructType:
    """The schema with a default expression for each column named in ``defaults``."""
    unknown = set(defaults) - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"no such columns: {sorted(unknown)}")
    return T.StructType([
        T.StructField(f.name, f.dataType, f.nullable,
                      {**f.metadata, DEFAULT: defaults[f.name]} if f.name in defaults
                      else f.metadata) for f in schema])


def fill_defaults(rows: DataFrame, schema: T.StructType, now: dt.datetime | str) -> DataFrame:
    """``rows`` with exactly the table's columns: omitted ones take their default, or NULL
    without one.  A NULL that the load hands over stays NULL."""
    extra = set(rows.columns) - set(schema.fieldNames())
    if extra:
        raise ValueError(f"the table has no columns {sorted(extra)}")
    stamped = rows.withColumn(RUN_TIME, ts_literal(now)) if RUN_TIME not in rows.columns else rows
    return stamped.select(*[
        (F.col(f.name) if f.name in rows.columns else F.expr(f.metadata.get(DEFAULT, "NULL")))
        .cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema])
