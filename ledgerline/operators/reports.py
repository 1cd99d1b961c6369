"""Report preparation: result grids, distribution lists, recipients and summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.literals import as_datetime
from ledgerline.functions.numbering import with_row_number


def grid_cells(df: DataFrame, form: str, width: int, value_col: str = "value") -> Column:
    """A grid row as an array of text cells: ``records`` (a struct), ``arrays``
    or ``csv`` lines, of which the first ``width`` fields count."""
    if form == "records":
        return F.transform(F.array(*[F.col(f"{value_col}.{f.name}").cast("string")
                                     for f in df.schema[value_col].dataType.fields]),
                           lambda x: x)
    if form == "arrays":
        return F.transform(F.col(value_col), lambda x: x.cast("string"))
    if form == "csv":
        fields = F.from_csv(value_col, ", ".join(f"c{i} string" for i in range(width)))
        return F.array(*[fields[f"c{i}"] for i in range(width)])
    raise ValueError(f"unknown grid form {form!r}")


def normalize_grid(df: DataFrame, header: Sequence[str], form: str, order_col: str,
                   value_col: str = "value") -> DataFrame:
    """Trimmed text rows padded with '' or cut to the header's width; NULL
    becomes ''; a first row equal to the header is dropped."""
    width = len(header)
    cells = F.transform(grid_cells(df, form, width, value_col),
                        lambda x: F.coalesce(F.trim(x), F.lit("")))
    padded = F.slice(F.concat(cells, F.array_repeat(F.lit(""), width)), 1, width)
    rows = df.select(order_col, padded.alias("cells"))
    first = rows.agg(F.min(order_col).alias("_first"))
    header_row = F.array(*[F.lit(h) for h in header])
    kept = rows.crossJoin(F.broadcast(first)).where(
        ~((F.col(order_col) == F.col("_first")) & (F.col("cells") == header_row)))
    return kept.select(order_col, *[F.col("cells")[i].alias(h) for i, h in enumerate(header)])


def resolve_distribution(groups: DataFrame, dist: DataFrame, defaults: dict[str, str],
                         order_col: str = "seq") -> DataFrame:
    """The first distribution row per report group (by ``order_col``), with
    missing fields taken from ``defaults``.  Groups without a row get defaults."""
    others = [c for c in dist.columns if c not in ("grp_name", order_col)]
    first = dist.groupBy("grp_name").agg(F.min(F.struct(
        F.col(order_col).isNull(), order_col, *others)).alias("_first")).select(
        "grp_name", *[F.col("_first")[c].alias(c) for c in others])
    joined = groups.select("grp_name").distinct().join(first, "grp_name", "left")
    fields = ["email_list", "cc_list", "email_subject", "email_message"]
    return joined.select("grp_name", *[
        F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit(defaults.get(c))).alias(c)
        for c in fields])


def explode_recipients(lists: DataFrame, key: str, list_col: str) -> DataFrame:
    """Split address lists on ';' and ',', trim, drop blanks, keep the first
    spelling of addresses equal ignoring case, numbered 1.. per key in order.

    Duplicates are removed by grouping on (key, lower(address)), which spreads a
    long list over many tasks; positions come from a global numbering minus
    each key's first number, so no single task sorts a whole large list.
    """
    pieces = lists.select(key, F.posexplode(F.split(F.col(list_col), "[;,]")).alias("p", "raw"))
    pieces = pieces.select(key, "p", F.trim("raw").alias("recipient")).where(
        F.col("recipient") != "")
    first = pieces.groupBy(key, F.lower("recipient").alias("_low")).agg(
        F.min(F.struct("p", "recipient")).alias("f")).select(
        key, F.col("f.p").alias("p"), F.col("f.recipient").alias("recipient"))
    numbered = with_row_number(first, [F.col(key).asc_nulls_first(), F.col("p").asc()], "_g")
    starts = numbered.groupBy(F.col(key).alias("_k")).agg(F.min("_g").alias("_s"))
    return (numbered.join(starts, F.col(key).eqNullSafe(F.col("_k")), "inner")
            .select(key, (F.col("_g") - F.col("_s") + 1).cast("int").alias("position"),
                    "recipient"))


def report_summary(count: int, subject: str, now: dt.datetime | str,
                   file_prefix: str = "report") -> dict[str, str]:
    """Subject, body and attachment name, depending on whether rows exist."""
    stamp = as_datetime(now)
    label = stamp.strftime("%Y-%m-%d")
    if count == 0:
        body = f"The {subject} for {label} has no records."
        title = f"{subject} - {label} - no records"
    else:
        body = f"The {subject} for {label} has {count} records; the file is attached."
        title = f"{subject} - {label}"
    return {"subject": title, "body": body, "count": str(count),
            "file_name": f"{file_prefix}_{stamp.strftime('%Y%m%d')}.csv"}


def control_totals(txns: DataFrame, table_label: str) -> DataFrame:
    """Rows and amount per report month, all as text, amount with two decimals."""
    return (txns.where(F.col("yearmonth").isNotNull()).groupBy("yearmonth").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("pymtamt"), F.lit(0)).alias("amt"))
        .select(F.lit(table_label).alias("TABLE"), F.col("yearmonth").alias("DATE"),
                F.col("n").cast("string").alias("RECORD_COUNT"),
                F.col("amt").cast("decimal(38,2)").cast("string").alias("AMOUNT")))
