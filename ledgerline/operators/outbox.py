"""The outbox: an append-only queue of records to send, with surrogate ids.

Ids come from :mod:`ledgerline.functions.numbering`, so a load of any size is
numbered without a single-task window, and they continue after the largest id
already in the table.  Exact repeats are removed *before* ids are given (a
``DISTINCT`` over rows that already carry fresh ids would remove nothing).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.literals import ts_literal
from ledgerline.functions.numbering import assign_surrogate_ids
from ledgerline.sources.store import TableStore

DEFAULT_USER = "MARKETING_DEVELOPER"


def stamp_records(records: DataFrame, user: str, now: dt.datetime | str) -> DataFrame:
    """Add the creation stamp and user of one load."""
    return records.withColumns({"row_cre_dt": ts_literal(now),
                                "row_cre_usr_id": F.lit(user)})


def max_id(store: TableStore, table: str, id_col: str = "update_id") -> int:
    if not store.exists(table):
        return 0
    value = store.read(table).agg(F.max(id_col)).first()[0]
    return int(value or 0)


def _outbox_rows(store: TableStore, table: str, numbered: DataFrame, id_col: str, user: str,
                 now: dt.datetime | str, *more: Column) -> DataFrame:
    """Numbered records with stamp and user, in the columns and types of outbox ``table``,
    and ``more`` columns after them."""
    stamped = stamp_records(numbered, user, now)
    if store.exists(table):
        current = {f.name: f.dataType for f in stamped.schema.fields}
        return stamped.select(*[F.col(f.name) if current.get(f.name) == f.dataType
                                else F.col(f.name).cast(f.dataType).alias(f.name)
                                for f in store.schema(table).fields], *more)
    return stamped.select(id_col, *[c for c in stamped.columns if c not in (id_col, "batch_id")],
                          *more)


def enqueue(store: TableStore, table: str, records: DataFrame, order: Sequence[str],
            user: str = DEFAULT_USER, now: dt.datetime | str | None = None,
            id_col: str = "update_id", dedupe: bool = True) -> DataFrame:
    """Append ``records`` to outbox ``table`` with fresh ids, stamp and user.

    Returns exactly the appended rows, read back from the folder just written.
    ``order`` (record columns, NULLs last) decides the id order; it should be a
    total order over the deduplicated records.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = records.distinct() if dedupe else records
    numbered = assign_surrogate_ids(rows, [F.col(c).asc_nulls_last() for c in order],
                                    id_col, after=max_id(store, table, id_col))
    folder = store.append(table, _outbox_rows(store, table, numbered, id_col, user, now))
    return store.spark.read.schema(store.schema(table)).parquet(folder)


def write_batches(store: TableStore, table: str, records: DataFrame, after: dict[int, int],
                  order: Sequence[str], label: str, user: str, now: dt.datetime | str,
                  id_col: str = "update_id") -> dict[int, str]:
    """Write the outbox rows of several batches in one job and return each batch's folder.

    ``records`` carry their ``batch_id``; the ids of a batch follow its value in ``after``, in
    ``order``.  No row is in the outbox before its folder is added to the table.  A folder's
    name ends with ``label``, a hyphen and the batch.
    """
    batch = F.col("batch_id")
    position = F.row_number().over(Window.partitionBy(batch).orderBy(
        *[F.col(c).asc_nulls_last() for c in order]))
    before = F.create_map(*[F.lit(n) for pair in after.items() for n in pair])[batch]
    numbered = (records.where(batch.isin(list(after)))
                .withColumn(id_col, (before + position).cast("long")))
    root = f"{store.root}/{table}/{uuid.uuid4().hex}"
    (_outbox_rows(store, table, numbered, id_col, user, now,
                  F.concat(F.lit(f"{label}-"), batch).alias("release"))
     .write.partitionBy("release").parquet(root))
    return {number: f"{root}/release={label}-{number}" for number in after}


def extract_delta(outbox: DataFrame, low: Column | dt.datetime | str,
                  high: Column | dt.datetime | str, ts_col: str = "row_cre_dt") -> DataFrame:
    """Rows with ``low < stamp <= high``: consecutive windows neither overlap nor
    leave gaps; NULL stamps are never inside."""
    low_c = low if isinstance(low, Column) else ts_literal(low)
    high_c = high if isinstance(high, Column) else ts_literal(high)
    return outbox.where((F.col(ts_col) > low_c) & (F.col(ts_col) <= high_c))


def latest_per_contact(outbox: DataFrame) -> DataFrame:
    """The newest queued row (largest id) per contact, plus how many were queued.

    One aggregation with ``max(struct(id, ...))``; partial aggregation keeps a
    contact queued many times from piling up in one task.
    """
    latest = outbox.groupBy("contactid").agg(
        F.max(F.struct("update_id", "row_cre_dt")).alias("l"),
        F.count(F.lit(1)).alias("queued"))
    return latest.select("contactid", F.col("l.update_id").alias("update_id"),
                         F.col("l.row_cre_dt").alias("row_cre_dt"), "queued")


def backlog_by_day(outbox: DataFrame, mark: dt.datetime | str) -> DataFrame:
    """Rows, rows past ``mark`` and distinct contacts per creation day and user."""
    return (outbox.groupBy(F.to_date("row_cre_dt").alias("day"), "row_cre_usr_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("row_cre_dt") > ts_literal(mark), True)).alias("pending"),
                 F.count_distinct("contactid").alias("contacts")))


def page_rows(outbox: DataFrame, low: dt.datetime | str, page: int, size: int) -> DataFrame:
    """Page ``page`` (from 1) of the rows past ``low`` in (stamp, id) order, with
    each row's position and the number of pages."""
    pending = outbox.where(F.col("row_cre_dt") > ts_literal(low)).select(
        "update_id", "contactid", "row_cre_dt")
    order = [F.col("row_cre_dt").asc(), F.col("update_id").asc()]
    total = pending.agg(F.count(F.lit(1)).alias("n"))
    # Only the rows up to the page's end are sorted into one task.
    top = pending.orderBy(*order).limit(page * size)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return (numbered.where(F.col("position") > (page - 1) * size)
            .crossJoin(F.broadcast(total))
            .select("update_id", "contactid", "row_cre_dt", "position",
                    F.ceil(F.col("n") / F.lit(size)).cast("long").alias("pages")))
