"""Staged release: changed contacts in numbered batches, released in order.

The staging table is written once.  A small table beside it holds one row per
batch with its state: 'N' new, 'P' in progress, 'C' complete, 'E' error.  A
release run appends one batch after the other to the outbox and stops at the
first failure; the next run takes up every batch that isn't complete.  The rows of
many batches are written by one job, but each batch enters the outbox by a commit of
its own, together with its state.  Its folder's name tells the batch, so one that a
lost run left at 'P' is neither lost nor sent twice.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numbering import fixed_size_batches, with_row_number
from ledgerline.operators import changes
from ledgerline.operators.outbox import DEFAULT_USER, max_id, write_batches
from ledgerline.sources.defaults import fill_defaults, with_defaults
from ledgerline.sources.store import TableStore

STAGING = "contact_staging"
CHANGED_CONTACTS = "changed_contacts"
#: Filled by the table of changed contacts when a load omits them.
CHANGED_CONTACT_DEFAULTS = {"process_flag": "'N'", "created_ts": "run_time"}
#: Batches whose rows are written by one job before they are released one by one.
WRITTEN_TOGETHER = 100
log = logging.getLogger(__name__)


def _states(staging: str) -> str:
    return f"{staging}_batches"


def stage_job(store: TableStore, records: DataFrame, size: int,
              staging: str = STAGING) -> DataFrame:
    """Number the records (contact id, then the other columns, NULLs last) as
    ``stg_id``, cut them into batches of ``size``, and mark every batch 'N'."""
    order = [F.col(c).asc_nulls_last() for c in
             ["contactid"] + [c for c in changes.CONTACT_OUTPUT if c != "contactid"]]
    numbered = with_row_number(records, order, "stg_id")
    # One part per batch, so that a release reads its own rows only.
    store.replace(staging, numbered.withColumn(
        "batch_id", F.ceil(F.col("stg_id") / size).cast("long")), partition_by=["batch_id"])
    store.replace(_states(staging), store.read(staging).select("batch_id").distinct()
                  .withColumn("process_flag", F.lit("N")).coalesce(1))
    return staged_rows(store, staging)


def staged_rows(store: TableStore, staging: str = STAGING) -> DataFrame:
    """The staging table with the state of each row's batch."""
    return store.read(staging).join(store.read(_states(staging)), "batch_id")


def _mark(store: TableStore, staging: str, flags: dict[int, str], states: dict[int, str]) -> None:
    """Give the batches in ``flags`` a new state; ``states`` are those of all batches."""
    new = states | flags
    store.replace_few(_states(staging), pa.table({
        "batch_id": pa.array(list(new), pa.int64()),
        "process_flag": pa.array(list(new.values()), pa.string())}))


def _written(store: TableStore, outbox: str, table: DataFrame, waiting: list[tuple[int, int]],
             last: int, label: str, user: str, now: dt.datetime | str) -> dict[int, str]:
    """Folders with the outbox rows of the first ``waiting`` batches, whose ids follow
    ``last``; of the very first alone, if they can't be written together."""
    after = {}
    for batch, rows in waiting[:WRITTEN_TOGETHER]:
        after[batch] = last
        last += rows
    records = table.select("batch_id", *changes.CONTACT_OUTPUT)
    try:
        return write_batches(store, outbox, records, after, changes.CONTACT_OUTPUT, label, user,
                             now)
    except Exception:
        if len(after) == 1:
            raise
        log.warning("batches are written one by one from %s on", waiting[0][0], exc_info=True)
        return write_batches(store, outbox, records, dict(list(after.items())[:1]),
                             changes.CONTACT_OUTPUT, label, user, now)


def release_job(store: TableStore, outbox: str, now: dt.datetime | str,
                before_append: Callable[[int], None] | None = None,
                user: str = DEFAULT_USER, staging: str = STAGING) -> DataFrame:
    """Release the batches that aren't complete in ascending order, stopping at the
    first whose append fails; returns the staged rows with their states.

    ``before_append`` is called with each batch id; an error it raises counts as a
    failure of the append.
    """
    table = store.read(staging)
    staged = store.paths(staging)[0].rsplit("/", 1)[-1]
    states = {row.batch_id: row.process_flag
              for row in store.read(_states(staging)).toLocalIterator()}
    waiting = [(row.batch_id, row["count"]) for row in
               table.groupBy("batch_id").count().orderBy("batch_id").toLocalIterator()
               if states[row.batch_id] != "C"]
    known = store.paths(outbox) if store.exists(outbox) else []
    ends = {path.rsplit("-", 1)[-1] for path in known if f"{staged}-" in path}
    sent = {batch for batch, _ in waiting if str(batch) in ends}
    last, written = max_id(store, outbox), {}
    if waiting:
        _mark(store, staging, {waiting[0][0]: "P"}, states)
        states[waiting[0][0]] = "P"
    for place, (batch, rows) in enumerate(waiting):
        following = waiting[place + 1:place + 2]
        flags = {batch: "C"} | {number: "P" for number, _ in following}
        try:
            if before_append:
                before_append(batch)
            if batch not in sent and batch not in written:
                written = _written(store, outbox, table,
                                   [w for w in waiting[place:] if w[0] not in sent], last, staged,
                                   user, now)
            # The rows and the new states count from the same moment.
            with store.together():
                if batch not in sent:
                    store.add_folder(outbox, written[batch])
                _mark(store, staging, flags, states)
        except Exception:
            log.exception("batch %s was not released", batch)
            _mark(store, staging, {batch: "E"}, states)
            break
        states |= flags
        if batch not in sent:
            last += rows
    return staged_rows(store, staging)


def changed_contact_schema() -> T.StructType:
    """Staged contacts: position, batch, state and stamp, then the outbox attributes."""
    schema = (T.StructType().add("stg_id", "long").add("batch_id", "long")
              .add("process_flag", "string").add("created_ts", "timestamp_ntz"))
    for name in changes.CONTACT_OUTPUT:
        schema.add(name, "string")
    return with_defaults(schema, CHANGED_CONTACT_DEFAULTS)


def load_changed_contacts(store: TableStore, contacts: DataFrame, companies: DataFrame,
                          replica: DataFrame, now: dt.datetime | str, size: int = 5000,
                          table: str = CHANGED_CONTACTS) -> DataFrame:
    """Replace the staging table by every changed contact, whatever its account's flag.

    The table is created when missing.  State and stamp aren't part of the load; the
    table's defaults fill them.
    """
    store.create_like(table, changed_contact_schema())
    records = changes.contact_changes(contacts, companies, replica, flags=None)
    order = [F.col(c).asc_nulls_last() for c in
             ["contactid"] + [c for c in changes.CONTACT_OUTPUT if c != "contactid"]]
    numbered = fixed_size_batches(records, order, size, "batch_id", row_col="stg_id")
    store.replace(table, fill_defaults(numbered, store.schema(table), now))
    return store.read(table)
