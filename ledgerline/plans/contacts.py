"""Contact sync: diff warehouse contacts of flagged accounts and queue them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import changes
from ledgerline.operators.outbox import DEFAULT_USER, enqueue, stamp_records
from ledgerline.operators.replica import accepted_values, refreshed_contacts
from ledgerline.session import scratch_folder
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import read_table

CONTACT_OUTBOX = "contact_outbox"


def contact_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "contact_matrix"),
            read_table(spark, tables_dir, "company_matrix"),
            read_table(spark, tables_dir, "crm_contact"))


def contact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts of accounts flagged '1' or '0' differing in any of seventeen fields."""
    return changes.contact_changes(*contact_inputs(spark, tables_dir))


def contact_email_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts of flagged accounts whose email differs from the replica's."""
    return changes.contact_email_changes(*contact_inputs(spark, tables_dir))


def contact_drift_by_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contact attribute, matched contacts that differ and their share."""
    return changes.contact_drift(*contact_inputs(spark, tables_dir))


def contact_sync_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known contact and why it is or isn't due for sync."""
    return changes.contact_coverage(*contact_inputs(spark, tables_dir))


def contact_sync_enqueue_job(store: TableStore, contacts: DataFrame, companies: DataFrame,
                             replica: DataFrame, now: dt.datetime | str,
                             user: str = DEFAULT_USER, outbox: str = CONTACT_OUTBOX) -> DataFrame:
    """Append changed contacts to the contact outbox with ids after its largest id."""
    records = changes.contact_changes(contacts, companies, replica)
    return enqueue(store, outbox, records, changes.CONTACT_OUTPUT, user=user, now=now)


def contact_backfill_enqueue_job(store: TableStore, contacts: DataFrame, companies: DataFrame,
                                 replica: DataFrame, start_month: str | None,
                                 end_month: str | None, now: dt.datetime | str,
                                 user: str = DEFAULT_USER,
                                 outbox: str = CONTACT_OUTBOX) -> DataFrame:
    """Backfill a creation-month window into the outbox; returns the queued records
    (without their ids)."""
    records = changes.contact_backfill(contacts, companies, replica, start_month, end_month)
    appended = enqueue(store, outbox, records, changes.CONTACT_OUTPUT, user=user, now=now)
    return appended.drop("update_id")


def manual_contact_seed_enqueue_job(store: TableStore, contacts: DataFrame, n: int,
                                    now: dt.datetime | str, user: str = DEFAULT_USER,
                                    outbox: str = CONTACT_OUTBOX) -> DataFrame:
    """Queue every warehouse row of the ``n`` smallest contact ids, undiffed and
    with repeats, to exercise delivery end to end."""
    seeded = changes.seed_by_key_sample(contacts, "sf_contactid", n)
    records = changes.warehouse_contact_records(seeded)
    order = changes.CONTACT_OUTPUT
    appended = enqueue(store, outbox, records, order, user=user, now=now, dedupe=False)
    return appended.drop("update_id")


def redeliver_failed_job(store: TableStore, audit, now: dt.datetime | str,
                         user: str = DEFAULT_USER, outbox: str = CONTACT_OUTBOX) -> DataFrame:
    """Requeue outbox rows whose latest delivery failed, as fresh outbox rows
    with new ids; attributes are copied unchanged.  Returns source and new ids."""
    from pyspark.sql import functions as F

    from ledgerline.functions.numbering import assign_surrogate_ids
    from ledgerline.operators.audit import delivery_status
    from ledgerline.operators.outbox import max_id

    rows = store.read(outbox)
    failed = delivery_status(rows, audit).where(F.col("last_failed")).select("update_id")
    selected = rows.join(failed, "update_id", "left_semi").withColumnRenamed(
        "update_id", "source_update_id")
    numbered = assign_surrogate_ids(selected, [F.col("source_update_id").asc()],
                                    "new_update_id", after=max_id(store, outbox))
    stamped = stamp_records(numbered.drop("row_cre_dt", "row_cre_usr_id"), user, now)
    store.append(outbox, stamped.withColumnRenamed("new_update_id", "update_id")
                 .select(*rows.columns))
    return stamped.select("source_update_id", "new_update_id", "contactid", "row_cre_dt",
                          "row_cre_usr_id")


def replica_refresh_job(store: TableStore, audit: DataFrame, table: str = "crm_contact"
                        ) -> DataFrame:
    """Replace the replica by one that holds what the CRM accepted.  Returns each contact's
    attributes and how many records were applied to it."""
    sent = scratch_folder(store.spark, "accepted-values")
    accepted_values(audit).write.parquet(sent)
    refreshed = refreshed_contacts(store.read(table), store.spark.read.parquet(sent))
    before = store.schema(table).fieldNames()
    store.replace(table, refreshed.select(*before))
    return refreshed.select("id", "records", *[p.replica for p in changes.CONTACT_FIELDS])


PREVIEW_BATCH_SIZE = 5000


def contact_sync_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which contacts differ from the CRM, what would be sent, and in which batch:
    the changed contacts numbered into delivery batches with their JSON bodies."""
    from pyspark.sql import functions as F

    from ledgerline.functions.numbering import fixed_size_batches
    from ledgerline.operators.payloads import record_json

    changed = changes.contact_changes(*contact_inputs(spark, tables_dir))
    order = [F.col(c).asc_nulls_last() for c in changes.CONTACT_OUTPUT]
    batched = fixed_size_batches(changed, order, PREVIEW_BATCH_SIZE, "batch_id")
    return batched.select("batch_id", "salesforceaccountid", "contactid",
                          record_json(changed, ()).alias("payload"))
