"""Compare delivered or waiting contact updates with the CRM's own copy.

Only a contact's newest record counts.  NULL attributes are left out of a request, so
they can't clear a field of the CRM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import differs_as_text
from ledgerline.operators.audit import delivery_status
from ledgerline.operators.changes import CONTACT_FIELDS


def newest_records(outbox: DataFrame) -> DataFrame:
    """Each contact's record with the largest id."""
    others = [c for c in outbox.columns if c not in ("update_id", "contactid")]
    return outbox.groupBy("contactid").agg(
        F.max(F.struct("update_id", *others)).alias("newest")).select("contactid", "newest.*")


def _named(condition: Callable[[Column, Column], Column]) -> Column:
    """Names of the attributes whose record and replica values meet a condition, in order."""
    return F.array_compact(F.array(*[
        F.when(condition(F.col(p.output), F.col(p.replica)), F.lit(p.output))
        for p in sorted(CONTACT_FIELDS, key=lambda p: p.output)]))


def _sent_but_different(sent: Column, replica: Column) -> Column:
    return sent.isNotNull() & differs_as_text(sent, replica)


def _with_status(outbox: DataFrame, audit: DataFrame) -> DataFrame:
    """Newest records with ``last_failed`` of their own calls."""
    newest = newest_records(outbox)
    status = delivery_status(newest, audit).select("update_id", "last_failed")
    return newest.join(status, "update_id")


def _replica(contacts: DataFrame, *columns: str) -> DataFrame:
    return contacts.select(F.col("id").alias("contactid"), *columns,
                           *[p.replica for p in CONTACT_FIELDS])


def delivery_verification(outbox: DataFrame, audit: DataFrame, replica: DataFrame) -> DataFrame:
    """Per contact whose newest record was delivered: attributes that the CRM doesn't hold
    as sent, and attributes that it holds though the record has none.  Both lists are NULL
    for a contact that the CRM doesn't know."""
    delivered = _with_status(outbox, audit).where(~F.col("last_failed"))
    joined = delivered.join(_replica(replica).withColumn("in_crm", F.lit(True)), "contactid",
                            "left")
    not_cleared = _named(lambda sent, held: sent.isNull() & (held != ""))
    return joined.select(
        "contactid", "update_id", F.coalesce("in_crm", F.lit(False)).alias("in_crm"),
        F.when(F.col("in_crm"), _named(_sent_but_different)).alias("not_applied"),
        F.when(F.col("in_crm"), not_cleared).alias("not_cleared"))


def overwrite_conflicts(outbox: DataFrame, audit: DataFrame, replica: DataFrame) -> DataFrame:
    """Newest records that failed or were never sent, while the CRM's contact has changed
    since they were queued, with the attributes they would overwrite."""
    waiting = _with_status(outbox, audit).where(F.coalesce("last_failed", F.lit(True)))
    joined = waiting.join(_replica(replica, "lastmodifieddate"), "contactid")
    return (joined.where(F.col("lastmodifieddate") > F.col("row_cre_dt"))
            .select("contactid", "update_id", F.col("row_cre_dt").alias("queued_at"),
                    F.col("lastmodifieddate").alias("crm_changed_at"),
                    _named(_sent_but_different).alias("overwrites"))
            .where(F.size("overwrites") > 0))
