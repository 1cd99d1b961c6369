"""Reports over the delivery audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import audit as ops
from ledgerline.operators import verification
from ledgerline.sources.tables import read_table


def _audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_audit_log")


def normalize_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged response body as valid JSON."""
    return ops.normalize_responses(_audit(spark, tables_dir))


def classify_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged call marked failed or not."""
    return ops.classify_outcomes(_audit(spark, tables_dir))


def failed_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact ids inside requests rejected as unauthorized."""
    return ops.failed_record_keys(_audit(spark, tables_dir))


def audit_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, records and failures per day and status."""
    return ops.audit_status_summary(_audit(spark, tables_dir))


def delivery_status_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each queued record was sent and how its latest call ended."""
    return ops.delivery_status(read_table(spark, tables_dir, "contact_outbox"),
                               _audit(spark, tables_dir))


def delivery_error_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CRM's error codes behind failed calls, with calls and contacts affected."""
    return ops.error_digest(_audit(spark, tables_dir))


def contact_delivery_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered contact updates that the CRM doesn't hold as sent."""
    return verification.delivery_verification(
        read_table(spark, tables_dir, "contact_outbox"), _audit(spark, tables_dir),
        read_table(spark, tables_dir, "crm_contact"))


def contact_overwrite_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting contact updates that would overwrite a newer change of the CRM."""
    return verification.overwrite_conflicts(
        read_table(spark, tables_dir, "contact_outbox"), _audit(spark, tables_dir),
        read_table(spark, tables_dir, "crm_contact"))
