"""Reports and slices over the contact outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import batching, outbox, payloads
from ledgerline.sources.tables import read_table

BATCH_SIZE = 2500
BUCKET_TARGET = 17
PAGE, PAGE_SIZE, PAGE_LOW = 3, 50, "2025-01-01 00:00:00"
DELTA_LOW, DELTA_HIGH = "2025-03-01 00:00:00", "2025-06-01 00:00:00"
BACKLOG_MARK = "2025-09-30 23:59:59"
CHUNK_SIZE = 200
BULK_SIZE = 10000


def _outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_outbox")


def assign_outbox_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery batches of 2,500 rows in id order, all flagged 'N'."""
    df = _outbox(spark, tables_dir).select("update_id")
    return batching.assign_batches(df, [F.col("update_id").asc()], BATCH_SIZE)


def balanced_outbox_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """round(n / 17) near-equal consecutive buckets in id order."""
    df = _outbox(spark, tables_dir).select("update_id")
    return batching.ntile_batches(df, [F.col("update_id").asc()], BUCKET_TARGET)


def page_outbox_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 3 of 50 pending rows in creation order, with positions and page count."""
    return outbox.page_rows(_outbox(spark, tables_dir), PAGE_LOW, PAGE, PAGE_SIZE)


def extract_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox rows created in (2025-03-01, 2025-06-01]."""
    return outbox.extract_delta(_outbox(spark, tables_dir), DELTA_LOW, DELTA_HIGH).select(
        "update_id", "contactid", "row_cre_dt")


def latest_outbox_per_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest queued row per contact."""
    return outbox.latest_per_contact(_outbox(spark, tables_dir))


def outbox_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued rows, rows past the mark and contacts per day and user."""
    return outbox.backlog_by_day(_outbox(spark, tables_dir), BACKLOG_MARK)


def row_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON body of every outbox row."""
    return payloads.row_payloads(_outbox(spark, tables_dir))


def grouped_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON body per account carrying all its queued contacts."""
    return payloads.grouped_payloads(_outbox(spark, tables_dir))


def chunked_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON arrays of up to 200 records in id order."""
    return payloads.chunked_payloads(_outbox(spark, tables_dir), CHUNK_SIZE)


def bulk_csv_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-update CSV documents of up to 10,000 records."""
    return payloads.bulk_csv_payloads(_outbox(spark, tables_dir), BULK_SIZE)
