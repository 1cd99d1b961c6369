"""Card-activity fraud review: provider reports, alert refresh, publish, snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import alerts as ops
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import read_table

ALERTS = "alerts"
ALERTS_STAGING = "alerts_staging"
SNAPSHOT_DAYS = 7


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vcc_activity")


def provider_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider review metrics over all card activity."""
    return ops.provider_metrics(_txns(spark, tables_dir))


def provider_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly control totals per provider."""
    return ops.provider_month_activity(_txns(spark, tables_dir))


def approx_distinct_acceptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct acceptors per provider, for screening."""
    return ops.approx_distinct_acceptors(_txns(spark, tables_dir))


def provider_group_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert grouping key per provider."""
    return ops.provider_group_ids(_txns(spark, tables_dir))


def alert_merchant_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants behind each card-activity alert."""
    return ops.merchant_evidence(_txns(spark, tables_dir), ops.VCC_REVIEW_RULE.rule_id)


def provider_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank accounts of each reviewed provider, keeping providers without one."""
    txns = _txns(spark, tables_dir)
    return ops.provider_banks(ops.reviewed_providers(txns),
                              read_table(spark, tables_dir, "bank_account"))


def product_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment history array per reviewed provider."""
    txns = _txns(spark, tables_dir)
    return ops.product_enrollment(ops.reviewed_providers(txns),
                                  read_table(spark, tables_dir, "provider_product_status"))


def alert_refresh_job(store: TableStore, txns: DataFrame, banks: DataFrame,
                      product_status: DataFrame, master: DataFrame, now: dt.datetime | str,
                      rule: ops.AlertRule = ops.VCC_REVIEW_RULE, mode: str = "upsert",
                      table: str = ALERTS) -> DataFrame:
    """Build the rule's alerts, stage them with stable keys and load the alerts table.

    ``mode='upsert'`` replaces rows whose natural key is staged and inserts all
    staged rows, as one new table version; ``mode='insert_new'`` only appends
    staged rows with a new key and never rewrites existing rows.  The staging
    table is written first and dropped after the load.
    """
    profile = ops.provider_profile(txns, banks, product_status, master, rule.source_system_id)
    built = ops.build_alerts(ops.alert_arrays(profile), rule, now)
    existing = store.read(table) if store.exists(table) else None
    store.replace(ALERTS_STAGING, ops.stage_alerts(built, existing, rule, now))
    staged = store.read(ALERTS_STAGING)
    if existing is None:
        store.replace(table, staged)
    elif mode == "upsert":
        store.replace(table, ops.upsert_replace(existing, staged))
    elif mode == "insert_new":
        store.append(table, ops.new_only(existing, staged, now))
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    store.drop(ALERTS_STAGING)
    return store.read(table)


def publish_alerts_job(store: TableStore, source: str, downstream: str,
                       rule_name: str) -> DataFrame:
    """Append unseen alerts of ``rule_name`` to the downstream table, ids unchanged.
    Returns the appended rows."""
    rows = ops.unpublished(store.read(source), store.read(downstream), rule_name)
    folder = store.append(downstream, rows)
    return store.spark.read.schema(store.schema(downstream)).parquet(folder)


def snapshot_job(store: TableStore, source: str, history: str, as_of: dt.date | str,
                 days: int = SNAPSHOT_DAYS) -> DataFrame:
    """Copy the whole source table into the history as day ``as_of``.

    The history is created when missing, with the source's columns and ``snap_cre_dt``, and
    partitioned by that day: a second snapshot on one day replaces that day only, and days
    before ``as_of - days`` leave the table.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    oldest = (as_of - dt.timedelta(days=days)).isoformat()
    day = ops.with_snapshot_date(store.read(source), as_of)
    store.create_like(history, day.schema, ["snap_cre_dt"])
    store.write_partition(history, day, "snap_cre_dt", as_of.isoformat(),
                          keep=lambda value: value >= oldest)
    return store.read(history)
