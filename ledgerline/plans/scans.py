"""Security-scan export landing jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.json_text import is_json
from ledgerline.operators import scans as ops
from ledgerline.sources.defaults import fill_defaults, with_defaults
from ledgerline.sources.files import read_text_files
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import read_table

ASSET_WIDE_TABLE = "asset_wide"
FINDINGS_MART = "vulnerability_findings"
DOCUMENTS = "document_loads"
RAW_DOCUMENTS = "raw_documents"
QUARANTINE = "document_quarantine"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scan_export")


def scan_feed_element_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed, array state and element count of every landed export file."""
    return ops.feed_element_counts(_raw(spark, tables_dir))


def dedupe_scan_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load per export file, with its load count."""
    return ops.latest_loads(_raw(spark, tables_dir), with_payload=False)


def flatten_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per finding of the findings feed."""
    feed = next(f for f in ops.FEEDS if f.entity == "raw_finding")
    return ops.flatten_feed(_raw(spark, tables_dir), feed, ("severity",)).select(
        "file_name", "load_timestamp", "pos", "finding_key", "severity", "element")


def asset_exposure_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vulnerability exposure per owner team."""
    return ops.exposure_by_team(_raw(spark, tables_dir))


def _split(store: TableStore, rows: DataFrame, column: str, name: str,
           tables: dict[str, tuple[str, list[str]]]) -> DataFrame:
    """Write ``rows`` once, partitioned by ``column``, and make each part a table of its
    own: value, table name and the columns it shows."""
    folder = store.replace(name, rows, partition_by=[column])
    written = store.read(name)
    present = {row[0] for row in written.select(column).distinct().collect()}
    for value, (table, columns) in tables.items():
        store.attach(table, [f"{folder}/{column}={value}"] if value in present else [],
                     written.select(*columns).schema)
    return written


def landing_job(store: TableStore, raw: DataFrame, feeds=ops.FEEDS) -> DataFrame:
    """Land every routed document into its entity table (full refresh of all ten).

    The flattened rows are written once; an entity table is the part with its rows and
    keys.  Documents that can't be read go whole to ``scan_rejects``.  Returns the landed
    rows.
    """
    store.replace("scan_rejects", ops.malformed_exports(raw, feeds))
    landed = _split(store, ops.landed_rows(raw, feeds), "entity", "scan_landing", {
        feed.entity: (feed.entity, ["file_name", "load_timestamp", "pos", *feed.keys, "element"])
        for feed in feeds})
    return landed.select("entity", "file_name", "load_timestamp", "pos", "key_a", "key_b",
                         "element")


def document_load_job(store: TableStore, folder: str, now: dt.datetime | str) -> DataFrame:
    """Load every file of a folder: JSON documents replace the raw document table, all
    other files its quarantine.  Texts stay as they are.

    Returns one row per file with its ``state``.  The load stamp is a default of the table.
    """
    store.create_like(DOCUMENTS, with_defaults(
        T.StructType().add("file_name", "string").add("load_timestamp", "timestamp_ntz")
        .add("state", "string").add("payload", "string"), {"load_timestamp": "run_time"}))
    files = read_text_files(store.spark, folder)
    state = F.when(F.col("readable") & is_json(F.col("payload")), "landed").otherwise("rejected")
    rows = fill_defaults(files.select("file_name", state.alias("state"), "payload"),
                         store.schema(DOCUMENTS), now)
    columns = ["file_name", "load_timestamp", "payload"]
    loaded = _split(store, rows, "state", DOCUMENTS, {
        "landed": (RAW_DOCUMENTS, columns), "rejected": (QUARANTINE, columns)})
    return loaded.select("file_name", "load_timestamp", "state", "payload")


def findings_mart_job(store: TableStore, raw: DataFrame) -> DataFrame:
    """Replace the mart of vulnerability findings."""
    store.replace(FINDINGS_MART, ops.finding_summary(raw))
    return store.read(FINDINGS_MART)


def asset_wide_job(store: TableStore, raw: DataFrame) -> DataFrame:
    """Replace the wide asset table from the asset feed."""
    store.replace(ASSET_WIDE_TABLE, ops.widen_assets(raw))
    return store.read(ASSET_WIDE_TABLE)
