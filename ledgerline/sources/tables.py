"""Load the raw tables of a warehouse folder.

Every raw table is one Parquet dataset named ``<folder>/<name>.parquet``.
Reading goes through ``spark.read.parquet`` so projections and filters reach the
scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
