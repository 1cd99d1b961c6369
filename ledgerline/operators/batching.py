"""Batches of rows: of a fixed size, or a number of near-equal ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbering import balanced_buckets, fixed_size_batches


def assign_batches(df: DataFrame, order: Sequence[Column], size: int) -> DataFrame:
    """``batch_id = ceil(row_number / size)`` from 1; every flag starts as 'N'."""
    return fixed_size_batches(df, order, size).withColumn("process_flag", F.lit("N"))


def ntile_batches(df: DataFrame, order: Sequence[Column], target_size: int,
                  bucket_col: str = "bucket") -> DataFrame:
    """``max(1, round(n / target_size))`` balanced buckets."""
    return balanced_buckets(df, order, target_size, bucket_col)
