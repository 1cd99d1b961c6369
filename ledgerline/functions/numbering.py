"""Dense, gap-free row numbers over a total order, without a single-task window.

``row_number() OVER (ORDER BY ...)`` with no ``PARTITION BY`` moves every row
into one task.  Here rows are range-partitioned on the order instead, sorted
inside each partition and tagged with ``monotonically_increasing_id`` (whose
upper bits hold the partition index and lower bits the position in it).  The
tagged rows are written once as Parquet below the shared checkpoint folder, so
the counts and the final ids are computed from the same frozen partitioning,
and a lost executor only recomputes a task of that one write.  A tiny per-partition count table (one row per partition)
then gives each partition its offset, broadcast back to the rows.

The order must be total (unique), otherwise ties are numbered arbitrarily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import scratch_folder

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_nr",
                    start: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, 3, ... following ``order``.

    ``start`` may be a literal or a one-row aggregate column value (it is added
    after numbering).  Without ``partitions`` adaptive execution sizes them from the data.
    Rows known to be few can take one partition: one task numbers them, and nothing is written.
    """
    if partitions == 1:
        first = start if isinstance(start, Column) else F.lit(start)
        return (df.coalesce(1).sortWithinPartitions(*order)
                .withColumn(name, (first + F.monotonically_increasing_id() + 1).cast("long")))
    spark = df.sparkSession
    frozen = scratch_folder(spark, "numbering")
    (df.repartitionByRange(*([partitions] if partitions else []), *order)
     .sortWithinPartitions(*order)
     .withColumn("_nr_tag", F.monotonically_increasing_id())
     .write.parquet(frozen))
    tagged = spark.read.parquet(frozen)
    part = F.shiftright(F.col("_nr_tag"), _LOW_BITS)
    counts = (tagged.groupBy(part.alias("_nr_part")).agg(F.count(F.lit(1)).alias("_nr_rows")))
    offsets = counts.withColumn(
        "_nr_offset",
        F.coalesce(F.sum("_nr_rows").over(
            Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = (tagged.join(F.broadcast(offsets.select("_nr_part", "_nr_offset")),
                            part == F.col("_nr_part"), "inner")
                .withColumn(name, (start_col + F.col("_nr_offset")
                                   + F.col("_nr_tag").bitwiseAND(F.lit(_LOW_MASK)) + 1)
                            .cast("long")))
    return numbered.drop("_nr_tag", "_nr_part", "_nr_offset")


def assign_surrogate_ids(df: DataFrame, order: Sequence[Column], id_col: str,
                         after: int = 0, partitions: int | None = None) -> DataFrame:
    """Unique increasing ids ``after + 1 ...`` in ``order``, continuing from the last load."""
    return with_row_number(df, order, id_col, start=after, partitions=partitions)


def fixed_size_batches(df: DataFrame, order: Sequence[Column], size: int,
                       batch_col: str = "batch_id", row_col: str | None = None) -> DataFrame:
    """``batch_col = ceil(r / size)`` for the 1-based row number ``r`` in ``order``."""
    if size < 1:
        raise ValueError("batch size must be positive")
    tmp = row_col or "_batch_r"
    out = with_row_number(df, order, tmp).withColumn(
        batch_col, F.ceil(F.col(tmp) / F.lit(size)).cast("long"))
    return out if row_col else out.drop(tmp)


def balanced_buckets(df: DataFrame, order: Sequence[Column], target_size: int,
                     bucket_col: str = "bucket") -> DataFrame:
    """Cut rows into ``k = max(1, round(n / target_size))`` near-equal consecutive buckets.

    Like ``NTILE(k)``: bucket sizes differ by at most one and the first
    ``n mod k`` buckets hold the extra row.  ``n`` comes from one count.
    """
    n = df.count()
    k = max(1, (2 * n + target_size) // (2 * target_size))
    q, m = divmod(n, k)
    r = F.col("_bucket_r")
    big = q + 1
    bucket = F.when(r <= F.lit(big * m), F.ceil(r / F.lit(big))).otherwise(
        F.lit(m) + F.ceil((r - F.lit(big * m)) / F.lit(max(q, 1))))
    return (with_row_number(df, order, "_bucket_r")
            .withColumn(bucket_col, bucket.cast("int")).drop("_bucket_r"))
