"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import scratch_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").filter("other > node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).filter("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node
    of ``edges`` (two bigint columns) that is not itself the smallest.

    Each round writes its edges to the shared folder; the number of rounds grows with
    the logarithm of the longest chain.
    """
    spark = edges.sparkSession
    folder = scratch_folder(spark, "components")
    first, second = edges.columns
    current = edges.filter(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).distinct()
    before = None
    for round_number in range(64):
        path = f"{folder}/{round_number}"
        current.write.parquet(path)
        current = spark.read.schema("high bigint, low bigint").parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
                            ).first()
        if state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        current = _small_star(_large_star(current))
    raise RuntimeError("the components did not settle")
