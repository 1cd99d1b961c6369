"""Routing of sync jobs: the outbox namespace and target endpoint of each job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_routes(jobs: DataFrame, control: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per (object, app): namespace from the control table, endpoint of its
    target table, and which entry is missing ('route', 'endpoint' or NULL).

    Run before a load opens, so a missing entry stops the run instead of
    leaving an open load behind.  Both lookups are configuration tables with
    one row per job or target.
    """
    joined = (jobs.select("object", "app")
              .join(control.select("object", "app", "db", "schema", "target_table"),
                    ["object", "app"], "left")
              .join(endpoints.select("target_table", "url"), "target_table", "left"))
    missing = (F.when(F.col("db").isNull() | F.col("schema").isNull(), F.lit("route"))
               .when(F.col("url").isNull(), F.lit("endpoint")))
    return joined.select("object", "app", "db", "schema", "target_table", "url",
                         missing.alias("missing"))
