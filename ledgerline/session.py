"""Session settings and shared-folder helpers.

Jobs run with ANSI SQL on and a UTC session clock, so zone-less timestamps
(``timestamp_ntz``) read and print exactly as stored.  Lineage is cut and job
scratch tables are written below the folder named by ``spark.checkpoint.dir``;
that setting belongs to the cluster and is only read here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    # Constraint inference over the wide OR filters of the change diff grows
    # exponentially with aliased columns; the jobs do not rely on it.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from the ``spark.checkpoint.dir`` setting, else from the context's checkpoint
    directory.  When neither is set, a folder of this session in the warehouse becomes the
    checkpoint directory, as executors share the warehouse too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints-{uuid.uuid4().hex[:12]}")
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"
