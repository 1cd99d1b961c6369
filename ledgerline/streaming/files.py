"""Incremental ingest of arriving JSON documents into the raw document table.

A file stream over the landing folder remembers in its checkpoint which files
it has taken, so a rerun loads only new files and a restart after a stop loads
no file twice.  Each micro-batch is appended to the raw table with its load
time and run label; a batch replayed after a stop between its append and its
checkpoint keeps the label of the run that loaded it.  Source files stay in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.literals import ts_literal
from ledgerline.sources.store import TableStore


def ingest_new_files(store: TableStore, table: str, folder: str, checkpoint: str,
                     now: dt.datetime | str, run: int, glob: str = "*") -> DataFrame:
    """Append every file of ``folder`` not loaded before; returns the table."""
    spark: SparkSession = store.spark
    stream = (spark.readStream.format("text").option("wholetext", True)
              .option("pathGlobFilter", glob).load(folder)
              .select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("value").alias("payload")))

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"load_timestamp": ts_literal(now),
                                  "run": F.lit(run).cast("int")})
        store.append(table, rows.select("file_name", "load_timestamp", "payload", "run"),
                     key=f"batch{batch_id}")

    query = (stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read(table) if store.exists(table) else spark.createDataFrame(
        [], "file_name string, load_timestamp timestamp_ntz, payload string, run int")
