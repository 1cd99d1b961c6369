"""The outbox as an append-only stream.

New outbox files are picked up by a file stream; the checkpoint holds the
files already taken, so a restart neither repeats nor skips rows.  Each
micro-batch takes at most ``max_files_per_trigger`` files; the outbox writer
caps rows per file (``maxRecordsPerFile``), which bounds the rows per
micro-batch.  ``foreachBatch`` writes each micro-batch to a folder named by
its batch id, replacing it if the batch is replayed, so the sink is
idempotent.

Delivery sends each micro-batch from within the stream and appends its calls to the
audit log under the batch's own key.  A batch whose calls are logged isn't sent again
when it is replayed; one that stopped halfway is, and its log rows replace what it left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.operators.audit import audit_rows
from ledgerline.operators.delivery import SINGLE_CALL, RetryPolicy, Transport, deliver
from ledgerline.operators.outbox import DEFAULT_USER
from ledgerline.operators.payloads import row_payloads
from ledgerline.sources.store import TableStore


def write_outbox_files(df: DataFrame, path: str, max_rows_per_file: int) -> None:
    """Append outbox rows as files of at most ``max_rows_per_file`` rows."""
    df.write.mode("append").option("maxRecordsPerFile", max_rows_per_file).parquet(path)


def stream_outbox(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                  sink: str, handle: Callable[[DataFrame, int], DataFrame] | None = None,
                  max_files_per_trigger: int = 1, columns: list[str] | None = None) -> None:
    """Process every outbox row not yet seen, then stop (``availableNow``).

    ``handle(batch, batch_id)`` turns a micro-batch into the rows to keep
    (for example the delivery results); by default the rows themselves.
    """
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    if columns:
        stream = stream.select(*columns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = handle(batch, batch_id) if handle else batch
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_delivery(store: TableStore, source: str, schema: T.StructType, checkpoint: str,
                    transport: Transport, now: dt.datetime | str, audit: str = "audit_log",
                    name: str = "stream", policy: RetryPolicy = SINGLE_CALL,
                    parallelism: int = 15, max_files_per_trigger: int = 1,
                    user: str = DEFAULT_USER) -> None:
    """Send every outbox row not sent yet, one call per row, and log each call once.

    Rows are sent whatever their stamp.  A failed call is logged like any other and holds
    nothing back.  ``name`` tells the streams of one audit log apart: a stream with a new
    checkpoint needs a new name."""
    stream = (store.spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))

    def send(batch: DataFrame, batch_id: int) -> None:
        results = deliver(row_payloads(batch), transport, policy, parallelism)
        store.append(audit, audit_rows(results, user, now), key=f"{name}-{batch_id}")

    query = (stream.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)
