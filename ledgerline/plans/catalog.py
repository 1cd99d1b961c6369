"""Catalog description refresh: batch live schemas, flatten generated
descriptions per batch, consolidate the stages and emit comment statements."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import catalog as ops
from ledgerline.sources.store import TableStore

CATALOG = "catalog_descriptions"
SCHEMAS_PER_BATCH = 17


def consolidate_stages(store: TableStore, stages: list[str], catalog: str = CATALOG) -> DataFrame:
    """Append the per-batch staging tables to the catalog description table."""
    for stage in stages:
        store.append(catalog, store.read(stage))
    return store.read(catalog)


def catalog_comment_refresh_job(store: TableStore, inventory: DataFrame, usage: DataFrame,
                                describe: Callable[[DataFrame], DataFrame], owner: str,
                                now: dt.datetime | str, database: str | None = None,
                                schema: str | None = None) -> DataFrame:
    """The whole refresh; ``describe`` turns the objects of one batch into
    description documents (column ``doc``).  Returns the comment statements."""
    objects = ops.live_catalog_objects(inventory, usage, database, schema)
    batches = ops.schema_batches(objects, SCHEMAS_PER_BATCH)
    with_batch = objects.join(batches, ["database_name", "schema_name"], "inner")
    store.replace("catalog_objects", with_batch)
    staged = store.read("catalog_objects")
    docs = describe(staged)
    stage_rows = ops.flatten_descriptions(docs, "refresh", now).join(
        staged.select("database_name", "schema_name", "table_name", "batch_id").distinct(),
        ["database_name", "schema_name", "table_name"], "inner")
    store.replace("description_stage", stage_rows, partition_by=["batch_id"])
    catalog = consolidate_stages(store, ["description_stage"])
    described = ["object_type", "database_name", "schema_name", "table_name", "column_name"]
    latest = catalog.groupBy(*described).agg(
        F.max_by("description", "row_cre_dt").alias("description"))
    return ops.comment_statements(latest, usage, owner)
