"""Catalog descriptions: live objects, description documents, comment statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.literals import ts_literal
from ledgerline.functions.numbering import balanced_buckets

DESCRIPTION_DOC = T.StructType([
    T.StructField("TABLE", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("description", T.StringType())]))),
    T.StructField("COLUMNS", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("description", T.StringType())]))),
])


def live_catalog_objects(inventory: DataFrame, usage: DataFrame, database: str | None = None,
                         schema: str | None = None) -> DataFrame:
    """Distinct qualified names of tables and views not deleted; the database
    and schema filters ignore case."""
    objects = inventory.select("database_name", "schema_name", "table_name").distinct()
    live = usage.where(F.col("deleted").isNull()).select(
        F.col("table_catalog").alias("database_name"), F.col("table_schema").alias("schema_name"),
        "table_name", "table_type")
    joined = objects.join(live, ["database_name", "schema_name", "table_name"], "inner")
    if database:
        joined = joined.where(F.upper("database_name") == database.upper())
    if schema:
        joined = joined.where(F.upper("schema_name") == schema.upper())
    return joined.select(
        "database_name", "schema_name", "table_name", "table_type",
        F.concat_ws(".", "database_name", "schema_name", "table_name").alias("qualified_name")
    ).distinct()


def schema_batches(objects: DataFrame, target: int = 17) -> DataFrame:
    """Distinct schemas cut into ``max(1, round(n / target))`` balanced batches."""
    schemas = objects.select("database_name", "schema_name").distinct()
    return balanced_buckets(schemas, [F.col("database_name").asc(), F.col("schema_name").asc()],
                            target, "batch_id")


def flatten_descriptions(docs: DataFrame, run_id: str, now: dt.datetime | str,
                         doc_col: str = "doc") -> DataFrame:
    """``{TABLE: [...], COLUMNS: [...]}`` documents to one TABLE row and one
    COLUMN row per described column; a document describes its first table."""
    parsed = docs.select(F.from_json(doc_col, DESCRIPTION_DOC).alias("d"))
    tables = parsed.select(F.get("d.TABLE", F.lit(0)).alias("t"),
                           F.col("d.COLUMNS").alias("cols")).where(F.col("t").isNotNull())
    head = tables.select(F.lit("TABLE").alias("object_type"),
                         F.col("t.database_name").alias("database_name"),
                         F.col("t.schema_name").alias("schema_name"),
                         F.col("t.name").alias("table_name"),
                         F.lit(None).cast("string").alias("column_name"),
                         F.col("t.description").alias("description"))
    cols = tables.select("t", F.explode("cols").alias("c")).select(
        F.lit("COLUMN").alias("object_type"), F.col("t.database_name").alias("database_name"),
        F.col("t.schema_name").alias("schema_name"), F.col("t.name").alias("table_name"),
        F.col("c.name").alias("column_name"), F.col("c.description").alias("description"))
    return head.unionByName(cols).withColumns({"run_id": F.lit(run_id),
                                               "row_cre_dt": ts_literal(now)})


def comment_statements(descriptions: DataFrame, usage: DataFrame, owner: str) -> DataFrame:
    """One comment statement per described table or column of live base tables
    owned by ``owner``; apostrophes are stripped from descriptions."""
    owned = usage.where(F.col("deleted").isNull() & (F.col("table_type") == "BASE TABLE")
                        & (F.col("table_owner") == owner)).select(
        F.col("table_catalog").alias("database_name"), F.col("table_schema").alias("schema_name"),
        "table_name")
    described = descriptions.where(F.col("description").isNotNull()).join(
        owned, ["database_name", "schema_name", "table_name"], "left_semi")
    target = F.concat_ws(".", "database_name", "schema_name", "table_name")
    text = F.replace(F.col("description"), F.lit("'"), F.lit(""))
    statement = F.when(
        F.col("object_type") == "TABLE",
        F.concat(F.lit("COMMENT ON TABLE "), target, F.lit(" IS '"), text, F.lit("'"))
    ).otherwise(F.concat(F.lit("COMMENT ON COLUMN "), target, F.lit("."), F.col("column_name"),
                         F.lit(" IS '"), text, F.lit("'")))
    return described.select("object_type", "database_name", "schema_name", "table_name",
                            "column_name", statement.alias("statement")).distinct()
