"""Catalog descriptions and report files on small rows; all names are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerline.operators import catalog, reports
from ledgerline.plans import catalog as catalog_plans
from ledgerline.sources.store import TableStore

NOW = dt.datetime(2025, 1, 2)
USAGE = [("DB", "S", "kept", "BASE TABLE", "me", None), ("db", "s", "other", "VIEW", "me", None),
         ("DB", "S", "gone", "BASE TABLE", "me", NOW), ("DB", "S", "theirs", "BASE TABLE", "you", None)]


def tables(spark):
    usage = spark.createDataFrame(USAGE, "table_catalog string, table_schema string, table_name "
                                         "string, table_type string, table_owner string, "
                                         "deleted timestamp_ntz")
    names = [(*row[:3], column) for row in USAGE for column in ("a", "b")] + [("DB", "S", "new", "a")]
    return spark.createDataFrame(names, "database_name string, schema_name string, table_name "
                                        "string, column_name string"), usage


def documents(objects):
    return objects.select(F.to_json(F.struct(
        F.array(F.struct(F.col("table_name").alias("name"), "database_name", "schema_name",
                         F.concat("table_name", F.lit("'s rows")).alias("description")))
        .alias("TABLE"),
        F.array(F.struct(F.lit("a").alias("name"), F.lit("it's a").alias("description")),
                F.struct(F.lit("b").alias("name"), F.lit(None).cast("string").alias("description")))
        .alias("COLUMNS"))).alias("doc"))


def test_live_objects_are_distinct_and_not_deleted(spark):
    inventory, usage = tables(spark)

    def names(**filters):
        return sorted(r.qualified_name for r in catalog.live_catalog_objects(
            inventory, usage, **filters).collect())

    assert names() == ["DB.S.kept", "DB.S.theirs", "db.s.other"]
    assert names(database="dB", schema="S") == names() and names(schema="t") == []


def test_comments_cover_owned_base_tables(spark, tmp_path):
    inventory, usage = tables(spark)
    store = TableStore(spark, str(tmp_path))
    wanted = {"COMMENT ON TABLE DB.S.kept IS 'kepts rows'", "COMMENT ON COLUMN DB.S.kept.a IS 'its a'"}
    for now in (NOW, NOW + dt.timedelta(1)):
        rows = catalog_plans.catalog_comment_refresh_job(store, inventory, usage, documents, "me",
                                                         now).collect()
        assert {r.statement for r in rows} == wanted and len(rows) == 2
    # Both runs' stages are in the catalog: a table and two columns for each live object.
    assert store.read(catalog_plans.CATALOG).count() == 2 * 3 * 3


def test_stages_are_appended(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("one", spark.range(2))
    store.replace("two", spark.range(5, 6))
    assert sorted(r.id for r in catalog_plans.consolidate_stages(store, ["one", "two"]).collect()) == [
        0, 1, 5]


def test_report_summary_names_the_count():
    some, none = (reports.report_summary(n, "Totals", NOW, "totals") for n in (3, 0))
    assert some == {"subject": "Totals - 2025-01-02", "count": "3", "file_name": "totals_20250102.csv",
                    "body": "The Totals for 2025-01-02 has 3 records; the file is attached."}
    assert none["subject"].endswith("no records") and "no records" in json.dumps(none["body"])
