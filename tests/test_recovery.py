"""Faulty inputs and interrupted runs; all documents and responses are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.json_text import is_json
from ledgerline.operators import audit, catalog, reports
from ledgerline.plans import scans
from ledgerline.sources.store import TableStore
from ledgerline.streaming.files import ingest_new_files

NOW = dt.datetime(2025, 1, 2)


@pytest.mark.parametrize("text, valid", [
    ('{"success": true}', True), ("[]", True), ("null", True), (" 1 ", True),
    ("404 Not Found", False), ('{"a":1} x', False), ("1,2", False), ("", False),
    ("<html>", False), (None, False), ('{"a":1,"a":2}', True), ("{'a': 1}", False),
    ('{"a": NaN}', False), ("01", False), ("1],[2", False), ("[1,]", False)])
def test_json_is_one_whole_value(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(is_json(F.col("t")).alias("valid")
                                                              ).first()
    assert row.valid is valid


def test_text_after_a_json_object_does_not_fail_a_call(spark):
    rows = spark.createDataFrame(
        [(1, 200, '{"success": false}'), (2, 200, '{"success": false} trailing'),
         (3, 500, "{}"), (4, 200, '{"success": true}'), (5, 200, '{"success": "true"}'),
         (6, 200, '{"success": false, "success": false}'), (7, 200, '{"a": 1, "a": 2}'),
         (8, 200, '[{"success": false}]'), (9, None, None), (10, 200, None)],
        "update_id long, response_status int, response_json string")
    failed = {r.update_id: r.failed for r in audit.classify_outcomes(rows).collect()}
    assert failed == {1: True, 2: False, 3: True, 4: False, 5: True, 6: True, 7: True, 8: False,
                      9: True, 10: False}


def test_replayed_file_batch_is_loaded_once(spark, tmp_path):
    folder, checkpoint = tmp_path / "in", tmp_path / "checkpoint"
    folder.mkdir()
    (folder / "a.json").write_text("{}")
    store = TableStore(spark, str(tmp_path / "store"))
    ingest_new_files(store, "raw", str(folder), str(checkpoint), NOW, run=1)
    # Without its last commit the checkpoint looks as after a stop before the commit.
    for name in ("0", ".0.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)
    rows = ingest_new_files(TableStore(spark, store.root), "raw", str(folder), str(checkpoint),
                            NOW, run=2).collect()
    assert [(r.file_name, r.run) for r in rows] == [("a.json", 1)]


def test_cut_off_export_is_kept_as_a_reject(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    raw = spark.createDataFrame(
        [("findings-finding-data-full-1.json", NOW, '{"findings": [{"id": 1}]}'),
         ("findings-finding-data-full-2.json", NOW, '{"findings": [{"id": 2}, {"i')],
        "file_name string, load_timestamp timestamp_ntz, payload string")
    landed = scans.landing_job(store, raw).collect()
    assert [r.file_name for r in landed] == ["findings-finding-data-full-1.json"]
    rejects = store.read("scan_rejects").collect()
    assert [r.file_name for r in rejects] == ["findings-finding-data-full-2.json"]


def test_appends_survive_a_reopened_store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for i in range(3):
        store.append("t", spark.range(i, i + 1))
    assert sorted(r.id for r in TableStore(spark, str(tmp_path)).read("t").collect()) == [0, 1, 2]


def test_quoted_comma_stays_in_its_cell(spark):
    grid = spark.createDataFrame([(1, 'a,"x,y",3'), (2, "b")], "k int, value string")
    rows = reports.normalize_grid(grid, ["A", "B", "C"], "csv", "k").orderBy("k").collect()
    assert [tuple(r)[1:] for r in rows] == [("a", "x,y", "3"), ("b", "", "")]


def test_document_describes_its_first_table(spark):
    doc = ('{"TABLE": [{"database_name": "D", "schema_name": "S", "name": "T1", "description": "x"},'
           ' {"database_name": "D", "schema_name": "S", "name": "T2", "description": "y"}],'
           ' "COLUMNS": [{"name": "C", "description": "z"}]}')
    rows = catalog.flatten_descriptions(spark.createDataFrame([(doc,)], "doc string"), "r", NOW)
    assert sorted((r.object_type, r.table_name, r.description) for r in rows.collect()) == [
        ("COLUMN", "T1", "z"), ("TABLE", "T1", "x")]
