"""Loads with table defaults, raw documents, shared delivery rounds and the delivery
stream; all documents, contacts and responses are made up for the tests."""

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import json_text
from ledgerline.operators import replica, scans
from ledgerline.plans import scans as scan_plans
from ledgerline.sources.defaults import fill_defaults, with_defaults
from ledgerline.sources.store import TableStore
from ledgerline.streaming.outbox import write_outbox_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])
NOW = dt.datetime(2025, 1, 2)


def test_omitted_columns_take_the_tables_defaults(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    schema = T.StructType().add("id", "long").add("flag", "string").add("at", "timestamp_ntz").add(
        "note", "string")
    store.create_like("t", with_defaults(schema, {"flag": "'N'", "at": "run_time"}))
    ids = spark.range(1).select("id", F.lit(None).cast("string").alias("note"))
    for _ in range(2):  # a replaced table keeps its defaults
        store.replace("t", fill_defaults(ids, TableStore(spark, store.root).schema("t"), NOW))
    assert [tuple(r) for r in store.read("t").collect()] == [(0, "N", NOW, None)]
    given = fill_defaults(ids.withColumn("flag", F.lit(None)), store.schema("t"), NOW).first()
    assert given.flag is None
    with pytest.raises(ValueError, match="no columns"):
        fill_defaults(ids.withColumn("more", F.lit(1)), schema, NOW)


def test_every_file_is_landed_or_rejected(spark, tmp_path):
    texts = {"a/findings-1.json": '{"b": 1.50, "a": 1e3, "a": 12345678901234567890.123}\r\n',
             "a/b/long name é.json": "[]", "cut.json": '{"a": [1, 2', "empty.json": "",
             "two.json": "{} {}", "number.json": " 7 "}
    folder = tmp_path / "in"
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    (folder / "latin.json").write_bytes('"é"'.encode("latin-1"))
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        rows = scan_plans.document_load_job(store, str(folder), NOW).collect()
        assert {r.file_name: r.payload for r in rows} == texts | {"latin.json": '"�"'}
        assert {r.load_timestamp for r in rows} == {NOW}
        landed = {r.file_name for r in store.read(scan_plans.RAW_DOCUMENTS).collect()}
        assert landed == {"a/findings-1.json", "a/b/long name é.json", "number.json"}
        assert store.read(scan_plans.QUARANTINE).count() == 4
    assert all((folder / name).exists() for name in texts)


def test_numbers_keep_their_spelling(spark, tmp_path):
    element = ('{"finding_key":1.50,"b":[1e3,-0.0,12345678901234567890.123,"2.0"],'
               '"a":{"z":"q\\"1.0\\"","y":null},"b":true,"severity":"7"}')
    raw = spark.createDataFrame(
        [("findings-finding-data-full-1", NOW, f'{{"findings": [{element}, "1.0", 2.50]}}')],
        "file_name string, load_timestamp timestamp_ntz, payload string")
    store = TableStore(spark, str(tmp_path))
    rows = {r.pos: r for r in scan_plans.landing_job(store, raw).collect()}
    assert [rows[i].element for i in range(3)] == [element, '"1.0"', "2.50"]
    assert rows[0].key_a == "1.50"
    assert store.read("raw_finding").columns == ["file_name", "load_timestamp", "pos",
                                                 "finding_key", "element"]
    assert store.read("raw_team").count() == 0 and store.read("scan_rejects").count() == 0


def test_wide_assets_type_members_by_their_json_kind(spark):
    asset = ('{"asset_id":1.50,"asset_name":"2.0","finding_count_high":2.5,'
             '"finding_count_low":"3","asset_public":"true","active":true,"asset_info":"x",'
             '"owner_team":{"id":1.0,"id":2.0},"scan_date_timestamp":-2.5}')
    raw = spark.createDataFrame(
        [("asset-data-full-1", NOW, f'{{"assets": [{asset}]}}')],
        "file_name string, load_timestamp timestamp_ntz, payload string")
    row = scans.widen_assets(raw).first()
    assert (row.asset_id, row.asset_name, row.finding_count_high, row.finding_count_low) == (
        "1.50", "2.0", 3, None)
    assert (row.asset_public, row.active, row.asset_info, row.scan_date_timestamp) == (
        None, True, '"x"', -3)
    assert (row.owner_team, row.full_payload) == ('{"id":1.0,"id":2.0}', asset)


def test_findings_and_exposure_count_ties_once(spark):
    def export(feed, path, number, stamp, items):
        return f"{feed}-{number}", dt.datetime(2025, 1, stamp), json.dumps({path: items})

    finding = "findings-finding-data-full"
    old = {"asset_id": 5, "owner_team": {"name": "a"}, "finding_count_high": 9}
    new = {"asset_id": "5", "owner_team": {"name": "b"}, "finding_count_high": 1.5,
           "asset_public": True}
    rows = [export(finding, "findings", 1, 1, [{"finding_key": 12, "severity": "LOW"}]),
            export(finding, "findings", 2, 2, [{"finding_key": "12", "severity": "High"},
                                               {"finding_key": 13, "severity": "odd"}, {}]),
            export("externalIssues", "externalIssues", 1, 1,
                   [{"finding_key": "12", "issue_key": k} for k in (1, "1", 2, None)]),
            export("justifications", "justifications", 1, 1, [{"finding_key": 14}]),
            export("asset-data-full", "assets", 1, 3, [new, {"asset_id": None}]),
            export("asset-data-full", "assets", 2, 3, [old, new]),
            export("asset-data-full", "assets", 2, 2, [old] * 3)]
    raw = spark.createDataFrame(rows + rows[:3], "file_name string, load_timestamp timestamp_ntz, "
                                "payload string")
    assert {tuple(r) for r in scans.finding_summary(raw).collect()} == {
        ("12", True, "high", 0, 2, 0), ("13", True, None, 0, 0, 0), ("14", False, None, 0, 0, 0)}
    assert [tuple(r) for r in scans.exposure_by_team(raw).collect()] == [("b", 1, 1, 0, 2, 0, 0, 0)]


def test_tagged_texts_return_every_value(spark):
    values = ['"\\u00011"', '["\\"\\u0002"]', '{"a b":[]}', "1E-7", "false", '""', '"\\\\"']
    text = "{" + ",".join(f'"k{i}": {value}' for i, value in enumerate(values)) + "}"
    found = json_text.members(json_text.tagged(F.lit(text)), [f"k{i}" for i in range(len(values))])
    row = spark.range(1).select(*[json_text.json_text(found[f"k{i}"]) for i in range(len(values))])
    assert list(row.first()) == values


def test_accepted_values_replay_in_order(spark):
    def call(second, update_id, records, status=200, response='{"success": true}'):
        text = records if isinstance(records, str) else json.dumps(records)
        return update_id, text, status, response, dt.datetime(2025, 1, 2, 0, 0, second)

    calls = spark.createDataFrame([
        call(3, 1, {"CONTACTID": "a", "MKT_EMAIL": "last", "MKT_TITLE": None}),
        call(2, 5, {"CONTACTID": "a", "MKT_EMAIL": "x", "MKT_TITLE": ""}),
        call(2, None, [{"CONTACTID": "a", "MKT_TITLE": "first"}, {"CONTACTID": "b", "MKT_EMAIL": 1.5},
                       {"CONTACTID": "b", "MKT_PRIMARY_CONTACT": True}, 7, {"CONTACTID": 3}]),
        call(9, 9, {"CONTACTID": "a", "MKT_EMAIL": "failed"}, response='{"success": false}'),
        call(9, 9, {"CONTACTID": "a", "MKT_EMAIL": "failed"}, status=500),
        call(9, 9, '{"CONTACTID": "a", "MKT_EMAIL": "cut')],
        "update_id long, request_json string, response_status int, response_json string, "
        "row_cre_dt timestamp")
    rows = {r.contactid: r for r in replica.accepted_values(calls).collect()}
    assert sorted(rows) == ["a", "b"]
    assert (rows["a"].records, rows["a"].mkt_email, rows["a"].mkt_title) == (3, "last", "")
    assert (rows["b"].records, rows["b"].mkt_email, rows["b"].mkt_primary_contact) == (2, "1.5", "true")
    assert rows["a"].mkt_department is None
