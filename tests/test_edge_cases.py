"""Edge cases on small rows built here (all values are made up for the tests)."""

import datetime as dt
import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from ledgerline.functions.numbering import balanced_buckets, fixed_size_batches, with_row_number
from ledgerline.functions.text import differs_as_text, digits_only
from ledgerline.operators import audit, changes, outbox, reports, scans
from ledgerline.session import scratch_folder
from ledgerline.sources.store import TableStore

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_text_difference_rules(spark):
    df = spark.createDataFrame(
        [(None, ""), ("a", "A"), (" a", "a"), ("x", "x"), (None, None), ("é", "e")],
        "a string, b string")
    got = [r[0] for r in df.select(differs_as_text(F.col("a"), F.col("b"))).collect()]
    assert got == [False, True, True, False, False, True]


def _accounts(spark):
    fields = ", ".join(f"{p.desired} string" for p in changes.ACCOUNT_FIELDS
                       if p.desired not in ("mkt_enrichment_id", "mkt_csat", "mkt_nps"))
    schema = (f"company_id string, {fields}, mkt_enrichment_id long, mkt_csat int, "
              "mkt_nps int")
    replica_schema = "id string, " + ", ".join(f"{p.replica} string"
                                               for p in changes.ACCOUNT_FIELDS)
    return schema, replica_schema


def _company(spark, rows):
    schema, _ = _accounts(spark)
    base = {f.name: None for f in spark.createDataFrame([], schema).schema.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], schema)


def _replica(spark, rows):
    _, schema = _accounts(spark)
    base = {f.name: None for f in spark.createDataFrame([], schema).schema.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], schema)


def test_account_changes_rules(spark):
    companies = _company(spark, [
        {"company_id": "A", "mkt_relevant": "1", "mkt_website": None, "mkt_enrichment_id": 1},
        {"company_id": "B", "mkt_relevant": "1", "mkt_website": "X.example"},
        {"company_id": "C", "mkt_relevant": "1", "mkt_website": "a"},
        {"company_id": "D", "mkt_relevant": " 1", "mkt_website": "changed"},
        {"company_id": "E", "mkt_relevant": "0"},
        {"company_id": "F", "mkt_relevant": None},
    ])
    replica = _replica(spark, [
        {"id": "A", "mkt_relevant__c": "1", "mkt_analytics_website__c": "",
         "mkt_enrichment_id__c": "1"},
        {"id": "B", "mkt_relevant__c": "1", "mkt_analytics_website__c": "x.example"},
        {"id": "D", "mkt_relevant__c": "1", "mkt_analytics_website__c": "old"},
        {"id": "E", "mkt_relevant__c": "1"},
        {"id": "F", "mkt_relevant__c": "1"},
    ])
    changed = {r.salesforceaccountid for r in changes.account_changes(companies, replica)
               .collect()}
    assert changed == {"B"}  # A equal (NULL = '', 1 = '1'), C missing, D flag not '1'
    off = {r.salesforceaccountid for r in changes.account_deactivations(companies, replica)
           .collect()}
    assert off == {"E"}
    flags = {r.id: r.action for r in changes.reconcile_flags(companies, replica).collect()}
    assert flags == {"E": "deactivate", "F": "deactivate"}


def test_row_numbers_are_dense_and_partition_independent(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    one = with_row_number(df.repartition(1), [F.col("k").asc()], "r", partitions=1)
    many = with_row_number(df.repartition(7), [F.col("k").asc()], "r", partitions=5)
    assert sorted((r.k, r.r) for r in one.collect()) == sorted((r.k, r.r) for r in many.collect())
    assert sorted(r.r for r in many.collect()) == list(range(1, 1001))


def test_row_numbers_of_empty_input(spark):
    empty = spark.createDataFrame([], "k long")
    assert with_row_number(empty, [F.col("k").asc()], "r", start=10).count() == 0


def test_fixed_size_batches_at_the_edges(spark):
    for n, expected in [(0, []), (3, [1, 1, 1]), (4, [1, 1, 1, 2])]:
        df = spark.range(n).select(F.col("id").alias("k"))
        got = [r.b for r in fixed_size_batches(df, [F.col("k").asc()], 3, "b").orderBy("k")
               .collect()]
        assert got == expected


def test_balanced_buckets_like_ntile(spark):
    df = spark.range(0, 60).select(F.col("id").alias("k"))
    out = balanced_buckets(df, [F.col("k").asc()], 17).orderBy("k").collect()
    sizes = {}
    for r in out:
        sizes[r.bucket] = sizes.get(r.bucket, 0) + 1
    assert sizes == {1: 15, 2: 15, 3: 15, 4: 15}  # round(60 / 17) = 4
    small = balanced_buckets(spark.range(3).select(F.col("id").alias("k")),
                             [F.col("k").asc()], 17)
    assert {r.bucket for r in small.collect()} == {1}
    odd = balanced_buckets(spark.range(0, 43).select(F.col("id").alias("k")),
                           [F.col("k").asc()], 17).orderBy("k").collect()
    counts = [sum(1 for r in odd if r.bucket == b) for b in (1, 2, 3)]
    assert counts == [15, 14, 14]  # round(43 / 17) = 3, extra rows first


def test_delta_windows_do_not_overlap(spark):
    rows = [(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2025, 2, 1)),
            (3, dt.datetime(2025, 3, 1)), (4, None)]
    df = spark.createDataFrame(rows, "update_id long, row_cre_dt timestamp_ntz")
    first = {r.update_id for r in outbox.extract_delta(df, "2025-01-01 00:00:00",
                                                       "2025-02-01 00:00:00").collect()}
    second = {r.update_id for r in outbox.extract_delta(df, "2025-02-01 00:00:00",
                                                        "2025-03-01 00:00:00").collect()}
    both = {r.update_id for r in outbox.extract_delta(df, "2025-01-01 00:00:00",
                                                      "2025-03-01 00:00:00").collect()}
    assert first == {2} and second == {3} and both == first | second


def test_call_failure_rules(spark):
    rows = [(200, '{"success": true}', False), (200, '{"success": "true"}', True),
            (200, "{}", True), (200, "[]", False), (200, "<html>x</html>", False),
            (200, None, False), (201, '{"success": true}', True), (None, None, True),
            (200, '{"Success": true}', True)]
    df = spark.createDataFrame(rows, "s int, body string, want boolean")
    for r in df.select("want", audit.call_failed(F.col("s"), F.col("body")).alias("got")) \
            .collect():
        assert r.got == r.want


def test_bodies_are_normalized_to_json(spark):
    df = spark.createDataFrame([("<html>err</html>",), ("",), ('{"a":1}',), ("[1,2]",),
                                (None,), ("{'a':1}",)], "b string")
    got = [r[0] for r in df.select(audit.normalize_body(F.col("b"))).collect()]
    assert got == ['{"raw":"<html>err</html>"}', '{"raw":""}', '{"a":1}', "[1,2]", None,
                   '{"raw":"{\'a\':1}"}']


def test_failed_record_key_is_case_sensitive(spark):
    df = spark.createDataFrame([
        (1, '{"CONTACTID": "003A"}', 401, None, dt.datetime(2025, 1, 1), "u"),
        (2, '{"ContactId":"003B"}', 401, None, dt.datetime(2025, 1, 1), "u"),
        (3, '[{"CONTACTID":"003C"},{"CONTACTID":"003D"}]', 401, None, dt.datetime(2025, 1, 1),
         "u"),
        (4, '{"CONTACTID":"003E"}', 200, None, dt.datetime(2025, 1, 1), "u")],
        audit.AUDIT_SCHEMA)
    got = {r.update_id: r.contactid for r in audit.failed_record_keys(df).collect()}
    assert got == {1: "003A", 2: None, 3: "003C"}


def test_tax_ids_keep_digits_only(spark):
    df = spark.createDataFrame([("87-0000001",), (" 870000001 ",), ("N/A",), ("",), (None,)],
                               "t string")
    assert [r[0] for r in df.select(digits_only(F.col("t"))).collect()] == [
        "870000001", "870000001", None, None, None]


def test_store_versions_and_partitions(spark):
    store = TableStore(spark, scratch_folder(spark, "store-test"))
    store.replace("t", spark.createDataFrame([(1,)], "x long"))
    store.append("t", spark.createDataFrame([(2,)], "x long"))
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.replace("t", store.read("t").where("x > 1"))
    assert [r.x for r in store.read("t").collect()] == [2]
    assert TableStore(spark, store.root).version("t") == 3
    for day in ["2026-01-01", "2026-01-02", "2026-01-02", "2026-01-03"]:
        rows = spark.createDataFrame([(day,)], "v string").withColumn("d", F.lit(day).cast("date"))
        store.write_partition("h", rows, "d", day, keep=lambda value: value >= "2026-01-02")
    assert sorted(r.v for r in store.read("h").collect()) == ["2026-01-02", "2026-01-03"]


def test_recipients_deduplicate_ignoring_case(spark):
    lists = spark.createDataFrame([("A", "x@e.com; Y@e.com, ,x@E.COM;;z@e.com"),
                                   (None, "q@e.com")], "k string, l string")
    got = sorted((r.k or "", r.position, r.recipient)
                 for r in reports.explode_recipients(lists, "k", "l").collect())
    assert got == [("", 1, "q@e.com"), ("A", 1, "x@e.com"), ("A", 2, "Y@e.com"),
                   ("A", 3, "z@e.com")]


def test_grid_is_padded_cut_and_header_dropped(spark):
    df = spark.createDataFrame([(0, "A,B,C"), (1, " 1 ,2"), (2, "3,4,5,6"), (3, "A,B,C")],
                               "i int, value string")
    out = reports.normalize_grid(df, ["A", "B", "C"], "csv", "i").orderBy("i").collect()
    assert [(r.A, r.B, r.C) for r in out] == [("1", "2", ""), ("3", "4", "5"), ("A", "B", "C")]


def test_flattening_handles_missing_and_odd_arrays(spark):
    raw = spark.createDataFrame([
        ("x/findings-finding-data-full-1.json", '{"findings":[{"finding_key":12},'
                                                '{"finding_key":"k2","b":{"z":1,"a":2}},{}]}'),
        ("x/findings-finding-data-full-2.json", '{"findings":null}'),
        ("x/findings-finding-data-full-3.json", '{"other":[]}'),
        ("x/instances-resolved-1.json", '{"instances-resolved":[{"instance_key":5,'
                                        '"finding_key":6}]}'),
        ("x/unknown-1.json", '{"findings":[{"finding_key":1}]}')],
        "file_name string, payload string").withColumn(
        "load_timestamp", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    rows = sorted((r.entity, r.pos, r.key_a, r.key_b, r.element)
                  for r in scans.landed_rows(raw).collect())
    assert rows == [
        ("raw_finding", 0, "12", None, '{"finding_key":12}'),
        ("raw_finding", 1, "k2", None, '{"finding_key":"k2","b":{"z":1,"a":2}}'),
        ("raw_finding", 2, None, None, "{}"),
        ("raw_finding_instance", 0, "5", "6", '{"instance_key":5,"finding_key":6}')]
    states = {r.file_name[2:]: (r.entity, r.array_state, r.elements)
              for r in scans.feed_element_counts(raw).collect()}
    assert states == {
        "findings-finding-data-full-1.json": ("raw_finding", "present", 3),
        "findings-finding-data-full-2.json": ("raw_finding", "null", 0),
        "findings-finding-data-full-3.json": ("raw_finding", "missing", 0),
        "instances-resolved-1.json": ("raw_finding_instance", "present", 1),
        "unknown-1.json": (None, "missing", 0)}


def test_wide_assets_types(spark):
    doc = {"assets": [{"asset_id": 7, "finding_count_high": 2.5, "finding_count_low": -2.5,
                       "finding_count_pass": "12", "active": "true", "asset_public": True,
                       "asset_name_secondary": "alt", "asset_info": {"zone": "a", "b": [1]}}]}
    raw = spark.createDataFrame([("asset-data-full-1.json", json.dumps(doc))],
                                "file_name string, payload string").withColumn(
        "load_timestamp", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    r = scans.widen_assets(raw).first()
    assert r.asset_id == "7" and str(r.finding_count_high) == "3"
    assert str(r.finding_count_low) == "-3" and r.finding_count_pass is None
    assert r.active is None and r.asset_public is True
    assert r.asset_name_secondary == '"alt"' and r.asset_info == '{"zone":"a","b":[1]}'


def _outbox_store(spark, rows):
    schema = ("update_id long, salesforceaccountid string, contactid string, "
              "mkt_email string, row_cre_dt timestamp_ntz, row_cre_usr_id string")
    store = TableStore(spark, scratch_folder(spark, "delivery-test"))
    store.replace("outbox", spark.createDataFrame(rows, schema))
    return store
