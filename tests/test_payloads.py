"""Grouped and chunked payloads against a plain recomputation of the outbox."""

import json
from collections import defaultdict

from ledgerline.plans import outbox_reports
from ledgerline.sources.tables import read_table

AUDIT = ("update_id", "row_cre_dt", "row_cre_usr_id")


def _records(spark, tables):
    rows = read_table(spark, tables, "contact_outbox").orderBy("update_id").collect()
    out = []
    for r in rows:
        d = r.asDict()
        body = {k.upper(): v for k, v in d.items() if k not in AUDIT and v is not None}
        out.append((d["update_id"], d["salesforceaccountid"], body))
    return out


def test_grouped_payloads_carry_every_record_in_id_order(spark, data_root):
    tables = f"{data_root}/sf0.01"
    want = defaultdict(list)
    for uid, account, body in _records(spark, tables):
        want[account].append(body)
    got = outbox_reports.grouped_payloads(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        doc = json.loads(r.payload)
        assert doc.get("SALESFORCEACCOUNTID") == r.salesforceaccountid
        assert ("SALESFORCEACCOUNTID" in doc) == (r.salesforceaccountid is not None)
        assert doc["contactsInfo"] == want[r.salesforceaccountid]
        assert r.records == len(want[r.salesforceaccountid])


def test_chunked_payloads_are_arrays_of_200(spark, data_root):
    tables = f"{data_root}/sf0.01"
    records = _records(spark, tables)
    got = sorted(outbox_reports.chunked_payloads(spark, tables).collect(),
                 key=lambda r: r.chunk_id)
    flat = [b for r in got for b in json.loads(r.payload)]
    assert flat == [body for _, _, body in records]
    assert all(r.records == 200 for r in got[:-1]) and 0 < got[-1].records <= 200
    assert got[0].first_update_id == records[0][0]


def test_bulk_csv_documents_hold_every_record(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = outbox_reports.bulk_csv_payloads(spark, tables).collect()
    total = sum(r.records for r in docs)
    assert total == len(_records(spark, tables))
    for r in docs:
        assert r.csv.startswith("Id,MKT_EMAIL,MKT_TITLE,MKT_SEGMENTATION_A,MKT_PREDICTION_A,"
                                "MKT_PRIMARY_CONTACT\n")
        assert r.csv.endswith("\n")
