"""Plan checks: report queries stay JVM-side and prune what they read."""

import pytest

from tests.test_oracle import QUERIES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(QUERIES[name](spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_diff_reads_only_needed_columns_and_pushes_the_flag(spark, data_root):
    from ledgerline.plans import contacts
    df = contacts.contact_changes(spark, f"{data_root}/sf0.01")
    text = _plan(df)
    schemas = [part.split("]")[0] for part in text.split("ReadSchema: ")[1:]]
    assert len(schemas) == 3
    assert all("phone:" not in s and "lastname:" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(mkt_relevant), In(mkt_relevant" in text or \
        "In(mkt_relevant, [0,1])" in text


def test_profile_reads_card_activity_once(spark, data_root):
    from ledgerline.operators.alerts import provider_profile
    from ledgerline.sources.tables import read_table
    txns, banks, status = (read_table(spark, f"{data_root}/sf0.01", name) for name in (
        "vcc_activity", "bank_account", "provider_product_status"))
    master = spark.createDataFrame(
        [(1, 6, 10)], "systemproviderid long, sourcesystemid int, hb_provider_id long")
    text = _plan(provider_profile(txns, banks, status, master))
    assert text.count("vcc_activity.parquet") == 1


def test_deduplicating_loads_shuffles_no_payload(spark, data_root):
    from ledgerline.plans import scans
    text = _plan(scans.dedupe_scan_loads(spark, f"{data_root}/sf0.01"))
    assert "max(struct(load_timestamp, load_timestamp" in text
    assert "payload, payload" not in text
