"""Steps whose cost must not grow faster than their tables; all rows are made up."""

from pyspark.sql import functions as F

from ledgerline.operators import alerts, changes
from ledgerline.plans import staging
from ledgerline.sources.store import TableStore

NOW = "2025-01-02 00:00:00"


def _staged(spark, path, size=2):
    """A store with an outbox of one row (id 7) and five staged contacts, in three batches
    unless ``size`` says otherwise."""
    store = TableStore(spark, str(path))
    contacts = spark.range(1, 6).select(*[
        F.concat(F.lit("c"), "id").alias(c) if c == "contactid" else F.lit("x").alias(c)
        for c in changes.CONTACT_OUTPUT])
    store.replace("outbox", contacts.limit(1).select(
        F.lit(7).cast("long").alias("update_id"), "*",
        F.lit(NOW).cast("timestamp_ntz").alias("row_cre_dt"), F.lit("u").alias("row_cre_usr_id")))
    staging.stage_job(store, contacts, size)
    return store


def test_schema_takes_one_folder(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    newest = store.append("t", spark.range(3))
    store.attach("t", [str(tmp_path / "not-there"), newest], spark.range(1).schema)
    assert store.schema("t").names == ["id"]
    store.append("t", spark.range(2))
    assert len(store.paths("t")) == 3


def test_batch_is_released_with_one_commit(spark, tmp_path):
    store = _staged(spark, tmp_path)
    commits = tmp_path / "_manifest"
    before = len(list(commits.glob("*.parquet")))
    rows = staging.release_job(store, "outbox", NOW)
    assert {r.process_flag for r in rows.collect()} == {"C"}
    # One for each of three batches, one for the first batch's start.
    assert len(list(commits.glob("*.parquet"))) - before == 4
    sent = store.read("outbox").where("update_id > 7").orderBy("update_id").collect()
    assert [(r.update_id, r.contactid) for r in sent] == [(7 + i, f"c{i}") for i in range(1, 6)]


def test_batch_without_its_state_is_not_in_the_outbox(spark, tmp_path, monkeypatch):
    store = _staged(spark, tmp_path)
    mark = staging._mark

    def fail_once(store, staged, flags, *flag):
        if "C" in (*flag, *(flags.values() if isinstance(flags, dict) else ())):
            monkeypatch.setattr(staging, "_mark", mark)
            raise OSError("the state can't be written")
        mark(store, staged, flags, *flag)

    monkeypatch.setattr(staging, "_mark", fail_once)
    first = staging.release_job(store, "outbox", NOW)
    assert {r.contactid: r.process_flag for r in first.collect()} == {
        "c1": "E", "c2": "E", "c3": "N", "c4": "N", "c5": "N"}
    assert TableStore(spark, store.root).read("outbox").count() == 1
    staging.release_job(store, "outbox", NOW)
    assert sorted(r.update_id for r in store.read("outbox").collect()) == list(range(7, 13))


def test_release_takes_no_jobs_for_each_batch(spark, tmp_path):
    jobs = {}
    for size in (5, 1):
        store = _staged(spark, tmp_path / str(size), size)
        spark.sparkContext.setJobGroup(f"release by {size}", "")
        staging.release_job(store, "outbox", NOW)
        jobs[size] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"release by {size}"))
        assert sorted(r.update_id for r in store.read("outbox").collect()) == list(range(7, 13))
    spark.sparkContext.setJobGroup("tests", "")
    # Four batches more.
    assert jobs[1] - jobs[5] < 4


def test_batch_that_cannot_be_written_holds_back_later_ones_only(spark, tmp_path, monkeypatch):
    store, write = _staged(spark, tmp_path), staging.write_batches

    def fail_second(store, table, records, after, *more):
        if 2 in after:
            raise OSError("the rows of batch 2 can't be written")
        return write(store, table, records, after, *more)

    monkeypatch.setattr(staging, "write_batches", fail_second)
    rows = staging.release_job(store, "outbox", NOW).collect()
    assert {r.batch_id: r.process_flag for r in rows} == {1: "C", 2: "E", 3: "N"}
    monkeypatch.setattr(staging, "write_batches", write)
    staging.release_job(store, "outbox", NOW)
    sent = store.read("outbox").where("update_id > 7").orderBy("update_id").collect()
    assert [(r.update_id, r.contactid) for r in sent] == [(7 + i, f"c{i}") for i in range(1, 6)]


def test_merchants_of_one_provider_take_several_tasks(spark):
    txns = spark.range(400).select(
        F.lit(1).cast("long").alias("providerid"), F.col("id").alias("txnid"),
        F.concat(F.lit("m"), "id").alias("merchantname"), F.lit("a").alias("acceptor"),
        F.lit("2025-01").alias("yearmonth"), F.lit("Settled").alias("authstatus"),
        F.lit(1).cast("decimal(10,2)").alias("pymtamt"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = alerts.merchant_evidence(txns, "r").withColumn("task", F.spark_partition_id())
        assert len({r.task for r in rows.collect()}) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
