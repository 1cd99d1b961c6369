"""Card-activity review alerts per provider, and alert table maintenance.

The transactions are aggregated once per provider (metrics and latest report
month in one ``groupBy``); enrollment and bank lookups then join onto the
distinct providers.  Every per-provider collection is small (at most a few
banks and enrollments), so collecting arrays never gathers a large group.
A provider holding a large share of all rows only matters in the first
aggregation, where partial (map-side) aggregation absorbs it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.literals import date_literal, ts_literal
from ledgerline.functions.numbering import assign_surrogate_ids
from ledgerline.session import scratch_folder


@dataclass(frozen=True)
class AlertRule:
    """An alert rule: its id (prefix of alert ids), name and source system."""
    rule_id: str
    name: str
    source_system_id: int


# The card-activity provider review rule.
VCC_REVIEW_RULE = AlertRule("EXT-PMT-0002", "Provider Reviews Based on VCC Activity", 6)

REFERENCE_TYPE = T.StructType([T.StructField("type", T.StringType()),
                               T.StructField("provider_id", T.LongType()),
                               T.StructField("bank_id", T.LongType())])
INFO_TYPE = T.StructType([T.StructField("label", T.StringType()),
                          T.StructField("value", T.StringType())])

ALERT_COLUMNS = ["alert_id", "id", "triggered_at", "rule", "references", "other_info",
                 "sourcesystemid", "src_uniq_cd", "row_cre_dt", "row_mod_dt", "exclusion_flag"]


def _acceptor():
    return F.coalesce(F.col("merchantname"), F.col("acceptor"))


def provider_facts(txns: DataFrame) -> DataFrame:
    """Metrics, latest report month and group id per provider, in one pass."""
    declined = F.col("authstatus") == "Declined"
    agg = txns.groupBy("providerid").agg(
        F.count_distinct(_acceptor()).alias("distinct_acceptors"),
        F.count(F.when(declined & F.col("txnid").isNotNull(), True)).alias("declines"),
        (F.count(F.lit(1)) - F.count(F.when(declined & F.col("txnid").isNull(), True)))
        .alias("declines_as_written"),
        F.coalesce(F.sum(F.when(F.col("authstatus") == "Settled", F.col("pymtamt"))),
                   F.lit(0)).cast("decimal(38,2)").alias("settled_amount"),
        F.max("yearmonth").alias("last_report_month"))
    return agg.withColumn("group_id", F.concat(F.col("providerid").cast("string"), F.lit("_"),
                                               F.col("last_report_month")))


def provider_metrics(txns: DataFrame) -> DataFrame:
    """Distinct acceptors, true declines, declines as the source query counts
    them, settled amount and last report month per provider."""
    return provider_facts(txns).select(
        "providerid", F.col("distinct_acceptors").cast("long").alias("distinct_acceptors"),
        F.col("declines").cast("long").alias("declines"),
        F.col("declines_as_written").cast("long").alias("declines_as_written"),
        "settled_amount", "last_report_month")


def merchant_evidence(txns: DataFrame, rule_id: str) -> DataFrame:
    """Which merchants stand behind each provider's alert, in total and in the latest
    report month.  Activity is added up per month first, so a provider with very many
    rows meets its latest month as a few.  The merchants of one provider are then dealt out
    again, so that no task holds all of a large provider's."""
    declined = (F.col("authstatus") == "Declined") & F.col("txnid").isNotNull()
    settled = F.when(F.col("authstatus") == "Settled", F.col("pymtamt"))
    months = txns.groupBy("providerid", _acceptor().alias("merchant"), "yearmonth").agg(
        F.count(F.lit(1)).alias("txns"), F.count(F.when(declined, True)).alias("declines"),
        F.sum(settled).cast("decimal(38,2)").alias("settled"))
    group = provider_group_ids(txns).where(F.col("group_id").isNotNull())
    last = F.concat(F.col("providerid").cast("string"), F.lit("_"), F.col("yearmonth"))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")

    return (months.join(group, "providerid").repartition("providerid", "merchant").groupBy("group_id", "providerid", "merchant").agg(
        F.sum("txns").alias("txns"), F.sum("declines").alias("declines"),
        total(F.col("settled")).alias("settled_amount"),
        total(F.when(last == F.col("group_id"), F.col("settled"))).alias("last_month_amount"))
        .select(F.concat(F.lit(rule_id + "_"), F.col("group_id")).alias("id"), "providerid",
                "merchant", "txns", "declines", "settled_amount", "last_month_amount"))


def provider_group_ids(txns: DataFrame) -> DataFrame:
    """``<provider id>_<latest month>``; NULL when every month is NULL."""
    return txns.groupBy("providerid").agg(F.max("yearmonth").alias("m")).select(
        "providerid", F.concat(F.col("providerid").cast("string"), F.lit("_"), F.col("m"))
        .alias("group_id"))


def provider_month_activity(txns: DataFrame) -> DataFrame:
    """Control totals per provider and report month."""
    status = F.col("authstatus")
    return txns.groupBy("providerid", "yearmonth").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count(F.when(status == "Settled", True)).alias("settled"),
        F.count(F.when(status == "Declined", True)).alias("declined"),
        F.count(F.when(status.isNull() | ~status.isin("Settled", "Declined"), True))
        .alias("other_status"),
        F.coalesce(F.sum(F.when(status == "Settled", F.col("pymtamt"))), F.lit(0))
        .cast("decimal(38,2)").alias("settled_amount"),
        F.coalesce(F.sum("pymtamt"), F.lit(0)).cast("decimal(38,2)").alias("net_amount"))


def approx_distinct_acceptors(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct acceptors per provider (mergeable, so
    independent of row order and splits)."""
    return txns.groupBy("providerid").agg(
        F.approx_count_distinct(_acceptor(), rsd).cast("double").alias("approx_acceptors"))


def reviewed_providers(txns: DataFrame) -> DataFrame:
    return txns.select("providerid").distinct()


def provider_banks(providers: DataFrame, banks: DataFrame) -> DataFrame:
    """Distinct bank ids of entity type 'Provider' (exact text) per provider;
    a provider without one keeps a NULL row."""
    accounts = banks.where(F.col("entity_type") == "Provider").select(
        F.col("entity_id"), "hb_bank_id")
    return (providers.select("providerid")
            .join(accounts, F.col("providerid") == F.col("entity_id"), "left")
            .select("providerid", "hb_bank_id").distinct())


def product_enrollment(providers: DataFrame, product_status: DataFrame) -> DataFrame:
    """``providers`` (one row each) with ``enrollment``: the distinct enrollments as
    (status, product, lastmodified date), sorted by date, product, status with NULLs
    first.  No enrollment gives one all-NULL element."""
    distinct_rows = product_status.select(
        "providerid", "productlineid", "productname", "status", "enabled", "lastmodified"
    ).distinct()
    collected = distinct_rows.groupBy("providerid").agg(F.sort_array(F.collect_list(F.struct(
        F.to_date("lastmodified").alias("lastmodified"), F.col("productname").alias("product"),
        F.col("status").alias("status")))).alias("e"))
    enrollment = F.transform("e", lambda x: F.struct(
        x["status"].alias("status"), x["product"].alias("product"),
        x["lastmodified"].alias("lastmodified")))
    none = F.array(F.struct(
        F.lit(None).cast(product_status.schema["status"].dataType).alias("status"),
        F.lit(None).cast(product_status.schema["productname"].dataType).alias("product"),
        F.lit(None).cast("date").alias("lastmodified")))
    return providers.join(collected, "providerid", "left").select(
        *providers.columns, F.coalesce(enrollment, none).alias("enrollment"))


def provider_profile(txns: DataFrame, banks: DataFrame, product_status: DataFrame,
                     master: DataFrame, source_system_id: int = 6) -> DataFrame:
    """One review row per provider group and bank, metrics as text.

    The transactions are read once; lookups join onto the one row per provider.
    """
    masters = master.where(F.col("sourcesystemid") == source_system_id).select(
        F.col("systemproviderid").alias("providerid"), "hb_provider_id")
    accounts = banks.where(F.col("entity_type") == "Provider").select(
        F.col("entity_id").alias("providerid"), "hb_bank_id").distinct()
    rows = (product_enrollment(provider_facts(txns), product_status)
            .join(masters, "providerid", "left")
            .join(accounts, "providerid", "left"))
    return rows.select(
        "group_id", "providerid", "hb_provider_id", "hb_bank_id", "enrollment",
        F.col("distinct_acceptors").cast("string").alias("distinct_acceptors"),
        F.col("declines").cast("string").alias("declines"),
        F.col("settled_amount").cast("string").alias("settled_amount"),
        "last_report_month").distinct()


def enrollment_json(enrollment) -> F.Column:
    return F.to_json(F.transform(enrollment, lambda e: F.struct(
        e["status"].alias("STATUS"), e["product"].alias("PRODUCT"),
        F.date_format(e["lastmodified"], "yyyy-MM-dd").alias("LASTMODIFIED"))))


def alert_arrays(profile: DataFrame) -> DataFrame:
    """Reference objects (provider, then bank if any) and five labelled facts."""
    provider_ref = F.struct(F.lit("PROVIDER").alias("type"),
                            F.col("hb_provider_id").cast("long").alias("provider_id"),
                            F.lit(None).cast("long").alias("bank_id"))
    bank_ref = F.struct(F.lit("BANK_ACCOUNT").alias("type"),
                        F.lit(None).cast("long").alias("provider_id"),
                        F.col("hb_bank_id").cast("long").alias("bank_id"))
    references = F.concat(F.array(provider_ref),
                          F.when(F.col("hb_bank_id").isNotNull(), F.array(bank_ref))
                          .otherwise(F.array().cast(T.ArrayType(REFERENCE_TYPE))))

    def info(label, value):
        return F.struct(F.lit(label).alias("label"), value.cast("string").alias("value"))

    other = F.array(info("PRODUCT ENROLLMENT", enrollment_json(F.col("enrollment"))),
                    info("DISTINCT VCC ACCEPTORS", F.col("distinct_acceptors")),
                    info("TOTAL DECLINES", F.col("declines")),
                    info("PROVIDER TOTAL SETTLEMENT AMOUNT", F.col("settled_amount")),
                    info("LAST EML REPORT DATE", F.col("last_report_month")))
    return profile.select("group_id", "hb_provider_id", "hb_bank_id",
                          F.sort_array(references).alias("references"),
                          F.sort_array(other).alias("other_info"))


def build_alerts(arrays: DataFrame, rule: AlertRule, now: dt.datetime | str) -> DataFrame:
    """One alert per provider group: the group's distinct arrays concatenated
    (a whole array is deduplicated, not its elements) and sorted."""
    grouped = arrays.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.sort_array(F.flatten(F.collect_set("references"))).alias("references"),
        F.sort_array(F.flatten(F.collect_set("other_info"))).alias("other_info"))
    return grouped.select(F.concat(F.lit(rule.rule_id + "_"), F.col("group_id")).alias("id"),
                          F.lit(rule.name).alias("rule"), ts_literal(now).alias("triggered_at"),
                          "references", "other_info")


def stage_alerts(alerts: DataFrame, existing: DataFrame | None, rule: AlertRule,
                 now: dt.datetime | str) -> DataFrame:
    """Natural key ``<source system>_<alert id>``; a known key keeps its surrogate
    id and creation time, a new one gets an id above every id used so far.

    The matched alerts are written once, so the alerts aren't built a second time.
    """
    staged = alerts.withColumns({
        "sourcesystemid": F.lit(rule.source_system_id).cast("int"),
        "src_uniq_cd": F.concat(F.lit(f"{rule.source_system_id}_"), F.col("id"))})
    if existing is None:
        known = staged.sparkSession.createDataFrame(
            [], "src_uniq_cd string, known_id bigint, known_cre timestamp_ntz")
        top = 0
    else:
        known = existing.select("src_uniq_cd", F.col("alert_id").alias("known_id"),
                                F.col("row_cre_dt").alias("known_cre"))
        top = int(existing.agg(F.max("alert_id")).first()[0] or 0)
    matched = scratch_folder(staged.sparkSession, "matched-alerts")
    staged.join(known, "src_uniq_cd", "left").write.parquet(matched)
    joined = staged.sparkSession.read.parquet(matched)
    fresh = assign_surrogate_ids(joined.where(F.col("known_id").isNull()),
                                 [F.col("src_uniq_cd").asc()], "alert_id", after=top)
    kept = joined.where(F.col("known_id").isNotNull()).withColumn("alert_id", F.col("known_id"))
    now_c = ts_literal(now)
    out = kept.unionByName(fresh).withColumns({
        "row_cre_dt": F.coalesce(F.col("known_cre"), now_c),
        "row_mod_dt": now_c,
        "exclusion_flag": F.lit("N")})
    return out.select(*ALERT_COLUMNS)


def upsert_replace(target: DataFrame, staged: DataFrame, key: str = "src_uniq_cd") -> DataFrame:
    """The next table state: rows with a staged key replaced, all staged rows in."""
    return target.join(staged.select(key), key, "left_anti").unionByName(staged)


def new_only(target: DataFrame, staged: DataFrame, now: dt.datetime | str,
             key: str = "src_uniq_cd") -> DataFrame:
    """Staged rows whose key is new, stamped with the run time."""
    now_c = ts_literal(now)
    return (staged.join(target.select(key), key, "left_anti")
            .withColumns({"triggered_at": now_c, "row_cre_dt": now_c, "row_mod_dt": now_c})
            .select(*staged.columns))


def unpublished(source: DataFrame, downstream: DataFrame, rule_name: str,
                key: str = "src_uniq_cd") -> DataFrame:
    """Alerts of one rule that the downstream table has not seen (by natural key)."""
    return (source.where(F.col("rule") == rule_name)
            .join(downstream.select(key), key, "left_anti").select(*source.columns))


def with_snapshot_date(df: DataFrame, as_of: dt.date | str) -> DataFrame:
    return df.withColumn("snap_cre_dt", date_literal(as_of))
