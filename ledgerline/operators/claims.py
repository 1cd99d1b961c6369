"""Claim finder over the claims star schema.

The fact table is large and the provider dimension mid-sized; date, role and
date-source lookups are bounded by construction (a calendar, five roles,
three date sources) and are broadcast.  The other joins are left to adaptive
execution, which broadcasts a small side at run time or splits the skewed
billing-provider key of a sort-merge join.  Finder predicates are applied to
one row per claim before the roles are exploded, so the five-way explosion
only touches matching claims.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.components import connected_components
from ledgerline.functions.literals import date_literal, ts_literal
from ledgerline.functions.text import digits_only

# Provider roles of a claim: role id, role name and the fact column holding its key.
PROVIDER_ROLES = ((1, "BILLING", "dimproviderkey"),
                  (2, "SERVICE LOCATION", "dimservicelocationkey"),
                  (3, "RENDERING", "dimrenderingproviderkey"),
                  (4, "ATTENDING", "dimattendingproviderkey"),
                  (5, "REFERRING", "dimreferringproviderkey"))

# Which date a claim's transaction date came from.
DATE_SOURCES = ((1, "RECEIVEDDATE"), (2, "FROMDATEOFSERVICE"), (3, "ROW_CRE_DT"))


def clean_tax_id(providers: DataFrame) -> DataFrame:
    """Tax ids reduced to their digits, so differently written ids match."""
    return providers.select("dimproviderkey", "pmtaxid",
                            digits_only(F.col("pmtaxid")).alias("clean_tin"))


def role_lookup(spark) -> DataFrame:
    return spark.createDataFrame([(i, n) for i, n, _ in PROVIDER_ROLES],
                                 "npi_role_id int, npi_role string")


def date_source_lookup(spark) -> DataFrame:
    return spark.createDataFrame(list(DATE_SOURCES), "date_srce_id int, date_srce_col string")


def _billing(providers: DataFrame) -> DataFrame:
    return providers.select(F.col("dimproviderkey").alias("_bk"),
                            F.col("providernpi").alias("_npi"), F.col("pmtaxid").alias("_tax"))


def enrich_claims(fact: DataFrame, dates: DataFrame, providers: DataFrame,
                  clients: DataFrame) -> DataFrame:
    """One row per claim with a fact id: dates, payer, billing provider ids;
    unmatched keys become -1 and an unmatched or NULL NPI '-1'."""
    received = F.broadcast(dates.select(F.col("dimdatekey").alias("_rk"),
                                        F.col("dateday").alias("receiveddate")))
    served = F.broadcast(dates.select(F.col("dimdatekey").alias("_sk"),
                                      F.col("dateday").alias("fromdateofservice")))
    payers = clients.select(F.col("dimclientkey").alias("_ck"),
                            F.col("financeparent").alias("finance_parent_name"))
    claims = fact.where(F.col("factclaimid").isNotNull())
    joined = (claims
              .join(received, F.col("dimdatereceivedkey") == F.col("_rk"), "left")
              .join(served, F.col("dimdateservicefromkey") == F.col("_sk"), "left")
              .join(payers, F.col("dimclientkey") == F.col("_ck"), "left")
              .join(_billing(providers), F.col("dimproviderkey") == F.col("_bk"), "left"))
    return joined.select(
        "factclaimid", F.col("sourcesystemclaimid").alias("src_claim_id"), "sourcesystemid",
        "src_uniq_cd", "receiveddate", "fromdateofservice",
        F.when(F.col("_ck").isNotNull(), F.col("dimclientkey")).otherwise(F.lit(-1))
        .cast("long").alias("payerkey"),
        "finance_parent_name",
        F.when(F.col("_bk").isNotNull(), F.col("dimproviderkey")).otherwise(F.lit(-1))
        .cast("long").alias("providerkey"),
        F.coalesce(F.col("_npi"), F.lit("-1")).alias("clnsd_npi"),
        digits_only(F.col("_tax")).alias("clnsd_tax_id"),
        *[F.col(c) for _, _, c in PROVIDER_ROLES if c != "dimproviderkey"],
        F.col("dimproviderkey").alias("billing_key"))


def resolve_transaction_date(claims: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Received date, else service-from date, else the run date, with the source id."""
    return claims.withColumns({
        "transaction_date": F.coalesce(F.col("receiveddate"), F.col("fromdateofservice"),
                                       F.to_date(ts_literal(now))),
        "date_srce_id": F.when(F.col("receiveddate").isNotNull(), F.lit(1))
        .when(F.col("fromdateofservice").isNotNull(), F.lit(2)).otherwise(F.lit(3))
        .cast("int")})


def _role_rows(claims: DataFrame, key_cols: dict[int, str]) -> DataFrame:
    roles = F.array(*[F.struct(F.lit(i).cast("int").alias("npi_role_id"),
                               F.col(c).cast("long").alias("role_provider_key"))
                      for i, c in key_cols.items()])
    return claims.withColumn("_role", F.explode(roles)).select(
        "*", "_role.npi_role_id", "_role.role_provider_key").drop("_role")


def explode_roles(claims: DataFrame, providers: DataFrame, key_cols: dict[int, str]) -> DataFrame:
    """One row per claim and role whose key exists in the provider dimension."""
    rows = _role_rows(claims, key_cols).where(F.col("role_provider_key").isNotNull())
    keys = providers.select(F.col("dimproviderkey").alias("role_provider_key"))
    return rows.join(keys, "role_provider_key", "left_semi")


def explode_provider_roles(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Claim-role rows carrying the billing provider's NPI and cleaned tax id."""
    claims = (fact.where(F.col("factclaimid").isNotNull())
              .join(_billing(providers), F.col("dimproviderkey") == F.col("_bk"), "left")
              .select("factclaimid", *[c for _, _, c in PROVIDER_ROLES],
                      F.coalesce(F.col("_npi"), F.lit("-1")).alias("npi"),
                      digits_only(F.col("_tax")).alias("tin")))
    rows = explode_roles(claims, providers, {i: c for i, _, c in PROVIDER_ROLES})
    return rows.select("factclaimid", "npi_role_id", "role_provider_key", "npi", "tin")


def npi_lookup(providers: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry entry of each provider's NPI (exact match, no trimming)."""
    reg = registry.select(F.col("npi"), "entity_type_code", "provider_name")
    return (providers.select("dimproviderkey", "providernpi")
            .join(reg, F.col("providernpi") == F.col("npi"), "left")
            .select("dimproviderkey", "providernpi", "npi", "entity_type_code", "provider_name"))


def find_provider_claims(claims: DataFrame, providers: DataFrame, registry: DataFrame,
                         source_systems: DataFrame, npi: str | None, tin: str | None,
                         min_date: dt.date | str) -> DataFrame:
    """Claims whose billing NPI or cleaned tax id matches, dated on or after
    ``min_date``, one distinct row per provider role with registry details.

    ``claims`` are enriched claims with transaction dates.  The parameters are
    bound as literals; a NULL parameter matches nothing.
    """
    spark = claims.sparkSession
    match = F.lit(False)
    if npi is not None:
        match = match | (F.col("clnsd_npi") == F.lit(npi))
    if tin is not None:
        match = match | (F.col("clnsd_tax_id") == F.lit(tin))
    hits = claims.where(match & (F.col("transaction_date") >= date_literal(min_date)))
    key_cols = {i: ("billing_key" if c == "dimproviderkey" else c) for i, _, c in PROVIDER_ROLES}
    rows = explode_roles(hits, providers, key_cols)
    reg = registry.select(F.col("npi").alias("reg_npi"), "entity_type_code", "provider_name")
    out = (rows
           .join(source_systems.select("sourcesystemid", "sourcesystemname"), "sourcesystemid",
                 "left")
           .join(F.broadcast(role_lookup(spark)), "npi_role_id", "left")
           .join(F.broadcast(date_source_lookup(spark)), "date_srce_id", "left")
           .join(reg, F.col("clnsd_npi") == F.col("reg_npi"), "left"))
    return out.select("sourcesystemname",
                      F.col("src_claim_id").alias("sourcesystem_transaction_id"),
                      "transaction_date", "date_srce_col", "finance_parent_name",
                      F.col("clnsd_tax_id").alias("tin"), F.col("reg_npi").alias("npi"),
                      "entity_type_code", "provider_name", "npi_role").distinct()


def claims_by_tax_id(role_rows: DataFrame) -> DataFrame:
    """Per cleaned billing tax id and role: claims, providers, NPIs, date range."""
    return (role_rows.where(F.col("tin").isNotNull()).groupBy("tin", "npi_role_id").agg(
        F.count_distinct("factclaimid").alias("claims"),
        F.count_distinct("role_provider_key").alias("providers"),
        F.count_distinct(F.when(F.col("npi") != "-1", F.col("npi"))).alias("npis"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date")))


def provider_identities(providers: DataFrame, fact: DataFrame) -> DataFrame:
    """Providers that share a tax id or NPI, directly or through others, with the claims
    billed under all of them.

    Every number links its providers to the smallest of them, so a number with very many
    providers makes as many links, not pairs.  Claims are added up per billing provider
    before they meet an identity.
    """
    npi = F.nullif(F.trim("providernpi"), F.lit(""))
    numbers = F.array(F.concat(F.lit("tin "), digits_only(F.col("pmtaxid"))),
                      F.concat(F.lit("npi "), npi))
    named = (providers.select("dimproviderkey", F.explode(F.array_compact(numbers)).alias("number")))
    least = named.groupBy("number").agg(F.min("dimproviderkey").alias("least"))
    components = connected_components(
        named.join(least, "number").select("dimproviderkey", "least"))
    identified = (providers.select("dimproviderkey")
                  .join(components, F.col("dimproviderkey") == F.col("node"), "left")
                  .select("dimproviderkey",
                          F.coalesce("component", "dimproviderkey").alias("identity_key")))
    billed = fact.where("factclaimid is not null").groupBy("dimproviderkey").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("billedamount").alias("billed"))
    totals = identified.join(billed, "dimproviderkey", "left").groupBy("identity_key").agg(
        F.count(F.lit(1)).alias("providers"), F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"),
        F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(38,2)").alias("billed_amount"))
    return identified.join(totals, "identity_key").select(
        "dimproviderkey", "identity_key", "providers", "claims", "billed_amount")
