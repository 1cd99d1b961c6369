"""Claim finder jobs over the claims mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import claims as ops
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import read_table

RESULTS = "claim_finder_results"


def clean_tax_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every provider's tax id reduced to digits."""
    return ops.clean_tax_id(read_table(spark, tables_dir, "dim_provider"))


def explode_provider_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim-role rows for roles whose provider exists."""
    return ops.explode_provider_roles(read_table(spark, tables_dir, "fact_claim"),
                                      read_table(spark, tables_dir, "dim_provider"))


def provider_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which provider records are one provider, and what is billed under all of them."""
    return ops.provider_identities(read_table(spark, tables_dir, "dim_provider"),
                                   read_table(spark, tables_dir, "fact_claim"))


def dated_claims(fact: DataFrame, dates: DataFrame, providers: DataFrame, clients: DataFrame,
                 now: dt.datetime | str) -> DataFrame:
    return ops.resolve_transaction_date(ops.enrich_claims(fact, dates, providers, clients), now)


def claim_finder_job(store: TableStore, fact: DataFrame, dates: DataFrame, providers: DataFrame,
                     clients: DataFrame, registry: DataFrame, source_systems: DataFrame,
                     npi: str | None, tin: str | None, min_date: dt.date | str,
                     now: dt.datetime | str, results: str = RESULTS) -> DataFrame:
    """Find a provider's claims and replace the results table with them."""
    claims = dated_claims(fact, dates, providers, clients, now)
    found = ops.find_provider_claims(claims, providers, registry, source_systems, npi, tin,
                                     min_date)
    store.replace(results, found)
    return store.read(results)


def claims_by_tax_id_report(fact: DataFrame, dates: DataFrame, providers: DataFrame,
                            clients: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Claim counts and date ranges for every billing tax id and role."""
    roles = ops.explode_provider_roles(fact, providers)
    when = dated_claims(fact, dates, providers, clients, now).select(
        "factclaimid", "transaction_date")
    return ops.claims_by_tax_id(roles.join(when, "factclaimid", "inner"))
