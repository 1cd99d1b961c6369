"""Change detection: warehouse desired state against the CRM replica.

A record is *changed* when any mapped attribute differs as text from the
replica's copy, with NULL and '' counted equal and everything else (case,
spaces, accents) compared exactly.  Records missing from the replica are never
emitted: the sync only updates records the CRM already has.

All comparisons happen in one pass over one join: the seventeen contact fields
(or fifteen account fields) are OR-ed in a single filter, and the flag values
are matched with ``isin`` rather than one join per flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import as_text, differs_as_text


@dataclass(frozen=True)
class FieldPair:
    """One mapped attribute: warehouse column, replica column, outbox column."""
    desired: str
    replica: str
    output: str


def _suffixed(names: Sequence[str], renames: dict[str, tuple[str, str]] | None = None):
    renames = renames or {}
    pairs = []
    for name in names:
        replica, output = renames.get(name, (f"{name}__c", name))
        pairs.append(FieldPair(name, replica, output))
    return tuple(pairs)


# The fifteen account attributes of the sync, in outbox column order; the
# website lives in the replica's analytics field.
ACCOUNT_FIELDS = _suffixed(
    ["mkt_website", "mkt_enrichment_id", "mkt_account_parent_vert", "mkt_account_vert",
     "mkt_relevant", "mkt_segmentation_1", "mkt_segmentation_2", "mkt_segmentation_3",
     "mkt_segmentation_4", "mkt_prediction_1", "mkt_prediction_2", "mkt_prediction_3",
     "mkt_prediction_4", "mkt_csat", "mkt_nps"],
    {"mkt_website": ("mkt_analytics_website__c", "mkt_analytics_website")})

# The seventeen contact attributes of the sync, in outbox column order; the
# enrichment id is called mkt_enrichment_id_c in staging and the outbox.
CONTACT_FIELDS = _suffixed(
    ["mkt_email", "mkt_title", "mkt_title_hierarchy", "mkt_management_hierarchy",
     "mkt_job_function", "mkt_department", "mkt_decision_type", "mkt_enrichment_id",
     "mkt_segmentation_a", "mkt_segmentation_b", "mkt_segmentation_c", "mkt_segmentation_d",
     "mkt_prediction_a", "mkt_prediction_b", "mkt_prediction_c", "mkt_prediction_d",
     "mkt_primary_contact"],
    {"mkt_enrichment_id": ("mkt_enrichment_id__c", "mkt_enrichment_id_c")})

ACCOUNT_OUTPUT = ["salesforceaccountid"] + [p.output for p in ACCOUNT_FIELDS]
CONTACT_OUTPUT = ["salesforceaccountid", "contactid"] + [p.output for p in CONTACT_FIELDS]


def desired_text(df: DataFrame, pair: FieldPair) -> Column:
    """The warehouse value of ``pair`` as the text the CRM would hold."""
    return as_text(F.col(pair.desired), df.schema[pair.desired].dataType)


def any_field_differs(df: DataFrame, pairs: Sequence[FieldPair]) -> Column:
    cond = F.lit(False)
    for pair in pairs:
        cond = cond | differs_as_text(desired_text(df, pair), F.col(pair.replica))
    return cond


def output_fields(df: DataFrame, pairs: Sequence[FieldPair]) -> list[Column]:
    """The warehouse values as outbox text columns.

    A column that keeps its name and type is passed through without an alias:
    every alias multiplies the constraints Catalyst derives from the wide
    difference filter, which grows exponentially with aliased columns.
    """
    cols = []
    for p in pairs:
        keep = (isinstance(df.schema[p.desired].dataType, T.StringType)
                and p.output == p.desired)
        cols.append(F.col(p.desired) if keep else desired_text(df, p).alias(p.output))
    return cols


# -- accounts -----------------------------------------------------------------

def _account_join(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    replica_cols = ["id"] + [p.replica for p in ACCOUNT_FIELDS]
    desired_cols = ["company_id"] + [p.desired for p in ACCOUNT_FIELDS]
    return companies.select(*desired_cols).join(
        accounts.select(*replica_cols), F.col("company_id") == F.col("id"), "inner")


def changed_accounts_joined(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Matched accounts flagged relevant ('1' exactly), before the difference filter."""
    return _account_join(companies.where(F.col("mkt_relevant") == "1"), accounts)


def account_changes(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Relevant accounts whose attributes differ from the replica in any mapped field."""
    joined = changed_accounts_joined(companies, accounts)
    return (joined.where(any_field_differs(joined, ACCOUNT_FIELDS))
            .select(F.col("company_id").alias("salesforceaccountid"),
                    *output_fields(joined, ACCOUNT_FIELDS))
            .distinct())


def account_deactivations(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts marked '0' in the warehouse while the replica (NULL read as '0') says '1'.

    A NULL or '' warehouse flag is never emitted.
    """
    joined = _account_join(companies.where(F.col("mkt_relevant") == "0"), accounts)
    return (joined.where(F.coalesce(F.col("mkt_relevant__c"), F.lit("0")) == "1")
            .select(F.col("company_id").alias("salesforceaccountid"),
                    *output_fields(joined, ACCOUNT_FIELDS))
            .distinct())


def account_sync_records(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Changed accounts plus deactivations, each distinct record once."""
    return account_changes(companies, accounts).unionByName(
        account_deactivations(companies, accounts)).distinct()


def reconcile_flags(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts whose relevance flags disagree: 'deactivate' (warehouse 0, CRM 1)
    or 'activate' (warehouse 1, CRM 0).  NULL counts as '0' on both sides."""
    joined = accounts.select("id", "mkt_relevant__c").join(
        companies.select("company_id", "mkt_relevant"),
        F.col("id") == F.col("company_id"), "inner")
    desired = F.coalesce(F.col("mkt_relevant"), F.lit("0"))
    replica = F.coalesce(F.col("mkt_relevant__c"), F.lit("0"))
    action = (F.when((desired == "0") & (replica == "1"), F.lit("deactivate"))
              .when((desired == "1") & (replica == "0"), F.lit("activate")))
    return (joined.select("id", "mkt_relevant__c", "mkt_relevant", action.alias("action"))
            .where(F.col("action").isNotNull()))


def attribute_drift(joined: DataFrame, pairs: Sequence[FieldPair],
                    with_share: bool = False) -> DataFrame:
    """Per mapped attribute, how many joined rows differ; one aggregation pass.

    The single-row aggregate is unpivoted into one row per attribute, so
    attributes without differences still appear.
    """
    aggs = [F.count(F.lit(1)).alias("matched")]
    for i, pair in enumerate(pairs):
        differs = differs_as_text(desired_text(joined, pair), F.col(pair.replica))
        aggs.append(F.count(F.when(differs, True)).alias(f"d{i}"))
    totals = joined.agg(*aggs)
    stacked = totals.select(
        F.col("matched"),
        F.explode(F.array(*[F.struct(F.lit(p.desired).alias("attribute"),
                                     F.col(f"d{i}").alias("differing"))
                            for i, p in enumerate(pairs)])).alias("a"))
    out = stacked.select(F.col("a.attribute").alias("attribute"),
                         F.col("a.differing").cast("long").alias("differing"),
                         F.col("matched").cast("long").alias("matched"))
    if with_share:
        out = out.withColumn(
            "share", F.when(F.col("matched") == 0, F.lit(0.0))
            .otherwise(F.col("differing") / F.col("matched")).cast("double"))
    return out


# -- contacts -----------------------------------------------------------------

def contact_join(contacts: DataFrame, companies: DataFrame, replica: DataFrame,
                 flags: Sequence[str] | None = ("1", "0"),
                 pairs: Sequence[FieldPair] = CONTACT_FIELDS, keep_flag: bool = False) -> DataFrame:
    """Contacts of accounts whose flag is one of ``flags`` (None: of all accounts), matched
    to their replica row.

    The company side only filters (and optionally carries the flag), so it is a
    semi join unless the flag is needed.  Contacts and replica meet on the
    contact id, which spreads evenly; the skewed account key only meets the
    (much smaller) company table, where adaptive execution broadcasts or splits it.
    """
    if flags is not None:
        companies = companies.where(F.col("mkt_relevant").isin(*flags))
    flagged = companies.select("company_id", F.col("mkt_relevant").alias("account_flag"))
    desired_cols = ["sf_contactid", "sf_contact_account_id", "sf_contact_create_date"] + [
        p.desired for p in pairs]
    base = contacts.select(*desired_cols)
    if keep_flag:
        base = base.join(flagged, F.col("sf_contact_account_id") == F.col("company_id"),
                         "inner").drop("company_id")
    else:
        base = base.join(flagged, F.col("sf_contact_account_id") == F.col("company_id"),
                         "left_semi")
    replica_cols = replica.select("id", *[p.replica for p in pairs])
    return base.join(replica_cols, F.col("sf_contactid") == F.col("id"), "inner")


def contact_records(joined: DataFrame, pairs: Sequence[FieldPair] = CONTACT_FIELDS) -> DataFrame:
    return joined.select(F.col("sf_contact_account_id").alias("salesforceaccountid"),
                         F.col("sf_contactid").alias("contactid"),
                         *output_fields(joined, pairs))


def contact_changes(contacts: DataFrame, companies: DataFrame, replica: DataFrame,
                    flags: Sequence[str] | None = ("1", "0"),
                    compare: Sequence[FieldPair] = CONTACT_FIELDS) -> DataFrame:
    """Contacts of flagged accounts (``flags`` None: of all accounts) whose compared
    attributes differ from the replica.

    ``compare`` picks the fields diffed (all seventeen, or e.g. email only);
    the output always carries all seventeen.  Exact repeats collapse to one row.
    """
    joined = contact_join(contacts, companies, replica, flags, CONTACT_FIELDS)
    return (joined.where(any_field_differs(joined, compare))
            .transform(contact_records).distinct())


def contact_email_changes(contacts: DataFrame, companies: DataFrame, replica: DataFrame,
                          flags: Sequence[str] = ("1", "0")) -> DataFrame:
    """Email-only diff, reporting both emails as stored."""
    email = [p for p in CONTACT_FIELDS if p.desired == "mkt_email"]
    joined = contact_join(contacts, companies, replica, flags, email)
    return (joined.where(any_field_differs(joined, email))
            .select(F.col("sf_contact_account_id").alias("salesforceaccountid"),
                    F.col("sf_contactid").alias("contactid"), "mkt_email", "mkt_email__c")
            .distinct())


def contact_drift(contacts: DataFrame, companies: DataFrame, replica: DataFrame,
                  flags: Sequence[str] = ("1", "0")) -> DataFrame:
    """Per contact attribute, matched contacts that differ, after removing exact
    repeated warehouse rows."""
    joined = contact_join(contacts.distinct(), companies, replica, flags)
    return attribute_drift(joined, CONTACT_FIELDS, with_share=True)


def month_window(ts: Column, start_month: str, end_month: str) -> Column:
    """``start_month <= yyyy-MM(ts) <= end_month``, written as a timestamp range
    so it reaches the Parquet scan.  A NULL stamp is outside."""
    start = F.to_timestamp_ntz(F.lit(f"{start_month}-01 00:00:00"))
    end = F.to_timestamp_ntz(F.lit(f"{end_month}-01 00:00:00")) + F.expr("INTERVAL 1 MONTH")
    return (ts >= start) & (ts < end)


def contact_backfill(contacts: DataFrame, companies: DataFrame, replica: DataFrame,
                     start_month: str | None, end_month: str | None) -> DataFrame:
    """Contacts created in an inclusive month window: diffed contacts of relevant
    ('1') accounts plus, undiffed, every replica-matched contact of non-relevant
    ('0') accounts.  The window is optional."""
    if start_month and end_month:
        contacts = contacts.where(month_window(F.col("sf_contact_create_date"),
                                               start_month, end_month))
    joined = contact_join(contacts, companies, replica, ("1", "0"), keep_flag=True)
    relevant = (joined.where((F.col("account_flag") == "1")
                             & any_field_differs(joined, CONTACT_FIELDS))
                .transform(contact_records))
    inactive = joined.where(F.col("account_flag") == "0").transform(contact_records)
    return relevant.unionByName(inactive).distinct()


def seed_by_key_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """All rows of the ``n`` smallest distinct keys (a bounded top-n, then a semi join)."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
    return df.join(F.broadcast(keys), key, "left_semi")


def warehouse_contact_records(contacts: DataFrame) -> DataFrame:
    """Warehouse contact rows in outbox shape, without diffing."""
    return contacts.select(F.col("sf_contact_account_id").alias("salesforceaccountid"),
                           F.col("sf_contactid").alias("contactid"),
                           *output_fields(contacts, CONTACT_FIELDS))


# -- coverage -----------------------------------------------------------------

def contact_coverage(contacts: DataFrame, companies: DataFrame, replica: DataFrame) -> DataFrame:
    """Every contact of the warehouse or the CRM with the first outcome that applies.

    A contact with several warehouse rows counts as matched or flagged if any row is.
    Warehouse rows are reduced to one per contact before they meet the CRM's.
    """
    accounts = companies.select("company_id", F.col("mkt_relevant").isin("1", "0").alias("flagged"))
    known = (contacts.select("sf_contactid", "sf_contact_account_id")
             .join(accounts, F.col("sf_contact_account_id") == F.col("company_id"), "left")
             .groupBy(F.col("sf_contactid").alias("contactid"))
             .agg(F.bool_or(F.col("company_id").isNotNull()).alias("matched"),
                  F.coalesce(F.bool_or("flagged"), F.lit(False)).alias("flagged")))
    changed = (contact_changes(contacts, companies, replica).select("contactid").distinct()
               .withColumn("changed", F.lit(True)))
    crm = replica.select(F.col("id").alias("contactid"), F.col("isdeleted").alias("crm_deleted"),
                         F.lit(True).alias("in_crm"))
    outcome = (F.when(F.col("matched").isNull(), "crm_only")
               .when(F.col("in_crm").isNull(), "not_in_crm")
               .when(~F.col("matched"), "no_account")
               .when(~F.col("flagged"), "other_flag")
               .when(F.col("changed"), "changed").otherwise("in_sync"))
    return (known.join(crm, "contactid", "full").join(changed, "contactid", "left")
            .select("contactid", outcome.alias("outcome"), "crm_deleted"))
