"""Account sync: diff the warehouse accounts against the CRM replica and queue them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import changes
from ledgerline.operators.outbox import DEFAULT_USER, enqueue
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import read_table

ACCOUNT_OUTBOX = "account_outbox"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "company_matrix"), read_table(spark, tables_dir,
                                                                         "crm_account")


def account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevant accounts that differ from the replica in any of fifteen fields."""
    return changes.account_changes(*_inputs(spark, tables_dir))


def account_deactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts the warehouse switched off that the CRM still marks relevant."""
    return changes.account_deactivations(*_inputs(spark, tables_dir))


def reconcile_account_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts to deactivate or activate, with both flags as stored."""
    return changes.reconcile_flags(*_inputs(spark, tables_dir))


def account_drift_by_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapped attribute, how many relevant matched accounts differ."""
    companies, accounts = _inputs(spark, tables_dir)
    joined = changes.changed_accounts_joined(companies, accounts)
    return changes.attribute_drift(joined, changes.ACCOUNT_FIELDS)


def account_sync_enqueue_job(store: TableStore, companies: DataFrame, accounts: DataFrame,
                             now: dt.datetime | str, user: str = DEFAULT_USER,
                             outbox: str = ACCOUNT_OUTBOX) -> DataFrame:
    """Queue changed and deactivated accounts in the account outbox.

    Ids continue after the outbox's largest id (from 1 when empty), in account
    id order.  Returns the appended rows.
    """
    records = changes.account_sync_records(companies, accounts)
    return enqueue(store, outbox, records, changes.ACCOUNT_OUTPUT, user=user, now=now)
