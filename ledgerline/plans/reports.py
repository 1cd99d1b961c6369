"""Report jobs: the monthly control-total report and its notification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerline.operators import reports as ops
from ledgerline.sources.files import export_report_csv
from ledgerline.sources.store import TableStore

REPORT_SUBJECT = "Card activity control totals"


def control_total_report_job(store: TableStore, txns: DataFrame, recipients: DataFrame,
                             now: dt.datetime | str, table_label: str = "vcc_activity"):
    """Monthly totals as a CSV attachment (header always, UTF-8 with BOM), the
    deduplicated recipient list and the notification text.

    Returns (grid, recipients, summary).
    """
    store.replace("control_totals", ops.control_totals(txns, table_label))
    grid = store.read("control_totals")
    summary = ops.report_summary(grid.count(), REPORT_SUBJECT, now, "control_totals")
    export_report_csv(grid, f"{store.root}/attachment")
    unique = ops.explode_recipients(recipients, "grp_name", "email_list")
    return grid, unique, summary
