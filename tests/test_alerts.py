"""Alert contents worked out by hand; all ids and amounts are made up for the test."""

import datetime as dt

from ledgerline.operators import alerts


def test_alert_joins_the_banks_of_a_provider(spark):
    enrollment = [("Active", "Card", dt.date(2025, 1, 2))]
    profile = spark.createDataFrame(
        [("5_2025-07", 50, bank, enrollment, "2", "1", "3.50", "2025-07") for bank in (8, 7)]
        + [(None, 60, None, enrollment, "1", "0", "0.00", None)],
        "group_id string, hb_provider_id long, hb_bank_id long, "
        "enrollment array<struct<status:string,product:string,lastmodified:date>>, "
        "distinct_acceptors string, declines string, settled_amount string, "
        "last_report_month string")
    alert, = alerts.build_alerts(alerts.alert_arrays(profile), alerts.VCC_REVIEW_RULE,
                                 "2026-01-01 00:00:00").collect()
    assert alert.id == "EXT-PMT-0002_5_2025-07"
    assert [tuple(r) for r in alert.references] == [
        ("BANK_ACCOUNT", None, 7), ("BANK_ACCOUNT", None, 8),
        ("PROVIDER", 50, None), ("PROVIDER", 50, None)]
    assert [tuple(i) for i in alert.other_info] == [
        ("DISTINCT VCC ACCEPTORS", "2"), ("LAST EML REPORT DATE", "2025-07"),
        ("PRODUCT ENROLLMENT",
         '[{"STATUS":"Active","PRODUCT":"Card","LASTMODIFIED":"2025-01-02"}]'),
        ("PROVIDER TOTAL SETTLEMENT AMOUNT", "3.50"), ("TOTAL DECLINES", "1")]
