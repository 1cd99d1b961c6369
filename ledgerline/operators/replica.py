"""Apply accepted deliveries to the local copy of the CRM's contacts.

Calls are numbered in the order they are replayed.  Of every attribute only the last
value sent to a contact matters, so one aggregation per contact replays all its calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json_text import array_items, is_json, is_string, members, tagged, value_text
from ledgerline.functions.numbering import with_row_number
from ledgerline.operators.audit import call_failed
from ledgerline.operators.changes import CONTACT_FIELDS


def _member(name: str) -> str:
    return name.upper()


def accepted_values(audit: DataFrame) -> DataFrame:
    """Per contact of an accepted request: ``records`` sent and the last value of each
    attribute, NULL for one that was never sent.

    Requests are one record or an array of them; other texts are left out.  NULL members
    count as not sent.
    """
    accepted = audit.where(~call_failed(F.col("response_status"), F.col("response_json"))
                           & is_json(F.col("request_json")))
    calls = with_row_number(
        accepted.select("row_cre_dt", "update_id", "request_json"),
        [F.col("row_cre_dt").asc_nulls_first(), F.col("update_id").asc_nulls_first(),
         F.col("request_json").asc()], "call")
    request = tagged(F.col("request_json"))
    names = ["CONTACTID", *[_member(p.output) for p in CONTACT_FIELDS]]
    records = (calls.select("call", F.posexplode(F.coalesce(array_items(request),
                                                            F.array(request))))
               .select("call", "pos", members(F.col("col"), names).alias("sent"))
               .where(is_string(F.col("sent.CONTACTID"))))

    def last(name: str) -> Column:
        value = value_text(F.col("sent")[_member(name)])
        return F.max(F.when(value.isNotNull(), F.struct("call", "pos", value.alias("value"))))

    return (records.groupBy(value_text(F.col("sent.CONTACTID")).alias("contactid"))
            .agg(F.count(F.lit(1)).alias("records"),
                 *[last(p.output)["value"].alias(p.output) for p in CONTACT_FIELDS]))


def refreshed_contacts(replica: DataFrame, sent: DataFrame) -> DataFrame:
    """The replica with the last values sent, and ``records`` applied to each contact."""
    joined = replica.join(sent, F.col("id") == F.col("contactid"), "left")
    new = {p.replica: F.coalesce(p.output, p.replica) for p in CONTACT_FIELDS}
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in replica.columns],
                         F.coalesce("records", F.lit(0)).alias("records"))
