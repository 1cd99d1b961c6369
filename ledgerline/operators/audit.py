"""The delivery audit log: one row per call with request, status and response.

Responses are parsed strictly; a body that is not one JSON value (an HTML error
page, '', a value with text after it) counts as plain text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.literals import ts_literal
from ledgerline.functions.json_text import (array_items, is_json, is_string, members,
                                           success_member, tagged, value_text)

AUDIT_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("request_json", T.StringType()),
    T.StructField("response_status", T.IntegerType()),
    T.StructField("response_json", T.StringType()),
    T.StructField("row_cre_dt", T.TimestampNTZType()),
    T.StructField("row_cre_usr_id", T.StringType()),
])


def is_json_object_text(text: Column) -> Column:
    return text.rlike(r"^\s*\{")


def call_failed(status: Column, response: Column) -> Column:
    """A call fails unless its status is 200 and, when the body is a JSON
    object, its member ``success`` is the JSON value true."""
    object_not_ok = is_json_object_text(response) & is_json(response) & ~success_member(response)
    return F.coalesce(status != 200, F.lit(True)) | F.coalesce(object_not_ok, F.lit(False))


def normalize_body(response: Column) -> Column:
    """Valid JSON unchanged; other text wrapped as ``{"raw": text}``; NULL stays NULL."""
    wrapped = F.to_json(F.struct(response.alias("raw")))
    return (F.when(response.isNull(), F.lit(None).cast("string"))
            .when(is_json(response), response)
            .otherwise(wrapped))


def normalize_responses(audit: DataFrame) -> DataFrame:
    return audit.select("update_id", "response_status",
                        normalize_body(F.col("response_json")).alias("body"))


def classify_outcomes(audit: DataFrame) -> DataFrame:
    return audit.select("update_id", "response_status",
                        call_failed(F.col("response_status"), F.col("response_json"))
                        .alias("failed"))


def failed_record_keys(audit: DataFrame, status: int = 401, field: str = "CONTACTID") -> DataFrame:
    """The first quoted ``field`` value inside the request text of calls with ``status``."""
    pattern = '"' + field + r'"\s*:\s*"([^"]+)"'
    return audit.where(F.col("response_status") == status).select(
        "update_id", "row_cre_dt",
        F.nullif(F.regexp_extract("request_json", pattern, 1), F.lit("")).alias("contactid"))


def audit_status_summary(audit: DataFrame) -> DataFrame:
    failed = call_failed(F.col("response_status"), F.col("response_json"))
    return audit.groupBy(F.to_date("row_cre_dt").alias("day"), "response_status").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("update_id").alias("records"),
        F.count(F.when(F.col("update_id").isNull(), True)).alias("array_calls"),
        F.count(F.when(failed, True)).alias("failed"))


def delivery_status(outbox: DataFrame, audit: DataFrame) -> DataFrame:
    """Per outbox row: calls, latest call time and whether a latest call failed.

    ``max(struct(stamp, failed))`` picks the latest stamp and, among calls tied
    on it, true when any failed -- one partial aggregation per record.
    """
    calls = (audit.where(F.col("update_id").isNotNull())
             .select("update_id", "row_cre_dt",
                     call_failed(F.col("response_status"), F.col("response_json"))
                     .alias("failed"))
             .groupBy("update_id").agg(F.count(F.lit(1)).alias("calls"),
                                       F.max(F.struct("row_cre_dt", "failed")).alias("last")))
    return (outbox.select("update_id", "contactid").join(calls, "update_id", "left")
            .select("update_id", "contactid",
                    F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
                    F.col("last.row_cre_dt").alias("last_call"),
                    F.col("last.failed").alias("last_failed")))


def _string_members(objects: Column, names: Sequence[str]) -> Column:
    """Distinct string values of the named members of tagged objects."""
    found = F.flatten(F.transform(objects, lambda one: F.filter(
        F.array(*[members(one, names)[name] for name in names]), is_string)))
    return F.array_distinct(F.transform(found, value_text))


def error_digest(audit: DataFrame) -> DataFrame:
    """Failed calls and contacts per response status and error code.

    Codes are the members ``errorCode`` and ``statusCode`` of the objects in the response's
    array, or in the array ``errors`` of a response object.  A call counts under each of
    its codes, and under NULL if it has none.
    """
    failed = audit.where(call_failed(F.col("response_status"), F.col("response_json"))).select(
        "response_status", "row_cre_dt", tagged(F.col("request_json")).alias("request"),
        F.when(is_json(F.col("response_json")), tagged(F.col("response_json"))).alias("response"))
    response, request = F.col("response"), F.col("request")
    errors = F.coalesce(array_items(response), array_items(members(response, ["errors"])["errors"]))
    codes = _string_members(errors, ("errorCode", "statusCode"))
    records = F.coalesce(array_items(request), F.array(request))
    calls = failed.select(
        "response_status", "row_cre_dt", _string_members(records, ("CONTACTID",)).alias("contacts"),
        F.explode(F.when(F.size(codes) > 0, codes).otherwise(F.array(F.lit(None).cast("string"))))
        .alias("error_code"))
    # A call is counted at its first contact; one without contacts has a single row.
    return (calls.select("response_status", "error_code", "row_cre_dt",
                         F.posexplode_outer("contacts").alias("at", "contact"))
            .groupBy("response_status", "error_code").agg(
                F.count(F.when(F.coalesce("at", F.lit(0)) == 0, True)).alias("calls"),
                F.count_distinct("contact").alias("contacts"),
                F.min("row_cre_dt").alias("first_call"), F.max("row_cre_dt").alias("last_call")))


def audit_rows(results: DataFrame, user: str, now: dt.datetime | str) -> DataFrame:
    """Delivery results as audit log rows."""
    return results.select(
        F.col("update_id").cast("long"), "request_json",
        F.col("response_status").cast("int"), "response_json",
        ts_literal(now).alias("row_cre_dt"), F.lit(user).alias("row_cre_usr_id"))
