"""Security-scan export landing: raw JSON documents to entity tables.

Each raw row holds one document.  The document is parsed once with
``from_json`` into its feed arrays *as element texts* (so every element keeps
its original member order, and numbers their spelling), ``posexplode`` gives one
row per element, and the promoted keys come from one more ``from_json`` of the
element.  Everything is narrow: no shuffle, so a large document costs one task and
many documents spread over many tasks.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.json_text import (OPTIONS, is_json, is_number, is_string, json_text,
                                           members, tagged, value_text)
from ledgerline.functions.text import base_name


@dataclass(frozen=True)
class Feed:
    """One export feed: file-name prefix, array path, entity table and promoted keys."""
    prefix: str
    path: str
    entity: str
    keys: tuple[str, ...]


# The feeds of a scan export, routed by the start of the file's base name.
# The first two keys of each feed are its primary promoted keys.
FEEDS = (
    Feed("asset-data-full", "assets", "raw_asset", ("asset_id",)),
    Feed("assetGroups-finding-data-full", "assetGroups", "raw_asset_group",
         ("host_id", "asset_group_name")),
    Feed("assets-finding-data-full", "assets", "raw_asset_finding", ("host_id",)),
    Feed("findings-finding-data-full", "findings", "raw_finding", ("finding_key",)),
    Feed("instances-resolved", "instances-resolved", "raw_finding_instance",
         ("instance_key", "finding_key")),
    Feed("justifications", "justifications", "raw_justification",
         ("finding_justification_key", "finding_key")),
    Feed("externalIssues", "externalIssues", "raw_external_issue", ("issue_key", "finding_key")),
    Feed("compliance-findings", "compliance-findings", "raw_compliance_finding",
         ("finding_key",)),
    Feed("compliance-instances", "compliance-instances", "raw_compliance_instance",
         ("instance_key", "finding_key")),
    Feed("teams", "teams", "raw_team",
         ("findings_teams_id", "team_id", "team_name", "host_id", "finding_number", "scan_type",
          "finding_justification_key", "instance_key")),
)


def _unique(values):
    return list(dict.fromkeys(values))


def route(file_name: Column, feeds=FEEDS) -> Column:
    """The entity of a file: the first feed whose name plus '-' starts its base name."""
    name = base_name(file_name)
    expr = None
    for feed in feeds:
        cond = name.startswith(F.lit(feed.prefix + "-"))
        expr = F.when(cond, F.lit(feed.entity)) if expr is None else expr.when(
            cond, F.lit(feed.entity))
    return expr


def _array_schema(paths) -> T.StructType:
    return T.StructType([T.StructField(p, T.ArrayType(T.StringType())) for p in paths])


def _by_entity(entity: Column, feeds, value_of) -> Column:
    expr = None
    for feed in feeds:
        value = value_of(feed)
        if value is None:
            continue
        expr = (F.when(entity == feed.entity, value) if expr is None
                else expr.when(entity == feed.entity, value))
    return expr if expr is not None else F.lit(None)


def elements(raw: DataFrame, feeds=FEEDS) -> DataFrame:
    """One row per array element of each routed document: entity, lineage,
    position, element text and its tagged form.  Missing, null or empty arrays give
    no rows; files matching no feed give none either."""
    paths = _unique(f.path for f in feeds)
    routed = raw.select("file_name", "load_timestamp", route(F.col("file_name"), feeds)
                        .alias("entity"), "payload").where(F.col("entity").isNotNull())
    parsed = routed.select("file_name", "load_timestamp", "entity",
                           F.from_json(tagged(F.col("payload")), _array_schema(paths), OPTIONS)
                           .alias("doc"))
    array = _by_entity(F.col("entity"), feeds, lambda f: F.col("doc")[f.path])
    return (parsed.select("entity", "file_name", "load_timestamp",
                          F.posexplode(array).alias("pos", "tagged"))
            .withColumn("element", json_text(F.col("tagged"))))


def malformed_exports(raw: DataFrame, feeds=FEEDS) -> DataFrame:
    """Documents of known feeds that are not one JSON value, such as cut-off files;
    ``elements`` gives no rows for them."""
    return raw.where(route(F.col("file_name"), feeds).isNotNull()
                     & ~is_json(F.col("payload")))


def _with_members(rows: DataFrame, names) -> DataFrame:
    """Add ``_k``, a struct of the named members as text."""
    found = rows.withColumn("_m", members(F.col("tagged"), names))
    return found.withColumn("_k", F.struct(*[value_text(F.col("_m")[n]).alias(n) for n in names])
                            ).drop("_m", "tagged")


def with_keys(rows: DataFrame, feeds=FEEDS) -> DataFrame:
    """Add every promoted key as text (numbers as JSON text, NULL when missing
    or JSON null) plus ``key_a``/``key_b``, the feed's two primary keys."""
    names = _unique(k for f in feeds for k in f.keys)
    keyed = _with_members(rows, names)
    key_a = _by_entity(F.col("entity"), feeds, lambda f: F.col("_k")[f.keys[0]])
    key_b = _by_entity(F.col("entity"), feeds,
                       lambda f: F.col("_k")[f.keys[1]] if len(f.keys) > 1 else None)
    return keyed.select("*", key_a.cast("string").alias("key_a"),
                        key_b.cast("string").alias("key_b"),
                        *[F.col("_k")[n].alias(n) for n in names]).drop("_k")


def landed_rows(raw: DataFrame, feeds=FEEDS) -> DataFrame:
    return with_keys(elements(raw, feeds), feeds)


def flatten_feed(raw: DataFrame, feed: Feed, extra_members=()) -> DataFrame:
    """The generic flattening step for one feed, with extra members as text."""
    rows = elements(raw, (feed,))
    names = _unique(list(feed.keys) + list(extra_members))
    keyed = _with_members(rows, names)
    return keyed.select("file_name", "load_timestamp", "pos",
                        *[F.col("_k")[n].alias(n) for n in names], "element")


def _member(doc: Column, path: str) -> Column:
    return F.variant_get(doc, '$["' + path + '"]', "variant")


def feed_element_counts(raw: DataFrame, feeds=FEEDS) -> DataFrame:
    """Per raw row: its feed, the state of its array and the element count."""
    entity = route(F.col("file_name"), feeds)
    doc = F.try_parse_json(F.col("payload"))
    rows = raw.select("file_name", "load_timestamp", entity.alias("entity"),
                      doc.alias("_doc"), F.octet_length("payload").cast("long")
                      .alias("payload_bytes"))
    member = _by_entity(F.col("entity"), feeds, lambda f: _member(F.col("_doc"), f.path))
    rows = rows.withColumn("_m", member)
    size = F.array_size(F.try_variant_get(F.col("_m"), "$", "array<variant>"))
    state = (F.when(F.col("_m").isNull(), F.lit("missing"))
             .when(F.is_variant_null(F.col("_m")), F.lit("null"))
             .when(size == 0, F.lit("empty")).otherwise(F.lit("present")))
    return rows.select("file_name", "load_timestamp", "entity", state.alias("array_state"),
                       F.when(state == "present", F.coalesce(size, F.lit(0)))
                       .otherwise(F.lit(0)).cast("int").alias("elements"),
                       "payload_bytes")


def latest_loads(raw: DataFrame, with_payload: bool = True) -> DataFrame:
    """Per file name: latest load stamp, number of loads, whether all loads hold
    the same payload and, on request, the payload of the latest load (greatest
    text on a tie).  Payloads are compared by digest, so that without the last
    column none is shuffled."""
    latest = ["load_timestamp", "payload"] if with_payload else ["load_timestamp"]
    digest = F.sha2("payload", 256)
    return raw.groupBy("file_name").agg(
        F.max(F.struct(*latest)).alias("_l"),
        F.count(F.lit(1)).alias("loads"),
        (F.min(digest) == F.max(digest)).alias("same_payload")).select(
        "file_name", F.col("_l.load_timestamp").alias("load_timestamp"), "loads",
        "same_payload", *(F.col(f"_l.{name}").alias(name) for name in latest[1:]))


# The wide asset table: member name and kind of each of its 49 attributes,
# in table order.  Kinds: text, number (decimal(38,0)), flag (boolean) and
# json (kept as compact JSON).
ASSET_WIDE = (
    ("asset_id", "text"), ("asset_name", "text"), ("asset_type", "text"),
    ("asset_name_secondary", "json"), ("ip_address", "text"), ("ip_address_secondary", "json"),
    ("asset_groups", "json"), ("scan_date", "text"), ("scan_date_timestamp", "number"),
    ("operating_system_name", "text"), ("operating_system_version", "text"),
    ("operating_system_features", "text"), ("mac_address", "text"),
    ("finding_count_critical", "number"), ("finding_count_high", "number"),
    ("finding_count_medium", "number"), ("finding_count_low", "number"),
    ("finding_count_informational", "number"), ("finding_count_pass", "number"),
    ("finding_count_fail", "number"), ("finding_vulnerability_score", "number"),
    ("asset_base_risk_score", "number"), ("asset_public", "flag"), ("asset_criticality", "text"),
    ("asset_data_sensitivity_score", "number"), ("asset_complianced_score", "number"),
    ("asset_criticality_score", "number"), ("image_config", "text"),
    ("image_config_digest", "text"), ("image_manifest", "text"),
    ("image_manifest_digest", "text"), ("image_secondary_registries", "json"),
    ("image_tags", "json"), ("image_registry", "text"), ("image_repo", "text"),
    ("image_distro", "text"), ("image_platform_os", "text"),
    ("image_platform_os_features", "json"), ("image_platform_os_version", "text"),
    ("image_platform_arch", "text"), ("image_platform_arch_features", "json"),
    ("image_platform_arch_variant", "text"), ("active", "flag"), ("business_owners", "json"),
    ("owner_team", "json"), ("support_team", "json"), ("branch", "text"), ("repo_url", "text"),
    ("asset_info", "json"),
)

def _typed(value: Column, kind: str) -> Column:
    """A tagged member as a column of the wide asset table."""
    if kind == "text":
        return value_text(value)
    if kind == "json":
        return json_text(value)
    if kind == "number":
        return F.when(is_number(value), value_text(value).try_cast("decimal(38,0)"))
    # Only the JSON values true and false have no tag and these texts.
    return F.when(value.isin("true", "false"), value == "true")


def widen_assets(raw: DataFrame, feed: Feed = FEEDS[0], spec=ASSET_WIDE) -> DataFrame:
    """One typed row per asset element: text members as text, numbers rounded
    half away from zero to decimal(38,0), JSON booleans, nested parts as
    compact JSON (original member order), and the full element."""
    rows = elements(raw, (feed,))
    staged = rows.withColumn("_m", members(F.col("tagged"), [name for name, _ in spec]))
    return staged.select("file_name", "load_timestamp",
                         *[_typed(F.col("_m")[name], kind).alias(name) for name, kind in spec],
                         F.col("element").alias("full_payload"))


# -- remediation reports ------------------------------------------------------

#: From the most severe on.
SEVERITIES = ("critical", "high", "medium", "low", "informational")

#: Feeds that speak about findings, and the key that tells their elements apart.
FINDING_FEEDS = {"raw_finding": None, "raw_finding_instance": "instance_key",
                 "raw_external_issue": "issue_key",
                 "raw_justification": "finding_justification_key"}


def _current(raw: DataFrame) -> DataFrame:
    return latest_loads(raw).select("file_name", "load_timestamp", "payload")


def finding_summary(raw: DataFrame) -> DataFrame:
    """One row per finding of any feed: whether it is reported, its worst severity, and how
    many different resolved instances, issues and justifications name it.

    Equal elements are reduced to one before a finding's are counted, so a finding with a
    large share of them is spread over many tasks.
    """
    feeds = tuple(f for f in FEEDS if f.entity in FINDING_FEEDS)
    names = ["finding_key", "severity", *filter(None, FINDING_FEEDS.values())]
    rows = elements(_current(raw), feeds).withColumn("_m", members(F.col("tagged"), names))
    rank = F.array_position(F.lit(list(SEVERITIES)), F.lower(value_text(F.col("_m")["severity"])))
    item = _by_entity(F.col("entity"), feeds, lambda f: FINDING_FEEDS[f.entity] and value_text(
        F.col("_m")[FINDING_FEEDS[f.entity]]))
    items = (rows.select("entity", value_text(F.col("_m")["finding_key"]).alias("finding_key"),
                         item.alias("item"),
                         F.when((F.col("entity") == "raw_finding") & (rank > 0), rank).alias("rank"))
             .where(F.col("finding_key").isNotNull())
             .groupBy("finding_key", "entity", "item").agg(F.min("rank").alias("rank")))

    def different(entity: str) -> Column:
        return F.count(F.when(F.col("entity") == entity, F.col("item")))

    return items.groupBy("finding_key").agg(
        F.bool_or(F.col("entity") == "raw_finding").alias("reported"),
        F.try_element_at(F.lit(list(SEVERITIES)), F.min("rank").cast("int")).alias("severity"),
        different("raw_finding_instance").alias("resolved_instances"),
        different("raw_external_issue").alias("issues"),
        different("raw_justification").alias("justifications"))


def exposure_by_team(raw: DataFrame, feed: Feed = FEEDS[0]) -> DataFrame:
    """Assets and findings per owner team, from each asset's latest state."""
    kinds = dict(ASSET_WIDE)
    counts = [f"finding_count_{severity}" for severity in SEVERITIES]
    names = ["asset_id", "owner_team", "asset_public", *counts]
    rows = elements(_current(raw), (feed,)).withColumn("_m", members(F.col("tagged"), names))
    team = members(F.col("_m")["owner_team"], ["name"])["name"]
    states = rows.select(
        value_text(F.col("_m")["asset_id"]).alias("asset_id"),
        F.struct("load_timestamp", "file_name", "pos", F.struct(
            F.when(is_string(team), value_text(team)).alias("team"),
            *[_typed(F.col("_m")[name], kinds[name]).alias(name) for name in names[2:]])
            .alias("asset")).alias("state"))
    latest = (states.where(F.col("asset_id").isNotNull()).groupBy("asset_id")
              .agg(F.max("state").alias("state")).select("state.asset.*"))
    return latest.groupBy("team").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count(F.when(F.col("asset_public"), True)).alias("public_assets"),
        *[F.coalesce(F.sum(count), F.lit(0)).cast("decimal(38,0)").alias(severity)
          for count, severity in zip(counts, SEVERITIES, strict=True)])
