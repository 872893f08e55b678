"""Audits of the landed feed: rejects, late records, schema drift, JSON checks and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtrail.functions.json import duplicate_keys_allowed, json_text_reason, to_json_keep_nulls
from dialtrail.functions.time import parse_call_time
from dialtrail.operators.conform import with_reasons
from dialtrail.schema import CALL_FIELD_NAMES


def rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be stored, each with every reason, its id and time as given.

    A record is rejected when it breaks a type rule or, with a parseable time,
    belongs to another day than the one requested.
    """
    checked = with_reasons(records, check_day=True)
    return checked.where(F.size("reasons") > 0).select(
        "response_id", "position", "request_day", F.col("id").alias("raw_id"), "call_date", "reasons"
    )


def late_records(records: DataFrame) -> DataFrame:
    """Records whose parseable call time falls on another day than the one requested."""
    ts = parse_call_time("call_date")
    timed = records.withColumn("call_day", F.to_date(ts)).where(F.col("call_day").isNotNull())
    late = timed.where(F.col("call_day") != F.col("request_day"))
    return late.select(
        "response_id",
        F.col("id").alias("raw_id"),
        "call_date",
        "request_day",
        "call_day",
        F.datediff("request_day", "call_day").cast("int").alias("days_late"),
        F.col("received_at").alias("landed_at"),
    )


def schema_drift(raw_records: DataFrame) -> DataFrame:
    """Per request day, how many records carry each unknown key or lack each declared field.

    Keys compare by exact name. A key present with a null value is not missing.
    """
    declared = F.array(*[F.lit(n) for n in CALL_FIELD_NAMES])
    keyed = raw_records.select("request_day", F.json_object_keys("record_json").alias("keys"))
    unknown = keyed.select("request_day", F.explode(F.array_distinct(F.array_except("keys", declared))).alias("field")).withColumn(
        "kind", F.lit("unknown")
    )
    missing = keyed.select("request_day", F.explode(F.array_except(declared, F.coalesce("keys", F.array().cast("array<string>")))).alias("field")).withColumn(
        "kind", F.lit("missing")
    )
    return unknown.unionByName(missing).groupBy("request_day", "field", "kind").agg(F.count(F.lit(1)).alias("records"))


def feed_vs_stored(conformed: DataFrame, calls: DataFrame) -> DataFrame:
    """Per day present in both the feed and the table: contact ids on one side only."""
    fed = conformed.where(F.col("call_day") == F.col("request_day")).select(F.col("call_day").alias("day"), "id").distinct()
    feed_ids = fed.where(F.col("id").isNotNull())
    stored_ids = calls.where(F.col("call_day").isNotNull()).select(F.col("call_day").alias("day"), "id")
    feed_days = fed.select("day").distinct()
    stored_days = stored_ids.select("day").distinct()
    both = feed_days.join(stored_days, "day")
    feed_side = feed_ids.join(both, "day", "left_semi")
    stored_side = stored_ids.where(F.col("id").isNotNull()).join(both, "day", "left_semi").distinct()
    feed_only = feed_side.join(stored_side, ["day", "id"], "left_anti").withColumn("side", F.lit("feed_only"))
    stored_only = stored_side.join(feed_side, ["day", "id"], "left_anti").withColumn("side", F.lit("stored_only"))
    return feed_only.unionByName(stored_only).select("day", "id", "side")


def encode_json_fields(records: DataFrame) -> DataFrame:
    """Link and tag arrays as JSON text that keeps null elements, and both in one object."""
    links = F.struct(F.col("file_link").alias("file_link"), F.col("tags").alias("tags"))
    return records.select(
        "response_id",
        "id",
        to_json_keep_nulls(F.col("file_link")).alias("file_link_json"),
        to_json_keep_nulls(F.col("tags")).alias("tags_json"),
        to_json_keep_nulls(links).alias("links_json"),
    )


def audit_json(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Per distinct response, whether its body is one valid JSON value, and why not.

    The check runs on every landed row; copies are folded afterwards on the
    narrow result, so response bodies are never shuffled.
    """
    with duplicate_keys_allowed(spark):
        reason = json_text_reason("body")
        checked = responses.select("response_id", reason.alias("reason"))
    folded = checked.groupBy("response_id").agg(F.any_value("reason", ignoreNulls=False).alias("reason"))
    return folded.select("response_id", F.col("reason").isNull().alias("valid"), "reason")
