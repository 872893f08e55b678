"""Jobs for the ad networks: labels recovered from landing pages, and sales reported back under their clicks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtrail.operators.ad_clicks import AD_LABELS, CLICK_KINDS, click_conversions, recovered_labels, unreported_sales
from dialtrail.operators.filters import on_days
from dialtrail.plans.warehouse import Warehouse
from dialtrail.sinks.store import materialise, record_counts, replace_days
from dialtrail.sources.tables import read_calls


def recover_ad_labels(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fill in ad labels missing from stored calls, write the days that change, and return the calls that gained a label."""
    warehouse = warehouse or Warehouse.fresh(spark, "recover_ad_labels")
    calls = read_calls(spark, root)
    gained = materialise(recovered_labels(calls))
    changed = {row["call_day"]: row["count"] for row in gained.groupBy("call_day").count().collect()}
    if changed:
        others = calls.where(on_days(changed)).join(gained.select("call_key"), "call_key", "left_anti")
        replace_days(materialise(others.unionByName(gained.drop("filled"))), changed, warehouse.calls)
    record_counts(spark, warehouse.audit, "recover_ad_labels", None, {"calls_labelled": sum(changed.values())})
    return gained.select("call_key", *AD_LABELS, "filled")


def export_click_conversions(
    spark: SparkSession, root: str, lookback: dt.timedelta = dt.timedelta(days=90), warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one CSV upload set per kind of click, and the sales in none of them with the reason; return the conversions."""
    warehouse = warehouse or Warehouse.fresh(spark, "export_click_conversions")
    calls = read_calls(spark, root)
    conversions = materialise(click_conversions(calls, lookback))
    for kind in CLICK_KINDS:
        upload = conversions.where(F.col("click_kind") == kind).drop("click_kind")
        upload.write.mode("overwrite").option("header", True).csv(warehouse.path(f"conversions_{kind}"))
    unreported_sales(calls, conversions).write.mode("overwrite").parquet(warehouse.path("unreported_sales"))
    return conversions
