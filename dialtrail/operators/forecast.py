"""Expected calls per site and clock hour of the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtrail.functions.time import as_date, day_start
from dialtrail.operators.callers import one_row_per_contact

HALF_LIFE_DAYS = 28
SITE_HOUR_DAYS = 14
"""Days of observation that a site's count per clock hour must outweigh against all sites' daily curve."""
WEEK_HOUR_WEEKS = 8
"""Weeks that a site's count per hour of the week must outweigh against its own daily curve."""


def forecast_call_volume(calls: DataFrame, first_day: str | dt.date) -> DataFrame:
    """The mean number of calls to expect in each hour of seven days from ``first_day``, for every site called before.

    Days count less the older they are, by half every ``HALF_LIFE_DAYS``; a day without any stored call was not loaded
    and counts nowhere. The hour of the week is drawn towards the site's usual day, and that towards the daily curve of
    all sites, so a site with few calls still gets a sensible curve. Only calls before ``first_day`` are read.
    """
    start = as_date(first_day)
    learned = one_row_per_contact(calls.where((F.col("call_ts") < day_start(start)) & F.col("site_id").isNotNull()), "call_ts", "call_day", "site_id")
    weight = F.pow(F.lit(0.5), (F.datediff(F.lit(start), "call_day") - 1) / HALF_LIFE_DAYS)
    per_day = learned.groupBy("site_id", "call_day", F.hour("call_ts").alias("clock")).count()
    seen = per_day.withColumns({"weekday": F.weekday("call_day"), "weight": weight})
    per_hour = seen.groupBy("site_id", "weekday", "clock").agg(F.sum(F.col("count") * F.col("weight")).alias("calls"))

    observed = seen.select("call_day", "weekday", "weight").distinct().groupBy("weekday").agg(F.sum("weight").alias("days"))
    observed = observed.withColumn("all_days", F.sum("days").over(Window.partitionBy(F.lit(1))))
    curve = per_hour.groupBy("clock").agg(F.sum("calls").alias("clock_calls"))
    curve = curve.select("clock", (F.col("clock_calls") / F.sum("clock_calls").over(Window.partitionBy(F.lit(1)))).alias("share"))

    hours = F.sequence(day_start(start), day_start(start + dt.timedelta(days=7)) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    week = per_hour.select("site_id").distinct().select("site_id", F.explode(hours).alias("hour"))
    week = week.withColumns({"weekday": F.weekday("hour"), "clock": F.hour("hour")})
    known = week.join(per_hour, ["site_id", "weekday", "clock"], "left").join(observed, "weekday", "left").join(curve, "clock", "left")
    known = known.na.fill(0.0, ["calls", "days", "share"]).withColumn("all_days", F.max("all_days").over(Window.partitionBy("site_id")))

    site, site_clock = Window.partitionBy("site_id"), Window.partitionBy("site_id", "clock")
    daily = F.sum("calls").over(site) / F.col("all_days")
    usual = (F.sum("calls").over(site_clock) + SITE_HOUR_DAYS * daily * F.col("share")) / (F.col("all_days") + SITE_HOUR_DAYS)
    expected = (F.col("calls") + WEEK_HOUR_WEEKS * usual) / (F.col("days") + WEEK_HOUR_WEEKS)
    return known.select("site_id", "hour", expected.alias("expected_calls"))
