"""Ad labels and clicks of stored calls: filling labels from landing pages, and the click behind each sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtrail.functions.time import parse_call_time, wall_seconds
from dialtrail.functions.urls import query_parameters, query_value
from dialtrail.operators.callers import one_row_per_contact
from dialtrail.operators.reports import money_amount
from dialtrail.operators.sales import CONTACTS_SQL

AD_LABELS = ("utm_campaign", "utm_content", "utm_medium", "utm_source", "utm_term", "gclid", "yclid")
CLICK_KINDS = ("gclid", "yclid")
BUCKET_SECONDS = 86400


def _missing(label: str) -> Column:
    return F.coalesce(F.col(label) == "", F.lit(True))


def recovered_labels(calls: DataFrame) -> DataFrame:
    """The calls that gain an ad label from their landing page's address, with all their columns and ``filled``.

    A label that is NULL or empty takes the first non-empty value of the parameter of its name; others stay.
    """
    lacking = calls.where(F.contains("page_url", F.lit("?")) & F.array_contains(F.array(*map(_missing, AD_LABELS)), True))
    given = lacking.withColumn("_given", query_parameters("page_url"))
    given = given.withColumns({f"_{label}": F.when(_missing(label), query_value("_given", label)) for label in AD_LABELS})
    names = F.array(*(F.when(F.col(f"_{label}").isNotNull(), F.lit(label)) for label in AD_LABELS))
    filled = given.withColumns({"filled": F.array_compact(names), **{label: F.coalesce(f"_{label}", label) for label in AD_LABELS}})
    return filled.where(F.size("filled") > 0).drop("_given", *(f"_{label}" for label in AD_LABELS))


def _sale_facts(calls: DataFrame) -> DataFrame:
    """One row per contact with its time in seconds and, for sales, amount and sale time."""
    contacts = one_row_per_contact(calls, "call_ts", "numa", "sale_cost", "sale_date", *CLICK_KINDS)
    return contacts.withColumns(
        {
            "t": wall_seconds("call_ts").cast("long"),
            "amount": money_amount(F.col("sale_cost")),
            "conversion_time": parse_call_time("sale_date"),
        }
    )


def click_conversions(calls: DataFrame, lookback: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """One row for each sale and kind of click: the buyer's latest click in the ``lookback`` before the sale's call.

    A sale's own click comes first; otherwise the latest call of the same number counts, and of several at one time
    the one with the greatest ``call_key``. The latest click is carried along within each day of a number
    and from day to day, so no calls are paired and a number with very many calls is spread over many tasks.
    """
    facts = _sale_facts(calls).where("call_ts is not null")
    sale = F.col("amount").isNotNull() & F.col("conversion_time").isNotNull()
    click = lambda kind: F.when(F.col(kind) != "", F.struct("t", "call_key", F.col(kind).alias("click_id")))
    marks = facts.select("call_key", "numa", "t", "amount", "conversion_time", sale.alias("sale"), *(click(k).alias(k) for k in CLICK_KINDS))
    marks = marks.where(" or ".join(["sale", *(f"{k} is not null" for k in CLICK_KINDS)]))
    marks = marks.withColumn("day", F.floor(F.col("t") / BUCKET_SECONDS))

    known = marks.where("numa <> ''")
    so_far = Window.partitionBy("numa", "day").orderBy("t")
    before = Window.partitionBy("numa").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = known.groupBy("numa", "day").agg(*(F.max(k).alias(k) for k in CLICK_KINDS))
    earlier = days.select("numa", "day", *(F.max(k).over(before).alias(f"earlier_{k}") for k in CLICK_KINDS))
    carried = known.withColumns({f"latest_{k}": F.max(k).over(so_far) for k in CLICK_KINDS}).where("sale").join(earlier, ["numa", "day"])

    span = int(lookback.total_seconds())
    recent = lambda c: F.when(c["t"] >= F.col("t") - span, c)
    latest = lambda k: F.coalesce(F.col(k), recent(F.coalesce(f"latest_{k}", f"earlier_{k}")))
    columns = ["call_key", "conversion_time", "amount"]
    of_numbers = carried.select(*columns, *(latest(k).alias(k) for k in CLICK_KINDS))
    alone = marks.where("sale and coalesce(numa, '') = ''").select(*columns, *CLICK_KINDS)
    found = F.array(*(F.struct(F.lit(k).alias("click_kind"), F.col(k).alias("click")) for k in CLICK_KINDS))
    rows = of_numbers.unionByName(alone).select(*columns, F.inline(found)).where("click is not null")
    return rows.select("call_key", "click_kind", "click.click_id", F.col("click.call_key").alias("click_call_key"), "conversion_time", "amount")


def unreported_sales(calls: DataFrame, conversions: DataFrame) -> DataFrame:
    """Every stored call with a sale cost that is not among ``conversions``, with the ``reason``."""
    first = _sale_facts(calls).select(F.col("call_key"), "t", "amount", "conversion_time", F.lit(True).alias("first"))
    priced = calls.where("sale_cost <> ''").select("call_key", "id", "sale_cost")
    left = priced.join(conversions.select("call_key").distinct(), "call_key", "left_anti").join(first, "call_key", "left")
    reason = (
        F.when(F.col("first").isNull(), "copy of another stored call")
        .when(F.col("t").isNull(), "call time does not parse")
        .when(F.col("amount").isNull(), "sale cost does not parse")
        .when(F.col("conversion_time").isNull(), "sale time does not parse")
        .otherwise("no ad click found")
    )
    return left.select("call_key", "id", "sale_cost", reason.alias("reason"))


# The conversions in plain SQL (DuckDB), with a look-back of 90 days.

CLICK_CONVERSIONS_SQL = f"""
WITH {CONTACTS_SQL},
timed AS (SELECT * FROM contacts WHERE call_ts IS NOT NULL),
sold AS (
  SELECT *, try_cast(sale_date AS TIMESTAMP) AS conversion_time FROM timed
  WHERE amount IS NOT NULL AND regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
),
clicks AS (
  SELECT call_key, numa, call_ts, 'gclid' AS click_kind, gclid AS click_id FROM timed WHERE gclid <> ''
  UNION ALL
  SELECT call_key, numa, call_ts, 'yclid', yclid FROM timed WHERE yclid <> ''
)
SELECT s.call_key, c.click_kind, c.click_id, c.call_key AS click_call_key, s.conversion_time, s.amount
FROM sold s JOIN clicks c
  ON c.call_key = s.call_key OR (c.numa = s.numa AND s.numa <> '' AND c.call_ts BETWEEN s.call_ts - INTERVAL 90 DAY AND s.call_ts)
WHERE s.conversion_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.call_key, c.click_kind ORDER BY c.call_ts DESC, c.call_key = s.call_key DESC, c.call_key DESC) = 1
"""
