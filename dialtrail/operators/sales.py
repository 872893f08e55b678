"""What campaigns, new callers and search phrases bring: costs, calls, sales and revenue.

Stored calls can hold one contact several times, so every report here counts the
contact's first stored row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtrail.functions.text import normalise_term
from dialtrail.functions.time import as_date, wall_seconds
from dialtrail.operators.callers import one_row_per_contact
from dialtrail.operators.filters import day_condition
from dialtrail.operators.reports import PARSED_CALLS_SQL, money_amount

SHARE = "decimal(38,18)"
BUCKET_SECONDS = 3600


def campaign_cost_per_sale(calls: DataFrame, spend: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Cost, calls, sales and revenue of every campaign with a call or a cost entry on days ``first`` to ``last``.

    Both tables are summed per campaign before they are joined, and the join takes
    NULL as a campaign like any other, so cost without calls and calls without cost both appear.
    """
    contacts = one_row_per_contact(calls, "call_date", "call_day", "ac_id", "sale_cost").where(day_condition(first, last))
    brought = contacts.withColumn("amount", money_amount(F.col("sale_cost"))).groupBy("ac_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count("amount").alias("sales"), F.sum("amount").alias("revenue")
    )
    entries = spend.where(F.col("spend_day").between(F.lit(as_date(first)), F.lit(as_date(last))))
    costs = entries.groupBy(F.col("ac_id").alias("cost_id")).agg(F.sum(F.col("cost_micros").cast("decimal(20,0)")).alias("micros"))
    both = brought.join(costs, F.col("ac_id").eqNullSafe(F.col("cost_id")), "full")
    totals = both.select(
        F.coalesce("ac_id", "cost_id").alias("ac_id"),
        (F.coalesce("micros", F.lit(0)).cast("decimal(26,0)") / F.lit(1_000_000)).cast("decimal(20,6)").alias("cost"),
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )
    per = lambda amount, divisor: F.when(F.col(divisor) > 0, F.col(amount).cast("double") / F.col(divisor).cast("double"))
    return totals.withColumns(
        {"cost_per_call": per("cost", "calls"), "cost_per_sale": per("cost", "sales"), "revenue_per_cost": per("revenue", "cost")}
    )


def running_sums(rows: DataFrame, key: str, time: str, step: str, values: dict[str, Column]) -> DataFrame:
    """``rows`` with the running sums of ``values`` over each ``key`` in order of ``time`` and ``step``.

    Rows equal in all three share the sum that includes all of them. Each hour of a key is summed on its own and
    the sums of its earlier hours are added, so that a key with very many rows is spread over many tasks.
    """
    rows = rows.withColumns(values).withColumn("_bucket", F.floor(F.col(time) / BUCKET_SECONDS))
    within = Window.partitionBy(key, "_bucket").orderBy(time, step)
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "_bucket").agg(*(F.sum(v).cast(SHARE).alias(f"_{v}") for v in values))
    earlier = totals.withColumns({f"_{v}": F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).cast(SHARE) for v in values})
    summed = rows.withColumns({v: F.sum(v).over(within).cast(SHARE) for v in values}).join(earlier, [key, "_bucket"])
    return summed.withColumns({v: (F.col(v) + F.col(f"_{v}")).cast(SHARE) for v in values}).drop("_bucket", *(f"_{v}" for v in values))


def sale_credit_by_campaign(calls: DataFrame, lookback: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Sales and revenue shared equally among the campaigns of the buyer's calls in the ``lookback`` before each sale.

    A sale's number of contacts is a difference of two running counts of its caller's contacts. A contact's credit
    is, in turn, a difference of two running sums of the shares that the caller's sales give. So no call is
    paired with any other, however many calls one number makes. A sale without contacts, and all
    sales of callers without a number, keep to their own call's campaign.
    """
    span = int(lookback.total_seconds())
    timed = one_row_per_contact(calls, "call_ts", "numa", "ac_id", "sale_cost").where("call_ts is not null")
    timed = timed.select("call_key", "numa", "ac_id", wall_seconds("call_ts").cast("long").alias("t"), money_amount(F.col("sale_cost")).alias("amount"))
    known = F.coalesce(F.col("numa") != "", F.lit(False))

    # Count the contacts up to each sale, and take away those before its look-back.
    at = lambda step, shift, sign: F.struct(F.lit(step).alias("step"), (F.col("t") + shift).alias("at"), F.lit(sign).alias("sign"))
    contact = F.when(F.col("ac_id").isNotNull(), F.array(at(1, 0, 0)))
    bounds = F.when(F.col("amount").isNotNull(), F.array(at(2, 0, 1), at(0, -span, -1)))
    marks = timed.where(known).select("call_key", "numa", "amount", F.inline(F.concat(F.coalesce(contact, F.array()), F.coalesce(bounds, F.array()))))
    counted = running_sums(marks, "numa", "at", "step", {"contacts": (F.col("step") == 1).cast(SHARE)}).where("sign <> 0")
    sales = counted.groupBy("call_key").agg(
        F.first("numa").alias("numa"), F.first("amount").alias("amount"), F.sum(F.col("contacts") * F.col("sign")).cast("long").alias("contacts"), F.max("at").alias("at")
    )

    # Sum what the sales give each contact, and take the sums at both ends of the time in which a contact earns.
    share = lambda whole: (whole.cast("decimal(20,2)") / F.col("contacts").cast("decimal(18,0)")).cast(SHARE)
    given = sales.where("contacts > 0").select(
        "numa", "at", F.lit(1).alias("step"), F.lit(0).alias("sign"), F.lit(None).cast("int").alias("ac_id"), share(F.lit(1)).alias("sales"), share(F.col("amount")).alias("revenue")
    )
    nothing = F.lit(0).cast(SHARE)
    earning = timed.where(known & F.col("ac_id").isNotNull()).select("numa", "ac_id", F.inline(F.array(at(0, 0, -1), at(2, span, 1))))
    earning = earning.withColumns({"sales": nothing, "revenue": nothing})
    earned = running_sums(earning.unionByName(given), "numa", "at", "step", {"sales": F.col("sales"), "revenue": F.col("revenue")})
    signed = lambda sum_name: F.when(F.col("sign") > 0, F.col(sum_name)).otherwise(-F.col(sum_name)).alias(sum_name)
    earned = earned.where("sign <> 0").select("ac_id", signed("sales"), signed("revenue"))

    whole = [F.lit(1).cast(SHARE).alias("sales"), F.col("amount").cast(SHARE).alias("revenue")]
    own = timed.where(~known & F.col("amount").isNotNull()).select("ac_id", *whole)
    lone = sales.where("contacts = 0").select(F.lit(None).cast("int").alias("ac_id"), *whole)
    credit = earned.unionByName(own).unionByName(lone).groupBy("ac_id").agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))
    return credit.where("sales > 0").select("ac_id", F.col("sales").cast("double"), F.col("revenue").cast("double"))


def caller_cohort_revenue(calls: DataFrame) -> DataFrame:
    """Callers grouped by the week of their first call: how many call in each later week, and what they spend.

    Calls are summed per caller and week first, so a number with very many calls is a few rows from then on.
    All callers of a cohort call in its first week, so that week's count is the cohort's size.
    """
    contacts = one_row_per_contact(calls, "call_day", "numa", "sale_cost").where("call_day is not null and numa <> ''")
    contacts = contacts.select("numa", F.trunc("call_day", "week").alias("week"), money_amount(F.col("sale_cost")).alias("amount"))
    weeks = contacts.groupBy("numa", "week").agg(F.count("amount").alias("sales"), F.sum("amount").alias("revenue"))
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("numa")))
    since = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohorts = weeks.groupBy("cohort_week", since).agg(F.count(F.lit(1)).alias("active_callers"), F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_callers"))).over(Window.partitionBy("cohort_week"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue")
    return cohorts.select("cohort_week", "weeks_since", size.alias("cohort_size"), "active_callers", "sales", revenue)


def search_phrase_value(calls: DataFrame, longest: int = 3) -> DataFrame:
    """Calls, sales and revenue of every phrase of one to ``longest`` words in the search queries behind calls.

    A call counts once for each phrase its query holds. Equal queries are summed before they are cut into phrases.
    """
    contacts = one_row_per_contact(calls, "search_query", "sale_cost").where("search_query is not null")
    searched = contacts.select(normalise_term("search_query").alias("term"), money_amount(F.col("sale_cost")).alias("amount")).where("term <> ''")
    measures = [F.count(F.lit(1)).alias("calls"), F.count("amount").alias("sales"), F.sum("amount").alias("revenue")]
    terms = searched.groupBy("term").agg(*measures).withColumn("_words", F.split("term", " "))

    def phrases(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("_words") - (n - 1))
        return F.when(F.size("_words") >= n, F.transform(starts, lambda i: F.array_join(F.slice("_words", i, n), " "))).otherwise(F.array())

    held = terms.select("calls", "sales", "revenue", F.explode(F.array_distinct(F.concat(*map(phrases, range(1, longest + 1))))).alias("phrase"))
    totals = held.groupBy("phrase").agg(*(F.sum(c).alias(c) for c in ("calls", "sales", "revenue")))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue")
    return totals.select("phrase", F.size(F.split("phrase", " ")).alias("words"), "calls", "sales", revenue)


# The same reports in plain SQL (DuckDB), with default parameters.

CONTACTS_SQL = f"""
{PARSED_CALLS_SQL},
contacts AS (
  SELECT *, CASE WHEN regexp_full_match(cost_text, '[0-9]+([.][0-9]{{1,2}})?') THEN CAST(cost_text AS DECIMAL(18,2)) END AS amount
  FROM (
    SELECT *, replace(replace(sale_cost, ' ', ''), ',', '.') AS cost_text,
           row_number() OVER (PARTITION BY CASE WHEN coalesce(id, 0) = 0 THEN -call_key ELSE id END, coalesce(id, 0) = 0 ORDER BY call_key) AS copy
    FROM calls
  ) WHERE copy = 1
)
"""

CAMPAIGN_COST_PER_SALE_SQL = f"""
WITH {CONTACTS_SQL},
facts AS (
  SELECT ac_id, 0 AS cost_micros, 1 AS call, amount FROM contacts WHERE call_day BETWEEN DATE '2025-03-01' AND DATE '2025-04-20'
  UNION ALL
  SELECT ac_id, cost_micros, 0, NULL FROM campaign_spend WHERE spend_day BETWEEN DATE '2025-03-01' AND DATE '2025-04-20'
),
totals AS (
  SELECT ac_id, CAST(coalesce(sum(cost_micros), 0) AS DECIMAL(26,0)) AS micros, CAST(sum(call) AS BIGINT) AS calls, count(amount) AS sales,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
  FROM facts GROUP BY ac_id
)
SELECT ac_id, CAST(micros / 1000000 AS DECIMAL(20,6)) AS cost, calls, sales, revenue,
       CASE WHEN calls > 0 THEN micros / 1e6 / calls END AS cost_per_call,
       CASE WHEN sales > 0 THEN micros / 1e6 / sales END AS cost_per_sale,
       CASE WHEN micros > 0 THEN CAST(revenue AS DOUBLE) / (micros / 1e6) END AS revenue_per_cost
FROM totals
"""

SALE_CREDIT_BY_CAMPAIGN_SQL = f"""
WITH {CONTACTS_SQL},
timed AS (SELECT * FROM contacts WHERE call_ts IS NOT NULL),
behind AS (
  SELECT s.call_key, s.amount, c.ac_id
  FROM timed s LEFT JOIN timed c
    ON c.ac_id IS NOT NULL AND (c.call_key = s.call_key OR (c.numa = s.numa AND s.numa <> '' AND c.call_ts BETWEEN s.call_ts - INTERVAL 30 DAY AND s.call_ts))
  WHERE s.amount IS NOT NULL
),
shares AS (SELECT ac_id, amount, count(*) OVER (PARTITION BY call_key) AS n FROM behind)
SELECT ac_id, sum(1.0 / n) AS sales, sum(CAST(amount AS DOUBLE) / n) AS revenue FROM shares GROUP BY ac_id
"""

CALLER_COHORT_REVENUE_SQL = f"""
WITH {CONTACTS_SQL},
weekly AS (SELECT numa, CAST(date_trunc('week', call_day) AS DATE) AS week, amount FROM contacts WHERE call_day IS NOT NULL AND numa <> ''),
firsts AS (SELECT numa, min(week) AS cohort_week FROM weekly GROUP BY numa),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT numa) AS active_callers, count(amount) AS sales, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
FROM weekly JOIN firsts USING (numa) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week
"""
