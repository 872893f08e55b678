"""Reports over the stored calls, the ERP log and the dimensions.

Every report is one declarative plan: aggregates pre-aggregate in each task
before the shuffle, distinct counts group by (key, value) first so that a hot
key is spread over its values, and dimension lookups join after aggregation
where the grain allows. Inputs carry ``call_ts``/``call_day`` from
:func:`dialtrail.sources.tables.with_call_time`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtrail.functions.arrays import split_tags
from dialtrail.functions.text import clean_search_text, normalise_term
from dialtrail.functions.time import as_date, minute_boundaries, parse_call_time, seconds_between, wall_seconds
from dialtrail.schema import CALL_FIELD_NAMES

TOP_K_SPREAD = 64


def _parsed(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("call_day").isNotNull())


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _strip(c: Column) -> Column:
    """Leading and trailing white space removed; NULL stays NULL."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def campaign_names(campaigns: DataFrame) -> DataFrame:
    """One name per campaign id: that of the row with the greatest ``campaign_key``."""
    return campaigns.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by("name", "campaign_key").alias("name"))


def top_k_per_group(counts: DataFrame, group: list[str], item: str, measure: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` items with the greatest ``measure`` per group, ties by ``item`` ascending.

    Ranking a whole group in one task fails when a group is huge, so items are
    first ranked within ``TOP_K_SPREAD`` hash buckets per group, and only each
    bucket's top ``k`` are ranked again per group. The result is exact: a
    group's top ``k`` are each among their bucket's top ``k``.
    """
    order = [F.col(measure).desc(), F.col(item).asc()]
    bucket = F.pmod(F.xxhash64(item), F.lit(TOP_K_SPREAD))
    first = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    ranked = first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def calls_by_campaign_day(calls: DataFrame) -> DataFrame:
    """Distinct calls per day and campaign, answered and lost, plus all rows.

    Two plain aggregates instead of three distinct counts: first per (day,
    campaign, id) with its status flags, which pre-aggregates in each task,
    then per (day, campaign). No row is expanded before the shuffle.
    """
    per_id = _parsed(calls).groupBy("call_day", "ac_id", "id").agg(
        F.max(F.col("status") == "normal").alias("_answered"),
        F.max(F.col("status") == "lost").alias("_lost"),
        F.count(F.lit(1)).alias("_rows"),
    )
    has_id = F.col("id").isNotNull()
    return per_id.groupBy("call_day", "ac_id").agg(
        F.count_if(has_id).alias("calls"),
        F.count_if(has_id & F.coalesce(F.col("_answered"), F.lit(False))).alias("answered"),
        F.count_if(has_id & F.coalesce(F.col("_lost"), F.lit(False))).alias("lost"),
        F.sum("_rows").cast("long").alias("rows"),
    )


def calls_by_site_day(calls: DataFrame, sites: DataFrame) -> DataFrame:
    answered = F.col("status") == "normal"
    per_day = _parsed(calls).groupBy("call_day", "site_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(answered).alias("answered"),
        F.avg(F.when(answered, F.col("duration"))).alias("mean_duration"),
    )
    domains = sites.select(F.col("id").alias("site_key"), "domain")
    return per_day.join(domains, per_day["site_id"].cast("long") == domains["site_key"], "left").select(
        "call_day", "site_id", "domain", "calls", "answered", "mean_duration"
    )


def lost_call_rate_by_hour(calls: DataFrame) -> DataFrame:
    incoming = _parsed(calls).where(F.col("direction") == "in")
    out = incoming.groupBy("site_id", F.hour("call_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == "lost").alias("lost")
    )
    return out.withColumn("lost_rate", F.col("lost") / F.col("calls"))


def erp_link_rate_by_day(calls: DataFrame, erp: DataFrame) -> DataFrame:
    known = erp.select(F.col("calls_id").alias("known_id"))
    joined = _parsed(calls).select("call_day", "erp_call_id").join(known, F.col("erp_call_id") == F.col("known_id"), "left")
    out = joined.groupBy("call_day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("erp_call_id").alias("linked"),
        F.count_if(F.col("erp_call_id").isNotNull() & F.col("known_id").isNull()).alias("dangling"),
    )
    return out.withColumn("link_rate", F.col("linked") / F.col("calls"))


def utm_channel_breakdown(calls: DataFrame) -> DataFrame:
    return calls.groupBy(
        F.lower(_strip(F.col("utm_source"))).alias("source"), F.lower(_strip(F.col("utm_medium"))).alias("medium")
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "normal").alias("answered"),
        F.count_if(_present(F.col("sale_date"))).alias("with_sale"),
    )


def first_vs_last_campaign(calls: DataFrame, campaigns: DataFrame) -> DataFrame:
    pairs = (
        calls.where(F.col("visitor_first_ac").isNotNull() & F.col("ac_id").isNotNull())
        .groupBy("visitor_first_ac", "ac_id")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    names = campaign_names(campaigns)
    first = names.select(F.col("id").alias("first_id"), F.col("name").alias("first_name"))
    last = names.select(F.col("id").alias("last_id"), F.col("name").alias("last_name"))
    return (
        pairs.join(first, pairs["visitor_first_ac"] == first["first_id"], "left")
        .join(last, pairs["ac_id"] == last["last_id"], "left")
        .select(
            "visitor_first_ac",
            "ac_id",
            "calls",
            (F.col("visitor_first_ac") == F.col("ac_id")).alias("same"),
            "first_name",
            "last_name",
        )
    )


def _callers(calls: DataFrame) -> DataFrame:
    return _parsed(calls).where(_present(F.col("numa")))


def repeat_callers(calls: DataFrame) -> DataFrame:
    out = _callers(calls).groupBy("numa").agg(
        F.count_distinct("id").alias("calls"),
        F.min("call_ts").alias("first_call"),
        F.max("call_ts").alias("last_call"),
        F.count_distinct("call_day").alias("days"),
    )
    return out.where(F.col("calls") >= 2)


def top_search_terms(calls: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent cleaned search terms; a global top-k is planned per task, then merged."""
    terms = (
        calls.where(F.col("search_query").isNotNull())
        .select(normalise_term("search_query").alias("term"))
        .where(F.col("term") != "")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    top = terms.orderBy(F.col("calls").desc(), F.col("term").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("calls").desc(), F.col("term").asc())).alias("rank"), "term", "calls"
    )


def operator_stats(calls: DataFrame) -> DataFrame:
    answered = calls.where((F.col("status") == "normal") & F.col("operator_name").isNotNull())
    return answered.groupBy("operator_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.coalesce(F.col("duration"), F.lit(0))).cast("long").alias("talk_seconds"),
        F.avg("wait_time").alias("mean_wait"),
        F.count_if(F.col("is_transfer") == "1").alias("transfers"),
    )


def operator_hourly_load(calls: DataFrame) -> DataFrame:
    """Answered calls and talk time per operator and clock hour, with the days worked in that hour.

    Aggregated first per (operator, hour, day), which pre-aggregates in each
    task, so the days count is a plain count and a busy operator is never one
    hot distinct set.
    """
    answered = _parsed(calls).where((F.col("status") == "normal") & F.col("operator_name").isNotNull())
    per_day = answered.groupBy("operator_name", F.hour("call_ts").alias("hour"), "call_day").agg(
        F.count(F.lit(1)).alias("_calls"),
        F.sum(F.coalesce(F.col("duration"), F.lit(0))).alias("_talk"),
    )
    out = per_day.groupBy("operator_name", "hour").agg(
        F.sum("_calls").cast("long").alias("calls"),
        F.sum("_talk").cast("long").alias("talk_seconds"),
        F.count(F.lit(1)).alias("days"),
    )
    return out.withColumn("calls_per_day", F.col("calls") / F.col("days"))


def campaign_call_funnel(calls: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per credited campaign: calls, answered, linked to the ERP log and with a sale, with the rates.

    The counts are one partial aggregate per campaign; the campaign name is
    joined to the aggregate (one row per campaign), not to the calls.
    """
    counts = _parsed(calls).groupBy("ac_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "normal").alias("answered"),
        F.count("erp_call_id").alias("linked"),
        F.count_if(_present(F.col("sale_date"))).alias("sold"),
    )
    names = campaign_names(campaigns).select(F.col("id").alias("_id"), F.col("name").alias("campaign_name"))
    named = counts.join(names, counts["ac_id"] == names["_id"], "left")
    return named.select(
        "ac_id",
        "campaign_name",
        "calls",
        "answered",
        "linked",
        "sold",
        (F.col("answered") / F.col("calls")).alias("answer_rate"),
        (F.col("linked") / F.col("calls")).alias("link_rate"),
        (F.col("sold") / F.col("calls")).alias("sale_rate"),
    )


def erp_match_gap_histogram(calls: DataFrame, erp: DataFrame) -> DataFrame:
    """How far apart in time linked calls and their ERP rows are: links per signed gap in seconds.

    The gap is the ERP row's time minus the call's time, in whole seconds
    rounded down, read as wall-clock times with no zone. Every stored call row
    with a parsed time and a link counts once per ERP row carrying the linked
    id; links to unknown ERP ids and ERP rows without a time give no gap.
    Calls are first counted per (linked id, call time), so an ERP id shared by
    very many calls reaches the join as one row per distinct call time.
    """
    linked = (
        _parsed(calls)
        .where(F.col("erp_call_id").isNotNull())
        .groupBy("erp_call_id", "call_ts")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rows = erp.where(F.col("calls_id").isNotNull() & F.col("call_datetime").isNotNull()).select("calls_id", "call_datetime")
    joined = linked.join(rows, linked["erp_call_id"] == rows["calls_id"])
    gap = F.floor(wall_seconds("call_datetime") - wall_seconds("call_ts")).cast("long").alias("gap_seconds")
    return joined.groupBy(gap).agg(F.sum("_n").cast("long").alias("links"))


# A money amount once spaces are removed and a comma is read as the decimal point.
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def money_amount(c: Column) -> Column:
    """The amount of a money text such as '1500', '1500.00' or '1 500,50'; NULL when it does not parse."""
    text = F.translate(F.regexp_replace(c, " ", ""), ",", ".")
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))


def sale_revenue_by_campaign(calls: DataFrame) -> DataFrame:
    sales = calls.where(_present(F.col("sale_cost"))).withColumn("amount", money_amount(F.col("sale_cost")))
    return sales.groupBy("ac_id").agg(
        F.count("amount").alias("sales"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.count_if(F.col("amount").isNull()).alias("unparsed"),
    )


def calls_with_dimensions(calls: DataFrame, campaigns: DataFrame, sites: DataFrame) -> DataFrame:
    """Each call with its campaign name, first-campaign name and site domain; one row per call.

    Each lookup holds at most one row per id, so the joins never multiply calls.
    """
    names = campaign_names(campaigns)
    by_ac = names.select(F.col("id").alias("ac_key"), F.col("name").alias("campaign_name"))
    by_first = names.select(F.col("id").alias("first_key"), F.col("name").alias("first_campaign_name"))
    domains = sites.select(F.col("id").alias("site_key"), "domain")
    base = calls.select("call_key", "ac_id", "visitor_first_ac", "site_id")
    return (
        base.join(by_ac, base["ac_id"] == by_ac["ac_key"], "left")
        .join(by_first, base["visitor_first_ac"] == by_first["first_key"], "left")
        .join(domains, base["site_id"].cast("long") == domains["site_key"], "left")
        .select("call_key", "ac_id", "campaign_name", "visitor_first_ac", "first_campaign_name", "site_id", "domain")
    )


def orphan_dimension_keys(calls: DataFrame, campaigns: DataFrame, sites: DataFrame) -> DataFrame:
    base = calls.select("call_key", "call_day", "site_id", "ac_id", "visitor_first_ac")
    site_uses = base.where(F.col("site_id").isNotNull()).select(
        "call_key", "call_day", F.col("site_id").cast("long").alias("id")
    )
    site_orphans = site_uses.join(sites.select("id"), "id", "left_anti").withColumn("dimension", F.lit("site"))
    campaign_uses = base.select(
        "call_key",
        "call_day",
        F.explode(F.array_distinct(F.array_compact(F.array(F.col("ac_id").cast("long"), F.col("visitor_first_ac").cast("long"))))).alias("id"),
    )
    known = campaigns.where(F.col("id").isNotNull()).select(F.col("id").cast("long").alias("id"))
    campaign_orphans = campaign_uses.join(known, "id", "left_anti").withColumn("dimension", F.lit("campaign"))
    uses = site_orphans.unionByName(campaign_orphans)
    return uses.groupBy("dimension", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("call_day").alias("first_day"), F.max("call_day").alias("last_day")
    )


def site_domain_conflicts(snapshots: DataFrame, sites: DataFrame) -> DataFrame:
    stored = sites.select("id", F.col("domain").alias("stored_domain"))
    joined = snapshots.where(F.col("id").isNotNull()).select("request_day", "id", F.col("domain").alias("feed_domain")).join(stored, "id")
    return (
        joined.where(~F.col("feed_domain").eqNullSafe(F.col("stored_domain")))
        .select("request_day", "id", "stored_domain", "feed_domain")
        .distinct()
    )


def campaign_name_history(snapshots: DataFrame) -> DataFrame:
    """Validity-dated versions of each campaign name from the daily lists."""
    daily = snapshots.where(F.col("id").isNotNull()).groupBy("id", "request_day").agg(F.max("name").alias("name"))
    by_day = Window.partitionBy("id").orderBy("request_day")
    starts = daily.withColumn("_prev", F.lag("name").over(by_day)).withColumn("_first", F.row_number().over(by_day) == 1)
    versions = starts.where(F.col("_first") | ~F.col("name").eqNullSafe(F.col("_prev")))
    return versions.select(
        "id",
        "name",
        F.col("request_day").alias("valid_from"),
        F.date_sub(F.lead("request_day").over(by_day), 1).alias("valid_to"),
    )


def unlinked_erp_calls(erp: DataFrame, calls: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    lo = F.lit(f"{as_date(first).isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(as_date(last) + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    in_range = erp.where((F.col("call_datetime") >= lo) & (F.col("call_datetime") < hi))
    links = calls.where(F.col("erp_call_id").isNotNull()).select(F.col("erp_call_id").alias("calls_id"))
    return in_range.join(links, "calls_id", "left_anti").select("calls_id", "phone", "call_datetime")


def shared_erp_links(calls: DataFrame) -> DataFrame:
    linked = calls.where(F.col("erp_call_id").isNotNull())
    out = linked.groupBy("erp_call_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.min("call_key").alias("min_call_key"),
        F.max("call_key").alias("max_call_key"),
    )
    return out.where(F.col("n_rows") > 1)


def duplicate_stored_calls(calls: DataFrame) -> DataFrame:
    content = F.struct(*[F.col(n) for n in CALL_FIELD_NAMES])
    out = calls.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("call_key").alias("first_key"),
        F.max("call_key").alias("last_key"),
        F.count_distinct(content).alias("_versions"),
    )
    return out.where(F.col("n_rows") > 1).select(
        "id", "n_rows", "first_key", "last_key", (F.col("_versions") == 1).alias("same_content")
    )


def approx_distinct_callers_by_day(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct callers per day estimated by HyperLogLog++ (mergeable, constant memory per day)."""
    return _parsed(calls).groupBy("call_day").agg(
        F.approx_count_distinct(F.when(_present(F.col("numa")), F.col("numa")), rsd).alias("callers"),
        F.count(F.lit(1)).alias("rows"),
    )


def wait_time_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of waiting time per site from mergeable quantile sketches."""
    incoming = calls.where((F.col("direction") == "in") & F.col("wait_time").isNotNull())
    q = F.percentile_approx("wait_time", [0.5, 0.9, 0.99], accuracy)
    out = incoming.groupBy("site_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "site_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def calls_by_scenario(calls: DataFrame) -> DataFrame:
    out = calls.groupBy("scenario_name").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == "lost").alias("lost"), F.avg("wait_time").alias("mean_wait")
    )
    return out.select("scenario_name", "calls", "lost", (F.col("lost") / F.col("calls")).alias("lost_rate"), "mean_wait")


def geo_call_breakdown(calls: DataFrame) -> DataFrame:
    return calls.groupBy(
        _strip(F.col("country")).alias("country"), _strip(F.col("region")).alias("region"), _strip(F.col("city")).alias("city")
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct(F.when(_present(F.col("numa")), F.col("numa"))).alias("callers"),
    )


def tag_frequencies(calls: DataFrame) -> DataFrame:
    tags = _parsed(calls).select("call_key", "call_day", F.explode(split_tags("tags")).alias("tag"))
    per_call = tags.groupBy("call_day", "tag", "call_key").agg(F.count(F.lit(1)).alias("_uses"))
    return per_call.groupBy("call_day", "tag").agg(F.count(F.lit(1)).alias("calls"), F.sum("_uses").cast("long").alias("uses"))


def calls_by_tag_and_campaign(calls: DataFrame) -> DataFrame:
    """Per week (starting Monday), campaign and tag: calls carrying the tag, its uses, and the share
    of the campaign's calls that week that carry it.

    Both sides aggregate before they meet: tag pieces per (week, campaign, tag,
    call) and calls per (week, campaign, call), so the join is between two
    small aggregates, and a campaign holding most calls is spread over its
    calls in the first step.
    """
    weekly = _parsed(calls).withColumn("week", F.trunc("call_day", "week"))
    tags = weekly.select("week", "ac_id", "call_key", F.explode(split_tags("tags")).alias("tag"))
    per_call = tags.groupBy("week", "ac_id", "tag", "call_key").agg(F.count(F.lit(1)).alias("_uses"))
    per_tag = per_call.groupBy("week", "ac_id", "tag").agg(
        F.count("call_key").alias("calls"), F.sum("_uses").cast("long").alias("uses")
    )
    totals = (
        weekly.groupBy("week", "ac_id", "call_key")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("week", "ac_id")
        .agg(F.count("call_key").alias("campaign_calls"))
    )
    totals = totals.select(F.col("week").alias("_week"), F.col("ac_id").alias("_ac_id"), "campaign_calls")
    # Calls without a campaign form their own group, so the key match is null-safe.
    on = (per_tag["week"] == totals["_week"]) & per_tag["ac_id"].eqNullSafe(totals["_ac_id"])
    joined = per_tag.join(totals, on, "left")
    share = F.when(F.col("campaign_calls") > 0, F.col("calls") / F.col("campaign_calls"))
    return joined.select("week", "ac_id", "tag", "calls", "uses", "campaign_calls", share.alias("share"))


def top_callers_by_day(calls: DataFrame, k: int = 10) -> DataFrame:
    counts = _callers(calls).groupBy("call_day", "numa").agg(F.count(F.lit(1)).alias("calls"))
    top = top_k_per_group(counts, ["call_day"], "numa", "calls", k)
    return top.select("call_day", F.col("rank").cast("int").alias("rank"), "numa", "calls")


def session_to_call_delay(calls: DataFrame) -> DataFrame:
    session_ts = parse_call_time("session_start")
    timed = _parsed(calls).withColumn("_session_ts", session_ts).where(F.col("_session_ts").isNotNull())
    timed = timed.withColumn("_delay", seconds_between("_session_ts", "call_ts").cast("long"))
    return timed.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_delay").alias("mean_seconds"),
        F.max("_delay").alias("max_seconds"),
        F.count_if(F.col("_delay") < 0).alias("negative"),
    )


def link_quality_audit(calls: DataFrame, erp: DataFrame) -> DataFrame:
    linked = calls.where(F.col("erp_call_id").isNotNull()).select("call_key", "erp_call_id", "numa", "call_ts")
    log = erp.select(F.col("calls_id"), "phone", "call_datetime", F.lit(True).alias("_known"))
    joined = linked.join(log, linked["erp_call_id"] == log["calls_id"], "left")
    phone_ok = F.coalesce(F.rtrim("numa") == F.rtrim("phone"), F.lit(False))
    time_ok = F.coalesce(minute_boundaries("call_ts", "call_datetime") <= 1, F.lit(False))
    status = (
        F.when(F.col("_known").isNull(), F.lit("dangling"))
        .when(~phone_ok, F.lit("phone_mismatch"))
        .when(~time_ok, F.lit("time_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("call_key", "erp_call_id", status.alias("status"))


def minute_boundary_diff(calls: DataFrame, erp: DataFrame) -> DataFrame:
    linked = _parsed(calls).where(F.col("erp_call_id").isNotNull()).select("call_key", "erp_call_id", "call_ts")
    log = erp.where(F.col("call_datetime").isNotNull()).select("calls_id", "call_datetime")
    joined = linked.join(log, linked["erp_call_id"] == log["calls_id"])
    return joined.select("call_key", "erp_call_id", minute_boundaries("call_ts", "call_datetime").cast("long").alias("minutes"))


def parse_call_time_report(calls: DataFrame) -> DataFrame:
    ts = parse_call_time("call_date")
    return calls.select("call_key", "call_date", ts.alias("call_ts"), F.to_date(ts).alias("call_day"))


def clean_search_text_report(calls: DataFrame) -> DataFrame:
    return calls.select(
        "call_key", clean_search_text("search_query").alias("search_query"), clean_search_text("last_query").alias("last_query")
    )


# Oracle SQL (DuckDB, tables registered as views under their names), written
# from each report's definition rather than from the Spark plan.

PARSED_CALLS_SQL = """
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(call_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast(call_date AS TIMESTAMP) END AS call_ts
  FROM web_calls
),
calls AS (SELECT *, CAST(call_ts AS DATE) AS call_day FROM parsed)
"""

CALLS_BY_CAMPAIGN_DAY_SQL = f"""
WITH {PARSED_CALLS_SQL}
SELECT call_day, ac_id,
       count(DISTINCT id) AS calls,
       count(DISTINCT CASE WHEN status = 'normal' THEN id END) AS answered,
       count(DISTINCT CASE WHEN status = 'lost' THEN id END) AS lost,
       count(*) AS rows
FROM calls WHERE call_day IS NOT NULL GROUP BY call_day, ac_id
"""

CALLS_BY_SITE_DAY_SQL = f"""
WITH {PARSED_CALLS_SQL}
SELECT c.call_day, c.site_id, s.domain, count(*) AS calls,
       count(*) FILTER (WHERE c.status = 'normal') AS answered,
       avg(c.duration) FILTER (WHERE c.status = 'normal') AS mean_duration
FROM calls c LEFT JOIN sites s ON s.id = c.site_id
WHERE c.call_day IS NOT NULL GROUP BY c.call_day, c.site_id, s.domain
"""

LOST_CALL_RATE_BY_HOUR_SQL = f"""
WITH {PARSED_CALLS_SQL}
SELECT site_id, CAST(hour(call_ts) AS INTEGER) AS hour, count(*) AS calls,
       count(*) FILTER (WHERE status = 'lost') AS lost,
       count(*) FILTER (WHERE status = 'lost') / count(*) AS lost_rate
FROM calls WHERE call_day IS NOT NULL AND direction = 'in' GROUP BY ALL
"""

ERP_LINK_RATE_BY_DAY_SQL = f"""
WITH {PARSED_CALLS_SQL}
SELECT call_day, count(*) AS calls, count(erp_call_id) AS linked,
       count(*) FILTER (WHERE erp_call_id IS NOT NULL AND erp_call_id NOT IN (SELECT calls_id FROM erp_calls)) AS dangling,
       count(erp_call_id) / count(*) AS link_rate
FROM calls WHERE call_day IS NOT NULL GROUP BY call_day
"""

UTM_CHANNEL_BREAKDOWN_SQL = """
SELECT lower(regexp_replace(utm_source, '^\\s+|\\s+$', '', 'g')) AS source,
       lower(regexp_replace(utm_medium, '^\\s+|\\s+$', '', 'g')) AS medium,
       count(*) AS calls, count(*) FILTER (WHERE status = 'normal') AS answered,
       count(*) FILTER (WHERE sale_date IS NOT NULL AND sale_date <> '') AS with_sale
FROM web_calls GROUP BY ALL
"""

FIRST_VS_LAST_CAMPAIGN_SQL = """
WITH names AS (SELECT id, arg_max(name, campaign_key) AS name FROM campaigns WHERE id IS NOT NULL GROUP BY id),
pairs AS (SELECT visitor_first_ac, ac_id, count(*) AS calls FROM web_calls
          WHERE visitor_first_ac IS NOT NULL AND ac_id IS NOT NULL GROUP BY ALL)
SELECT p.visitor_first_ac, p.ac_id, p.calls, p.visitor_first_ac = p.ac_id AS same,
       f.name AS first_name, l.name AS last_name
FROM pairs p LEFT JOIN names f ON f.id = p.visitor_first_ac LEFT JOIN names l ON l.id = p.ac_id
"""

REPEAT_CALLERS_SQL = f"""
WITH {PARSED_CALLS_SQL}
SELECT numa, count(DISTINCT id) AS calls, min(call_ts) AS first_call, max(call_ts) AS last_call,
       count(DISTINCT call_day) AS days
FROM calls WHERE numa IS NOT NULL AND numa <> '' AND call_day IS NOT NULL
GROUP BY numa HAVING count(DISTINCT id) >= 2
"""

OPERATOR_STATS_SQL = """
SELECT operator_name, count(*) AS calls, CAST(sum(coalesce(duration, 0)) AS BIGINT) AS talk_seconds,
       avg(wait_time) AS mean_wait, count(*) FILTER (WHERE is_transfer = '1') AS transfers
FROM web_calls WHERE status = 'normal' AND operator_name IS NOT NULL GROUP BY operator_name
"""

OPERATOR_HOURLY_LOAD_SQL = f"""
WITH {PARSED_CALLS_SQL}
SELECT operator_name, CAST(hour(call_ts) AS INTEGER) AS hour, count(*) AS calls,
       CAST(sum(coalesce(duration, 0)) AS BIGINT) AS talk_seconds, count(DISTINCT call_day) AS days,
       count(*) / count(DISTINCT call_day) AS calls_per_day
FROM calls WHERE call_day IS NOT NULL AND status = 'normal' AND operator_name IS NOT NULL
GROUP BY ALL
"""

CAMPAIGN_CALL_FUNNEL_SQL = f"""
WITH {PARSED_CALLS_SQL},
names AS (SELECT id, arg_max(name, campaign_key) AS name FROM campaigns WHERE id IS NOT NULL GROUP BY id),
counts AS (
  SELECT ac_id, count(*) AS calls, count(*) FILTER (WHERE status = 'normal') AS answered,
         count(erp_call_id) AS linked, count(*) FILTER (WHERE sale_date IS NOT NULL AND sale_date <> '') AS sold
  FROM calls WHERE call_day IS NOT NULL GROUP BY ac_id
)
SELECT c.ac_id, n.name AS campaign_name, c.calls, c.answered, c.linked, c.sold,
       c.answered / c.calls AS answer_rate, c.linked / c.calls AS link_rate, c.sold / c.calls AS sale_rate
FROM counts c LEFT JOIN names n ON n.id = c.ac_id
"""

ERP_MATCH_GAP_HISTOGRAM_SQL = f"""
WITH {PARSED_CALLS_SQL}
SELECT CAST(floor(epoch(e.call_datetime) - epoch(c.call_ts)) AS BIGINT) AS gap_seconds, count(*) AS links
FROM calls c JOIN erp_calls e ON e.calls_id = c.erp_call_id
WHERE c.call_day IS NOT NULL AND e.call_datetime IS NOT NULL
GROUP BY ALL
"""

SALE_REVENUE_BY_CAMPAIGN_SQL = """
WITH s AS (
  SELECT ac_id, replace(replace(sale_cost, ' ', ''), ',', '.') AS t FROM web_calls
  WHERE sale_cost IS NOT NULL AND sale_cost <> ''
), a AS (
  SELECT ac_id, CASE WHEN regexp_full_match(t, '[0-9]+([.][0-9]{1,2})?') THEN CAST(t AS DECIMAL(18,2)) END AS amount FROM s
)
SELECT ac_id, count(amount) AS sales, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE amount IS NULL) AS unparsed
FROM a GROUP BY ac_id
"""

CALLS_WITH_DIMENSIONS_SQL = """
WITH names AS (SELECT id, arg_max(name, campaign_key) AS name FROM campaigns WHERE id IS NOT NULL GROUP BY id)
SELECT c.call_key, c.ac_id, a.name AS campaign_name, c.visitor_first_ac, f.name AS first_campaign_name,
       c.site_id, s.domain
FROM web_calls c LEFT JOIN names a ON a.id = c.ac_id LEFT JOIN names f ON f.id = c.visitor_first_ac
LEFT JOIN sites s ON s.id = c.site_id
"""

ORPHAN_DIMENSION_KEYS_SQL = f"""
WITH {PARSED_CALLS_SQL},
site_uses AS (
  SELECT 'site' AS dimension, CAST(site_id AS BIGINT) AS id, call_key, call_day FROM calls
  WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT id FROM sites)
),
campaign_ids AS (
  SELECT DISTINCT call_key, call_day, CAST(x AS BIGINT) AS id
  FROM (SELECT call_key, call_day, ac_id AS x FROM calls UNION ALL SELECT call_key, call_day, visitor_first_ac FROM calls)
  WHERE x IS NOT NULL
),
campaign_uses AS (
  SELECT 'campaign' AS dimension, id, call_key, call_day FROM campaign_ids
  WHERE id NOT IN (SELECT id FROM campaigns WHERE id IS NOT NULL)
)
SELECT dimension, id, count(*) AS rows, min(call_day) AS first_day, max(call_day) AS last_day
FROM (SELECT * FROM site_uses UNION ALL SELECT * FROM campaign_uses) GROUP BY dimension, id
"""

UNLINKED_ERP_CALLS_SQL = """
SELECT calls_id, phone, call_datetime FROM erp_calls
WHERE CAST(call_datetime AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-15'
  AND calls_id NOT IN (SELECT erp_call_id FROM web_calls WHERE erp_call_id IS NOT NULL)
"""

SHARED_ERP_LINKS_SQL = """
SELECT erp_call_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids, min(call_key) AS min_call_key,
       max(call_key) AS max_call_key
FROM web_calls WHERE erp_call_id IS NOT NULL GROUP BY erp_call_id HAVING count(*) > 1
"""

CALLS_BY_SCENARIO_SQL = """
SELECT scenario_name, count(*) AS calls, count(*) FILTER (WHERE status = 'lost') AS lost,
       count(*) FILTER (WHERE status = 'lost') / count(*) AS lost_rate, avg(wait_time) AS mean_wait
FROM web_calls GROUP BY scenario_name
"""

GEO_CALL_BREAKDOWN_SQL = """
SELECT regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS country,
       regexp_replace(region, '^\\s+|\\s+$', '', 'g') AS region,
       regexp_replace(city, '^\\s+|\\s+$', '', 'g') AS city,
       count(*) AS calls, count(DISTINCT CASE WHEN numa <> '' THEN numa END) AS callers
FROM web_calls GROUP BY ALL
"""

TAG_FREQUENCIES_SQL = f"""
WITH {PARSED_CALLS_SQL},
pieces AS (SELECT call_key, call_day, unnest(string_split(tags, ' ')) AS tag FROM calls WHERE call_day IS NOT NULL)
SELECT call_day, tag, count(DISTINCT call_key) AS calls, count(*) AS uses FROM pieces WHERE tag <> '' GROUP BY ALL
"""

CALLS_BY_TAG_AND_CAMPAIGN_SQL = f"""
WITH {PARSED_CALLS_SQL},
weekly AS (SELECT *, CAST(date_trunc('week', call_day) AS DATE) AS week FROM calls WHERE call_day IS NOT NULL),
pieces AS (SELECT week, ac_id, call_key, unnest(string_split(tags, ' ')) AS tag FROM weekly),
per_tag AS (SELECT week, ac_id, tag, count(DISTINCT call_key) AS calls, count(*) AS uses
            FROM pieces WHERE tag <> '' GROUP BY ALL),
totals AS (SELECT week, ac_id, count(DISTINCT call_key) AS campaign_calls FROM weekly GROUP BY ALL)
SELECT p.week, p.ac_id, p.tag, p.calls, p.uses, t.campaign_calls,
       CASE WHEN t.campaign_calls > 0 THEN p.calls / t.campaign_calls END AS share
FROM per_tag p LEFT JOIN totals t ON t.week = p.week AND t.ac_id IS NOT DISTINCT FROM p.ac_id
"""

TOP_CALLERS_BY_DAY_SQL = f"""
WITH {PARSED_CALLS_SQL},
counts AS (SELECT call_day, numa, count(*) AS calls FROM calls
           WHERE call_day IS NOT NULL AND numa IS NOT NULL AND numa <> '' GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY call_day ORDER BY calls DESC, numa) AS INTEGER) AS rank FROM counts)
SELECT call_day, rank, numa, calls FROM ranked WHERE rank <= 10
"""

SESSION_TO_CALL_DELAY_SQL = f"""
WITH {PARSED_CALLS_SQL},
d AS (
  SELECT site_id, epoch(call_ts) - epoch(
           CASE WHEN regexp_full_match(session_start, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_cast(session_start AS TIMESTAMP) END) AS delay
  FROM calls
)
SELECT site_id, count(*) AS n, avg(delay) AS mean_seconds, CAST(max(delay) AS BIGINT) AS max_seconds,
       count(*) FILTER (WHERE delay < 0) AS negative
FROM d WHERE delay IS NOT NULL GROUP BY site_id
"""

LINK_QUALITY_AUDIT_SQL = f"""
WITH {PARSED_CALLS_SQL}
SELECT c.call_key, c.erp_call_id,
       CASE WHEN e.calls_id IS NULL THEN 'dangling'
            WHEN c.numa IS NULL OR e.phone IS NULL OR rtrim(c.numa, ' ') <> rtrim(e.phone, ' ') THEN 'phone_mismatch'
            WHEN c.call_ts IS NULL OR e.call_datetime IS NULL OR abs(date_diff('minute', c.call_ts, e.call_datetime)) > 1
                 THEN 'time_mismatch'
            ELSE 'ok' END AS status
FROM calls c LEFT JOIN erp_calls e ON e.calls_id = c.erp_call_id
WHERE c.erp_call_id IS NOT NULL
"""

MINUTE_BOUNDARY_DIFF_SQL = f"""
WITH {PARSED_CALLS_SQL}
SELECT c.call_key, c.erp_call_id, CAST(abs(date_diff('minute', c.call_ts, e.call_datetime)) AS BIGINT) AS minutes
FROM calls c JOIN erp_calls e ON e.calls_id = c.erp_call_id
WHERE c.call_ts IS NOT NULL AND e.call_datetime IS NOT NULL
"""

PARSE_CALL_TIME_SQL = f"""
WITH {PARSED_CALLS_SQL}
SELECT call_key, call_date, call_ts, call_day FROM calls
"""

DUPLICATE_STORED_CALLS_SQL = """
SELECT id, count(*) AS n_rows, min(call_key) AS first_key, max(call_key) AS last_key,
       count(DISTINCT (id, call_date, session_start, communication_type, status, numa, numb, wait_time, duration,
             file_link, operator_name, coach_name, scenario_name, is_transfer, tags, communication_number, site_id,
             ac_id, visitor_id, visitor_type, visits_count, other_adv_contacts, country, region, city,
             visitor_first_ac, search_engine, search_query, page_url, referrer_domain, referrer, ua_client_id,
             utm_campaign, utm_content, utm_medium, utm_source, utm_term, os_ad_id, os_campaign_id, os_service_name,
             os_source_id, gclid, yclid, ef_id, session_id, sale_date, sale_cost, direction, last_query,
             is_visitor_by_numa)) = 1 AS same_content
FROM web_calls WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

MISSED_CALL_CALLBACKS_SQL = f"""
WITH {PARSED_CALLS_SQL},
timed AS (SELECT call_key, numa, status, call_ts FROM calls WHERE call_ts IS NOT NULL AND numa IS NOT NULL AND numa <> ''),
lost AS (SELECT * FROM timed WHERE status = 'lost'),
cand AS (
  SELECT l.call_key, arg_min(n.call_key, (n.call_ts, n.call_key)) AS callback_key,
         min(epoch(n.call_ts) - epoch(l.call_ts)) AS delay
  FROM lost l JOIN timed n ON n.numa = l.numa AND n.status = 'normal'
    AND n.call_ts > l.call_ts AND n.call_ts <= l.call_ts + INTERVAL 1 DAY
  GROUP BY l.call_key
)
SELECT l.call_key, l.numa, c.callback_key, CAST(c.delay AS BIGINT) AS delay_seconds
FROM lost l LEFT JOIN cand c ON c.call_key = l.call_key
"""

CALLBACK_SERVICE_LEVELS_SQL = f"""
WITH {PARSED_CALLS_SQL},
timed AS (SELECT call_key, numa, status, call_ts, site_id, call_day FROM calls
          WHERE call_ts IS NOT NULL AND numa IS NOT NULL AND numa <> ''),
lost AS (SELECT * FROM timed WHERE status = 'lost'),
cand AS (
  SELECT l.call_key, arg_min(n.call_key, (n.call_ts, n.call_key)) AS callback_key,
         min(epoch(n.call_ts) - epoch(l.call_ts)) AS delay
  FROM lost l JOIN timed n ON n.numa = l.numa AND n.status = 'normal'
    AND n.call_ts > l.call_ts AND n.call_ts <= l.call_ts + INTERVAL 1 DAY
  GROUP BY l.call_key
),
callbacks AS (
  SELECT l.site_id, l.call_day, c.callback_key, CAST(c.delay AS BIGINT) AS delay
  FROM lost l LEFT JOIN cand c ON c.call_key = l.call_key
)
SELECT site_id, call_day, count(*) AS missed, count(callback_key) AS called_back,
       count(*) FILTER (WHERE delay <= 900) AS within_15_minutes,
       count(*) FILTER (WHERE delay <= 3600) AS within_1_hour, avg(delay) AS mean_delay_seconds
FROM callbacks GROUP BY ALL
"""

CALLER_SESSIONS_SQL = f"""
WITH {PARSED_CALLS_SQL},
base AS (
  SELECT numa, call_ts FROM (
    SELECT numa, call_ts, id, row_number() OVER (PARTITION BY id ORDER BY call_key) AS r FROM calls
    WHERE numa IS NOT NULL AND numa <> '' AND call_ts IS NOT NULL
  ) WHERE id IS NULL OR r = 1
),
marked AS (
  SELECT numa, call_ts,
         CASE WHEN lag(call_ts) OVER (PARTITION BY numa ORDER BY call_ts) IS NULL
                OR epoch(call_ts) - epoch(lag(call_ts) OVER (PARTITION BY numa ORDER BY call_ts)) > 1800
              THEN 1 ELSE 0 END AS is_start
  FROM base
),
numbered AS (SELECT *, sum(is_start) OVER (PARTITION BY numa ORDER BY call_ts ROWS UNBOUNDED PRECEDING) AS s FROM marked)
SELECT numa, min(call_ts) AS session_start, max(call_ts) AS session_end, count(*) AS calls
FROM numbered GROUP BY numa, s
"""
