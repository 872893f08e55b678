"""Ready-to-run reports and checks over the tables in one folder.

Each function takes a session and the folder holding the tables, plus the
report's own parameters, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtrail.functions.links import lacks_scheme, with_scheme
from dialtrail.functions.time import as_date, days_between
from dialtrail.operators import callers, forecast, reports, sales
from dialtrail.operators.checks import check_feeds, count_period, daily_load_status, pending_periods, previous_day_periods
from dialtrail.operators.conform import conform_records, flatten_arrays, project_fields
from dialtrail.operators.dimensions import check_keys, checked_new_sites, new_campaigns, rename_campaigns
from dialtrail.operators.feed_audits import audit_json, encode_json_fields, feed_vs_stored, late_records, rejects, schema_drift
from dialtrail.operators.filters import (
    day_condition,
    filter_period,
    filter_schemeless_links,
    filter_sites,
    filter_unmatched,
    on_days,
    range_scope_condition,
    scope_condition,
)
from dialtrail.operators.keys import assign_surrogate_keys, stored_max
from dialtrail.operators.pseudonyms import pseudonymised_logs
from dialtrail.plans.warehouse import Warehouse
from dialtrail.session import tune_for_wide_records
from dialtrail.sinks.store import append_table, materialise, overwrite_table, record_counts, replace_days, replace_rejects, write_day_partitions
from dialtrail.sources.feeds import last_successful, raw_records, source_calls, source_campaigns, source_sites, unwrap_envelopes, with_raw_text
from dialtrail.sources.tables import read_calls, read_table, scan_erp_calls


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return read_calls(spark, root)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    tune_for_wide_records(spark)
    return read_table(spark, root, "feed_responses")


# Stored-call reports -------------------------------------------------------


def calls_by_campaign_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct calls per campaign, answered and lost, over all stored calls."""
    return reports.calls_by_campaign_day(_calls(spark, root))


def calls_by_site_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily calls per site with its domain, answered count and mean talk time."""
    return reports.calls_by_site_day(_calls(spark, root), read_table(spark, root, "sites"))


def lost_call_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Share of missed incoming calls per site and hour of day."""
    return reports.lost_call_rate_by_hour(_calls(spark, root))


def erp_link_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per call day, linked calls, links to unknown ERP rows, and the link rate."""
    return reports.erp_link_rate_by_day(_calls(spark, root), read_table(spark, root, "erp_calls"))


def utm_channel_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Calls, answered calls and sales per normalised UTM source and medium."""
    return reports.utm_channel_breakdown(_calls(spark, root))


def first_vs_last_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tab of first campaign against credited campaign, with both names."""
    return reports.first_vs_last_campaign(_calls(spark, root), read_table(spark, root, "campaigns"))


def repeat_callers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers with at least two distinct stored calls, first and last call and active days."""
    return reports.repeat_callers(_calls(spark, root))


def top_search_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The most frequent cleaned and normalised search terms."""
    return reports.top_search_terms(_calls(spark, root), k)


def operator_stats(spark: SparkSession, root: str) -> DataFrame:
    """Answered calls, talk time, mean wait and transfers per operator."""
    return reports.operator_stats(_calls(spark, root))


def operator_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Answered calls, talk time and days worked per operator and clock hour, for staffing."""
    return reports.operator_hourly_load(_calls(spark, root))


def campaign_call_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: calls, answered, ERP-linked and sold, with the rates of each step."""
    return reports.campaign_call_funnel(_calls(spark, root), read_table(spark, root, "campaigns"))


def erp_match_gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Links per signed gap in seconds between stored calls and their ERP rows, to tune the match rule."""
    return reports.erp_match_gap_histogram(_calls(spark, root), read_table(spark, root, "erp_calls"))


def sale_revenue_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue per campaign from the money text, with unparsed amounts counted."""
    return reports.sale_revenue_by_campaign(_calls(spark, root))


def campaign_cost_per_sale(spark: SparkSession, root: str, first: str = "2025-03-01", last: str = "2025-04-20") -> DataFrame:
    """What each campaign costs and the calls, sales and revenue that it brings."""
    return sales.campaign_cost_per_sale(_calls(spark, root), read_table(spark, root, "campaign_spend"), first, last)


def sale_credit_by_campaign(spark: SparkSession, root: str, lookback: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Each sale shared among the campaigns behind the buyer's recent calls."""
    return sales.sale_credit_by_campaign(_calls(spark, root), lookback)


def caller_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """New callers followed week by week: how many call again and what they spend."""
    return sales.caller_cohort_revenue(_calls(spark, root))


def search_phrase_value(spark: SparkSession, root: str) -> DataFrame:
    """The words and phrases of search queries with their calls, sales and revenue."""
    return sales.search_phrase_value(_calls(spark, root))


def forecast_call_volume(spark: SparkSession, root: str, first_day: str | dt.date = "2025-04-14") -> DataFrame:
    """Calls to expect per site and clock hour in the seven days from ``first_day``."""
    return forecast.forecast_call_volume(_calls(spark, root), first_day)


def pseudonymise_call_logs(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Both call logs with tokens in place of phone numbers.

    The same ``secret`` gives the same tokens in every run. Without one, a secret is drawn for this run and
    forgotten, so the result can be matched within itself and with nothing else.
    """
    return pseudonymised_logs(_calls(spark, root), read_table(spark, root, "erp_calls"), secret or secrets.token_hex(32))


def calls_with_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored call with campaign names and site domain."""
    return reports.calls_with_dimensions(
        _calls(spark, root), read_table(spark, root, "campaigns"), read_table(spark, root, "sites")
    )


def orphan_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Campaign and site ids used by calls that the dimensions do not know."""
    return reports.orphan_dimension_keys(
        _calls(spark, root), read_table(spark, root, "campaigns"), read_table(spark, root, "sites")
    )


def site_domain_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Known sites whose domain in a daily list differs from the stored one."""
    return reports.site_domain_conflicts(source_sites(_responses(spark, root)), read_table(spark, root, "sites"))


def campaign_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity-dated history of each campaign's name from the daily lists."""
    return reports.campaign_name_history(source_campaigns(_responses(spark, root)))


def unlinked_erp_calls(spark: SparkSession, root: str, first: str = "2025-03-01", last: str = "2025-04-15") -> DataFrame:
    """ERP rows of a period that no stored call links to."""
    return reports.unlinked_erp_calls(read_table(spark, root, "erp_calls"), read_table(spark, root, "web_calls"), first, last)


def shared_erp_links(spark: SparkSession, root: str) -> DataFrame:
    """ERP rows linked from several stored calls."""
    return reports.shared_erp_links(read_table(spark, root, "web_calls"))


def duplicate_stored_calls(spark: SparkSession, root: str) -> DataFrame:
    """Contact ids stored more than once, and whether the copies agree."""
    return reports.duplicate_stored_calls(read_table(spark, root, "web_calls"))


def approx_distinct_callers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct callers and exact row count per call day."""
    return reports.approx_distinct_callers_by_day(_calls(spark, root))


def wait_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 waiting time per site for incoming calls."""
    return reports.wait_time_quantiles(read_table(spark, root, "web_calls"))


def calls_by_scenario(spark: SparkSession, root: str) -> DataFrame:
    """Missed-call rate and mean wait per routing scenario."""
    return reports.calls_by_scenario(read_table(spark, root, "web_calls"))


def geo_call_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Calls and distinct callers per country, region and city."""
    return reports.geo_call_breakdown(read_table(spark, root, "web_calls"))


def calls_by_tag_and_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Tag use per campaign and week, to see which campaigns bring which call topics."""
    return reports.calls_by_tag_and_campaign(_calls(spark, root))


def tag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each tag is used per call day."""
    return reports.tag_frequencies(_calls(spark, root))


def top_callers_by_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most frequent caller numbers of each call day."""
    return reports.top_callers_by_day(_calls(spark, root), k)


def session_to_call_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the delay from web session start to the call."""
    return reports.session_to_call_delay(_calls(spark, root))


def link_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each stored ERP link classified against the matching rule."""
    return reports.link_quality_audit(_calls(spark, root), read_table(spark, root, "erp_calls"))


def minute_boundary_diff(spark: SparkSession, root: str) -> DataFrame:
    """Minute boundaries between each linked call and its ERP row."""
    return reports.minute_boundary_diff(_calls(spark, root), read_table(spark, root, "erp_calls"))


def parse_call_time(spark: SparkSession, root: str) -> DataFrame:
    """Each stored call's text time as a zone-free timestamp and a day."""
    return reports.parse_call_time_report(read_table(spark, root, "web_calls"))


def clean_search_text(spark: SparkSession, root: str) -> DataFrame:
    """Stored search queries cleaned of breaks, entities, URLs and punctuation."""
    return reports.clean_search_text_report(read_table(spark, root, "web_calls"))


def caller_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each caller's calls grouped into sessions split by silences longer than the gap."""
    return callers.caller_sessions(_calls(spark, root), gap_minutes)


def missed_call_callbacks(spark: SparkSession, root: str) -> DataFrame:
    """For each missed call, the first later answered call of the number within a day."""
    return callers.missed_call_callbacks(_calls(spark, root))


def callback_service_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day: missed calls and how many were called back within a day, 15 minutes and an hour."""
    return callers.callback_service_levels(_calls(spark, root))


def visitor_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Calls grouped into one person by shared number, visitor id or client id."""
    return callers.visitor_identity_components(read_table(spark, root, "web_calls"))


# Filters -------------------------------------------------------------------


def filter_period_report(spark: SparkSession, root: str, day: str = "2025-04-15", bounds: str = "open") -> DataFrame:
    """Stored calls inside one day (both ends excluded by default)."""
    return filter_period(_calls(spark, root), day, bounds).select("call_key", "call_date")


def filter_sites_report(spark: SparkSession, root: str, site_ids: Sequence[int] = (10001, 10002, 10003)) -> DataFrame:
    """Stored calls of the listed sites."""
    return filter_sites(read_table(spark, root, "web_calls"), site_ids).select("call_key", "site_id")


def filter_unmatched_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored calls without an ERP link."""
    return filter_unmatched(read_table(spark, root, "web_calls")).select("call_key", "id")


def filter_schemeless_links_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored calls whose recording link lacks a scheme."""
    return filter_schemeless_links(read_table(spark, root, "web_calls")).select("call_key", "file_link")


def scan_table(spark: SparkSession, root: str, first: str = "2025-04-16", last: str = "2025-04-20") -> DataFrame:
    """The ERP phone log for a range of call days, widened by two minutes."""
    return scan_erp_calls(spark, root, first, last)


# Load checks ---------------------------------------------------------------


def count_period_report(spark: SparkSession, root: str, day: str = "2025-04-15", site_ids: Sequence[int] = (), bounds: str = "open") -> DataFrame:
    """Stored calls in scope for one day: the already-loaded guard."""
    return count_period(_calls(spark, root), day, site_ids, bounds)


def pending_periods_report(spark: SparkSession, root: str, first: str = "2025-04-10", last: str = "2025-05-01", site_ids: Sequence[int] = ()) -> DataFrame:
    """Days of a range that still need loading."""
    return pending_periods(spark, _calls(spark, root), first, last, site_ids)


def check_feeds_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: complete, empty or failed, and whether a load may proceed."""
    return check_feeds(_responses(spark, root))


def daily_load_status_report(spark: SparkSession, root: str, first: str = "2025-04-10", last: str = "2025-05-01", site_ids: Sequence[int] = ()) -> DataFrame:
    """One status line per day: stored calls, feed outcomes and the load action."""
    return daily_load_status(spark, _calls(spark, root), _responses(spark, root), first, last, site_ids)


def previous_day_periods_report(spark: SparkSession, root: str) -> DataFrame:
    """The load period of every day on which responses were landed (the run dates)."""
    run_dates = _responses(spark, root).select(F.to_date("received_at").alias("run_date")).distinct()
    return previous_day_periods(run_dates)


def check_keys_report(spark: SparkSession, root: str, table: str = "campaigns", key: str = "id") -> DataFrame:
    """Key values that are NULL or repeated."""
    return check_keys(read_table(spark, root, table), key)


# Feed readers and audits ----------------------------------------------------


def unwrap_envelopes_job(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every landed response classified; failed ones are routed to the failures table."""
    warehouse = warehouse or Warehouse.fresh(spark, "unwrap_envelopes")
    outcomes = materialise(unwrap_envelopes(_responses(spark, root)))
    append_table(outcomes.where(F.col("outcome") == "failed"), warehouse.failures)
    return outcomes


def source_calls_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per call record of each page's last successful response."""
    return source_calls(_responses(spark, root)).drop("received_at", "position")


def source_campaigns_report(spark: SparkSession, root: str) -> DataFrame:
    """Campaign records of each day's last successful list."""
    return source_campaigns(_responses(spark, root))


def source_sites_report(spark: SparkSession, root: str) -> DataFrame:
    """Site records of each day's last successful list."""
    return source_sites(_responses(spark, root))


DEFAULT_PROJECTION = (
    ("id", True),
    ("call_date", True),
    ("numa", True),
    ("site_id", True),
    ("utm_referrer", True),
    ("region_code", True),
    ("gclid", False),
)


def project_fields_report(spark: SparkSession, root: str, spec: Sequence[tuple[str, bool]] = DEFAULT_PROJECTION) -> DataFrame:
    """Call records projected onto an ordered field list."""
    return project_fields(raw_records(last_successful(_responses(spark, root), "calls")), spec)


def conform_types_job(spark: SparkSession, root: str, days: Sequence[str] | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Call records converted to stored types; records that do not fit go to the rejects."""
    warehouse = warehouse or Warehouse.fresh(spark, "conform_types")
    records = source_calls(_responses(spark, root), days=days)
    checked = materialise(conform_records(records))
    rejected = checked.where(F.size("reasons") > 0).select("response_id", "request_day", "raw_id", "call_date", "reasons")
    replace_rejects(rejected, [as_date(d) for d in days or []], warehouse.quarantine)
    valid = checked.where(F.size("reasons") == 0)
    return valid.select(
        "response_id", "id", "call_date", "numa", "wait_time", "duration", "site_id", "ac_id", "city", "is_transfer", "file_link", "tags"
    )


def quarantine_rejects_job(spark: SparkSession, root: str, first: str = "2025-04-18", last: str = "2025-05-01", warehouse: Warehouse | None = None) -> DataFrame:
    """Every landed call record that cannot be stored, with all reasons, written to quarantine."""
    warehouse = warehouse or Warehouse.fresh(spark, "quarantine_rejects")
    responses = _responses(spark, root)
    rejected = materialise(rejects(source_calls(responses, first=first, last=last)))
    replace_rejects(materialise(with_raw_text(rejected, responses).drop("position")), days_between(first, last), warehouse.quarantine)
    return rejected.select("response_id", "request_day", "raw_id", "call_date", "reasons")


def flatten_arrays_report(spark: SparkSession, root: str) -> DataFrame:
    """Recording-link and tag arrays of call records as space-joined text."""
    return flatten_arrays(source_calls(_responses(spark, root)))


def encode_json_fields_report(spark: SparkSession, root: str) -> DataFrame:
    """Recording-link and tag arrays of call records as JSON text keeping nulls."""
    return encode_json_fields(source_calls(_responses(spark, root)))


def audit_json_column(spark: SparkSession, root: str) -> DataFrame:
    """Which landed response bodies are valid JSON text."""
    return audit_json(spark, _responses(spark, root))


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed call records that belong to another day than requested."""
    return late_records(source_calls(_responses(spark, root)))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per request day, records with unknown keys or missing declared fields."""
    return schema_drift(raw_records(last_successful(_responses(spark, root), "calls")))


def feed_vs_stored_diff(spark: SparkSession, root: str) -> DataFrame:
    """Contact ids that a re-fetched day's feed and the stored table disagree on."""
    checked = materialise(conform_records(source_calls(_responses(spark, root))))
    return feed_vs_stored(checked.where(F.size("reasons") == 0), _calls(spark, root))


# Dimension steps -----------------------------------------------------------


def insert_new_campaigns_job(spark: SparkSession, root: str, day: str = "2025-04-25", null_aware: bool = True, warehouse: Warehouse | None = None) -> DataFrame:
    """Campaign rows that one day's list adds, appended to the campaign table."""
    warehouse = warehouse or Warehouse.fresh(spark, "insert_new_campaigns")
    campaigns = read_table(spark, root, "campaigns")
    snapshot = source_campaigns(_responses(spark, root), days=[day])
    added = new_campaigns(campaigns, snapshot, null_aware)
    keyed = materialise(
        assign_surrogate_keys(added, ["id", "name"], stored_max(campaigns, "campaign_key"), key="campaign_key")
    ).select("campaign_key", "id", "name")
    append_table(keyed, warehouse.campaigns)
    return keyed


def rename_campaigns_job(spark: SparkSession, root: str, day: str = "2025-04-25", warehouse: Warehouse | None = None) -> DataFrame:
    """Stored campaigns with names that one day's list changes overwritten."""
    warehouse = warehouse or Warehouse.fresh(spark, "rename_campaigns")
    renamed = materialise(rename_campaigns(read_table(spark, root, "campaigns"), source_campaigns(_responses(spark, root), days=[day])))
    overwrite_table(renamed.drop("renamed"), warehouse.campaigns)
    return renamed


def insert_new_sites_job(spark: SparkSession, root: str, day: str = "2025-04-25", warehouse: Warehouse | None = None) -> DataFrame:
    """Sites that one day's list adds, checked for unique non-NULL ids, appended to the site table."""
    warehouse = warehouse or Warehouse.fresh(spark, "insert_new_sites")
    added, violations = checked_new_sites(read_table(spark, root, "sites"), source_sites(_responses(spark, root), days=[day]))
    added = materialise(added)
    if violations.limit(1).count() > 0:
        append_table(violations, warehouse.violations)
    else:
        append_table(added, warehouse.sites)
    return added


# Maintenance of stored calls ------------------------------------------------


def repair_links_job(spark: SparkSession, root: str, day: str = "2025-04-19", site_ids: Sequence[int] = (), warehouse: Warehouse | None = None) -> DataFrame:
    """Prefix 'http:' to scheme-less links of the calls in scope for one day; rewrite that day."""
    warehouse = warehouse or Warehouse.fresh(spark, "repair_links")
    calls = _calls(spark, root)
    scope = scope_condition(day, site_ids)
    day_rows = calls.where(day_condition(day))
    repaired = materialise(
        day_rows.withColumn("in_scope", F.coalesce(scope, F.lit(False)))
        .withColumn("repaired", F.col("in_scope") & lacks_scheme("file_link"))
        .withColumn("file_link", with_scheme("file_link", F.col("in_scope")))
    )
    write_day_partitions(repaired, warehouse.calls)
    record_counts(spark, warehouse.audit, "repair_links", day, {"links_repaired": repaired.where("repaired").count()})
    return repaired.where("in_scope").select("call_key", "file_link", "repaired")


def repair_stored_links_job(
    spark: SparkSession, root: str, first: str = "2025-03-01", last: str = "2025-04-20", site_ids: Sequence[int] = (), warehouse: Warehouse | None = None
) -> DataFrame:
    """Prefix 'http:' to scheme-less links of calls in scope on each day of a range."""
    warehouse = warehouse or Warehouse.fresh(spark, "repair_stored_links")
    calls = _calls(spark, root)
    scope = F.coalesce(range_scope_condition(first, last, site_ids), F.lit(False))
    repaired = {row["call_day"]: row["count"] for row in calls.where(scope & lacks_scheme("file_link")).groupBy("call_day").count().collect()}
    if repaired:
        changed = calls.where(on_days(repaired)).withColumn("file_link", with_scheme("file_link", scope))
        replace_days(materialise(changed), repaired, warehouse.calls)
    record_counts(spark, warehouse.audit, "repair_stored_links", None, {"links_repaired": sum(repaired.values())})
    return calls.select("call_key", with_scheme("file_link", scope).alias("file_link"))


def dedupe_stored_calls_job(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One row per contact id, keeping the earliest copy and its link; rewrites days that lose rows."""
    warehouse = warehouse or Warehouse.fresh(spark, "dedupe_stored_calls")
    calls = _calls(spark, root)
    copies = materialise(callers.stored_copies(calls))
    dropped = {row["call_day"]: row["count"] for row in copies.where("not kept").groupBy("call_day").count().collect()}
    if dropped:
        replace_days(materialise(callers.without_copies(calls.where(on_days(dropped)), copies)), dropped, warehouse.calls)
    record_counts(spark, warehouse.audit, "dedupe_stored_calls", None, {"rows_removed": sum(dropped.values())})
    return callers.without_copies(calls.select("call_key", "id", "erp_call_id"), copies)


# Oracle SQL (DuckDB) for the maintenance jobs and the ERP scan, default parameters.

_CALL_TIME = (
    "CASE WHEN regexp_full_match(call_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_cast(call_date AS TIMESTAMP) END"
)
_LACKS_SCHEME = "file_link IS NOT NULL AND length(file_link) > 0 AND lower(substr(file_link, 1, 4)) <> 'http'"

REPAIR_LINKS_SQL = f"""
WITH c AS (SELECT call_key, file_link, {_CALL_TIME} AS t FROM web_calls)
SELECT call_key,
       CASE WHEN {_LACKS_SCHEME} THEN 'http:' || file_link ELSE file_link END AS file_link,
       coalesce({_LACKS_SCHEME}, false) AS repaired
FROM c WHERE t > TIMESTAMP '2025-04-19 00:00:00' AND t < TIMESTAMP '2025-04-19 23:59:59'
"""

REPAIR_STORED_LINKS_SQL = f"""
WITH c AS (SELECT call_key, file_link, {_CALL_TIME} AS t FROM web_calls),
s AS (
  SELECT *, coalesce(CAST(t AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-20'
                     AND t > CAST(CAST(t AS DATE) AS TIMESTAMP)
                     AND t < CAST(CAST(t AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59', false) AS in_scope
  FROM c
)
SELECT call_key, CASE WHEN in_scope AND {_LACKS_SCHEME} THEN 'http:' || file_link ELSE file_link END AS file_link FROM s
"""

DEDUPE_STORED_CALLS_SQL = """
WITH keyed AS (SELECT * FROM web_calls WHERE id IS NOT NULL),
per_id AS (
  SELECT id, min(call_key) AS keep, arg_min(erp_call_id, call_key) FILTER (WHERE erp_call_id IS NOT NULL) AS fill
  FROM keyed GROUP BY id
)
SELECT k.call_key, k.id, coalesce(k.erp_call_id, p.fill) AS erp_call_id
FROM keyed k JOIN per_id p ON p.id = k.id AND k.call_key = p.keep
UNION ALL
SELECT call_key, id, erp_call_id FROM web_calls WHERE id IS NULL
"""

SCAN_TABLE_SQL = """
SELECT calls_id, phone, call_datetime FROM erp_calls
WHERE call_datetime >= TIMESTAMP '2025-04-15 23:58:00' AND call_datetime < TIMESTAMP '2025-04-21 00:02:00'
"""

CHECK_KEYS_SQL = """
SELECT CAST(id AS VARCHAR) AS key_value, count(*) AS n_rows, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem
FROM campaigns GROUP BY id HAVING id IS NULL OR count(*) > 1
"""
