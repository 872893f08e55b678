"""Oracle SQL for the queries whose result plain SQL can state, keyed by query name.

Each statement runs in DuckDB over the same tables, registered as views under
their table names; the tests compare it with the Spark plan's result. The
statements live beside the code they check.
"""

from __future__ import annotations

from dialtrail.operators import ad_clicks, filters, reports, sales
from dialtrail.plans import reports as jobs
from dialtrail.sources import feeds

ORACLE_SQL: dict[str, str] = {
    "calls_by_campaign_day": reports.CALLS_BY_CAMPAIGN_DAY_SQL,
    "calls_by_site_day": reports.CALLS_BY_SITE_DAY_SQL,
    "lost_call_rate_by_hour": reports.LOST_CALL_RATE_BY_HOUR_SQL,
    "erp_link_rate_by_day": reports.ERP_LINK_RATE_BY_DAY_SQL,
    "utm_channel_breakdown": reports.UTM_CHANNEL_BREAKDOWN_SQL,
    "first_vs_last_campaign": reports.FIRST_VS_LAST_CAMPAIGN_SQL,
    "repeat_callers": reports.REPEAT_CALLERS_SQL,
    "operator_stats": reports.OPERATOR_STATS_SQL,
    "operator_hourly_load": reports.OPERATOR_HOURLY_LOAD_SQL,
    "erp_match_gap_histogram": reports.ERP_MATCH_GAP_HISTOGRAM_SQL,
    "campaign_call_funnel": reports.CAMPAIGN_CALL_FUNNEL_SQL,
    "sale_revenue_by_campaign": reports.SALE_REVENUE_BY_CAMPAIGN_SQL,
    "campaign_cost_per_sale": sales.CAMPAIGN_COST_PER_SALE_SQL,
    "sale_credit_by_campaign": sales.SALE_CREDIT_BY_CAMPAIGN_SQL,
    "caller_cohort_revenue": sales.CALLER_COHORT_REVENUE_SQL,
    "export_click_conversions": ad_clicks.CLICK_CONVERSIONS_SQL,
    "calls_with_dimensions": reports.CALLS_WITH_DIMENSIONS_SQL,
    "orphan_dimension_keys": reports.ORPHAN_DIMENSION_KEYS_SQL,
    "unlinked_erp_calls": reports.UNLINKED_ERP_CALLS_SQL,
    "shared_erp_links": reports.SHARED_ERP_LINKS_SQL,
    "duplicate_stored_calls": reports.DUPLICATE_STORED_CALLS_SQL,
    "calls_by_scenario": reports.CALLS_BY_SCENARIO_SQL,
    "geo_call_breakdown": reports.GEO_CALL_BREAKDOWN_SQL,
    "tag_frequencies": reports.TAG_FREQUENCIES_SQL,
    "calls_by_tag_and_campaign": reports.CALLS_BY_TAG_AND_CAMPAIGN_SQL,
    "top_callers_by_day": reports.TOP_CALLERS_BY_DAY_SQL,
    "session_to_call_delay": reports.SESSION_TO_CALL_DELAY_SQL,
    "link_quality_audit": reports.LINK_QUALITY_AUDIT_SQL,
    "minute_boundary_diff": reports.MINUTE_BOUNDARY_DIFF_SQL,
    "parse_call_time": reports.PARSE_CALL_TIME_SQL,
    "missed_call_callbacks": reports.MISSED_CALL_CALLBACKS_SQL,
    "callback_service_levels": reports.CALLBACK_SERVICE_LEVELS_SQL,
    "caller_sessions": reports.CALLER_SESSIONS_SQL,
    "filter_period": filters.FILTER_PERIOD_SQL,
    "filter_sites": filters.FILTER_SITES_SQL,
    "filter_unmatched": filters.FILTER_UNMATCHED_SQL,
    "filter_schemeless_links": filters.FILTER_SCHEMELESS_LINKS_SQL,
    "unwrap_envelopes": feeds.UNWRAP_ENVELOPES_SQL,
    "check_feeds": feeds.CHECK_FEEDS_SQL,
    "source_campaigns": feeds.SOURCE_CAMPAIGNS_SQL,
    "source_sites": feeds.SOURCE_SITES_SQL,
    "repair_links": jobs.REPAIR_LINKS_SQL,
    "repair_stored_links": jobs.REPAIR_STORED_LINKS_SQL,
    "dedupe_stored_calls": jobs.DEDUPE_STORED_CALLS_SQL,
    "scan_table": jobs.SCAN_TABLE_SQL,
    "check_keys": jobs.CHECK_KEYS_SQL,
}
