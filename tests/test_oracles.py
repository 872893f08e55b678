"""Each query with oracle SQL returns exactly the rows DuckDB computes from the definition."""

import duckdb
import pytest
from conftest import normalise, rows_of
from collections import Counter

from dialtrail.plans import advertising, reports
from dialtrail.plans.oracles import ORACLE_SQL

QUERIES = {
    "calls_by_campaign_day": reports.calls_by_campaign_day,
    "calls_by_site_day": reports.calls_by_site_day,
    "lost_call_rate_by_hour": reports.lost_call_rate_by_hour,
    "erp_link_rate_by_day": reports.erp_link_rate_by_day,
    "utm_channel_breakdown": reports.utm_channel_breakdown,
    "first_vs_last_campaign": reports.first_vs_last_campaign,
    "repeat_callers": reports.repeat_callers,
    "operator_stats": reports.operator_stats,
    "operator_hourly_load": reports.operator_hourly_load,
    "erp_match_gap_histogram": reports.erp_match_gap_histogram,
    "campaign_call_funnel": reports.campaign_call_funnel,
    "sale_revenue_by_campaign": reports.sale_revenue_by_campaign,
    "campaign_cost_per_sale": reports.campaign_cost_per_sale,
    "sale_credit_by_campaign": reports.sale_credit_by_campaign,
    "caller_cohort_revenue": reports.caller_cohort_revenue,
    "export_click_conversions": advertising.export_click_conversions,
    "calls_with_dimensions": reports.calls_with_dimensions,
    "orphan_dimension_keys": reports.orphan_dimension_keys,
    "unlinked_erp_calls": reports.unlinked_erp_calls,
    "shared_erp_links": reports.shared_erp_links,
    "duplicate_stored_calls": reports.duplicate_stored_calls,
    "calls_by_scenario": reports.calls_by_scenario,
    "geo_call_breakdown": reports.geo_call_breakdown,
    "tag_frequencies": reports.tag_frequencies,
    "calls_by_tag_and_campaign": reports.calls_by_tag_and_campaign,
    "top_callers_by_day": reports.top_callers_by_day,
    "session_to_call_delay": reports.session_to_call_delay,
    "link_quality_audit": reports.link_quality_audit,
    "minute_boundary_diff": reports.minute_boundary_diff,
    "parse_call_time": reports.parse_call_time,
    "missed_call_callbacks": reports.missed_call_callbacks,
    "callback_service_levels": reports.callback_service_levels,
    "caller_sessions": reports.caller_sessions,
    "filter_period": reports.filter_period_report,
    "filter_sites": reports.filter_sites_report,
    "filter_unmatched": reports.filter_unmatched_report,
    "filter_schemeless_links": reports.filter_schemeless_links_report,
    "count_period": reports.count_period_report,
    "pending_periods": reports.pending_periods_report,
    "unwrap_envelopes": reports.unwrap_envelopes_job,
    "check_feeds": reports.check_feeds_report,
    "source_campaigns": reports.source_campaigns_report,
    "source_sites": reports.source_sites_report,
    "repair_links": reports.repair_links_job,
    "repair_stored_links": reports.repair_stored_links_job,
    "dedupe_stored_calls": reports.dedupe_stored_calls_job,
    "scan_table": reports.scan_table,
    "check_keys": reports.check_keys_report,
    "daily_load_status": reports.daily_load_status_report,
    "previous_day_periods": reports.previous_day_periods_report,
    "rename_campaigns": reports.rename_campaigns_job,
    "insert_new_sites": reports.insert_new_sites_job,
    "site_domain_conflicts": reports.site_domain_conflicts,
    "campaign_name_history": reports.campaign_name_history,
}
TABLES = ("web_calls", "feed_responses", "erp_calls", "campaigns", "sites", "campaign_spend")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_oracle(spark, tables, name):
    folder, con = tables
    df = QUERIES[name](spark, folder)
    rel = con.execute(ORACLE_SQL[name])
    assert df.columns == [d[0] for d in rel.description]
    want = Counter(tuple(normalise(v) for v in r) for r in rel.fetchall())
    assert rows_of(df) == want


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_pairs_or_row_python(spark, data_dir, name):
    """No query builds all pairs or runs Python row by row; joins are keyed."""
    df = QUERIES[name](spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
