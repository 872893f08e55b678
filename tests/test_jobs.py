"""Whole jobs: import reruns, backfill against daily runs, streaming against batch."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from dialtrail.plans import reports
from dialtrail.sources.tables import read_table


OTHER_QUERIES = {
    "top_search_terms": reports.top_search_terms,
    "approx_distinct_callers_by_day": reports.approx_distinct_callers_by_day,
    "wait_time_quantiles": reports.wait_time_quantiles,
    "flatten_arrays": reports.flatten_arrays_report,
    "encode_json_fields": reports.encode_json_fields_report,
    "audit_json_column": reports.audit_json_column,
    "clean_search_text": reports.clean_search_text,
    "feed_vs_stored_diff": reports.feed_vs_stored_diff,
    "source_calls": reports.source_calls_report,
    "project_fields": reports.project_fields_report,
    "late_record_report": reports.late_record_report,
    "feed_schema_drift": reports.feed_schema_drift,
    "visitor_identity_components": reports.visitor_identity_components,
    "conform_types": reports.conform_types_job,
    "quarantine_rejects": reports.quarantine_rejects_job,
    "insert_new_campaigns": reports.insert_new_campaigns_job,
}


@pytest.mark.parametrize("name", sorted(OTHER_QUERIES))
def test_other_plans_have_no_pairs_or_row_python(spark, data_dir, name):
    """Queries without oracle SQL also keep keyed joins and Arrow-batched Python only."""
    plan = OTHER_QUERIES[name](spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
