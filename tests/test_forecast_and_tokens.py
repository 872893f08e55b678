"""The week's forecast against last week's counts, and call logs without numbers."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from dialtrail.operators.callers import one_row_per_contact
from dialtrail.operators.forecast import forecast_call_volume
from dialtrail.operators.pseudonyms import pseudonymised_logs
from dialtrail.plans import reports
from dialtrail.sources.tables import read_calls


def test_forecast_beats_last_weeks_counts(spark, data_dir):
    for folder in ("sf0.01", "sf0.1"):
        calls = read_calls(spark, f"{data_dir}/{folder}").where("call_ts is not null and site_id is not null")
        hour = F.date_trunc("hour", "call_ts").cast("timestamp_ntz")
        counted = one_row_per_contact(calls, "call_ts", "site_id").groupBy("site_id", hour.alias("hour")).count()
        came = {(r.site_id, r.hour): r["count"] for r in counted.collect()}
        rows = forecast_call_volume(calls, "2025-04-14").collect()
        sites = {r.site_id for r in calls.where("call_ts < '2025-04-14'").select("site_id").distinct().collect()}
        assert len({(r.site_id, r.hour) for r in rows}) == len(rows) == 168 * len(sites) and {r.site_id for r in rows} == sites
        ours = sum((r.expected_calls - came.get((r.site_id, r.hour), 0)) ** 2 for r in rows)
        last = sum((came.get((r.site_id, r.hour - dt.timedelta(days=7)), 0) - came.get((r.site_id, r.hour), 0)) ** 2 for r in rows)
        assert ours <= 0.7 * last and all(r.expected_calls >= 0 for r in rows)


def test_later_calls_do_not_change_the_forecast(spark, data_dir):
    calls = read_calls(spark, f"{data_dir}/sf0.001")
    rounded = lambda df: {(r.site_id, r.hour): round(r.expected_calls, 9) for r in df.collect()}
    assert rounded(forecast_call_volume(calls, "2025-04-14")) == rounded(forecast_call_volume(calls.where("call_ts < '2025-04-14'"), "2025-04-14"))
    assert forecast_call_volume(calls, "2020-01-01").count() == 0


def test_tokens_stand_for_numbers(spark):
    # Numbers and secrets made up for the test.
    calls = spark.createDataFrame(
        [(1, "+7900", None), (2, "7900", None), (3, "+7900  ", None), (4, None, None), (5, "  ", None), (6, " 7900", None)], "call_key long, numa string, call_ts timestamp_ntz"
    )
    erp = spark.createDataFrame([(1, "+7900 ", None), (2, "", None)], "calls_id long, phone string, call_datetime timestamp_ntz")
    tokens = lambda secret: {(r.source, r.row_key): r.caller_token for r in pseudonymised_logs(calls, erp, secret).collect()}
    found = tokens("made-up secret")
    assert found == tokens("made-up secret")
    assert found["tracking", 1] == found["tracking", 3] == found["erp", 1]
    assert len({found["tracking", k] for k in (1, 2, 6)}) == 3
    assert found["tracking", 4] is None and found["tracking", 5] == found["erp", 2] == ""
    assert not set(filter(None, found.values())) & set(tokens("another").values())


def test_plans_do_not_show_the_secret(spark, data_dir):
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        reports.pseudonymise_call_logs(spark, f"{data_dir}/sf0.001", "made-up-secret").explain("extended")
    assert "caller_token" in shown.getvalue() and "made-up-secret" not in shown.getvalue()
