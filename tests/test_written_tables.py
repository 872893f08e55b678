"""What the jobs write: whole days, no stale day, and no table replaced while it is read."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from dialtrail.functions.time import parse_call_time
from dialtrail.operators.callers import missed_call_callbacks
from dialtrail.operators.filters import filter_period
from dialtrail.plans.reports import dedupe_stored_calls_job, repair_stored_links_job
from dialtrail.plans.warehouse import Warehouse
from dialtrail.sinks.store import CALL_TABLE_COLUMNS, write_day_partitions
from dialtrail.sources.api import fetch_feeds_job
from dialtrail.sources.feeds import integer_from_text
from dialtrail.sources.tables import read_calls, read_table
from dialtrail.streaming.feeds import current_hourly_counts, hourly_call_volume, page_counts


def new_warehouse():
    return Warehouse(tempfile.mkdtemp(prefix="dialtrail-test-wh-"))


def test_deduplication_empties_a_day_that_loses_its_only_call(spark, data_dir):
    """Two made-up copies of one contact: the later stands alone on its day."""
    call = read_table(spark, f"{data_dir}/sf0.001", "web_calls").limit(1)
    rows = [(1, "2025-03-01 10:00:00"), (2, "2025-03-02 10:00:00")]
    copies = [call.withColumns({"call_key": F.lit(k).cast("long"), "id": F.lit(5), "call_date": F.lit(d)}) for k, d in rows]
    root = tempfile.mkdtemp(prefix="dialtrail-test-root-")
    copies[0].unionByName(copies[1]).write.parquet(f"{root}/web_calls.parquet")
    warehouse = new_warehouse()
    write_day_partitions(read_calls(spark, root).select(*CALL_TABLE_COLUMNS), warehouse.calls)
    dedupe_stored_calls_job(spark, root, warehouse)
    assert [r.call_key for r in spark.read.parquet(warehouse.calls).collect()] == [1]


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_hourly_stream_counts_repeated_responses_once(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    warehouse = new_warehouse()
    streamed = hourly_call_volume(spark, folder, warehouse, warehouse.path("_cp"))
    once = page_counts(read_table(spark, folder, "feed_responses").dropDuplicates(["response_id"]))
    expected = current_hourly_counts(once)
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0


def test_an_empty_page_replaces_the_one_before(spark, data_dir):
    page = read_table(spark, f"{data_dir}/sf0.01", "feed_responses").where("feed = 'calls' and http_status = 200 and length(body) > 1000").limit(1)
    page = spark.createDataFrame(page.collect(), page.schema)
    later = page.withColumns(
        {"response_id": F.lit(-1).cast("long"), "body": F.lit('{"success":true,"data":[]}'), "received_at": F.expr("received_at + INTERVAL 1 DAY")}
    )
    assert current_hourly_counts(page_counts(page)).count() > 0
    assert current_hourly_counts(page_counts(page.unionByName(later))).count() == 0


def test_callbacks_of_a_very_busy_number_take_linear_work(spark):
    second = F.col("id") * 2
    calls = spark.range(40_000).select(
        F.col("id").alias("call_key"),
        F.lit("100").alias("numa"),
        F.when(F.col("id") % 2 == 0, "lost").otherwise("normal").alias("status"),
        (F.lit("2025-03-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=second)).alias("call_ts"),
    )
    found = missed_call_callbacks(calls).agg(F.count("callback_key"), F.max("delay_seconds")).first()
    assert tuple(found) == (20_000, 2)


def test_text_with_a_final_line_feed_is_neither_time_nor_number(spark):
    row = spark.range(1).select(parse_call_time(F.lit("2025-03-01 10:00:00\n")), integer_from_text(F.lit("12\n")))
    assert tuple(row.first()) == (None, None)


def test_day_filter_reaches_the_scan_of_a_table_not_stored_by_day(spark, data_dir, capsys):
    filter_period(read_calls(spark, f"{data_dir}/sf0.01"), "2025-04-19").explain("formatted")
    assert "GreaterThanOrEqual(call_date,2025-04-19)" in capsys.readouterr().out


def test_fetched_responses_are_landed_once(spark, data_dir):
    """Every response repeated in the source, for the test, is landed a single time."""
    given = read_table(spark, f"{data_dir}/sf0.001", "feed_responses")
    root = tempfile.mkdtemp(prefix="dialtrail-test-root-")
    given.unionByName(given).write.parquet(f"{root}/feed_responses.parquet")
    days = given.agg(F.min("request_day").cast("string").alias("first"), F.max("request_day").cast("string").alias("last")).first()
    landed = fetch_feeds_job(spark, root, days["first"], days["last"], new_warehouse())
    columns = ["response_id", "feed", "request_day", "page", "http_status", "received_at", "body"]
    assert rows_of(landed.select(columns)) == rows_of(given.select(columns).distinct())


@pytest.mark.parametrize("job", [repair_stored_links_job, dedupe_stored_calls_job])
def test_maintenance_writes_whole_days_and_no_others(spark, data_dir, job):
    root, warehouse = f"{data_dir}/sf0.01", new_warehouse()
    result = {r.call_key: r.asDict() for r in job(spark, root, warehouse=warehouse).collect()}
    stored = {r.call_key: r.asDict() for r in read_calls(spark, root).collect()}
    changed = {r["call_day"] for key, r in stored.items() if key not in result or any(result[key][c] != r[c] for c in result[key])}
    written = {r.call_key: r.asDict() for r in spark.read.parquet(warehouse.calls).collect()}
    expected = {key: {**stored[key], **r} for key, r in result.items() if stored[key]["call_day"] in changed}
    assert changed and written == expected
