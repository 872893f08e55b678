"""Row counts of import runs, one by one and over a range, and what the runs quarantine."""

import datetime as dt
import json
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException
from dialtrail.plans.reports import (
    encode_json_fields_report,
    feed_vs_stored_diff,
    late_record_report,
    project_fields_report,
    source_calls_report,
    unwrap_envelopes_job,
)
from dialtrail.plans.warehouse import Warehouse
from dialtrail.sources.tables import read_if_present, read_table


def new_warehouse():
    return Warehouse(tempfile.mkdtemp(prefix="dialtrail-test-wh-"))


def made_up_tables(spark, data_dir, responses):
    """The smallest tables with these made-up landed responses (feed, day, page, status, body)."""
    root = tempfile.mkdtemp(prefix="dialtrail-test-root-")
    for name in ("web_calls", "erp_calls", "campaigns", "sites"):
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", f"{root}/{name}.parquet")
    rows = [(i, feed, dt.date.fromisoformat(day), page, "", "", status, dt.datetime(2025, 6, 1, 0, i), body) for i, (feed, day, page, status, body) in enumerate(responses)]
    schema = read_table(spark, f"{data_dir}/sf0.001", "feed_responses").schema
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/feed_responses.parquet")
    return root


def body(*records):
    return json.dumps({"success": True, "data": list(records)})


def test_numbers_keep_their_text_and_bodies_are_one_object(spark, data_dir):
    record = '{"id":12.50,"sale_cost":1e3,"wait_time":-7,"numa":"a: 1.0, \\" 2.5","tags":[1.10,"x",null],"is_transfer":true,"region_code":7.0}'
    good = '{"success":true,"data":[' + record + "]}"
    root = made_up_tables(spark, data_dir, [("calls", "2025-05-01", i, 200, text) for i, text in enumerate([good, good + " trailing", good + "]", f"[{good}]"])])
    (row,) = source_calls_report(spark, root).collect()
    assert (row.id, row.sale_cost, row.wait_time, row.numa, row.tags, row.is_transfer) == ("12.50", "1e3", "-7", 'a: 1.0, " 2.5', ["1.10", "x", None], True)
    (row,) = project_fields_report(spark, root).collect()
    assert (row.id, row.numa, row.site_id, row.region_code) == ("12.50", 'a: 1.0, " 2.5', None, "7.0")
    assert [r.outcome for r in unwrap_envelopes_job(spark, root).orderBy("response_id").collect()] == ["ok", "failed", "failed", "failed"]


def test_a_day_whose_feed_has_no_id_is_compared(spark, data_dir):
    stored = read_table(spark, f"{data_dir}/sf0.001", "web_calls").where("call_date like '2025-04-10 %' and id is not null")
    root = made_up_tables(spark, data_dir, [("calls", "2025-04-10", 1, 200, body({"id": None, "call_date": "2025-04-10 10:00:00"}))])
    found = feed_vs_stored_diff(spark, root).collect()
    assert {(r.id, r.side) for r in found} == {(r.id, "stored_only") for r in stored.collect()} and found


LISTS_OF_A_DAY = [
    ("campaigns", "2025-05-01", 1, 200, body({"id": "1000001", "name": "Spring"}, {"id": 1000001, "name": "Spring"}, {"id": "x", "name": None, "more": 1})),
    ("sites", "2025-05-01", 1, 200, body({"id": 1000002, "domain": "shop.example"})),
    ("sites", "2025-05-02", 1, 500, None),
]


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark):
    folder = tempfile.mkdtemp(prefix="dialtrail-test-root-")
    assert read_if_present(spark, f"{folder}/none") is None
    with pytest.raises(AnalysisException):
        read_if_present(spark, folder)
