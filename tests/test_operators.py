"""Edge cases of the operators on small hand-built tables, including odd rows."""

import datetime as dt
import json
import math

from dialtrail.functions.json import duplicate_keys_allowed, json_text_reason
from dialtrail.functions.text import clean_search_text
from dialtrail.functions.time import minute_boundaries, parse_call_time
from dialtrail.operators.filters import filter_sites
from dialtrail.operators.keys import assign_surrogate_keys
from dialtrail.operators.reports import (
    calls_by_tag_and_campaign,
    campaign_call_funnel,
    erp_match_gap_histogram,
    operator_hourly_load,
)
from dialtrail.schema import CALL_FIELD_NAMES
from dialtrail.sources.feeds import RECORD_KEYS, source_calls
from dialtrail.sources.tables import with_call_time

T = dt.datetime


def calls_df(spark, rows):
    """rows: (call_key, call_date, numa, site_id, erp_call_id); numbers and records are made up for the tests."""
    df = spark.createDataFrame(rows, "call_key long, call_date string, numa string, site_id int, erp_call_id long")
    return with_call_time(df)


def erp_df(spark, rows):
    return spark.createDataFrame(rows, "calls_id long, phone string, call_datetime timestamp_ntz")


def test_site_list_drops_null_and_empty_list_keeps_all(spark):
    calls = calls_df(spark, [(1, "2024-01-15 10:00:00", "1", 1, None), (2, "2024-01-15 10:00:00", "1", 2, None), (3, "2024-01-15 10:00:00", "1", None, None)])
    assert sorted(r.call_key for r in filter_sites(calls, [1]).collect()) == [1]
    assert filter_sites(calls, []).count() == 3


def test_parse_call_time_is_strict(spark):
    df = spark.createDataFrame(
        [("2025-04-15 10:00:59",), ("2025-02-30 10:00:00",), ("2025-04-15T10:00:00",), (" 2025-04-15 10:00:00",), ("",), ("2025-04-15 10:00",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_call_time("s")).collect()]
    assert got == [T(2025, 4, 15, 10, 0, 59), None, None, None, None, None, None]


def test_minute_boundaries_not_elapsed_time(spark):
    pairs = [
        (T(2024, 1, 1, 10, 0, 0), T(2024, 1, 1, 10, 1, 59), 1),
        (T(2024, 1, 1, 10, 0, 59), T(2024, 1, 1, 10, 2, 0), 2),
        (T(2024, 1, 1, 10, 0, 0), T(2024, 1, 1, 9, 58, 59), 2),
        (T(2024, 1, 1, 10, 0, 59), T(2024, 1, 1, 9, 59, 0), 1),
        (T(2024, 1, 1, 23, 59, 30), T(2024, 1, 2, 0, 0, 40), 1),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minute_boundaries("a", "b")).collect()] == [p[2] for p in pairs]


def test_surrogate_keys_gap_free_and_partitioning_independent(spark):
    rows = [(d % 3, i % 7, i) for i, d in enumerate(range(200))]
    df = spark.createDataFrame(rows, "day int, id int, rid long")
    a = {(r.day, r.id, r.rid): r.k for r in assign_surrogate_keys(df, ["day", "id", "rid"], 100, key="k", num_partitions=3).collect()}
    b = {(r.day, r.id, r.rid): r.k for r in assign_surrogate_keys(df.repartition(11), ["day", "id", "rid"], 100, key="k", num_partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 301))
    ordered = [a[k] for k in sorted(a)]
    assert ordered == sorted(ordered)


def _body(records):
    return json.dumps({"success": True, "data": records})


def _responses(spark, rows):
    return spark.createDataFrame(
        rows,
        "response_id long, feed string, request_day date, page int, date_from string, date_till string, "
        "http_status int, received_at timestamp_ntz, body string",
    )


def test_all_fifty_fields_read_by_name(spark):
    record = {name: None for name in CALL_FIELD_NAMES}
    record.update(id=7, call_date="2025-04-20 10:00:00", numa="79990000000")
    rows = [(1, "calls", dt.date(2025, 4, 20), 1, "", "", 200, T(2025, 4, 21), _body([record]))]
    out = source_calls(_responses(spark, rows))
    assert out.columns == [*RECORD_KEYS, *CALL_FIELD_NAMES]
    row = out.first()
    assert row.id == "7" and row.numa == "79990000000"


def test_json_validity_rules(spark):
    valid = ["{}", "[]", "1", "null", '"x"', '{"a":1,"a":2}', " {} "]
    invalid = ["{bad", "{} x", "1 2", "1,2", "1]x", "1}x", "{'a':1}", "NaN", "[1,]", "<html></html>"]
    df = spark.createDataFrame([(s,) for s in valid + invalid] + [("",), ("  ",), (None,)], "s string")
    with duplicate_keys_allowed(spark):
        out = df.select(json_text_reason("s").alias("r"))
    got = [r.r for r in out.collect()]
    assert got == [None] * len(valid) + ["syntax"] * len(invalid) + ["empty", "empty", "null"]


def test_clean_search_text_vectors(spark):
    vectors = [
        ("it's `ok`", "its ok"),
        ("a\r\nb", "a  b"),
        ("a&nbsp;b", "a b"),
        ("a &nbsp; b", "a &nbsp  b"),
        ("я&nbsp;я", "я&nbsp я"),
        ("go http://x.example/p?q=1 now", "go   now"),
        ("HTTP://X.EXAMPLE/p?q=1", "HTTP://X.EXAMPLE/p q 1"),
        ("http://x.example:80/p", " :80/p"),
        ("a*b&c(d)", "a b&c(d)"),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in vectors], "s string")
    assert [r[0] for r in df.select(clean_search_text("s")).collect()] == [e for _, e in vectors]


def test_day_filter_reaches_parquet_scan(spark, data_dir):
    from dialtrail.plans.reports import scan_table

    plan = scan_table(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "call_datetime" in plan.split("PushedFilters")[1][:300]


def test_day_filter_prunes_day_partitions(spark, tmp_path):
    calls = calls_df(
        spark,
        [(1, "2024-01-15 10:00:00", "1", 1, None), (2, "2024-01-16 10:00:00", "1", 1, None), (3, "bad", "1", 1, None)],
    )
    path = str(tmp_path / "calls")
    calls.write.partitionBy("call_day").parquet(path)
    stored = spark.read.parquet(path)
    from dialtrail.operators.filters import filter_period

    day = filter_period(stored, "2024-01-15")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "call_day" in plan.split("PartitionFilters")[1][:200]
    assert [r.call_key for r in day.collect()] == [1]


def test_gap_histogram_against_plain_python(spark):
    calls = calls_df(
        spark,
        [
            (1, "2024-01-15 10:00:00", "5", 1, 9),
            (2, "2024-01-15 10:00:00", "6", 1, 9),  # a second call on the same ERP row
            (3, "2024-01-15 10:05:30", "7", 1, 8),  # ERP row listed twice, at two times
            (4, "2024-01-15 10:06:00", "8", 1, 77),  # link to an unknown ERP row
            (5, "15.01.2024 10:00", "9", 1, 9),  # unparsed time
            (6, "2024-01-15 10:07:00", "9", 1, None),
            (7, "2024-01-15 10:08:00", "9", 1, 6),  # ERP row without a time
        ],
    )
    erp = erp_df(
        spark,
        [
            (9, "5", T(2024, 1, 15, 10, 0, 20, 500000)),
            (8, "7", T(2024, 1, 15, 10, 5, 0)),
            (8, "7", T(2024, 1, 15, 10, 5, 0)),
            (6, "9", None),
        ],
    )
    got = {r["gap_seconds"]: r["links"] for r in erp_match_gap_histogram(calls, erp).collect()}
    call_times = {1: T(2024, 1, 15, 10, 0), 2: T(2024, 1, 15, 10, 0), 3: T(2024, 1, 15, 10, 5, 30)}
    links = {1: 9, 2: 9, 3: 8}
    erp_times = {9: [T(2024, 1, 15, 10, 0, 20, 500000)], 8: [T(2024, 1, 15, 10, 5, 0)] * 2}
    want: dict[int, int] = {}
    for key, ts in call_times.items():
        for erp_ts in erp_times[links[key]]:
            gap = math.floor((erp_ts - ts).total_seconds())
            want[gap] = want.get(gap, 0) + 1
    assert got == want == {20: 2, -30: 2}


def test_operator_hourly_load_counts_days(spark):
    schema = "call_date string, status string, operator_name string, duration int"
    rows = [
        ("2024-01-15 10:10:00", "normal", "ann", 60),
        ("2024-01-15 10:50:00", "normal", "ann", None),
        ("2024-01-16 10:05:00", "normal", "ann", 30),
        ("2024-01-16 11:05:00", "lost", "ann", 30),
        ("2024-01-16 11:06:00", "normal", None, 30),
        ("bad time", "normal", "ann", 30),
    ]
    out = operator_hourly_load(with_call_time(spark.createDataFrame(rows, schema))).collect()
    assert [tuple(r) for r in out] == [("ann", 10, 3, 90, 2, 1.5)]


def test_tags_per_campaign_week(spark):
    schema = "call_key long, call_date string, ac_id int, tags string"
    rows = [
        (1, "2024-01-14 23:59:59", 5, "price price"),  # Sunday: week of Monday 2024-01-08
        (2, "2024-01-15 00:00:00", 5, "price  delivery"),  # Monday: a new week
        (3, "2024-01-16 09:00:00", 5, None),
        (4, "2024-01-16 09:00:00", None, "price"),
        (5, "2024-01-16 09:00:00", None, ""),
        (6, "not a time", 5, "price"),
    ]
    out = calls_by_tag_and_campaign(with_call_time(spark.createDataFrame(rows, schema)))
    got = {(str(r["week"]), r["ac_id"], r["tag"]): tuple(r)[3:] for r in out.collect()}
    assert got == {
        ("2024-01-08", 5, "price"): (1, 2, 1, 1.0),
        ("2024-01-15", 5, "price"): (1, 1, 2, 0.5),
        ("2024-01-15", 5, "delivery"): (1, 1, 2, 0.5),
        ("2024-01-15", None, "price"): (1, 1, 2, 0.5),
    }


def test_campaign_funnel_names_and_rates(spark):
    schema = "call_date string, ac_id int, status string, erp_call_id long, sale_date string"
    rows = [
        ("2024-01-15 10:00:00", 1, "normal", 7, "2024-01-20"),
        ("2024-01-15 11:00:00", 1, "lost", None, ""),
        ("2024-01-15 12:00:00", 1, "normal", None, None),
        ("2024-01-15 13:00:00", 2, "normal", 8, None),  # campaign the dimension does not know
        ("2024-01-15 14:00:00", None, "lost", None, None),
        ("no time", 1, "normal", 9, "2024-01-20"),
    ]
    calls = with_call_time(spark.createDataFrame(rows, schema))
    campaigns = spark.createDataFrame(
        [(10, 1, "old name"), (11, 1, "new name"), (12, None, "no id")], "campaign_key long, id int, name string"
    )
    got = {r["ac_id"]: tuple(r)[1:] for r in campaign_call_funnel(calls, campaigns).collect()}
    assert got == {
        1: ("new name", 3, 2, 1, 1, 2 / 3, 1 / 3, 1 / 3),
        2: (None, 1, 1, 1, 0, 1.0, 1.0, 0.0),
        None: (None, 1, 0, 0, 0, 0.0, 0.0, 0.0),
    }
