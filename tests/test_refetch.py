"""Merging re-fetched pages, against a plain-Python merge of the same tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from dialtrail.functions.time import in_own_day_open
from dialtrail.plans.refetch import MERGE_COLUMNS, merge_refetched_calls
from dialtrail.plans.warehouse import Warehouse
from dialtrail.schema import CALL_FIELDS, STORED_CALL_COLUMNS
from dialtrail.sources.feeds import source_calls
from dialtrail.sources.tables import read_calls, read_table
from test_feed_records import parse_time, reasons


def stored_value(f, v):
    if v is None:
        return None
    if f.kind == "int":
        return int(v) if v else 0
    if f.kind == "flag":
        return "1" if v else ""
    return " ".join(x or "" for x in v) if f.kind == "array" else v


def repaired(link, t):
    inside = t.strftime("%H:%M:%S") not in ("00:00:00", "23:59:59")
    return f"http:{link}" if inside and link and link[:4].lower() != "http" else link


def merge(records, calls):
    """New values of all 50 fields by call_key, and by id for calls not stored yet."""
    loaded = {r.call_day for r in calls if r.in_scope}
    latest = {}
    for r in sorted(records, key=lambda r: (r.received_at, r.response_id, r.position)):
        values = r.asDict()
        if not [x for x in reasons(values, r.request_day) if x != "wrong_day"] and r.id and int(r.id) and parse_time(r.call_date).date() in loaded:
            latest[int(r.id)] = values
    updated, stored_ids = {}, set()
    for r in calls:
        stored_ids.add(r.id)
        if r.id in latest:
            given = latest[r.id]
            new = {f.name: r[f.name] if given[f.name] in (None, "", []) else stored_value(f, given[f.name]) for f in CALL_FIELDS}
            new["file_link"] = repaired(new["file_link"], parse_time(new["call_date"]))
            if any(new[f.name] != r[f.name] for f in CALL_FIELDS):
                updated[r.call_key] = new
    added = {i: {f.name: stored_value(f, v[f.name]) for f in CALL_FIELDS} for i, v in latest.items() if i not in stored_ids}
    for new in added.values():
        new["file_link"] = repaired(new["file_link"], parse_time(new["call_date"]))
    return updated, added


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_merge_equals_a_plain_merge_and_settles(spark, data_dir, name):
    root, warehouse = f"{data_dir}/{name}", Warehouse(tempfile.mkdtemp(prefix="dialtrail-test-wh-"))
    calls = read_calls(spark, root)
    scoped = calls.withColumn("in_scope", in_own_day_open(F.col("call_ts"), F.col("call_day"))).collect()
    updated, added = merge(source_calls(read_table(spark, root, "feed_responses")).collect(), scoped)
    found = merge_refetched_calls(spark, root, warehouse).collect()
    assert updated and added
    fields = [c for c in MERGE_COLUMNS if c not in ("call_key", "action", "call_day", "erp_call_id")]
    values = lambda r: tuple(r[c] for c in fields)
    assert {r.call_key: values(r) for r in found if r.action == "updated"} == {k: values(v) for k, v in updated.items()}
    assert {r.id: values(r) for r in found if r.action == "added"} == {i: values(v) for i, v in added.items()}
    keys = [r.call_key for r in found if r.action == "added"]
    assert len(set(keys)) == len(keys) and min(keys) > max(r.call_key for r in scoped)

    # The table as it is afterwards: days that were written anew, and all others.
    written = spark.read.parquet(warehouse.calls).select(*STORED_CALL_COLUMNS, "call_day")
    days = written.select(F.col("call_day").alias("day")).distinct()
    rest = calls.join(days, F.col("call_day").eqNullSafe(F.col("day")), "left_anti")
    after = written.drop("call_day").unionByName(rest.select(*STORED_CALL_COLUMNS))
    kept = {r.call_key: r for r in after.collect()}
    for r in scoped:
        now = kept.pop(r.call_key)
        assert now.erp_call_id == r.erp_call_id
        assert all(now[f.name] == updated.get(r.call_key, r)[f.name] for f in CALL_FIELDS)
    assert {r.id: {f.name: r[f.name] for f in CALL_FIELDS} for r in kept.values()} == added

    again = tempfile.mkdtemp(prefix="dialtrail-test-root-")
    after.write.parquet(f"{again}/web_calls.parquet")
    for table in ("feed_responses", "erp_calls", "campaigns", "sites"):
        read_table(spark, root, table).write.parquet(f"{again}/{table}.parquet")
    assert merge_refetched_calls(spark, again).count() == 0
