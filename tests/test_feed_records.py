"""Feed records, conforming and rejects against a plain-Python reading of every landed response."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from dialtrail.plans import reports
from dialtrail.schema import CALL_FIELDS

INT_TEXT = re.compile(r"[+-]?[0-9]+")
TIME_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def field_value(f, record):
    v = record.get(f.name)
    if f.kind == "flag":
        return v if isinstance(v, bool) else None
    if f.kind == "array":
        return [as_text(x) for x in v] if isinstance(v, list) else None
    return as_text(v)


def winners(rows):
    best = {}
    for r in rows:
        if r["feed"] != "calls" or r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("success") is not True:
            continue
        key = (r["request_day"], r["page"])
        rank = (r["received_at"], r["response_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r, doc)
    return [(r, doc) for _, r, doc in best.values()]


def parse_time(s):
    if s is None or not TIME_TEXT.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def reasons(values, request_day):
    out = []
    for f in CALL_FIELDS:
        v = values[f.name]
        if f.kind == "int" and v is not None and v != "" and not (INT_TEXT.fullmatch(v) and -(2**31) <= int(v) < 2**31):
            out.append(f"bad_int:{f.name}")
    for f in CALL_FIELDS:
        if f.max_len and values[f.name] is not None and len(values[f.name]) > f.max_len:
            out.append(f"too_long:{f.name}")
    ts = parse_time(values["call_date"])
    if ts is None:
        out.append("bad_call_date")
    elif ts.date() != request_day:
        out.append("wrong_day")
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records_conforming_and_rejects(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = pq.read_table(f"{folder}/feed_responses.parquet").to_pylist()
    records = []
    for r, doc in winners(rows):
        for rec in doc.get("data") or []:
            rec = rec if isinstance(rec, dict) else {}
            values = {f.name: field_value(f, rec) for f in CALL_FIELDS}
            records.append((r["response_id"], r["request_day"], r["page"], values))

    def key(t):
        return json.dumps(t, default=str, sort_keys=True)

    want = sorted((key((rid, str(day), page, v)) for rid, day, page, v in records))
    got_rows = reports.source_calls_report(spark, folder).collect()
    got = sorted(
        key((r.response_id, str(r.request_day), r.page, {f.name: r[f.name] for f in CALL_FIELDS})) for r in got_rows
    )
    assert got == want

    valid = [
        (rid, int(v["id"]) if v["id"] else (0 if v["id"] == "" else None), v["call_date"])
        for rid, day, page, v in records
        if not [x for x in reasons(v, day) if x != "wrong_day"]
    ]
    got_valid = [(r.response_id, r.id, r.call_date) for r in reports.conform_types_job(spark, folder).collect()]
    assert sorted(got_valid, key=repr) == sorted(valid, key=repr)

    first, last = dt.date(2025, 4, 18), dt.date(2025, 5, 1)
    want_rejects = sorted(
        (rid, str(day), v["id"], v["call_date"], tuple(reasons(v, day)))
        for rid, day, page, v in records
        if first <= day <= last and reasons(v, day)
    )
    got_rejects = sorted(
        (r.response_id, str(r.request_day), r.raw_id, r.call_date, tuple(r.reasons))
        for r in reports.quarantine_rejects_job(spark, folder).collect()
    )
    assert sorted(got_rejects, key=repr) == sorted(want_rejects, key=repr)
