"""One-to-one pairing against a plain greedy loop over all possible pairs."""

import datetime as dt
import random

import pytest

from dialtrail.operators.callers import one_row_per_contact
from dialtrail.operators.reconcile import MINUTE, pair_up, reconcile
from dialtrail.sources.tables import read_calls, read_table

START = dt.datetime(2025, 4, 1)


def greedy(calls, erp):
    """``calls`` and ``erp`` are (key, number, time in microseconds)."""
    by_number = {}
    for calls_id, phone, t in erp:
        if phone is not None and t is not None:
            by_number.setdefault(phone.rstrip(" "), []).append((calls_id, t))
    pairs = sorted(
        (abs(t - s), key, calls_id, t - s)
        for key, numa, s in calls
        if numa is not None and s is not None
        for calls_id, t in by_number.get(numa.rstrip(" "), ())
        if abs(t // MINUTE - s // MINUTE) <= 1
    )
    used, found = set(), set()
    for _, key, calls_id, gap in pairs:
        if ("c", key) not in used and ("e", calls_id) not in used:
            used |= {("c", key), ("e", calls_id)}
            found.add((key, calls_id, "paired", gap / 1e6))
    found |= {(key, None, "tracking_only", None) for key, *_ in calls if ("c", key) not in used}
    return found | {(None, calls_id, "erp_only", None) for calls_id, *_ in erp if ("e", calls_id) not in used}


def micros(t):
    return None if t is None else (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def test_a_busy_number_across_many_hours(spark):
    rng = random.Random(5)
    at = lambda step: START + dt.timedelta(microseconds=rng.randrange(0, 5 * 3600 * 10**6, step))
    calls = [(i, rng.choice(["7", "7 "]), at(rng.choice([10**6, 10**7]))) for i in range(900)] + [(900, None, START), (901, "7", None), (902, "", START)]
    erp = [(i, "7", at(rng.choice([1, 10**6]))) for i in range(800)] + [(800, None, START), (801, "", START), (802, "7", None)]
    # A chain over two hours in which every choice depends on the next one.
    t = START + dt.timedelta(days=1)
    for i in range(130):
        calls.append((1000 + i, "9", t))
        erp.append((1000 + i, "9", t + dt.timedelta(seconds=50, milliseconds=-2 * i)))
        t += dt.timedelta(seconds=100, milliseconds=-4 * i - 1)
    found = reconcile(
        spark.createDataFrame(calls, "call_key long, numa string, call_ts timestamp_ntz"),
        spark.createDataFrame(erp, "calls_id long, phone string, call_datetime timestamp_ntz"),
    ).collect()
    expected = greedy([(k, p, micros(s)) for k, p, s in calls], [(k, p, micros(s)) for k, p, s in erp])
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_rows_stay_open_only_where_an_outside_row_could_be_closer():
    rng = random.Random(2)
    for _ in range(300):
        points = sorted((rng.randrange(0, 12 * 60) * 10**6, rng.random() < 0.5, i) for i in range(rng.randint(1, 30)))
        rows = [(t, None if is_erp else i, i if is_erp else None) for t, is_erp, i in points]
        whole = {r[1:3] for r in pair_up(rows, 0, 12 * MINUTE) if not r[4]}
        everything = greedy([(r[1], "", r[0]) for r in rows if r[1] is not None], [(r[2], "", r[0]) for r in rows if r[1] is None])
        assert whole <= {r[:2] for r in everything}
        inner = [r for r in rows if 4 * MINUTE <= r[0] < 8 * MINUTE]
        assert {r[1:3] for r in pair_up(inner, 4 * MINUTE, 8 * MINUTE) if not r[4]} <= {r[:2] for r in everything}


@pytest.mark.parametrize("erp_share", [0.5, 0.3, 0.0])
def test_a_number_without_a_quiet_minute_is_settled_in_a_few_rounds(erp_share):
    rng = random.Random(8)
    points = sorted((rng.randrange(0, 8 * 3600) * 10**6, rng.random() < erp_share, i) for i in range(6000))
    left = [(t, None if is_erp else i, i if is_erp else None) for t, is_erp, i in points]
    expected = greedy([(r[1], "", r[0]) for r in left if r[1] is not None], [(r[2], "", r[0]) for r in left if r[1] is None])
    found, shift = set(), 0
    for _ in range(12):
        blocks = {}
        for row in left:
            blocks.setdefault(row[0] - (row[0] + shift) % (60 * MINUTE), []).append(row)
        rows = [r for start, own in blocks.items() for r in pair_up(own, start, start + 60 * MINUTE)]
        found |= {(r[1], r[2], "paired" if r[3] is not None else "tracking_only" if r[2] is None else "erp_only", None if r[3] is None else r[3] / 1e6) for r in rows if not r[4]}
        left = sorted((r[:3] for r in rows if r[4]), key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2] or 0))
        shift = 30 * MINUTE - shift
    assert not left and found == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, name):
    calls = one_row_per_contact(read_calls(spark, f"{data_dir}/{name}"), "numa", "call_ts")
    erp = read_table(spark, f"{data_dir}/{name}", "erp_calls")
    found = reconcile(calls, erp).collect()
    expected = greedy([(r.call_key, r.numa, micros(r.call_ts)) for r in calls.collect()], [(r.calls_id, r.phone, micros(r.call_datetime)) for r in erp.collect()])
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
