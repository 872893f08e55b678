"""Per-caller operators against plain-Python brute force, with one very busy number."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dialtrail.llm.components import components
from dialtrail.operators import callers
from dialtrail.operators.callers import caller_sessions, missed_call_callbacks, stored_copies, visitor_identity_components, without_copies
from dialtrail.operators.reports import top_k_per_group
from dialtrail.sources.tables import with_call_time

BASE = dt.datetime(2025, 4, 1)


def make_calls(spark, n=600, seed=7):
    """Random calls made up for the test; the phone numbers are invented."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        hot = rng.random() < 0.4
        numa = "79990000001" if hot else rng.choice(["7000", "7001", "7002", "", None, "7003 "])
        minutes = rng.randint(0, 3 * 24 * 60) if hot else rng.randint(0, 5 * 24 * 60)
        ts = BASE + dt.timedelta(minutes=minutes, seconds=rng.randint(0, 59))
        call_date = ts.strftime("%Y-%m-%d %H:%M:%S") if rng.random() > 0.05 else "bad"
        status = rng.choice(["normal", "lost", "lost"])
        cid = rng.randint(1, n // 2) if rng.random() > 0.1 else None
        visitor = rng.choice(["v1", "v2", "v3", None, ""])
        client = rng.choice(["c1", "c2", None])
        link = rng.choice([None, 5, 6])
        rows.append((k + 1, cid, call_date, numa, status, visitor, client, link))
    df = spark.createDataFrame(
        rows, "call_key long, id int, call_date string, numa string, status string, visitor_id string, ua_client_id string, erp_call_id long"
    )
    return with_call_time(df), rows


def _ts(s):
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None


def test_missed_call_callbacks_brute_force(spark):
    df, rows = make_calls(spark)
    got = {r.call_key: (r.callback_key, r.delay_seconds) for r in missed_call_callbacks(df).collect()}
    timed = [(k, numa, st, _ts(cd)) for k, _, cd, numa, st, *_ in rows if _ts(cd) and numa]
    want = {}
    for k, numa, st, t in timed:
        if st != "lost":
            continue
        later = [(t2, k2) for k2, n2, s2, t2 in timed if n2 == numa and s2 == "normal" and t < t2 <= t + dt.timedelta(days=1)]
        best = min(later) if later else None
        want[k] = (best[1], int((best[0] - t).total_seconds())) if best else (None, None)
    assert got == want


def test_caller_sessions_brute_force(spark):
    df, rows = make_calls(spark)
    got = sorted((r.numa, r.session_start, r.session_end, r.calls) for r in caller_sessions(df, bucket_minutes=17).collect())
    seen, per_numa = set(), {}
    for k, cid, cd, numa, *_ in sorted(rows):
        t = _ts(cd)
        if not numa or t is None:
            continue
        if cid is not None:
            if cid in seen:
                continue
            seen.add(cid)
        per_numa.setdefault(numa, []).append(t)
    want = []
    for numa, times in per_numa.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 1800:
                want.append((numa, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((numa, start, prev, n))
    assert got == sorted(want)


def test_identity_components_union_find(spark):
    df, rows = make_calls(spark, n=300)
    got = {r.call_key: (r.component_key, r.component_size) for r in visitor_identity_components(df).collect()}
    parent = {k: k for k, *_ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for k, _, _, numa, _, visitor, client, _ in rows:
        for ident in (("n", numa), ("v", visitor), ("c", client)):
            if ident[1]:
                if ident in owner:
                    a, b = find(k), find(owner[ident])
                    parent[max(a, b)] = min(a, b)
                else:
                    owner[ident] = k
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    want = {k: (min(g), len(g)) for g in groups.values() for k in g}
    assert got == want


def test_identity_rounds_see_only_links_between_first_calls(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(callers, "components", lambda links: seen.append(links.distinct().count()) or components(links))
    # Made-up numbers and ids: 200 calls of one number, 200 of another, each with its own client; one visitor has both numbers.
    rows = [(k, str(k % 2), "v" if k > 398 else None, f"c{k}") for k in range(1, 401)] + [(401, "", None, "alone"), (402, None, None, None)]
    calls = spark.createDataFrame(rows, "call_key long, numa string, visitor_id string, ua_client_id string")
    found = {r.call_key: (r.component_key, r.component_size) for r in visitor_identity_components(calls).collect()}
    assert found == {k: (1, 400) for k in range(1, 401)} | {401: (401, 1), 402: (402, 1)}
    assert seen == [2]


def test_dedupe_keeps_earliest_copy_and_fills_link(spark):
    df = spark.createDataFrame(
        [(1, 10, None), (2, 10, 77), (3, 10, 88), (4, None, None), (5, None, 3), (6, 11, 5)], "call_key long, id int, erp_call_id long"
    )
    got = sorted((r.call_key, r.id, r.erp_call_id) for r in without_copies(df, stored_copies(df.withColumn("call_day", F.lit(None).cast("date")))).collect())
    assert got == [(1, 10, 77), (4, None, None), (5, None, 3), (6, 11, 5)]


def test_top_k_per_group_matches_full_ranking(spark):
    rng = random.Random(3)
    rows = [(g, f"n{rng.randint(0, 400)}", rng.randint(1, 20)) for g in range(3) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, item string, m int").groupBy("g", "item").agg(F.sum("m").alias("m"))
    got = sorted((r.g, r["rank"], r.item) for r in top_k_per_group(df, ["g"], "item", "m", 10).collect())
    totals = {}
    for g, item, m in rows:
        totals[(g, item)] = totals.get((g, item), 0) + m
    want = []
    for g in range(3):
        ranked = sorted(((-m, item) for (gg, item), m in totals.items() if gg == g))[:10]
        want += [(g, i + 1, item) for i, (_, item) in enumerate(ranked)]
    assert got == sorted(want)
