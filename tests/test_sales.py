"""Shared sales on made-up calls, against a plain loop over all pairs."""

import datetime as dt
import random
from collections import Counter

import pytest

from dialtrail.operators.sales import sale_credit_by_campaign

START = dt.datetime(2025, 4, 1)


def test_sales_are_shared_among_the_campaigns_of_recent_calls(spark):
    rng = random.Random(1)
    rows = []
    for key in range(700):
        t = START + dt.timedelta(minutes=30 * rng.randrange(400))
        numa = rng.choice(["hot"] * 6 + ["a", "b", "", None])
        cost = rng.choice([None, "", "x", "0"]) if rng.random() < 0.6 else f"1 {rng.randrange(900):03},5"
        rows.append((key, rng.choice([None, 0, key, key, key // 2]), t, numa, rng.choice([None, 1, 2, 3]), cost))
    first = {}
    for r in rows:
        first.setdefault(r[1] or ("own", r[0]), r)
    calls = list(first.values())
    amount = lambda text: None if text in (None, "", "x") else float(text.replace(" ", "").replace(",", "."))
    sales, revenue = Counter(), Counter()
    for key, _, t, numa, ac_id, cost in calls:
        if amount(cost) is None:
            continue
        recent = lambda c: c[0] == key or (numa and c[3] == numa and t - dt.timedelta(days=2) <= c[2] <= t)
        behind = [c[4] for c in calls if c[4] is not None and recent(c)] or [None]
        for campaign in behind:
            sales[campaign] += 1 / len(behind)
            revenue[campaign] += amount(cost) / len(behind)
    frame = spark.createDataFrame(rows, "call_key long, id int, call_ts timestamp_ntz, numa string, ac_id int, sale_cost string")
    found = {r.ac_id: r for r in sale_credit_by_campaign(frame.repartition(4), dt.timedelta(days=2)).collect()}
    assert set(found) == set(sales)
    for campaign, r in found.items():
        assert (r.sales, r.revenue) == pytest.approx((sales[campaign], revenue[campaign]), rel=1e-12)
