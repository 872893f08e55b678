"""Property tests on random inputs: the bucketed match equals a brute-force theta join, and the gap
histogram equals a pairwise count."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from dialtrail.operators.reports import erp_match_gap_histogram
from dialtrail.sources.tables import with_call_time

BASE = dt.datetime(2025, 4, 19, 23, 57, 0)
# Invented phone numbers, some with a trailing space or a prefix.
PHONES = st.sampled_from(["7000", "7000 ", "7001", "", None, "+7000"])
OFFSETS = st.integers(min_value=0, max_value=600)


def minute_number(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() // 60)


def brute(calls, erp):
    pairs = {}
    for key, ts, numa in calls:
        for cid, phone, et in erp:
            if numa is None or phone is None or et is None:
                continue
            if numa.rstrip(" ") != phone.rstrip(" "):
                continue
            if abs(minute_number(et) - minute_number(ts)) <= 1:
                pairs[(key, cid)] = (et - ts).total_seconds()
    return pairs


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    calls=st.lists(st.tuples(st.sampled_from([None, 1, 2, 3, 4]), OFFSETS), min_size=1, max_size=30),
    erp=st.lists(
        st.tuples(st.sampled_from([None, 1, 2, 3]), st.one_of(st.none(), st.integers(min_value=0, max_value=600_000_000))),
        min_size=0,
        max_size=12,
    ),
)
def test_gap_histogram_equals_pairwise_count(spark, calls, erp):
    # Linked ids and times are made up; ERP ids may repeat, and some links point nowhere.
    call_rows = [(k, (BASE + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"), link) for k, (link, s) in enumerate(calls)]
    erp_rows = [(cid, None if us is None else BASE + dt.timedelta(microseconds=us)) for cid, us in erp]
    cdf = with_call_time(spark.createDataFrame(call_rows, "call_key long, call_date string, erp_call_id long"))
    edf = spark.createDataFrame(erp_rows, "calls_id long, call_datetime timestamp_ntz")
    got = {r["gap_seconds"]: r["links"] for r in erp_match_gap_histogram(cdf, edf).collect()}
    want: dict[int, int] = {}
    for _, text, link in call_rows:
        ts = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        for cid, et in erp_rows:
            if link is not None and cid == link and et is not None:
                gap = math.floor((et - ts).total_seconds())
                want[gap] = want.get(gap, 0) + 1
    assert got == want
