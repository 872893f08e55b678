"""Zone-free time handling for call and ERP timestamps.

Call times arrive as text without a zone and the ERP keeps wall-clock times, so
everything here works on ``TIMESTAMP_NTZ`` values and never consults the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted call time layout: 'yyyy-MM-dd HH:mm:ss', 24-hour, nothing around it.
CALL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

SECONDS_PER_DAY = 86400
MINUTES_PER_DAY = 1440


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_call_time(c: Column | str) -> Column:
    """Text call time as ``TIMESTAMP_NTZ``; NULL for any other layout or an impossible date."""
    c = _col(c)
    return F.when(c.rlike(CALL_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def minute_number(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to ``ts`` with its seconds dropped."""
    ts = _col(ts)
    return F.unix_date(F.to_date(ts)).cast("long") * MINUTES_PER_DAY + F.hour(ts) * 60 + F.minute(ts)


def minute_boundaries(a: Column | str, b: Column | str) -> Column:
    """How many minute boundaries lie between two times: |m(b) - m(a)|."""
    return F.abs(minute_number(b) - minute_number(a))


def wall_seconds(ts: Column | str) -> Column:
    """Seconds, with fractions, from 1970-01-01 00:00 to a zone-free time."""
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("decimal(20,6)") * SECONDS_PER_DAY
        + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(20,6)")
        + F.date_part(F.lit("SECOND"), ts).cast("decimal(20,6)")
    )


def seconds_between(a: Column | str, b: Column | str) -> Column:
    """``b - a`` in seconds with fractions, as a double."""
    return (wall_seconds(b) - wall_seconds(a)).cast("double")


def as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def day_start(d: str | dt.date) -> Column:
    return F.lit(f"{as_date(d).isoformat()} 00:00:00").cast("timestamp_ntz")


def day_last_second(d: str | dt.date) -> Column:
    return F.lit(f"{as_date(d).isoformat()} 23:59:59").cast("timestamp_ntz")


def in_day(ts: Column, d: str | dt.date, bounds: str = "open") -> Column:
    """Whether ``ts`` lies in day ``d``.

    ``open`` keeps times strictly between 00:00:00 and 23:59:59, so both ends of
    the day are excluded; ``whole_day`` keeps ``[d 00:00:00, d+1 00:00:00)``.
    """
    d = as_date(d)
    if bounds == "open":
        return (ts > day_start(d)) & (ts < day_last_second(d))
    if bounds == "whole_day":
        return (ts >= day_start(d)) & (ts < day_start(d + dt.timedelta(days=1)))
    raise ValueError(f"unknown bounds {bounds!r}")


def in_own_day_open(ts: Column, day: Column) -> Column:
    """Whether ``ts`` lies strictly inside its own day ``day`` (both day ends excluded)."""
    start = day.cast("timestamp_ntz")
    return (ts > start) & (ts < start + F.expr("INTERVAL '23:59:59' HOUR TO SECOND"))


def period_strings(day: Column) -> tuple[Column, Column]:
    """A day's request bounds as the feed expects them: 00:00:00 and 23:59:59."""
    text = F.date_format(day, "yyyy-MM-dd")
    return F.concat(text, F.lit(" 00:00:00")), F.concat(text, F.lit(" 23:59:59"))


def days_between(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    first, last = as_date(first), as_date(last)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
