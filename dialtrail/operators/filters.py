"""Row filters on the stored call table.

Each takes and returns a DataFrame and expects ``call_ts``/``call_day`` (see
:func:`dialtrail.sources.tables.with_call_time`). Day filters also constrain
``call_day``, so on a table partitioned by day only that day's folder is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtrail.functions.links import lacks_scheme
from dialtrail.functions.time import as_date, in_day, in_own_day_open


def day_condition(first: str | dt.date, last: str | dt.date | None = None) -> Column:
    """Parsed call time on a day from ``first`` to ``last`` (default: the same day).

    The call time's text starts with its day, so comparing the text as well loses no
    call and lets Parquet skip row groups of a table that is not stored by day.
    """
    first, last = as_date(first), as_date(last or first)
    text = (F.col("call_date") >= first.isoformat()) & (F.col("call_date") < (last + dt.timedelta(days=1)).isoformat())
    return text & F.col("call_day").between(F.lit(first), F.lit(last))


def on_days(days: Iterable[dt.date | None]) -> Column:
    """Parsed call time on one of ``days``; None stands for a time that does not parse."""
    dated = [d for d in days if d is not None]
    listed = day_condition(min(dated), max(dated)) & F.col("call_day").isin(dated) if dated else F.lit(False)
    return listed | F.col("call_day").isNull() if None in days else listed


def period_condition(d: str | dt.date, bounds: str = "open") -> Column:
    """Parsed call time inside day ``d`` (both ends excluded under ``open``)."""
    d = as_date(d)
    return day_condition(d) & in_day(F.col("call_ts"), d, bounds)


def filter_period(calls: DataFrame, d: str | dt.date, bounds: str = "open") -> DataFrame:
    """Calls whose parsed time lies in day ``d``; unparseable times never pass."""
    return calls.where(period_condition(d, bounds))


def sites_condition(site_ids: Sequence[int] | None) -> Column:
    """``site_id`` among the listed ids; an empty list means every row, NULL sites included."""
    ids = [int(s) for s in (site_ids or [])]
    if not ids:
        return F.lit(True)
    return F.col("site_id").isin(ids)


def filter_sites(calls: DataFrame, site_ids: Sequence[int] | None) -> DataFrame:
    """Calls of the listed sites; an empty list keeps every row."""
    return calls.where(sites_condition(site_ids))


def filter_unmatched(calls: DataFrame) -> DataFrame:
    """Calls that have no ERP link yet."""
    return calls.where(F.col("erp_call_id").isNull())


def filter_schemeless_links(calls: DataFrame) -> DataFrame:
    """Calls whose recording link is present but does not start with 'http'."""
    return calls.where(lacks_scheme("file_link"))


def scope_condition(d: str | dt.date, site_ids: Sequence[int] | None = None) -> Column:
    """In scope for day ``d``: time parses, strictly inside the day, site listed when given."""
    return period_condition(d, "open") & sites_condition(site_ids)


def range_scope_condition(first: str | dt.date, last: str | dt.date, site_ids: Sequence[int] | None = None) -> Column:
    """In scope for some day of ``first``..``last``: each day's ends are excluded."""
    day = F.col("call_day")
    return (
        day_condition(first, last)
        & in_own_day_open(F.col("call_ts"), day)
        & sites_condition(site_ids)
    )


# Oracle SQL (DuckDB) for the filters with their default parameters.

CALL_TIME_SQL = (
    "CASE WHEN regexp_full_match(call_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_cast(call_date AS TIMESTAMP) END"
)

FILTER_PERIOD_SQL = f"""
SELECT call_key, call_date FROM web_calls
WHERE {CALL_TIME_SQL} > TIMESTAMP '2025-04-15 00:00:00' AND {CALL_TIME_SQL} < TIMESTAMP '2025-04-15 23:59:59'
"""

FILTER_SITES_SQL = "SELECT call_key, site_id FROM web_calls WHERE site_id IN (10001, 10002, 10003)"

FILTER_UNMATCHED_SQL = "SELECT call_key, id FROM web_calls WHERE erp_call_id IS NULL"

FILTER_SCHEMELESS_LINKS_SQL = """
SELECT call_key, file_link FROM web_calls
WHERE file_link IS NOT NULL AND length(file_link) > 0 AND lower(substr(file_link, 1, 4)) <> 'http'
"""
