"""Readers for the stored tables.

Every table is a Parquet dataset under one root folder: ``web_calls`` (the call
fact), ``feed_responses`` (landed API responses), ``erp_calls`` (the ERP phone
log, read only), ``campaigns`` and ``sites``. A reader takes the folder as an
argument; column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtrail.functions.time import as_date, parse_call_time

TABLE_NAMES = ("web_calls", "feed_responses", "erp_calls", "campaigns", "sites")

# How far an ERP row may lie outside the calls' days and still be a match:
# one minute boundary on either side is at most two minutes of clock time.
MATCH_MARGIN = dt.timedelta(minutes=2)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def with_call_time(calls: DataFrame) -> DataFrame:
    """Add ``call_ts`` and ``call_day`` parsed from ``call_date`` unless already stored."""
    out = calls
    if "call_ts" not in out.columns:
        out = out.withColumn("call_ts", parse_call_time("call_date"))
    if "call_day" not in out.columns:
        out = out.withColumn("call_day", F.to_date("call_ts"))
    return out


def read_calls(spark: SparkSession, root: str) -> DataFrame:
    """The stored call fact with its parsed call time and day."""
    return with_call_time(read_table(spark, root, "web_calls"))


def erp_window(erp: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """ERP rows that can match a call on days ``first`` to ``last``.

    Keeps rows from ``first`` 00:00:00 minus two minutes up to, but not including,
    the day after ``last`` at 00:00:00 plus two minutes, so a match across
    midnight is never lost. Rows without a time are dropped. The range is a
    plain comparison on the stored column, so it is pushed into the scan.
    """
    lo = dt.datetime.combine(as_date(first), dt.time()) - MATCH_MARGIN
    hi = dt.datetime.combine(as_date(last) + dt.timedelta(days=1), dt.time()) + MATCH_MARGIN
    ts = F.col("call_datetime")
    return erp.where(
        (ts >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")) & (ts < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))
    )


def scan_erp_calls(spark: SparkSession, root: str, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """The ERP phone log for a range of call days, widened for matches across midnight."""
    return erp_window(read_table(spark, root, "erp_calls"), first, last).select("calls_id", "phone", "call_datetime")


def read_erp_calls_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower_id: int,
    upper_id: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The ERP phone log read from its SQL database in ``num_partitions`` parallel ranges of ``calls_id``.

    Time-range filters on the result are pushed into each range query.
    """
    return spark.read.jdbc(
        url,
        table,
        column="calls_id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    ).select("calls_id", "phone", "call_datetime")
