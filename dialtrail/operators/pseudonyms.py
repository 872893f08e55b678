"""Both call logs without phone numbers, in a form that can still be matched."""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def caller_token(secret: str) -> Callable[[Column], Column]:
    """A function of a number's column that gives its keyed digest (HMAC-SHA256); NULL and '' stay as they are.

    The secret travels inside the serialised function only. As a literal or a column it would show in query plans and
    event logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def token(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda n: hmac.digest(key, n.encode(), "sha256").hex() if n else n)

    return token


def pseudonymised_logs(calls: DataFrame, erp: DataFrame, secret: str) -> DataFrame:
    """One row per tracked call and per ERP row, with a token in place of the number without its trailing spaces."""
    if not secret:
        raise ValueError("an empty secret would let anyone compute the tokens")
    tracking = calls.select(F.lit("tracking").alias("source"), F.col("call_key").alias("row_key"), F.col("numa").alias("number"), F.col("call_ts").alias("call_time"))
    phone_log = erp.select(F.lit("erp").alias("source"), F.col("calls_id").alias("row_key"), F.col("phone").alias("number"), F.col("call_datetime").alias("call_time"))
    both = tracking.unionByName(phone_log)
    return both.select("source", "row_key", caller_token(secret)(F.rtrim("number")).alias("caller_token"), "call_time")
