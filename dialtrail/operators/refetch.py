"""Bringing stored calls up to date from feed records that were fetched again.

A record fetched again may know more than the stored call (a sale made later, tags
set by hand) or less (a field that the vendor has dropped since). So a field
only changes when the record gives a value for it, and keys and links stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtrail.functions.links import with_scheme
from dialtrail.functions.time import in_own_day_open, parse_call_time
from dialtrail.operators.conform import conform_records
from dialtrail.schema import CALL_FIELD_NAMES, CALL_FIELDS
from dialtrail.sinks.store import materialise

LAST_RECEIVED = ("received_at", "response_id", "position")


def given_fields() -> Column:
    """Names of the fields for which a raw record holds a value: not NULL, '' or an empty array."""
    empty = {"array": lambda c: F.size(c) == 0, "flag": lambda c: F.lit(False)}
    value = lambda f: F.when(F.col(f.name).isNotNull() & ~empty.get(f.kind, lambda c: c == "")(F.col(f.name)), F.lit(f.name))
    return F.array_compact(F.array(*map(value, CALL_FIELDS)))


def latest_records(records: DataFrame, loaded_days: DataFrame) -> DataFrame:
    """Per contact id, the storable record received last among those of ``loaded_days`` (``call_day``).

    ``given`` names the fields that the record has a value for. Records without an id, or with 0, are left out.
    """
    checked = materialise(conform_records(records.withColumn("given", given_fields()), carry=["given"]))
    known = checked.where((F.size("reasons") == 0) & (F.col("id") != 0)).join(loaded_days, "call_day", "left_semi")
    last = Window.partitionBy("id").orderBy(*(F.col(c).desc() for c in LAST_RECEIVED))
    return known.withColumn("_rank", F.row_number().over(last)).where("_rank = 1").drop("_rank", "reasons", "raw_id")


def updated_calls(calls: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored rows that ``latest`` changes in any of the 50 fields, with their new values and their ``old_day``.

    Every row of a contact takes the record's values; after that its recording link is repaired when the call is in scope on its day.
    """
    news = latest.select(F.col("id").alias("_id"), "given", *(F.col(n).alias(f"_{n}") for n in CALL_FIELD_NAMES if n != "id"))
    both = calls.join(news, F.col("id") == F.col("_id"))
    value = {n: F.when(F.array_contains("given", n), F.col(f"_{n}")).otherwise(F.col(n)) for n in CALL_FIELD_NAMES if n != "id"}
    call_ts = parse_call_time(value["call_date"])
    in_scope = F.coalesce(in_own_day_open(call_ts, F.to_date(call_ts)), F.lit(False))
    value["file_link"] = with_scheme(value["file_link"], in_scope)
    kept = both.select(
        "call_key", "erp_call_id", "id", *(F.struct(F.col(n).alias("old"), v.alias("new")).alias(n) for n, v in value.items()), F.col("call_day").alias("old_day")
    )
    changed = kept.where(~F.array_min(F.array(*(F.col(f"{n}.old").eqNullSafe(F.col(f"{n}.new")) for n in value))))
    updated = changed.select("call_key", "erp_call_id", "id", *(F.col(f"{n}.new").alias(n) for n in value), "old_day")
    call_ts = parse_call_time("call_date")
    return updated.withColumns({"call_ts": call_ts, "call_day": F.to_date(call_ts)})
