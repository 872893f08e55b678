"""Converting raw call records to the stored column types.

A record fits when every integer field is NULL, '' (stored as 0) or an
optionally signed integer within 32 bits, no bounded text field is longer than
its limit, and ``call_date`` is a real 'yyyy-MM-dd HH:mm:ss' time. Flags become
'1', '' or NULL; link and tag arrays become space-joined text. Records that do
not fit are not stored: they go to the rejects with every reason that applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialtrail.functions.arrays import join_with_spaces
from dialtrail.functions.time import parse_call_time
from dialtrail.schema import ARRAY_FIELDS, BOUNDED_FIELDS, CALL_FIELDS, INT_FIELDS
from dialtrail.functions.json import with_number_text
from dialtrail.sources.feeds import INTEGER_TEXT, RECORD_KEYS


def stored_int(c: Column) -> Column:
    """Stored INT value of an integer field given as text ('' is 0)."""
    return F.when(c == "", F.lit(0)).when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def bad_int(c: Column) -> Column:
    return c.isNotNull() & stored_int(c).isNull()


def stored_flag(c: Column) -> Column:
    return F.when(c, F.lit("1")).when(~c, F.lit(""))


def reject_reasons(check_day: bool = False) -> Column:
    """Every rule a record breaks, in order: bad integers, over-long text, call time, day."""
    checks: list[Column] = []
    for name in INT_FIELDS:
        checks.append(F.when(bad_int(F.col(name)), F.lit(f"bad_int:{name}")))
    for f in BOUNDED_FIELDS:
        checks.append(F.when(F.length(F.col(f.name)) > f.max_len, F.lit(f"too_long:{f.name}")))
    ts = parse_call_time("call_date")
    checks.append(F.when(ts.isNull(), F.lit("bad_call_date")))
    if check_day:
        checks.append(F.when(ts.isNotNull() & (F.to_date(ts) != F.col("request_day")), F.lit("wrong_day")))
    return F.array_compact(F.array(*checks))


def with_reasons(records: DataFrame, check_day: bool = False) -> DataFrame:
    return records.withColumn("reasons", reject_reasons(check_day))


def stored_columns() -> list[Column]:
    """The 50 fields converted to their stored types, in feed order."""
    out = []
    for f in CALL_FIELDS:
        c = F.col(f.name)
        if f.kind == "int":
            out.append(stored_int(c).alias(f.name))
        elif f.kind == "flag":
            out.append(stored_flag(c).alias(f.name))
        elif f.kind == "array":
            out.append(join_with_spaces(c).alias(f.name))
        else:
            out.append(c.alias(f.name))
    return out


def conform_records(records: DataFrame, check_day: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Every record with its ``reasons`` and the 50 fields in stored types plus call time and day.

    The checks and conversions all run in one projection over the records;
    ``raw_id`` keeps the id as it arrived, and columns named in ``carry`` stay. Callers that filter on ``reasons``
    and then join should checkpoint this result first, so that the filter's
    large expression does not travel into later plans as a constraint.
    """
    keys = [k for k in RECORD_KEYS if k in records.columns]
    ts = parse_call_time("call_date")
    return records.select(
        *keys,
        *carry,
        F.col("id").alias("raw_id"),
        reject_reasons(check_day).alias("reasons"),
        *stored_columns(),
        ts.alias("call_ts"),
        F.to_date(ts).alias("call_day"),
    )


def conform_types(records: DataFrame) -> DataFrame:
    """Records that fit the stored types, converted."""
    return conform_records(records).where(F.size("reasons") == 0).drop("reasons", "raw_id")


def project_fields(raw_records: DataFrame, spec: Sequence[tuple[str, bool]]) -> DataFrame:
    """Project raw records onto an ordered field spec.

    ``raw_records`` carry ``record_json``. Each included name becomes a text
    column in spec order holding the value for exactly that key (case counts):
    a string's content, a number's JSON text, NULL when absent or null.
    Excluded names and keys outside the spec never appear.
    """
    included = [name for name, include in spec if include]
    schema = T.StructType([T.StructField(name, T.StringType(), True) for name in included])
    parsed = raw_records.select("response_id", F.from_json(with_number_text(F.col("record_json")), schema).alias("rec"))
    return parsed.select("response_id", *[F.col("rec").getField(name).alias(name) for name in included])


def flatten_arrays(records: DataFrame) -> DataFrame:
    """Link and tag arrays of raw records as space-joined text."""
    return records.select("response_id", "id", *[join_with_spaces(name).alias(name) for name in ARRAY_FIELDS])

