"""The call feed's field list and the stored call table's layout.

The call feed carries 50 named fields. Each is stored in a fixed column type:
integers as INT, the three flags and everything else as text, some of it bounded
in length. Input is always parsed against an explicit schema, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "int", "text", "flag" or "array"
    max_len: int | None = None


# The 50 call fields in feed order, with their stored kind and, for bounded
# text, the stored length limit in characters.
CALL_FIELDS: tuple[Field, ...] = (
    Field("id", "int"),
    Field("call_date", "text", 50),
    Field("session_start", "text", 50),
    Field("communication_type", "text", 50),
    Field("status", "text", 50),
    Field("numa", "text", 50),
    Field("numb", "text", 50),
    Field("wait_time", "int"),
    Field("duration", "int"),
    Field("file_link", "array"),
    Field("operator_name", "text", 250),
    Field("coach_name", "text", 250),
    Field("scenario_name", "text", 250),
    Field("is_transfer", "flag"),
    Field("tags", "array"),
    Field("communication_number", "int"),
    Field("site_id", "int"),
    Field("ac_id", "int"),
    Field("visitor_id", "text", 50),
    Field("visitor_type", "text", 50),
    Field("visits_count", "int"),
    Field("other_adv_contacts", "flag"),
    Field("country", "text", 250),
    Field("region", "text", 250),
    Field("city", "text", 50),
    Field("visitor_first_ac", "int"),
    Field("search_engine", "text", 250),
    Field("search_query", "text"),
    Field("page_url", "text"),
    Field("referrer_domain", "text"),
    Field("referrer", "text"),
    Field("ua_client_id", "text"),
    Field("utm_campaign", "text"),
    Field("utm_content", "text"),
    Field("utm_medium", "text"),
    Field("utm_source", "text"),
    Field("utm_term", "text"),
    Field("os_ad_id", "text"),
    Field("os_campaign_id", "text"),
    Field("os_service_name", "text"),
    Field("os_source_id", "text"),
    Field("gclid", "text"),
    Field("yclid", "text"),
    Field("ef_id", "text"),
    Field("session_id", "text", 50),
    Field("sale_date", "text", 50),
    Field("sale_cost", "text", 50),
    Field("direction", "text", 50),
    Field("last_query", "text"),
    Field("is_visitor_by_numa", "flag"),
)

CALL_FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in CALL_FIELDS)
INT_FIELDS: tuple[str, ...] = tuple(f.name for f in CALL_FIELDS if f.kind == "int")
FLAG_FIELDS: tuple[str, ...] = tuple(f.name for f in CALL_FIELDS if f.kind == "flag")
ARRAY_FIELDS: tuple[str, ...] = tuple(f.name for f in CALL_FIELDS if f.kind == "array")
BOUNDED_FIELDS: tuple[Field, ...] = tuple(f for f in CALL_FIELDS if f.max_len)


def _input_type(f: Field) -> T.DataType:
    if f.kind == "flag":
        return T.BooleanType()
    if f.kind == "array":
        return T.ArrayType(T.StringType(), True)
    # Integers are read as text so that quoted numbers survive; they are cast later.
    return T.StringType()


def _stored_type(f: Field) -> T.DataType:
    return T.IntegerType() if f.kind == "int" else T.StringType()


# One call record as it arrives in the feed.
CALL_RECORD_SCHEMA = T.StructType([T.StructField(f.name, _input_type(f), True) for f in CALL_FIELDS])

# The response envelope of every feed: a success flag, a failure message and the records.
def envelope_schema(record: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("success", T.BooleanType(), True),
            T.StructField("message", T.StringType(), True),
            T.StructField("data", T.ArrayType(record, True), True),
        ]
    )


CALL_ENVELOPE_SCHEMA = envelope_schema(CALL_RECORD_SCHEMA)
# Envelope read for its outcome only: records are counted but not materialised.
OUTCOME_ENVELOPE_SCHEMA = envelope_schema(T.StructType([]))
# Envelope whose records are kept as their JSON text.
RAW_ENVELOPE_SCHEMA = envelope_schema(T.StringType())
CAMPAIGN_ENVELOPE_SCHEMA = envelope_schema(
    T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
)
SITE_ENVELOPE_SCHEMA = envelope_schema(
    T.StructType([T.StructField("id", T.StringType()), T.StructField("domain", T.StringType())])
)

# The stored call fact: surrogate key, ERP link, then the 50 fields in stored types.
WEB_CALLS_SCHEMA = T.StructType(
    [T.StructField("call_key", T.LongType(), False), T.StructField("erp_call_id", T.LongType(), True)]
    + [T.StructField(f.name, _stored_type(f), True) for f in CALL_FIELDS]
)
STORED_CALL_COLUMNS: tuple[str, ...] = tuple(WEB_CALLS_SCHEMA.fieldNames())
# Derived columns kept beside the stored ones: the parsed call time and its day,
# which also partitions the call table.
DERIVED_CALL_COLUMNS: tuple[str, ...] = ("call_ts", "call_day")

FEED_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), False),
        T.StructField("feed", T.StringType(), False),
        T.StructField("request_day", T.DateType(), False),
        T.StructField("page", T.IntegerType(), False),
        T.StructField("date_from", T.StringType(), False),
        T.StructField("date_till", T.StringType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

ERP_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("calls_id", T.LongType(), False),
        T.StructField("phone", T.StringType(), True),
        T.StructField("call_datetime", T.TimestampNTZType(), True),
    ]
)

CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("campaign_key", T.LongType(), False),
        T.StructField("id", T.IntegerType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

SITES_SCHEMA = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("domain", T.StringType(), True)])
