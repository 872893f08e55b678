"""JSON validity checks and JSON encoding of nested fields."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
BLANK_PATTERN = r"^[ \t\r\n]*$"


@contextmanager
def duplicate_keys_allowed(spark: SparkSession):
    """Let JSON parsing accept repeated object keys while expressions are built."""
    before = spark.conf.get(DUPLICATE_KEYS_CONF, None)
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DUPLICATE_KEYS_CONF)
        else:
            spark.conf.set(DUPLICATE_KEYS_CONF, before)


def json_text_reason(c: Column | str) -> Column:
    """Why a string is not one JSON value: NULL when valid, else 'null', 'empty' or 'syntax'.

    One JSON value with only white space around it is valid, top-level scalars
    and repeated keys included. The text must parse both inside an array and as
    an object member, which rejects trailing text such as '{} x' or '1,2'.
    Build it inside :func:`duplicate_keys_allowed`.
    """
    c = F.col(c) if isinstance(c, str) else c
    as_element = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(BLANK_PATTERN), F.lit("empty"))
        .when(as_element.isNull() | as_member.isNull(), F.lit("syntax"))
    )


def to_json_keep_nulls(c: Column) -> Column:
    """JSON text of an array or struct that writes null members instead of dropping them."""
    return F.to_json(c, {"ignoreNullFields": "false"})


# Parsing a number into text keeps whole numbers as they are and rewrites others (12.50, 1e3).
REWRITTEN_NUMBER = r"[:,\[]\s*+-?[0-9]++[.eE]"
# Everything up to the next number outside a string, then the number. Each quantifier is
# possessive, so long texts take neither stack nor second tries.
NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
NUMBER_MARK = "\ue000"


def with_number_text(body: Column, mark: str = "") -> Column:
    """JSON text whose numbers are strings (after ``mark``) when parsing would change the text of one."""
    return F.when(body.rlike(REWRITTEN_NUMBER), F.regexp_replace(body, NEXT_NUMBER, f'$1"{mark}$2"')).otherwise(body)


def with_numbers(c: Column) -> Column:
    """JSON text cut from one that has its numbers as strings after ``NUMBER_MARK``, as it was before."""
    return F.regexp_replace(c, f'"{NUMBER_MARK}([^"]*)"', "$1")


def only_object(body: Column, schema: T.StructType) -> Column:
    """``body`` parsed when it is one JSON object and nothing else, NULL otherwise.

    Parsing stops after the first value, so the text is parsed between marks that any text after it would break.
    """
    marked = T.StructType([*schema.fields, T.StructField("last", T.BooleanType())])
    wrapped = F.from_json(F.concat(F.lit('{"v":['), body, F.lit(',{"last":true}]}')), T.StructType([T.StructField("v", T.ArrayType(marked))]))["v"]
    return F.when((F.size(wrapped) == 2) & wrapped[1]["last"], wrapped[0])
