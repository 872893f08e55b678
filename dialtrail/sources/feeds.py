"""Reading landed API responses: envelopes, outcomes and feed records.

``feed_responses`` holds one row per landed response (a day's page of calls,
or a day's campaign or site list). A page may be landed several times: failed
attempts, retries and copies of the same file. The readers here

* classify each response once from a light parse that counts records without
  materialising them (:func:`response_outcomes`),
* pick, per page, the successful response received last (:func:`last_successful`),
  which shuffles only successful responses, keyed by page, and
* parse only those winners against an explicit schema and explode their records.

Pages are bounded in size by the API, so no page key is ever hot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtrail.functions.json import NUMBER_MARK, only_object, with_number_text, with_numbers
from dialtrail.functions.time import as_date
from dialtrail.schema import (
    CALL_ENVELOPE_SCHEMA,
    CALL_FIELD_NAMES,
    CALL_RECORD_SCHEMA,
    CAMPAIGN_ENVELOPE_SCHEMA,
    OUTCOME_ENVELOPE_SCHEMA,
    RAW_ENVELOPE_SCHEMA,
    SITE_ENVELOPE_SCHEMA,
)

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
RECORD_KEYS = ("response_id", "request_day", "page", "received_at", "position")
RESPONSE_KEYS = ("response_id", "feed", "request_day", "page", "http_status", "received_at")


def integer_from_text(c: Column, type_name: str = "int") -> Column:
    """An optionally signed integer text as a number; NULL when not integer text or out of range."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def response_outcomes(responses: DataFrame) -> DataFrame:
    """One row per landed response row with its outcome.

    ``ok_response`` is true for HTTP 200 with a JSON object body whose ``success``
    is true. ``outcome`` is 'failed', 'empty' (success without records) or 'ok'.
    ``message`` is the body's message when it has one; ``n_records`` counts the
    records of a successful response. The body is parsed without building records.
    """
    env = only_object(F.col("body"), OUTCOME_ENVELOPE_SCHEMA)
    parsed = responses.select(*RESPONSE_KEYS, env.alias("env"))
    ok = (F.col("http_status") == 200) & F.coalesce(F.col("env.success"), F.lit(False))
    n = F.when(F.col("env.data").isNull(), F.lit(0)).otherwise(F.size("env.data"))
    return parsed.select(
        *RESPONSE_KEYS,
        ok.alias("ok_response"),
        F.when(~ok, F.lit("failed")).when(n == 0, F.lit("empty")).otherwise(F.lit("ok")).alias("outcome"),
        F.col("env.message").alias("message"),
        F.when(ok, n).cast("int").alias("n_records"),
    )


def unwrap_envelopes(responses: DataFrame) -> DataFrame:
    """Each distinct landed response with its outcome, message and record count.

    Copies of one response share its ``response_id``; they are folded after the
    light parse, so the shuffle carries only the narrow outcome columns.
    """
    outcomes = response_outcomes(responses)
    value_cols = [c for c in outcomes.columns if c != "response_id"]
    return outcomes.groupBy("response_id").agg(*[F.any_value(c).alias(c) for c in value_cols]).select(
        "response_id", "feed", "request_day", "page", "http_status", "outcome", "message", "n_records"
    )


def successful(responses: DataFrame, feed: str) -> DataFrame:
    """Responses of ``feed`` with HTTP 200 whose body is one object with ``success`` true."""
    success = only_object(F.col("body"), OUTCOME_ENVELOPE_SCHEMA).getField("success")
    return responses.where((F.col("feed") == feed) & (F.col("http_status") == 200) & F.coalesce(success, F.lit(False)))


def last_successful(
    responses: DataFrame,
    feed: str,
    per_page: bool = True,
    days: Sequence[str | dt.date] | None = None,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
) -> DataFrame:
    """Per request day (and page), the successful response received last.

    Ties on ``received_at`` go to the greatest ``response_id``; copies of one
    response collapse to one row. Day filters are applied before the shuffle.
    """
    scoped = responses
    if days is not None:
        scoped = scoped.where(F.col("request_day").isin([as_date(d) for d in days]))
    if first is not None:
        scoped = scoped.where(F.col("request_day") >= F.lit(as_date(first)))
    if last is not None:
        scoped = scoped.where(F.col("request_day") <= F.lit(as_date(last)))
    keys = ["request_day", "page"] if per_page else ["request_day"]
    order = Window.partitionBy(*keys).orderBy(F.col("received_at").desc(), F.col("response_id").desc())
    return (
        successful(scoped, feed)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def call_records(winners: DataFrame) -> DataFrame:
    """Explode call responses into one row per record, typed by the declared input schema.

    Fields match by exact, case-sensitive name; unknown keys are dropped and
    absent keys are NULL. Numbers keep their text. ``position`` is the record's place in its response.
    """
    data = F.from_json(with_number_text(F.col("body")), CALL_ENVELOPE_SCHEMA).getField("data")
    exploded = winners.select("response_id", "request_day", "page", "received_at", F.posexplode(data).alias("position", "rec"))
    return exploded.select(*RECORD_KEYS, *[F.col(f"rec.{n}").alias(n) for n in CALL_FIELD_NAMES])


def raw_records(responses: DataFrame) -> DataFrame:
    """Every record of some responses as its JSON text: ``response_id, request_day, position, record_json``."""
    data = F.from_json(with_number_text(F.col("body"), NUMBER_MARK), RAW_ENVELOPE_SCHEMA).getField("data")
    exploded = responses.select("response_id", "request_day", F.posexplode(data).alias("position", "record_json"))
    return exploded.withColumn("record_json", with_numbers(F.col("record_json")))


def with_raw_text(records: DataFrame, responses: DataFrame) -> DataFrame:
    """``records`` with their JSON text, cut only from the bodies of responses that hold one of them."""
    wanted = responses.join(records.select("response_id").distinct(), "response_id", "left_semi").dropDuplicates(["response_id"])
    return records.join(raw_records(wanted).drop("request_day"), ["response_id", "position"], "left")


def source_calls(
    responses: DataFrame,
    days: Sequence[str | dt.date] | None = None,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
) -> DataFrame:
    """Call records of each page's last successful response, with the 50-field input schema."""
    return call_records(last_successful(responses, "calls", True, days, first, last))


def source_campaigns(responses: DataFrame, days: Sequence[str | dt.date] | None = None) -> DataFrame:
    """Campaign records of each day's last successful list: ``request_day, id, name``."""
    winners = last_successful(responses, "campaigns", per_page=False, days=days)
    rec = F.explode(F.from_json("body", CAMPAIGN_ENVELOPE_SCHEMA).getField("data")).alias("rec")
    return winners.select("request_day", "response_id", rec).select(
        "request_day", integer_from_text(F.col("rec.id"), "int").alias("id"), F.col("rec.name").alias("name")
    )


def source_sites(responses: DataFrame, days: Sequence[str | dt.date] | None = None) -> DataFrame:
    """Site records of each day's last successful list: ``request_day, id, domain``."""
    winners = last_successful(responses, "sites", per_page=False, days=days)
    rec = F.explode(F.from_json("body", SITE_ENVELOPE_SCHEMA).getField("data")).alias("rec")
    return winners.select("request_day", "response_id", rec).select(
        "request_day", integer_from_text(F.col("rec.id"), "bigint").alias("id"), F.col("rec.domain").alias("domain")
    )


# Oracle SQL (DuckDB) for the feed readers.

OK_RESPONSE_SQL = (
    "(http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
    "AND json_extract(body, '$.success')::VARCHAR = 'true' END, false))"
)

UNWRAP_ENVELOPES_SQL = f"""
WITH r AS (SELECT DISTINCT response_id, feed, request_day, page, http_status, body FROM feed_responses),
j AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc,
         {OK_RESPONSE_SQL} AS ok
  FROM r
)
SELECT response_id, feed, request_day, page, http_status,
       CASE WHEN NOT coalesce(ok, false) THEN 'failed'
            WHEN coalesce(json_array_length(doc, '$.data'), 0) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       json_extract_string(doc, '$.message') AS message,
       CASE WHEN coalesce(ok, false) THEN CAST(coalesce(json_array_length(doc, '$.data'), 0) AS INTEGER) END AS n_records
FROM j
"""

CHECK_FEEDS_SQL = f"""
WITH r AS (SELECT DISTINCT response_id, feed, request_day, page, http_status, received_at, body FROM feed_responses),
j AS (
  SELECT *, {OK_RESPONSE_SQL} AS ok,
         CASE WHEN {OK_RESPONSE_SQL} THEN coalesce(json_array_length(body, '$.data'), 0) END AS n
  FROM r
),
pages AS (
  SELECT feed, request_day, page, bool_or(ok) AS has_success,
         arg_max(n, (ok, received_at, response_id)) AS n
  FROM j GROUP BY ALL
),
days AS (
  SELECT feed, request_day, CAST(count(*) AS INTEGER) AS pages,
         CAST(sum(CASE WHEN has_success THEN n ELSE 0 END) AS BIGINT) AS n_records, bool_and(has_success) AS all_ok
  FROM pages GROUP BY ALL
)
SELECT feed, request_day, pages, n_records,
       CASE WHEN NOT all_ok THEN 'failed' WHEN n_records = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       all_ok AND n_records > 0 AS proceed
FROM days
"""


def _list_records_sql(feed: str, value: str, id_type: str) -> str:
    return f"""
WITH ok AS (
  SELECT DISTINCT response_id, request_day, received_at, body FROM feed_responses
  WHERE feed = '{feed}' AND {OK_RESPONSE_SQL}
),
w AS (SELECT *, row_number() OVER (PARTITION BY request_day ORDER BY received_at DESC, response_id DESC) AS r FROM ok),
e AS (SELECT request_day, unnest(json_extract(body, '$.data[*]')) AS rec FROM w WHERE r = 1)
SELECT request_day,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.id'), '[+-]?[0-9]+')
            THEN try_cast(json_extract_string(rec, '$.id') AS {id_type}) END AS id,
       json_extract_string(rec, '$.{value}') AS {value}
FROM e
"""


SOURCE_CAMPAIGNS_SQL = _list_records_sql("campaigns", "name", "INTEGER")
SOURCE_SITES_SQL = _list_records_sql("sites", "domain", "BIGINT")
