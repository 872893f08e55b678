"""Streaming views of the landed call pages.

``hourly_call_volume`` keeps, per micro-batch, the call counts of every
successful page response it saw, keyed by response; the current counts are
those of each page's latest successful response, so a page replaced by a later
one stops counting and no page is ever dropped as late.

``dedupe_feed_records`` emits each contact id once, as pages arrive. Response
copies are dropped by a streaming deduplication on ``response_id``; ids seen
before live in the state store of a grouped stateful operator (RocksDB, as the
state grows with the ids), which is checkpointed with the stream, so a restart
never emits an id twice. Records without an id bypass the state and are all
kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dialtrail.operators.conform import conform_types
from dialtrail.plans.warehouse import Warehouse
from dialtrail.session import ship_package, tune_for_wide_records, use_disk_backed_state
from dialtrail.sources.feeds import call_records, successful
from dialtrail.sources.tables import read_if_present
from dialtrail.streaming.incremental import landed_responses_stream


def hour_of(ts: F.Column) -> F.Column:
    """A zone-free time truncated to its hour."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


PAGE = ["response_id", "request_day", "page", "received_at"]


def page_counts(batch: DataFrame) -> DataFrame:
    """Per successful calls response: accepted records per (hour, site), with the page's identity.

    Copies of one response count once. Each response also gives a row without calls,
    so a page whose latest response holds no accepted record is still replaced.
    """
    responses = successful(batch, "calls").dropDuplicates(["response_id"])
    records = conform_types(call_records(responses))
    counts = records.groupBy(*PAGE, hour_of(F.col("call_ts")).alias("window_start"), "site_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == "lost").alias("lost")
    )
    landed = responses.select(*PAGE).withColumns({"calls": F.lit(0).cast("long"), "lost": F.lit(0).cast("long")})
    return counts.unionByName(landed, allowMissingColumns=True)


def current_hourly_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts of each page's latest successful response."""
    per_response = counts.where("calls > 0").dropDuplicates(["response_id", "window_start", "site_id"])
    winners = (
        counts.select(*PAGE)
        .distinct()
        .withColumn(
            "_r",
            F.row_number().over(
                Window.partitionBy("request_day", "page").orderBy(F.col("received_at").desc(), F.col("response_id").desc())
            ),
        )
        .where("_r = 1")
        .select("response_id")
    )
    return (
        per_response.join(winners, "response_id", "left_semi")
        .groupBy("window_start", "site_id")
        .agg(F.sum("calls").cast("long").alias("calls"), F.sum("lost").cast("long").alias("lost"))
    )


def hourly_call_volume(spark: SparkSession, folder: str, warehouse: Warehouse, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    tune_for_wide_records(spark)
    target = warehouse.path("page_counts")

    def process(batch: DataFrame, batch_id: int) -> None:
        page_counts(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    stream = landed_responses_stream(spark, folder, max_files_per_trigger)
    stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    counts = read_if_present(spark, target)
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, site_id int, calls bigint, lost bigint")
    return current_hourly_counts(counts)


def hourly_call_volume_job(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Tracked calls per clock hour and site, counted as the landed pages stream in."""
    warehouse = warehouse or Warehouse.fresh(spark, "hourly_call_volume")
    return hourly_call_volume(spark, root, warehouse, warehouse.path("_stream_checkpoint"))


DEDUPED_COLUMNS = "id int, call_date string, response_id bigint, numa string"
SEEN_STATE = "emitted boolean"


def first_record_per_id(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit an id's earliest record once; later records of a seen id are dropped."""
    if state.exists:
        return
    frame = pd.concat(list(batches), ignore_index=True)
    first = frame.sort_values(["received_at", "response_id", "call_date"], kind="mergesort").head(1)
    state.update((True,))
    yield first[["id", "call_date", "response_id", "numa"]]


def dedupe_feed_records(spark: SparkSession, folder: str, output: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    tune_for_wide_records(spark)
    use_disk_backed_state(spark)
    ship_package(spark)
    responses = landed_responses_stream(spark, folder, max_files_per_trigger)
    unique_responses = successful(responses, "calls").dropDuplicates(["response_id"])
    records = conform_types(call_records(unique_responses)).select("id", "call_date", "response_id", "numa", "received_at")
    with_id = (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .applyInPandasWithState(first_record_per_id, DEDUPED_COLUMNS, SEEN_STATE, "append", GroupStateTimeout.NoTimeout)
    )
    without_id = records.where(F.col("id").isNull()).select("id", "call_date", "response_id", "numa")
    query = (
        with_id.unionByName(without_id)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(DEDUPED_COLUMNS).parquet(output)


def dedupe_feed_records_job(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each call record of the landed pages once per contact id, as the pages stream in."""
    warehouse = warehouse or Warehouse.fresh(spark, "dedupe_feed_records")
    return dedupe_feed_records(spark, root, warehouse.path("records"), warehouse.path("_stream_checkpoint"))
