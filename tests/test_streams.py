"""Streaming jobs end where the equivalent batch computation ends."""

import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from dialtrail.operators.conform import conform_types
from dialtrail.plans.warehouse import Warehouse
from dialtrail.sources.feeds import call_records, source_calls, successful
from dialtrail.sources.tables import read_table
from dialtrail.streaming.feeds import dedupe_feed_records, hour_of, hourly_call_volume


def landing_copy(spark, source, table, parts):
    """A folder holding the other tables as they are and ``table`` split into ``parts`` files."""
    folder = tempfile.mkdtemp(prefix="dialtrail-test-landing-")
    for name in ("web_calls", "erp_calls", "campaigns", "sites", "feed_responses"):
        if name != table:
            shutil.copy(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    df = read_table(spark, source, table)
    order = "received_at" if table == "feed_responses" else "calls_id"
    staged = tempfile.mkdtemp(prefix="dialtrail-test-parts-")
    df.repartitionByRange(parts, order).write.parquet(f"{staged}/out")
    files = sorted(f for f in os.listdir(f"{staged}/out") if f.endswith(".parquet"))
    for i, f in enumerate(files):
        shutil.copy(f"{staged}/out/{f}", f"{folder}/{table}-{i:04d}.parquet")
    return folder


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_hourly_volume_stream_equals_batch(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    folder = landing_copy(spark, source, "feed_responses", 3)
    wh = Warehouse(tempfile.mkdtemp(prefix="dialtrail-test-wh-"))
    streamed = hourly_call_volume(spark, folder, wh, wh.path("_cp"), max_files_per_trigger=1)
    batch = (
        conform_types(source_calls(read_table(spark, source, "feed_responses")))
        .groupBy(hour_of(F.col("call_ts")).alias("window_start"), "site_id")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == "lost").alias("lost"))
    )
    cols = ["window_start", "site_id", "calls", "lost"]
    assert rows(streamed, cols) == rows(batch, cols)


def test_dedupe_stream_equals_batch(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    folder = landing_copy(spark, source, "feed_responses", 3)
    wh = Warehouse(tempfile.mkdtemp(prefix="dialtrail-test-wh-"))
    streamed = dedupe_feed_records(spark, folder, wh.path("out"), wh.path("_cp"), max_files_per_trigger=1)
    responses = read_table(spark, source, "feed_responses")
    records = conform_types(call_records(successful(responses, "calls").dropDuplicates(["response_id"])))
    first = Window.partitionBy("id").orderBy("received_at", "response_id", "call_date")
    with_id = records.where(F.col("id").isNotNull()).withColumn("_r", F.row_number().over(first)).where("_r = 1")
    batch = with_id.unionByName(records.where(F.col("id").isNull()).withColumn("_r", F.lit(1)))
    cols = ["id", "call_date", "response_id", "numa"]
    assert rows(streamed, cols) == rows(batch, cols)
