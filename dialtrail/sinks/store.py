"""Writers for the call table, the dimensions, staging, quarantine and audit tables.

The call table is Parquet partitioned by ``call_day``. A job replaces only the
day partitions it changed (dynamic partition overwrite), so a rerun cannot
duplicate a day and other days are never touched. A result that is computed
from the table it overwrites is checkpointed first, which cuts the plan off
from the files being replaced. Writes keep the input's partitioning rather
than shuffling by day, so one very busy day is still written by many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dialtrail.schema import DERIVED_CALL_COLUMNS, STORED_CALL_COLUMNS
from dialtrail.session import checkpoint_dir

CALL_TABLE_COLUMNS = STORED_CALL_COLUMNS + DERIVED_CALL_COLUMNS


def materialise(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise_counted(df: DataFrame, counts: dict[str, Column]) -> tuple[DataFrame, dict[str, int]]:
    """A checkpoint of ``df`` and the number of its rows that meet each condition, counted as they are written."""
    seen = Observation()
    written = materialise(df.observe(seen, *(F.count_if(c).alias(name) for name, c in counts.items())))
    return written, {name: int(n) for name, n in seen.get.items()}


def write_day_partitions(calls: DataFrame, path: str) -> None:
    """Replace the ``call_day`` partitions present in ``calls``; other days stay as they are."""
    (
        calls.select(*CALL_TABLE_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("call_day")
        .parquet(path)
    )


def replace_days(calls: DataFrame, days: Iterable[dt.date | None], path: str) -> None:
    """Make ``calls`` the whole content of the given days' partitions; other days stay as they are.

    ``calls`` must be materialised and hold rows of these days only. None names the
    partition of calls whose time does not parse.
    """
    _replace_partitions(calls.select(*CALL_TABLE_COLUMNS), "call_day", days, path)


def replace_rejects(rejected: DataFrame, days: Iterable[dt.date], path: str) -> None:
    """Make ``rejected`` (materialised) all that is quarantined for the given request days."""
    _replace_partitions(rejected, "request_day", days, path)


def _replace_partitions(rows: DataFrame, column: str, days: Iterable[dt.date | None], path: str) -> None:
    """A day without rows is left empty, which a dynamic overwrite alone would not do."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    filled = {row[0] for row in rows.select(column).distinct().collect()}
    nothing = rows.drop(column).limit(0)
    for day in set(days) - filled:
        nothing.write.mode("overwrite").parquet(f"{path}/{column}={day or '__HIVE_DEFAULT_PARTITION__'}")


def append_day_partitions(calls: DataFrame, path: str) -> None:
    """Append rows to their day partitions without deduplication."""
    calls.select(*CALL_TABLE_COLUMNS).write.mode("append").partitionBy("call_day").parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a whole small table (a dimension or a staging snapshot)."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def record_counts(spark: SparkSession, path: str, job: str, run_date: str | dt.date | None, counts: dict[str, int]) -> None:
    """Append one audit row per stage count of a run."""
    record_runs(spark, path, job, {run_date: counts})


def record_runs(spark: SparkSession, path: str, job: str, runs: dict[str | dt.date | None, dict[str, int]]) -> None:
    """Append one audit row per run date and stage."""
    rows = [(job, None if run is None else str(run), stage, int(n)) for run, counts in runs.items() for stage, n in counts.items()]
    audit = spark.createDataFrame(rows, "job string, run_date string, stage string, n_rows bigint")
    audit.withColumn("recorded_at", F.localtimestamp()).write.mode("append").parquet(path)


def export_to_database(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    mode: str = "append",
    truncate: bool = False,
) -> None:
    """Write a table into a SQL database in batches of ``batch_size`` rows per statement.

    With ``mode="overwrite"`` and ``truncate`` the target keeps its definition
    and is emptied first, which is how a staging table is refreshed.
    """
    (
        df.write.mode(mode)
        .option("batchsize", str(batch_size))
        .option("truncate", "true" if truncate else "false")
        .jdbc(url, table, properties=dict(properties or {}))
    )
