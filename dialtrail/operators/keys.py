"""Gap-free, increasing surrogate keys that do not depend on input partitioning.

A window without a partition key would rank all rows in one task. Instead the
rows are range-partitioned on the ordering columns and sorted within each
partition; each row gets its position inside its partition, each partition
gets the number of rows before it (a table with one row per partition, so its
size is bounded and it is broadcast), and the key is the stored maximum plus
both. The ranked rows are checkpointed so that counting and numbering read the
same materialised partitions. Rows equal in every ordering column get
consecutive keys in some order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtrail.sinks.store import materialise


def stored_max(df: DataFrame, key: str) -> int:
    """The greatest stored key, 0 for an empty table (a single aggregated value)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_surrogate_keys(
    rows: DataFrame,
    order_by: Sequence[str],
    start_after: int,
    key: str = "call_key",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number ``rows`` ``start_after + 1 .. start_after + n`` in ``order_by`` order."""
    # Without an explicit count, adaptive execution may merge neighbouring ranges
    # of a small input; merged ranges stay in order, so the numbering holds.
    if num_partitions:
        ranged = rows.repartitionByRange(num_partitions, *order_by)
    else:
        ranged = rows.repartitionByRange(*order_by)
    ordered = ranged.sortWithinPartitions(*order_by)
    tagged = materialise(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_part", "_first", "_offset")
    keyed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.lit(start_after) + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("long")
    )
    return keyed.drop("_part", "_pos", "_first", "_offset")
