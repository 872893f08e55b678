"""The job that merges re-fetched call pages into days that are already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtrail.functions.time import in_own_day_open
from dialtrail.operators.filters import on_days
from dialtrail.operators.keys import assign_surrogate_keys, stored_max
from dialtrail.operators.refetch import latest_records, updated_calls
from dialtrail.plans.imports import KEY_ORDER, Inputs, complete_calls
from dialtrail.plans.warehouse import Warehouse
from dialtrail.sinks.store import CALL_TABLE_COLUMNS, materialise, record_runs, replace_days
from dialtrail.sources.feeds import source_calls
from dialtrail.sources.tables import erp_window

MERGE_COLUMNS = (
    "call_key", "id", "action", "call_day", "call_date", "numa", "duration", "site_id", "ac_id", "file_link", "tags", "sale_date", "sale_cost", "erp_call_id",
)


def merge_refetched_calls(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Add calls that loaded days lack, update those that changed, and return the rows added or updated.

    Only records and changed days are materialised. The days that gain, lose or change a row are written anew, with
    all their other rows as they were, and the counts of each day go to the run audit table.
    """
    warehouse = warehouse or Warehouse.fresh(spark, "merge_refetched_calls")
    inputs = Inputs.read(spark, root)
    calls = inputs.calls
    in_scope = in_own_day_open(F.col("call_ts"), F.col("call_day"))
    latest = materialise(latest_records(source_calls(inputs.responses), calls.where(in_scope).select("call_day").distinct()))
    updated = materialise(updated_calls(calls, latest))

    fresh = latest.join(calls.select("id"), "id", "left_anti").drop("given")
    keyed = assign_surrogate_keys(fresh, list(KEY_ORDER), stored_max(calls, "call_key"))
    days = keyed.agg(F.min("call_day"), F.max("call_day")).first()
    erp = erp_window(inputs.erp, *days) if days[0] else inputs.erp.limit(0)
    added = materialise(complete_calls(keyed, erp, in_scope))

    merged = added.select(*CALL_TABLE_COLUMNS, F.lit("added").alias("action")).unionByName(
        updated.select(*CALL_TABLE_COLUMNS, F.lit("updated").alias("action"))
    )
    counts: dict = {}
    for row in merged.groupBy("call_day", "action").count().collect():
        counts.setdefault(row["call_day"], {"calls_added": 0, "calls_updated": 0})[f"calls_{row['action']}"] = row["count"]
    changed_days = {r["old_day"] for r in updated.select("old_day").distinct().collect()} | set(counts)
    if changed_days:
        others = calls.where(on_days(changed_days)).join(updated.select("call_key"), "call_key", "left_anti")
        whole = materialise(others.select(*CALL_TABLE_COLUMNS).unionByName(merged.drop("action")))
        replace_days(whole, changed_days, warehouse.calls)
        record_runs(spark, warehouse.audit, "merge_refetched_calls", counts)
    return merged.select(*MERGE_COLUMNS)
