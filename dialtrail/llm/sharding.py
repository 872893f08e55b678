"""Shards of equal row count that keep linked documents together.

Documents with equal texts are linked. Linked documents start in a shard chosen
by hash and then move, round by round, to the shard where most of their group
already is (balanced label propagation). A move needs room: each shard takes
only as many rows a round as its quota has left, and a full shard attracts no
more, so a group too large for one shard gathers in the next ones. Rows without
a link fill what is left. A final numbering over all rows, in shard order, cuts
the row sequence into equal parts; the unlinked rows stand at both ends of
every shard's rows, so the cuts fall among them.

Everything runs as joins and aggregates of narrow rows; the driver sees a few
numbers for each shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtrail.operators.keys import assign_surrogate_keys
from dialtrail.sinks.store import materialise

ROW_OVERHEAD = 8
"""Bytes counted for each row besides its text."""


def _fraction(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the columns' values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def _by_shard(values: list[float], shard: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (shard + 1).cast("int"))


def _counts(rows: DataFrame, shard: str, shards: int) -> list[int]:
    found = {r[0]: r[1] for r in rows.groupBy(shard).count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def propagate(linked: DataFrame, shards: int, quota: int, rounds: int) -> DataFrame:
    """Move the rows of each ``link`` towards one ``shard`` while no shard exceeds ``quota`` rows."""
    load = _counts(linked, "shard", shards)
    for turn in range(rounds):
        room = [max(0, quota - n) for n in load]
        present = linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
        open_shards = present.filter(_by_shard([float(r) for r in room], F.col("shard")) > 0)
        nearest = open_shards.groupBy("link").agg(F.max(F.struct("n", "shard"))["shard"].alias("wanted"))
        wishes = linked.join(nearest, "link", "left").withColumn(
            "moves", F.coalesce((F.col("wanted") != F.col("shard")) & (_by_shard([float(r) for r in room], F.col("shard")) > 0), F.lit(False))
        )
        wishes = materialise(wishes)
        asked = _counts(wishes.filter("moves"), "wanted", shards)
        if not any(asked):
            break
        share = [min(1.0, r / a) if a else 0.0 for r, a in zip(room, asked)]
        allowed = F.col("moves") & (_fraction("doc_id", "link", F.lit(turn)) < _by_shard(share, F.coalesce("wanted", F.lit(0))))
        linked = wishes.withColumn("shard", F.when(allowed, F.col("wanted")).otherwise(F.col("shard"))).drop("wanted", "moves")
        load = _counts(linked, "shard", shards)
    return linked


def shard_documents(documents: DataFrame, shards: int = 24, rounds: int = 12) -> DataFrame:
    """Assign every document a shard and a gapless slot in it; shard sizes differ by one row at most.

    Returns doc_id, size (UTF-8 bytes of the text plus ``ROW_OVERHEAD``), text_crc32,
    shard and slot. Null and empty texts are equal texts. Equal rows are assigned one
    by one; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text), F.crc32(text)).alias("link"),
    )
    rows = materialise(rows)
    groups = rows.groupBy("link").agg((F.count(F.lit(1)) > 1).alias("linked"))
    rows = materialise(rows.join(groups, "link"))
    total = rows.count()
    quota = math.floor(total / shards)
    linked = rows.filter("linked").withColumn("shard", F.floor(_fraction("doc_id", "link") * shards).cast("int"))
    linked = propagate(linked, shards, quota, rounds)
    free = [max(0, quota - n) for n in _counts(linked, "shard", shards)]
    edges = [sum(free[: s + 1]) / max(1, sum(free)) for s in range(shards - 1)]
    place = _fraction("doc_id", F.lit("single"))
    single = rows.filter("not linked").withColumn("shard", sum(((place >= e).cast("int") for e in edges), F.lit(0)))
    side = F.when(F.col("linked"), 1).when(_fraction("link", F.lit("side")) < 0.5, 0).otherwise(2)
    ordered = linked.unionByName(single).withColumn("side", side)
    numbered = assign_surrogate_keys(ordered, ["shard", "side", "link", "doc_id"], -1, key="place")
    cut = numbered.withColumn("shard", F.expr(f"(place * {shards}) div {max(1, total)}"))
    slot = F.expr(f"place - (shard * {total} + {shards - 1}) div {shards}")
    return cut.select("doc_id", "size", "text_crc32", F.col("shard").cast("int"), slot.alias("slot"))
