"""A dataset manifest: one hash tree for each source and one over all sources.

The rows of a source, in order of their ids, are the leaves of its tree. Aligned
blocks of leaves are hashed inside one row each. The blocks then swap roots in a
butterfly exchange: round by round, blocks at the same place in neighbouring
subtrees form a group, tell each other the roots of their subtrees and all hash
the parent. After the last round every block knows the root and all siblings on
the way to it, so nothing has to be passed down again. The sources' roots go
through the same exchange.

A digest is the SHA-256 of the joined hex texts below it. A node has up to 16
children; the last one of a level may have fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtrail.operators.keys import assign_surrogate_keys
from dialtrail.sinks.store import materialise

FANOUT = 16
PATH = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """The SHA-256 of some values as hex text: each with its length before it, null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _parents(nodes: Column) -> Column:
    last = F.floor((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(_joined(F.slice(nodes, i * FANOUT + 1, FANOUT)), 256))


def _siblings(nodes: Column, at: Column) -> Column:
    """The digests left and right of node ``at`` under the same parent, joined."""
    place = at % FANOUT
    left = F.slice(nodes, at - place + 1, place)
    return F.struct(_joined(left).alias("left"), _joined(F.slice(nodes, at + 2, FANOUT - 1 - place)).alias("right"))


def exchange(nodes: DataFrame) -> DataFrame:
    """Roots and paths of all ``nodes`` (tree, place from 0, total places of the tree, node) after a butterfly exchange.

    Returns tree, place, total, node (the tree's root) and path (siblings from the leaf up).
    """
    nodes = nodes.select("tree", "place", "total", "node", F.array().cast(PATH).alias("path"))
    widest = nodes.agg(F.max("total")).first()[0] or 0
    width = 1
    while width < widest:
        subtree, low = F.expr(f"place div {width}"), F.col("place") % width
        last = F.expr(f"(total - 1) div {width}")
        # A short last subtree lacks some places; those it has speak for them as well.
        short = (subtree == last) & (subtree % FANOUT > 0)
        told = F.explode(F.when(short, F.sequence(low, F.lit(width - 1).cast("long"), F.col("total") - last * width)).otherwise(F.array(low)))
        sent = nodes.select("*", subtree.alias("subtree"), low.alias("low"), told.alias("told"))
        groups = sent.groupBy("tree", F.expr(f"subtree div {FANOUT}").alias("parent"), "told").agg(
            F.sort_array(F.collect_list(F.struct("subtree", "node"))).alias("run"),
            F.collect_list(F.when(F.col("told") == F.col("low"), F.struct("place", "total", "node", "path", "subtree"))).alias("members"),
        )
        run = groups.select("tree", F.col("run.node").alias("run"), F.inline("members"))
        grows = F.col("total") > width
        place = (F.col("subtree") % FANOUT).cast("int")
        nodes = run.select(
            "tree",
            "place",
            "total",
            F.when(grows, F.sha2(_joined(F.col("run")), 256)).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("path", F.array(_siblings(F.col("run"), place)))).otherwise(F.col("path")).alias("path"),
        )
        width *= FANOUT
    return nodes


def check_copies(leaves: DataFrame, block_levels: int = 3) -> DataFrame:
    """Build the manifest of ``leaves`` and check a copy of every row against it.

    ``leaves`` has doc_id, source, leaf (the row's digest) and copy (the digest of
    the row as received). Returns doc_id, leaf, subroot (of the source), root,
    proof_sha256 (of all siblings on the way up), folded_root (what the copy leads to with these
    siblings) and verified.

    A null source comes first and is a source of its own; null ids come first in it. Rows
    with equal ids follow by leaf. Other columns are not read; an empty table gives no rows.
    A block has 16^``block_levels`` leaves.
    """
    leaves = materialise(leaves.select("doc_id", "source", "leaf", "copy"))
    numbered = assign_surrogate_keys(leaves, ["source", "doc_id", "leaf"], -1, key="number")
    sources = numbered.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("total"))
    sources = assign_surrogate_keys(sources, ["source"], -1, key="tree").withColumnRenamed("source", "name")

    size = FANOUT**block_levels
    placed = numbered.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("place", F.col("number") - F.col("first"))
    blocks = placed.groupBy("tree", "total", F.expr(f"place div {size}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "doc_id", "leaf", "copy"))).alias("rows")
    )
    blocks = blocks.withColumn("level0", F.col("rows.leaf"))
    for level in range(block_levels):
        nodes = F.col(f"level{level}")
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("total") > FANOUT**level, _parents(nodes)).otherwise(nodes))
    blocks = materialise(blocks)

    top = F.col(f"level{block_levels}")[0].alias("node")
    trees = exchange(blocks.select("tree", F.col("block").alias("place"), F.expr(f"(total - 1) div {size} + 1").alias("total"), top))
    trees = materialise(trees)
    subroots = trees.filter("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(sources.count()).cast("long").alias("total"), "node")
    roots = exchange(subroots).select(F.col("place").alias("tree"), F.col("node").alias("root"), F.col("path").alias("last_path"))
    upper = trees.select("tree", F.col("place").alias("block"), F.col("node").alias("subroot"), "path").join(roots, "tree")

    def with_path(row: Column, at: Column) -> Column:
        levels = [
            F.when(F.col("total") > FANOUT**n, _siblings(F.col(f"level{n}"), F.floor(at / FANOUT**n).cast("int"))) for n in range(block_levels)
        ]
        return F.struct(row["doc_id"].alias("doc_id"), row["leaf"].alias("leaf"), row["copy"].alias("copy"), F.array_compact(F.array(*levels)).alias("own_path"))

    rows = blocks.join(upper, ["tree", "block"]).select("subroot", "root", "path", "last_path", F.inline(F.transform("rows", with_path)))
    rows = rows.select("doc_id", "leaf", "copy", "subroot", "root", F.concat("own_path", "path", "last_path").alias("path"))
    folded = F.aggregate("path", F.col("copy"), lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))
    proof = F.sha2(_joined(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"]))), 256)
    checked = rows.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
