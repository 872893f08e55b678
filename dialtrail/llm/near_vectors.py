"""Near-duplicate embeddings by randomly rotated binary codes with correction factors.

Every vector is scaled to length one and rotated at random. The signs of its
coordinates are its binary code; the inner product of vector and code, stored
with it, corrects the bias of estimates made from the code. Vectors that agree on
all bits of a table (a drawn set of sign bits) meet in a bucket; the number of
tables is chosen so that a pair at the threshold meets in at least one with the
wanted probability.

Inside a bucket, codes give an unbiased estimate of each pair's cosine and a
bound on its error. Only pairs whose bound reaches the threshold are recomputed
from the vectors, in double precision. A pair is counted in the first table where
it meets, so counts need no list of pairs. Equal vectors are handled as one with a
weight. Most buckets hold a few vectors only, so buckets are compared a pack at a
time. Packs beyond ``BLOCK`` vectors are split into blocks and every pair of blocks
is a group of its own, so no task holds a whole large bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtrail.llm.components import components
from dialtrail.session import ship_package
from dialtrail.sinks.store import materialise

BLOCK = 1024
PACK = 256
"""Vectors in a pack, on average. A call of Python for each small bucket would cost more than comparing its vectors."""
ERROR_WIDTH = 4.0
"""Standard deviations of estimation error that a bound allows for."""


@lru_cache(maxsize=8)
def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def plan_tables(count: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits a table and number of tables for ``count`` vectors."""
    bits = max(6, min(24, math.ceil(math.log2(max(2, count) / 8))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def table_codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One integer for each vector and table: drawn sign bits of further random projections."""
    size = vectors.shape[1]
    out = np.empty((len(vectors), tables), np.int32)
    for t in range(tables):
        planes = np.random.default_rng([t, size, 17]).standard_normal((size, bits))
        out[:, t] = (vectors @ planes > 0) @ (1 << np.arange(bits))
    return out


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float, wanted: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``x``, in ``y``) of pairs of unit vectors with a cosine of at least ``threshold``.

    Only pairs for which ``wanted`` holds are recomputed from the vectors. It takes the places in ``x`` and in ``y``.
    """
    size = x.shape[1]
    turn = rotation(size, 1)
    turned = x @ turn
    other = turned if y is x else y @ turn
    signs = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (signs * turned).sum(1)
    error = ERROR_WIDTH * np.sqrt(np.maximum(1 - factor**2, 0) / max(1, size - 1)) / factor
    highest = signs @ other.T
    highest /= factor[:, None]
    highest += error[:, None]
    near, found = np.flatnonzero(highest >= threshold), [np.zeros((2, 0), np.int64)]
    for k in range(0, len(near), 65536):
        i, j = np.divmod(near[k : k + 65536], len(y))
        some = wanted(i, j)
        i, j = i[some], j[some]
        exact = np.einsum("ij,ij->i", x[i], y[j])
        found.append(np.stack([i, j])[:, exact >= threshold])
    i, j = np.concatenate(found, 1)
    return i, j


def _unit(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def near_vectors(embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.95) -> DataFrame:
    """One row for each vector: vec_id, n_links (others within ``threshold``) and component_id.

    Vectors that are null, empty or zero, or hold null or non-finite numbers, have no
    links. Vectors of different sizes never link. Rows with a repeated vec_id each count
    as a vector of that id. An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    # Single precision is kept where the table has it: vectors are most of what is sent between tasks.
    number = "float" if embeddings.select("embedding").schema[0].dataType.simpleString() == "array<float>" else "double"
    values = F.col("embedding").cast(f"array<{number}>")
    sound = F.coalesce(
        F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < 1e150)) & F.exists(values, lambda v: F.abs(v) > 1e-150), F.lit(False)
    )
    rows = embeddings.select(F.col("vec_id").cast("long"), F.when(sound, F.transform(values, lambda v: (v + 0.0).cast(number))).alias("vector"))
    named = materialise(rows.select("vec_id", "vector", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("kind"), F.size("vector").alias("size")))
    kinds = materialise(
        named.filter("vector is not null").groupBy("kind", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight"))
    )
    count = kinds.count()
    bits, tables = plan_tables(count, threshold, recall)

    def encode(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                codes = table_codes(_unit(own.column("vector")), bits, tables)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(list(codes), pa.list_(pa.int32()))], ["node", "weight", "vector", "codes"])

    coded = materialise(
        kinds.select("node", "weight", "vector").mapInArrow(encode, f"node long, weight long, vector array<{number}>, codes array<int>")
    )
    met = coded.select("*", F.size("vector").alias("size"), F.posexplode("codes").alias("part", "code"))
    met = met.withColumn("pack", F.pmod(F.xxhash64("code"), F.lit(max(1, count // PACK))))
    key = ["size", "part", "pack"]
    crowds = met.groupBy(*key).agg(F.count(F.lit(1)).alias("crowd")).filter("crowd > 1").withColumn("blocks", F.ceil(F.col("crowd") / BLOCK))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    placed = met.join(crowds, key).withColumn("block", block)
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(group: pa.Table) -> pa.Table:
        node, weight = (group.column(c).to_numpy() for c in ("node", "weight"))
        unit, codes = _unit(group.column("vector").combine_chunks()), group.column("codes").combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
        part, low, high = (group.column(c)[0].as_py() for c in ("part", "low", "high"))
        own = group.column("block").to_numpy()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)

        def fresh(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            """Pairs that share this bucket and none of an earlier table, each once."""
            i, j = left[i], right[j]
            once = node[i] < node[j] if low == high else node[i] != node[j]
            once &= codes[i, part] == codes[j, part]
            once[once] = ~(codes[i[once], :part] == codes[j[once], :part]).any(1)
            return once

        x = unit[left]
        i, j = linked_pairs(x, x if low == high else unit[right], threshold, fresh)
        i, j = left[i], right[j]
        links = np.bincount(i, weight[j], len(node)) + np.bincount(j, weight[i], len(node))
        root = local_roots(len(node), i, j)
        some = np.flatnonzero(links)
        least = np.full(len(node), np.iinfo(np.int64).max)
        np.minimum.at(least, root, node)
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "near": least[root[some]]})

    found = materialise(dealt.groupBy(*key, "low", "high").applyInArrow(compare, "node long, links long, near long"))
    joined = components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = kinds.join(counts, "node", "left").join(joined.withColumnRenamed("component", "root"), "node", "left")
    facts = facts.select("kind", F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    out = named.join(facts, (named["kind"] == facts["kind"]) & (named["vector"] == facts["same"]), "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))


def local_roots(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """A common number for all places joined by the links between ``i`` and ``j``."""
    root = np.arange(count)
    while True:
        before = root.copy()
        least = np.minimum(root[i], root[j])
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        np.minimum.at(root, before[i], least)
        np.minimum.at(root, before[j], least)
        root = root[root]
        if (root == before).all():
            return root
