"""Groups of documents whose word-shingle sets are alike, by an exact set join that skips by set relations.

Sets are compared by Jaccard similarity (0.75 or more on five words by default).
Two such sets share an element among their first ones, in any common order of
elements, so only those first elements are indexed. The order puts elements that
occur in many documents last; how common they are is read from a table of fixed
size that counts all shingles of all documents by hash.

Relations between sets save most comparisons:

* equal sets are found by their signatures and handled as one;
* index lists are kept in blocks of about equal size and position. An entry too far back
  in either set, or of too different a size, cannot reach the threshold, so whole pairs of blocks are
  skipped before any of their entries meet;
* in every list, each set is first compared with the first set of about its
  size. Sets that turn out alike form a group, and from then on a set takes over
  its group's answers: only pairs between different groups are compared;
* each set has a sketch of a few bits an element. Two sketches differ in no more bits than their
  sets differ in elements, so most unlike pairs are told apart before any whole set is sent.

No list is cut and no pair between different groups is left out, so the groups are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtrail.llm.components import components
from dialtrail.llm.text_arrays import mix, runs, shingles, text_bytes, words
from dialtrail.session import ship_package
from dialtrail.sinks.store import materialise

CELLS = 1 << 20
STRIPES = 16
MARKS = 1 << 25
"""Bits that tell which documents are compared as a whole."""
PART_BITS = 1 << 15
"""Bits in each of Spark's bitmaps."""
PLACES = 20
"""Bits for a place in the order of a set; later places count as the last, which only adds comparisons."""
BLOCK_RATIO = 1.05
"""How much the set sizes within a block of an index list may differ."""
BLOCK_PLACES = 64
"""Into how many parts a set's positions are divided for the blocks."""


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first text's place, all sets' elements and their offsets."""
    data, offsets = text_bytes(column)
    for first, last in runs(offsets):
        part, ends = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        yield (first, *shingles(*words(part, ends), size))


def element_counts(documents: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur over all documents, by hash cell (logarithmic, 0 to 255)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for _, elements, _ in _sets(batch.column(0), size):
                np.add.at(cells, elements & np.uint64(CELLS - 1), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(STRIPES), pa.int32()), pa.array([s.tobytes() for s in np.split(cells, STRIPES)])], ["stripe", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = sums.setdefault(stripe, np.zeros(CELLS // STRIPES, np.uint64))
                own += np.frombuffer(cells.as_buffer(), np.uint32)
        coded = [np.minimum(255, 12 * np.log2(1.0 + s)).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(coded, pa.binary())], ["stripe", "cells"])

    kind = "stripe int, cells binary"
    rows = documents.select("text").mapInArrow(count, kind).repartition(STRIPES, "stripe").mapInArrow(add, kind).collect()
    out = np.zeros((STRIPES, CELLS // STRIPES), np.uint8)
    for row in rows:
        out[row["stripe"]] = np.frombuffer(row["cells"], np.uint8)
    return out.ravel()


def sketches(elements: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """For each set, which hash cells hold an odd number of its elements: 64 cells a number, two to four cells an element."""
    n = np.diff(offsets)
    width = 1 << np.ceil(np.log2(np.maximum(n / 32, 1))).astype(np.int64)
    ends = np.r_[0, np.cumsum(width)]
    cells = (elements & np.repeat(64 * width - 1, n).astype(np.uint64)).astype(np.int64) + np.repeat(64 * ends[:-1], n)
    odd = (np.bincount(cells, minlength=64 * ends[-1]) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.packbits(odd).view(np.int64)))


def signed_sets(documents: DataFrame, size: int, least: Fraction) -> DataFrame:
    """doc_id, n (set size), two signature numbers, the set's sketch and its first elements in the common order."""
    common = documents.sparkSession.sparkContext.broadcast(element_counts(documents, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, elements, offsets in _sets(batch.column("text"), size):
                n = np.diff(offsets)
                owner = np.repeat(np.arange(len(n)), n)
                order = np.lexsort((elements, common.value[elements & np.uint64(CELLS - 1)], owner))
                place = np.arange(len(elements)) - offsets[owner]
                short = n - -(-n * least.numerator // least.denominator) + 1
                keep = place < short[owner]
                ends = np.concatenate([[0], np.cumsum(np.where(n > 0, short, 0))]).astype(np.int32)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (elements, mix(elements + np.uint64(1)))]
                marks = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
                heads = pa.ListArray.from_arrays(pa.array(ends), pa.array(elements[order][keep].view(np.int64)))
                ids = batch.column("doc_id").slice(first, len(n))
                columns = [ids, pa.array(n), *map(pa.array, marks), sketches(elements, offsets), heads]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "mark", "check", "sketch", "head"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n long, mark long, check long, sketch array<long>, head array<long>")


def shared_entries(entries: DataFrame) -> DataFrame:
    """The entries (node, n, at, element) whose element is in more than one set, read in element order.

    Most entries go no further than this, so they are sent small: the upper bits of the element and the place share
    one number. Elements that agree in these bits become one, which only adds comparisons.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, seen = None, None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch])
                element = table.column("spot").to_numpy() >> PLACES
                same = np.zeros(len(element), bool)
                same[1:] = element[1:] == element[:-1]
                same[:-1] |= same[1:].copy()
                same[0] |= element[0] == seen
                waiting = None if same[-1] else table.slice(len(element) - 1).combine_chunks().to_batches()[0]
                seen = element[-1] if same[-1] else None
                yield from table.filter(pa.array(same)).to_batches()

    last = (1 << PLACES) - 1
    element = F.shiftright("element", PLACES)
    spot = F.shiftleft(element, PLACES).bitwiseOR(F.least(F.col("at"), F.lit(last)).cast("long"))
    sent = entries.select("node", "n", spot.alias("spot")).repartition(F.shiftright("spot", PLACES)).sortWithinPartitions("spot")
    kept = sent.mapInArrow(keep, "node long, n int, spot long")
    return kept.select("node", "n", F.col("spot").bitwiseAND(F.lit(last)).cast("int").alias("at"), F.shiftright("spot", PLACES).alias("element"))


def marked_documents(documents: DataFrame, nodes: DataFrame, use: Callable | None = None, kind: str = "doc_id long, text string") -> DataFrame:
    """The documents whose id is in ``nodes``, and few others: a bitmap of fixed size is asked, so no text is shuffled.

    ``use`` turns the batches of these documents into rows of ``kind``. It runs in the Python worker that picks them,
    as a second worker beside it would need as much memory again.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    parts = nodes.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).collect()
    bits = np.zeros((MARKS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(bits.ravel())

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("cell").to_numpy() - 1
            yield batch.select(["doc_id", "text"]).filter(pa.array((shared.value[at >> 3] >> (at & 7)) & 1 == 1))

    return documents.select("doc_id", "text", cell.alias("cell")).mapInArrow(lambda batches: use(pick(batches)) if use else pick(batches), kind)


def full_sets(documents: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """node and the whole set of each document whose id is in ``nodes``, and of few others."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, elements, offsets in _sets(batch.column("text"), size):
                sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(elements.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(sets)), sets], ["node", "elements"])

    return marked_documents(documents, nodes, build, "node long, elements array<long>")


def _possible(least: Fraction) -> Column:
    """Whether entries (n, at) and (m, bt) of one list can belong to sets alike enough."""
    p, q = least.numerator, least.denominator
    small, large = F.least("n", "m"), F.greatest("n", "m")
    rest = 1 + F.least(F.col("n") - F.col("at"), F.col("m") - F.col("bt")) - 1
    return (small * q >= large * p) & (rest * (p + q) >= (F.col("n") + F.col("m")) * p)


def reachable_blocks(lists: DataFrame, least: Fraction) -> DataFrame:
    """Pairs of blocks (element, block, facing) of one list that hold entries which can belong to sets alike enough.

    A list has a few thousand blocks at most, whatever its length, and usually as many as it has different set sizes.
    """
    p, q = least.numerator, least.denominator
    facts = [F.min("n").alias("small"), F.max("n").alias("large"), F.max(F.col("n") - F.col("at")).alias("rest"), F.count(F.lit(1)).alias("entries")]
    blocks = lists.groupBy("element", "block").agg(*facts)
    facing = blocks.select("element", *(F.col(c).alias(f"facing_{c}") for c in ("block", "small", "large", "rest")))
    sizes = F.least("large", "facing_large") * q >= F.greatest("small", "facing_small") * p
    places = F.least("rest", "facing_rest") * (p + q) >= (F.col("small") + F.col("facing_small")) * p
    apart = (F.col("block") != F.col("facing_block")) | (F.col("entries") > 1)
    return blocks.join(facing, "element").filter(sizes & places & apart).select("element", "block", F.col("facing_block").alias("facing"))


def not_told_apart(pairs: DataFrame, named: DataFrame, least: Fraction) -> DataFrame:
    """The pairs (a, b) whose sketches allow that the sets reach the threshold; an id with several texts allows all."""
    single = F.min(F.struct("mark", "check")) == F.max(F.struct("mark", "check"))
    known = named.groupBy("doc_id").agg(F.any_value("n").alias("n"), F.when(single, F.any_value("sketch")).alias("sketch"))
    left = known.select(F.col("doc_id").alias("a"), "n", F.col("sketch").alias("x"))
    right = known.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("y"))
    differ = lambda x, y: F.zip_with(x, y, lambda v, w: v.bitwiseXOR(w))

    def narrowed(own: str, other: str) -> Column:
        """A sketch of twice the other's width, folded to the same width."""
        half = F.size(other)
        return F.when(F.size(own) == 2 * half, differ(F.slice(own, 1, half), F.slice(own, half + 1, half))).otherwise(F.col(own))

    both = pairs.join(left, "a").join(right, "b")
    apart = F.aggregate(differ(narrowed("x", "y"), narrowed("y", "x")), F.lit(0), lambda sum, v: sum + F.bit_count(v))
    p, q = least.numerator, least.denominator
    return both.filter(F.coalesce(apart * (p + q) <= (F.col("n") + F.col("m")) * (q - p), F.lit(True))).select("a", "b")


def alike(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("elements").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("elements").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    both = pairs.join(left, "a").join(right, "b")
    return both.filter(shared * least.denominator >= (F.size("x") + F.size("y") - shared) * least.numerator).select("a", "b")


def links_among(pairs: DataFrame, named: DataFrame, documents: DataFrame, size: int, least: Fraction) -> DataFrame:
    """The pairs (a, b) of documents that are alike; whole sets are built only for those that the sketches leave."""
    pairs = materialise(not_told_apart(pairs, named, least))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = full_sets(documents, nodes, size).dropDuplicates(["node"])
    return materialise(alike(pairs, sets, least))


def similar_groups(documents: DataFrame, size: int = 5, least: Fraction = Fraction(3, 4)) -> DataFrame:
    """One row for each document: doc_id, n_shingles and component_id (smallest doc_id reachable by links).

    Two documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``least``. A text with fewer words is one shingle; null texts and texts
    without words have an empty set and no links. Rows that share a doc_id are taken as
    one node. An empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = signed_sets(documents, size, least)
    marks = ["n", "mark", "check"]
    named = materialise(signed.select("doc_id", *marks, "sketch"))
    kinds = signed.filter("n > 0").groupBy(*marks).agg(F.min("doc_id").alias("node"), F.min_by("head", "doc_id").alias("head"))
    entries = kinds.select("node", F.col("n").cast("int"), F.posexplode("head").alias("at", "element"))
    lists = materialise(shared_entries(entries))

    band = F.floor(F.log("n") / F.log(F.lit(least.denominator / least.numerator)))
    block = F.floor(F.log("n") / math.log(BLOCK_RATIO)) * 256 + F.floor(F.col("at") * BLOCK_PLACES / F.col("n"))
    lists = lists.withColumns({"band": band, "block": block.cast("int")})
    firsts = lists.groupBy("element", "band").agg(F.min(F.struct("node", "n", "at")).alias("f"))
    firsts = firsts.select("element", "band", F.col("f.node").alias("b"), F.col("f.n").alias("m"), F.col("f.at").alias("bt"))
    near_first = lists.join(firsts, ["element", "band"]).filter((F.col("node") > F.col("b")) & _possible(least))
    first_pairs = near_first.select(F.col("node").alias("a"), "b").distinct()
    links = links_among(first_pairs, named, documents, size, least)
    groups = components(links)
    grouped = lists.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component", "band")
    mixed = grouped.groupBy("element").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("element")
    grouped = materialise(grouped.join(mixed, "element"))
    other = grouped.select("element", F.col("block").alias("facing"), F.col("node").alias("b"), F.col("n").alias("m"), F.col("at").alias("bt"), F.col("group").alias("other"))
    facing = grouped.join(reachable_blocks(grouped, least), ["element", "block"])
    crossing = facing.join(other, ["element", "facing"]).filter((F.col("group") < F.col("other")) & _possible(least))
    rest = crossing.select(F.col("node").alias("a"), "b").distinct()
    more = links_among(rest, named, documents, size, least)

    first = named.filter("n > 0").groupBy(*marks).agg(F.min("doc_id").alias("node"))
    equal = named.join(first, marks, "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("node", "doc_id").alias("node"))
    final = components(links.unionByName(more))
    return equal.join(final, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
