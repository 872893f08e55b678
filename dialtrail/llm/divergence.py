"""How far the sources of each language differ in the words that they use.

Every task counts the terms of its texts. The terms of a language that enough of
its documents hold are numbered from the most frequent one down, so that
neighbours have similar counts. For each source and count, a bitmap then tells which
of 64 neighbouring terms occur that many times in the source; terms that do not occur
are the complement of the others. The bits that two bitmaps have in common are the
terms with that pair of counts, so a pair of sources is compared with one AND for
each pair of counts instead of a step for each term, and rare terms, the many, have few counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtrail.operators.keys import assign_surrogate_keys
from dialtrail.session import ship_package
from dialtrail.sinks.store import materialise

SEPARATORS = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
"""ASCII characters that are not letters end a term; all other characters belong to one."""

TERM_BYTES = bytes.maketrans(SEPARATORS + bytes(range(0x41, 0x5B)), b" " * len(SEPARATORS) + bytes(range(0x61, 0x7B)))
SLICE = 1 << 20
"""Bytes of a text that are split into terms at once."""

HELD = 500_000
"""Counts that a task keeps before it hands them on."""

SCALE = 1_000_000_000
SMOOTHING = 5
WORD = 64
SPAN = 64 * WORD
"""Terms that one call compares."""


def slices(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded part at a time."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, holders) in counts.items():
            # The empty term stands for the group itself, which may hold no term.
            size = len(terms) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, size),
                    pa.repeat(source, size),
                    pa.array([b"", *terms], pa.binary()),
                    pa.array([0, *terms.values()], pa.int64()),
                    pa.array([0, *map(holders.__getitem__, terms)], pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms, holders = counts.setdefault((lang, source), (Counter(), Counter()))
            own: set[bytes] = set()
            for part in slices(text):
                terms.update(part)
                own.update(part)
            holders.update(own)
        if sum(len(terms) for terms, _ in counts.values()) > HELD:
            yield from flush()
    yield from flush()


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, at least 1, in exact whole numbers."""
    wide = "decimal(20,0)"
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast(wide), (total + SMOOTHING * terms).cast(wide))


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Sums of differences between all sources over one span of terms."""
    table = table.sort_by([("source", "ascending")])
    sources = table.column("source").combine_chunks().dictionary_encode()
    codes, names = sources.indices.to_numpy(), sources.dictionary
    word, share_of, bits = (table.column(c).to_numpy() for c in ("word", "share", "bits"))
    bits = bits.view(np.uint64)
    sums = np.zeros((len(names), len(names)), np.int64)
    for w in np.unique(word):
        here = np.flatnonzero(word == w)
        p, b = share_of[here], bits[here]
        starts = np.searchsorted(codes[here], np.arange(len(names) + 1))
        for a in range(len(names)):
            rows = slice(starts[a], starts[a + 1])
            common = np.bitwise_count(b[rows, None] & b[None, starts[a] :])
            cells = (common * np.abs(p[rows, None] - p[None, starts[a] :])).sum(0)
            sums[a, a:] += np.add.reduceat(cells, starts[a:-1] - starts[a])
    first, second = np.triu_indices(len(names), 1)
    lang = pa.repeat(key[0].as_py(), 2 * len(first))
    a, b = (names.take(pa.array(np.concatenate(i))) for i in ((first, second), (second, first)))
    return pa.table({"lang": lang, "source": a, "item": b, "value": np.tile(sums[first, second], 2)})


def source_divergence(documents: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Differences in term use between the sources of each language.

    A term is kept when ``min_docs`` documents of the language hold it. Its share p in a
    source or a language is 1 + floor(10^9 (count + 5) / (N + 5 V)), with N the counts of all V kept terms there.

    Returns lang, source, part, item, value and rank. In part ``pair``, item is another source
    of the language and value the sum of |p - q| over all kept terms. In part ``term``, item is
    a term that the source uses more than its language does and value the difference; the ``top`` greatest are listed.

    Null texts, languages and sources count as ''. Sources without a kept term take part with counts
    of 0; a language without kept terms gives values of 0. Equal rows count one by one, other columns
    are not read, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = documents.select(text("lang"), text("source"), text("text").cast("binary").alias("text"))
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    by_term = materialise(by_term.filter((F.octet_length("term") == 0) | (F.col("docs") >= min_docs)))
    kept = by_term.filter(F.octet_length("term") > 0).withColumn("rarity", -F.col("total"))
    kept = assign_surrogate_keys(kept.drop("docs"), ["lang", "rarity", "term"], -1, key="place")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total"))
    uses = kept.select("lang", "term", "total", "place", F.inline("counts"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    groups = by_term.filter(F.octet_length("term") == 0).select("lang", F.inline("counts")).drop("n")
    groups = groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = materialise(groups.fillna(0, ["terms", "lang_total", "source_total"]))

    place = ["lang", F.expr(f"place div {SPAN}").alias("span"), F.expr(f"place div {WORD} % {SPAN // WORD}").cast("int").alias("word")]
    bit = F.expr(f"shiftleft(1L, int(place % {WORD}))")
    present = uses.select(*place, "source", "n", bit.alias("bit")).groupBy("lang", "span", "word", "source", "n").agg(F.bit_or("bit").alias("bits"))
    full = kept.select(*place, bit.alias("bit")).groupBy("lang", "span", "word").agg(F.bit_or("bit").alias("full"))
    every = full.join(groups.select("lang", "source"), "lang")
    held = present.groupBy("lang", "span", "word", "source").agg(F.bit_or("bits").alias("held"))
    absent = every.join(held, ["lang", "span", "word", "source"], "left").select(
        "lang", "span", "word", "source", F.lit(0).cast("long").alias("n"), F.expr("full & ~coalesce(held, 0L)").alias("bits")
    )
    bitmaps = present.unionByName(absent.filter("bits <> 0")).join(groups, ["lang", "source"])
    bitmaps = bitmaps.select("lang", "span", "word", "source", "bits", share(F.col("n"), F.col("source_total"), F.col("terms")).alias("share"))
    sums = bitmaps.groupBy("lang", "span").applyInArrow(_compare, "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").filter("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])

    above = share(F.col("n"), F.col("source_total"), F.col("terms")) - share(F.col("total"), F.col("lang_total"), F.col("terms"))
    terms = uses.filter("n > 0").join(groups, ["lang", "source"]).select("lang", "source", F.col("term").cast("string").alias("item"), above.alias("value"))
    ranked = lambda found, part: found.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value",
        F.expr("row_number() over (partition by lang, source order by value desc, item)").alias("rank"),
    )
    return ranked(pairs, "pair").unionByName(ranked(terms.filter("value > 0"), "term").filter(F.col("rank") <= top))
