"""Find benchmark passages in documents, exact or with a few edits, by the q-gram lemma.

Texts are compared without case, ASCII punctuation and repeated white space. A
stretch of text within ``e`` edits of an item of ``m`` letters shares at least
``m - q + 1 - q * e`` of its ``q``-grams, all near one diagonal of the
text-by-item matrix. Shared q-grams are counted in overlapping diagonal bands
wide enough for any such stretch; only bands that reach the bound are aligned,
within the band, to get the true number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtrail.llm.text_arrays import prefix_sums, runs, stretch_hashes, text_bytes
from dialtrail.session import ship_package

GRAM = 12
EDIT_SHARE = 0.06
BLOCK_LETTERS = 2_000_000
"""Benchmark items are searched in blocks of about this many letters."""

_PLAIN = np.array([32 if c < 128 and not chr(c).isalnum() else c for c in range(256)], np.uint8)


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised bytes of all texts, their offsets, and where each byte stood before."""
    data = _PLAIN[data]
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    keep[firsts] = data[firsts] != 32
    places = np.flatnonzero(keep)
    return data[places], np.searchsorted(places, offsets), places


@dataclass
class Items:
    """A block of benchmark items with an index of their q-grams."""

    ids: list[int]
    letters: list[np.ndarray]
    grams: np.ndarray = field(init=False)
    owners: np.ndarray = field(init=False)
    places: np.ndarray = field(init=False)
    budgets: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        sizes = np.array([len(x) for x in self.letters])
        self.budgets = np.minimum(sizes * EDIT_SHARE, (sizes - GRAM) / GRAM).astype(np.int64)
        grams = [grams_of(x) for x in self.letters]
        owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        places = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owners, self.places = grams[order], owners[order], places[order]
        self.present = np.zeros(1 << 22, bool)
        self.present[self.grams & np.uint64((1 << 22) - 1)] = True


def grams_of(data: np.ndarray) -> np.ndarray:
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(data) - GRAM + 1)
    return stretch_hashes(prefix_sums(data), starts, starts + GRAM)


def candidates(data: np.ndarray, offsets: np.ndarray, items: Items) -> np.ndarray:
    """Rows (text, item, first diagonal of the band) whose shared q-grams reach the bound."""
    grams = grams_of(data)
    at = np.flatnonzero(items.present[grams & np.uint64((1 << 22) - 1)])
    low, high = np.searchsorted(items.grams, grams[at]), np.searchsorted(items.grams, grams[at], "right")
    n = high - low
    text_at = np.repeat(at, n)
    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    text = np.searchsorted(offsets, text_at, "right") - 1
    inside = text_at + GRAM <= offsets[text + 1]
    text_at, entry, text = text_at[inside], entry[inside], text[inside]
    item = items.owners[entry]
    step = items.budgets[item] + 1
    band = (text_at - offsets[text] - items.places[entry]) // step
    rows = np.concatenate([np.column_stack([text, item, band, text_at]), np.column_stack([text, item, band - 1, text_at])])
    if not len(rows):
        return np.zeros((0, 3), np.int64)
    rows = rows[np.lexsort(rows.T[::-1])]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]).any(1)
    rows = rows[fresh]
    starts = np.flatnonzero(np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(1)])
    shared = np.diff(np.r_[starts, len(rows)])
    rows = rows[starts, :3]
    sizes = np.array([len(x) for x in items.letters])[rows[:, 1]]
    budget = items.budgets[rows[:, 1]]
    rows, budget = rows[enough := shared >= sizes - GRAM + 1 - GRAM * budget], budget[enough]
    rows[:, 2] *= budget + 1
    return rows


def align(item: np.ndarray, text: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits between the whole item and any stretch of each text row within its band.

    ``text`` holds, for every candidate, the letters from the band's first diagonal on
    (0 outside the text). Returns edits, start and end for each row; starts and ends
    count from the first diagonal.
    """
    one = 1 << 32
    slope = np.arange(width) * one
    best = np.broadcast_to(np.arange(width), (len(text), width)).astype(np.int64)
    for j, letter in enumerate(item):
        step = best + (text[:, j : j + width] != letter) * one
        step[:, :-1] = np.minimum(step[:, :-1], best[:, 1:] + one)
        best = np.minimum.accumulate(step - slope, axis=1) + slope
    last = best.argmin(1)
    found = best[np.arange(len(best)), last]
    return found >> 32, found & (one - 1), last + len(item)


def search(data: np.ndarray, offsets: np.ndarray, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(text, item, edits, start, end) of the best match of each item in each text."""
    found = {}
    rows = candidates(data, offsets, items)
    for item in np.unique(rows[:, 1]):
        own, letters, budget = rows[rows[:, 1] == item], items.letters[item], items.budgets[item]
        width = 2 * int(budget + 1) + int(budget) + 1
        spot = own[:, 2][:, None] - int(budget) + np.arange(len(letters) + width)
        ends = np.diff(offsets)[own[:, 0]][:, None]
        inside = (spot >= 0) & (spot < ends)
        text = np.where(inside, data[np.where(inside, spot + offsets[own[:, 0]][:, None], 0)], 0)
        edits, start, end = align(letters, text, own[:, 2], width)
        for (t, i, _), e, a, b, p in zip(own.tolist(), edits.tolist(), start.tolist(), end.tolist(), spot[:, 0].tolist()):
            if e <= budget and (found.get((t, i)) is None or (e, p + a) < found[t, i][:2]):
                found[t, i] = (e, max(0, p + a), p + b)
    return [(t, i, *what) for (t, i), what in sorted(found.items())]


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items in blocks of bounded size; items shorter than one q-gram are in any text and left out."""
    ids, letters, size = [], [], 0
    for row in benchmark.select("item_id", "text").filter("item_id is not null and text is not null").distinct().toLocalIterator():
        data = plain(*text_bytes(pc.utf8_lower(pa.array([row["text"]]))))[0]
        data = data[:-1] if len(data) and data[-1] == 32 else data
        if len(data) < GRAM:
            continue
        ids.append(row["item_id"])
        letters.append(data)
        size += len(data)
        if size >= BLOCK_LETTERS:
            yield Items(ids, letters)
            ids, letters, size = [], [], 0
    if ids:
        yield Items(ids, letters)


LEAKS = "doc_id long, item_id long, edits int, start long, end long"


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item it holds: doc_id, item_id, edits, start, end (code points).

    An item counts as held when the whole of it lies in the text with edits in at most
    ``EDIT_SHARE`` of its letters. Null and empty texts hold nothing; an empty table on
    either side gives no rows; equal rows give equal results.
    """
    spark = documents.sparkSession
    ship_package(spark)
    result = spark.createDataFrame([], LEAKS)
    for block in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = text_bytes(pc.utf8_lower(batch.column("text")))
                out = []
                for first, last in runs(offsets):
                    raw, ends = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                    letters, short_ends, places = plain(raw, ends)
                    for t, item, edits, start, end in search(letters, short_ends, shared.value):
                        spots = places[short_ends[t] + start], places[min(short_ends[t] + end, short_ends[t + 1]) - 1] + 1
                        points = [int(((raw[ends[t] : s] & 0xC0) != 0x80).sum()) for s in spots]
                        out.append((batch.column("doc_id")[first + t].as_py(), shared.value.ids[item], edits, *points))
                columns = zip(*out) if out else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, KINDS)], NAMES)

        rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        result = result.unionByName(rows.mapInArrow(scan, LEAKS))
    return result


NAMES = ["doc_id", "item_id", "edits", "start", "end"]
KINDS = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
