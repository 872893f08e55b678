"""Remove every byte that lies in a long string occurring more than once in the corpus.

Rolling-hash triggers cut the texts at places that depend on nearby bytes alone: a
place is a trigger when the phrase of ``length / 2`` bytes that starts there has the smallest
hash among the phrases of some string of ``length`` bytes. Equal strings therefore
hold equal phrases at equal places, and most of the corpus, whose phrases occur
once, is settled by counting phrases.

Repeated phrases are then brought together with the bytes around them, each text
giving every phrase in context once. In phrase order, the strings of ``length``
bytes whose smallest phrase it is are compared with those around the others, which finds
exactly the strings that start in two places. Repeats inside one text are found
where the text is.

A common phrase would bring too much to one task. Its occurrences are dealt by all the
bytes around them instead: equal surroundings repeat as a whole, and one of each kind
is cut into its strings, which are dealt and compared one by one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtrail.llm.text_arrays import mix, prefix_sums, runs, stretch_hashes, text_bytes
from dialtrail.session import ship_package


def string_hashes(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every string of ``length`` bytes inside one text."""
    n = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = np.arange(n.sum()) + np.repeat(offsets[:-1] - np.cumsum(n) + n, n)
    return stretch_hashes(prefix_sums(data), starts, starts + length), starts


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the phrases at triggers, for all texts of at least ``length`` bytes."""
    half = length // 2
    width = length - half + 1
    hashes, starts = string_hashes(data, offsets, half)
    if len(hashes) < width:
        return hashes[:0], starts[:0]
    least = _sliding_least(hashes, width)
    whole = starts[width - 1 :] - starts[: len(least)] == width - 1
    least[~whole] = 0
    # A phrase is a trigger when a string around it has no smaller hash: the greatest of the minima over it.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = ~_sliding_least(~padded, width) == hashes
    return hashes[chosen], starts[chosen]


def _owned(offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, starts, "right") - 1


def _distinct(*columns: np.ndarray) -> np.ndarray:
    """Places of the first row of each distinct combination."""
    order = np.lexsort(columns[::-1])
    fresh = np.ones(len(order), bool)
    if len(order):
        fresh[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns], 0)
    return np.sort(order[fresh])


def packed(texts: DataFrame) -> DataFrame:
    """``texts`` with the text compressed; texts are sent whole, which is most of what this job writes to disk."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = pa.array([zlib.compress(t.as_buffer(), 1) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), small, batch.column("key")], ["doc_id", "packed", "key"])

    out = texts.select("doc_id", "text", "key").mapInArrow(pack, "doc_id long, packed binary, key long")
    # The key is never null. Told so, Spark adds no filter to one of the joins, and both read the same shuffled texts.
    return out.withColumn("key", F.coalesce("key", F.lit(0)))


def unpacked(column: pa.Array) -> pa.Array:
    return pa.array([zlib.decompress(t.as_buffer()) for t in column], pa.large_binary())


def _pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for first, last in runs(offsets):
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def reach(offsets: np.ndarray, owner: np.ndarray, marks: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the strings that each phrase stands for.

    Equal strings meet at the phrase of smallest hash in them, so a string that also holds a
    neighbour with a smaller hash is left to that one. All phrases of the texts must be given.
    """
    half = length // 2
    low = np.maximum(starts - (length - half), offsets[owner])
    high = np.minimum(starts + length, offsets[owner + 1])
    beside = owner[1:] == owner[:-1]
    after, before = np.flatnonzero(beside & (marks[:-1] < marks[1:])) + 1, np.flatnonzero(beside & (marks[1:] < marks[:-1]))
    low[after] = np.maximum(low[after], starts[after - 1] + 1)
    high[before] = np.minimum(high[before], starts[before + 1] + half - 1)
    return low, high


def _surroundings(data: np.ndarray, owner: np.ndarray, marks: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each text's distinct phrases in context, and the hash of every context."""
    around = stretch_hashes(prefix_sums(data), low, high)
    return _distinct(owner, marks, around), around


def phrase_rows(texts: DataFrame, length: int) -> DataFrame:
    """(mark, key, n): each text's distinct phrases, and in how many surroundings each stands."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, data, offsets in _pieces(batch.column("text")):
                marks, starts = phrases(data, offsets, length)
                owner = _owned(offsets, starts)
                once = _surroundings(data, owner, marks, *reach(offsets, owner, marks, starts, length))[0]
                owner, marks = owner[once], marks[once]
                order = np.lexsort((marks, owner))
                owner, marks = owner[order], marks[order]
                some = _distinct(owner, marks)
                n = np.diff(np.r_[some, len(marks)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(marks[some].view(np.int64)), pa.array(keys[first + owner[some]]), pa.array(n)], ["mark", "key", "n"])

    return texts.mapInArrow(scan, "mark long, key long, n int")


def shared_phrases(rows: DataFrame, common: int) -> DataFrame:
    """(key, marks, often): each text's phrases that occur in another row too, and those with over ``common`` occurrences."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, seen = np.zeros((3, 0), np.int64), None
        for batch in batches:
            table = np.c_[waiting, np.array([c.to_numpy() for c in batch.columns], np.int64).reshape(3, -1)]
            if not table.shape[1]:
                continue
            group = np.cumsum(np.r_[0, table[0, 1:] != table[0, :-1]])
            often, shared = np.bincount(group, table[2]) > common, np.bincount(group) > 1
            if table[0, 0] == seen:
                often[0] = shared[0] = True
            # The last phrase may go on; it waits until it ends or is known to be common.
            ready = group < len(often) - 1 + (often[-1] and shared[-1])
            waiting, seen = table[:, ~ready], table[0, -1] if ready[-1] else None
            out = ready & shared[group]
            yield pa.RecordBatch.from_arrays([pa.array(table[0, out]), pa.array(table[1, out]), pa.array(often[group[out]])], ["mark", "key", "often"])
        if waiting.shape[1] > 1:
            yield pa.RecordBatch.from_arrays([pa.array(waiting[0]), pa.array(waiting[1]), pa.array(np.zeros(waiting.shape[1], bool))], ["mark", "key", "often"])

    kept = rows.repartition("mark").sortWithinPartitions("mark").mapInArrow(keep, "mark long, key long, often boolean")
    return kept.groupBy("key").agg(F.collect_set("mark").alias("marks"), F.collect_set(F.when(F.col("often"), F.col("mark"))).alias("often"))


def contexts(texts: DataFrame, length: int) -> DataFrame:
    """For packed texts: (mark, key, row, place, before, around, often): shared phrases with the bytes that a string over them can reach.

    Equal rows have one key; ``row`` tells them apart. Where ``often`` holds, mark stands for phrase and surroundings.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers = batch.column("key").to_numpy(), batch.column("row").to_numpy()
            for first, data, offsets in _pieces(unpacked(batch.column("packed"))):
                marks, starts = phrases(data, offsets, length)
                owner = _owned(offsets, starts)

                def among(name: str) -> np.ndarray:
                    wanted = batch.column(name)
                    ends = np.asarray(wanted.offsets)[first : first + len(offsets)]
                    listed = np.asarray(wanted.values)[ends[0] : ends[-1]].view(np.uint64)
                    holder = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
                    code = lambda m, o: mix(m + o.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    return np.isin(code(marks, owner), code(listed, holder))

                some, often = np.flatnonzero(among("marks")), among("often")
                low, high = (x[some] for x in reach(offsets, owner, marks, starts, length))
                once, around = _surroundings(data, owner[some], marks[some], low, high)
                some, low, high = some[once], low[once], high[once]
                dealt = np.where(often[some], mix(marks[some] + around[once]), marks[some])
                for at in range(0, len(some), 5000):
                    part = slice(at, at + 5000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(dealt[part].view(np.int64)),
                            pa.array(keys[first + owner[some[part]]]),
                            pa.array(numbers[first + owner[some[part]]]),
                            pa.array(starts[some[part]] - offsets[owner[some[part]]]),
                            pa.array((starts[some[part]] - low[part]).astype(np.int32)),
                            pa.array([data[a:b].tobytes() for a, b in zip(low[part], high[part])], pa.binary()),
                            pa.array(often[some[part]]),
                        ],
                        ["mark", "key", "row", "place", "before", "around", "often"],
                    )

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInArrow(cut, "mark long, key long, row long, place long, before int, around binary, often boolean")


def _spans(keys: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Key, start and end of the stretches that strings at these places cover."""
    order = np.lexsort((begins, keys))
    keys, begins = keys[order], begins[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (begins[1:] > begins[:-1] + length)
    firsts = np.flatnonzero(fresh)
    ends = begins[np.r_[firsts[1:], len(keys)] - 1] + length if len(keys) else begins
    return keys[firsts], begins[firsts], ends


def repeated_strings(rows: DataFrame, length: int) -> DataFrame:
    """(key, spans): start and end of the repeated strings around each text's shared phrases."""
    names = ["string", "key", "row", "start", "end"]
    kinds = ", ".join(f"{n} long" for n in names)

    def settle(part: pa.RecordBatch, seen: int | None) -> pa.RecordBatch:
        """Repeated strings of whole groups as spans; strings still to be compared have the end -1."""
        mark, key, row, place, before = (part.column(c).to_numpy() for c in names_in)
        often = part.column("often").to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(part.column("around"))
        first = np.r_[True, mark[1:] != mark[:-1]]
        group = np.cumsum(first) - 1
        whole = often & ((np.bincount(group)[group] > 1) | (mark == seen))
        first &= mark != seen
        begin = place - before
        long = whole & (np.diff(offsets) >= length)
        hashes, starts = string_hashes(data, offsets, length)
        owner = _owned(offsets, starts)
        at = begin[owner] + starts - offsets[owner]
        code = mix(hashes + mark[owner].view(np.uint64))
        _, kind, count = np.unique(code, return_inverse=True, return_counts=True)
        # A phrase that overlaps itself brings one string several times from the same place.
        twice = np.flatnonzero((count[kind] > 1) & ~often[owner])
        places = twice[_distinct(code[twice], row[owner[twice]], at[twice])]
        twice = twice[np.bincount(kind[places], minlength=len(count))[kind[twice]] > 1]
        found = [np.r_[a, b] for a, b in zip(_spans(key[owner[twice]], at[twice], length), (key[long], begin[long], begin[long] + np.diff(offsets)[long]))]
        single = np.flatnonzero((often & first)[owner])
        spread = mix(found[0].view(np.uint64) + found[1].view(np.uint64)).view(np.int64)
        done = (spread, found[0], np.zeros(len(spread), np.int64), found[1], found[2])
        still = (hashes[single].view(np.int64), key[owner[single]], row[owner[single]], at[single], np.full(len(single), -1))
        return pa.RecordBatch.from_arrays([pa.array(np.r_[a, b]) for a, b in zip(done, still)], names)

    names_in = ("mark", "key", "row", "place", "before")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, seen = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                if waiting is not None:
                    part = pa.Table.from_batches([waiting, part]).combine_chunks().to_batches()[0]
                mark = part.column("mark").to_numpy()
                # The last group may go on. Equal surroundings need not wait for more once there are two.
                end = int(np.flatnonzero(np.r_[True, mark[1:] != mark[:-1]])[-1])
                if part.column("often")[end].as_py() and (len(mark) - end > 1 or mark[-1] == seen):
                    end = len(mark)
                waiting = part.slice(end) if end < len(mark) else None
                if end:
                    yield settle(part.slice(0, end), seen)
                    seen = mark[-1] if end == len(mark) else None
        if waiting is not None:
            yield settle(waiting, seen)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings that stand in two places; the places of a string come in order."""
        last, again = np.zeros((5, 0), np.int64), False
        for batch in batches:
            table = np.array([c.to_numpy() for c in batch.columns], np.int64).reshape(5, -1)
            done = table[:, table[4] >= 0]
            table = np.c_[last, table[:, table[4] < 0]]
            fresh = np.ones(table.shape[1], bool)
            fresh[1:] = (table[[0, 2, 3], 1:] != table[[0, 2, 3], :-1]).any(0)
            table = table[:, fresh]
            same = np.zeros(table.shape[1], bool)
            same[1:] = table[0, 1:] == table[0, :-1]
            both = same.copy()
            both[:-1] |= same[1:]
            # The row kept from before is given out once, when its string is first seen again.
            both[:1] &= not again
            again = bool(same[-1:].any()) or (again and table.shape[1] == 1)
            last = table[:, -1:]
            found = _spans(table[1, both], table[3, both], length)
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[a, b]) for a, b in zip(found, done[[1, 3, 4]])], ["key", "start", "end"])

    found = rows.repartition("mark").sortWithinPartitions("mark").mapInArrow(compare, kinds)
    spans = found.repartition("string").sortWithinPartitions("string", "row", "start").mapInArrow(confirm, "key long, start long, end long")
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def covered(data: np.ndarray, spans: list[tuple[int, int]], length: int) -> np.ndarray:
    """Which bytes of one text lie in the given spans or in a string that the text itself repeats."""
    depth = np.zeros(len(data) + 1, np.int64)
    for start, end in spans:
        depth[start] += 1
        depth[end] -= 1
    hashes, starts = string_hashes(data, np.array([0, len(data)]), length)
    ordered = np.sort(hashes)
    if len(twice := ordered[1:][ordered[1:] == ordered[:-1]]):
        own = starts[np.isin(hashes, twice)]
        np.add.at(depth, own, 1)
        np.add.at(depth, own + length, -1)
    return np.cumsum(depth[:-1]) > 0


def remove_repeats(documents: DataFrame, length: int = 200, common: int = 1000) -> DataFrame:
    """One row for each document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes).

    A byte goes when it lies in a string of ``length`` bytes that also starts anywhere
    else, in another text or in the same one. Null texts count as empty; texts shorter than
    ``length`` stay whole; of repeated rows nothing of that length stays. An empty table
    gives no rows. Phrases with over ``common`` occurrences are spread over many tasks,
    which does not change the result.
    """
    ship_package(documents.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    texts = documents.select(F.col("doc_id").cast("long"), text).withColumn("key", F.xxhash64("doc_id", "text"))
    shared = shared_phrases(phrase_rows(texts.select("key", "text"), length), common)
    # Both joins read the same columns of ``small``, so Spark deals the texts out once for the two.
    small = packed(texts)
    spans = repeated_strings(contexts(small.join(shared, "key"), length), length)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, out = batch.slice(at, 500), []
                data, offsets = text_bytes(unpacked(part.column("packed")))
                for i, spans in enumerate(part.column("spans").to_pylist()):
                    own = data[offsets[i] : offsets[i + 1]]
                    gone = covered(own, [(s["start"], s["end"]) for s in spans or ()], length)
                    runs_gone = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    kept = own[~gone].tobytes()
                    out.append((len(own), int(gone.sum()), runs_gone, hashlib.sha256(kept).hexdigest(), kept))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*out))], NAMES)

    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return small.join(spans, "key", "left").select("doc_id", "packed", "spans").mapInArrow(finish, kinds)


NAMES = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
