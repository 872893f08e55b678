"""One-to-one pairing of tracked calls and ERP rows, closest pair first.

Of all calls and ERP rows of one number that are left, the closest two always stand
next to each other in time. So no list of possible pairs is needed: neighbours
wait in a heap, the closest pair is taken out, and the rows around it become
neighbours.

A busy number's rows are dealt out by number and hour. Near the edge of an hour a row
may have a closer partner outside. Such rows, and those whose choice depends on
them, stay open and are dealt out again with the edges half an hour further on,
until none is left. The pairs are those that one pass over all rows would take.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtrail.functions.time import wall_seconds
from dialtrail.session import ship_package
from dialtrail.sinks.store import materialise

MINUTE = 60_000_000
BLOCK = 60
"""Minutes of one number that a task pairs at once."""

ROWS = "phone string, t long, call_key long, calls_id long, gap long, open boolean"
PAIRED = pa.schema([("phone", pa.string()), *((n, pa.int64()) for n in ("t", "call_key", "calls_id", "gap")), ("open", pa.bool_())])


def pair_up(rows: list[tuple], start: int, end: int) -> Iterator[tuple]:
    """Pair rows (t, call_key, calls_id; one key is None) of one number, in order of t, side and key.

    They are all rows with ``start`` <= t < ``end``, both whole minutes; others may lie outside. Yields
    (t, call_key, calls_id, gap, open); a row left over has no gap.
    """
    # Rows of one time and side share a place in the line. The two ends stand for all rows outside.
    line = [(start - 1, None, [])]
    line += [(t, is_erp, [r[2] if is_erp else r[1] for r in group][::-1]) for (t, is_erp), group in groupby(rows, lambda r: (r[0], r[1] is None))]
    line += [(end, None, [])]
    before, after = list(range(-1, len(line) - 1)), list(range(1, len(line) + 1))
    unsure, waiting = {0, len(line) - 1}, []
    # Unsure rows lie at the two ends. For each end, the innermost unsure call and ERP row; rows outside may be either.
    left_end, right_end = [0, 0], [len(line) - 1] * 2
    key = lambda i: line[i][2][-1] if line[i][2] else -math.inf

    def meet(a: int, b: int) -> None:
        """Neighbours may pair. Beside an unsure row, one may pair with the nearest unsure row of the other side."""
        if a < 0 or b == len(line) or (a in unsure and b in unsure):
            return
        x, y = a, b
        if a in unsure:
            x = left_end[not line[b][1]]
        elif b in unsure:
            y = right_end[not line[a][1]]
        elif line[a][1] == line[b][1]:
            return
        if line[y][0] // MINUTE - line[x][0] // MINUTE <= 1:
            x_is_erp = line[x][1] if line[x][1] is not None else not line[y][1]
            call, erp = (y, x) if x_is_erp else (x, y)
            heapq.heappush(waiting, (line[y][0] - line[x][0], key(call), key(erp), a, b))

    for i in range(len(line) - 1):
        meet(i, i + 1)
    while waiting:
        gap, call_key, calls_id, a, b = heapq.heappop(waiting)
        if after[a] != b or before[b] != a:
            continue
        if a in unsure or b in unsure:
            # From this gap on, the row may have a partner that depends on rows outside.
            for i, end in ((b, left_end),) if b not in unsure else ((a, right_end),) if a not in unsure else ():
                unsure.add(i)
                end[line[i][1]] = i
                meet(before[i], i)
                meet(i, after[i])
            continue
        call, erp = (b, a) if line[a][1] else (a, b)
        if (line[call][2][-1], line[erp][2][-1]) != (call_key, calls_id):
            continue
        yield line[call][0], line[call][2].pop(), line[erp][2].pop(), line[erp][0] - line[call][0], False
        left, right = a if line[a][2] else before[a], b if line[b][2] else after[b]
        if not line[a][2]:
            before[a] = after[a] = None
        if not line[b][2]:
            before[b] = after[b] = None
        after[left], before[right] = right, left
        meet(before[left], left)
        meet(left, right)
        meet(right, after[right])
    for i, (t, is_erp, keys) in enumerate(line):
        for key in keys:
            yield t, None if is_erp else key, key if is_erp else None, None, i in unsure


def _settle(rows: pa.Table) -> pa.RecordBatch:
    """Pair the rows of whole blocks (phone, start, t, call_key, calls_id); rows without a phone are left over.

    Rows more than a minute apart never meet. Most such stretches hold rows of one side only, or one of each,
    and need no heap; the others, and those that reach the edge of their block, go through ``pair_up``.
    """
    phone = rows.column("phone").combine_chunks()
    start, t, call_key, calls_id = (rows.column(c).fill_null(0).to_numpy() for c in ("start", "t", "call_key", "calls_id"))
    is_erp = rows.column("call_key").is_null().to_numpy()
    alone = phone.is_null().to_numpy(zero_copy_only=False)
    minute = t // MINUTE
    first = np.ones(len(t), bool)
    other_phone = pc.fill_null(pc.not_equal(phone[1:], phone[:-1]), True).to_numpy(zero_copy_only=False)
    first[1:] = other_phone | (start[1:] != start[:-1]) | (minute[1:] - minute[:-1] > 1)
    begins = np.flatnonzero(first)
    ends = np.r_[begins[1:], len(t)]
    erp = np.add.reduceat(is_erp.astype(np.int64), begins)
    inside = (minute[begins] > start[begins] // MINUTE) & (minute[ends - 1] < start[begins] // MINUTE + BLOCK - 1)
    one_sided = alone[begins] | (inside & ((erp == 0) | (erp == ends - begins)))
    couple = inside & (erp == 1) & (ends - begins == 2) & ~alone[begins]

    left = np.flatnonzero(np.repeat(one_sided, ends - begins))
    a, b = begins[couple], begins[couple] + 1
    call, logged = np.where(is_erp[a], b, a), np.where(is_erp[a], a, b)
    hard: list[tuple] = []
    for i, j in zip(begins[~one_sided & ~couple].tolist(), ends[~one_sided & ~couple].tolist()):
        own = [(w, None if e else c, k if e else None) for w, e, c, k in zip(*(x[i:j].tolist() for x in (t, is_erp, call_key, calls_id)))]
        number, edge = phone[i].as_py(), int(start[i])
        hard += [(number, *row) for row in pair_up(own, edge, edge + BLOCK * MINUTE)]
    simple = np.r_[left, call]
    single = np.r_[np.ones(len(left), bool), np.zeros(len(call), bool)]
    columns = [
        phone.take(pa.array(simple)),
        pa.array(t[simple]),
        pa.array(call_key[simple], mask=single & is_erp[simple]),
        pa.array(np.r_[calls_id[left], calls_id[logged]], mask=single & ~is_erp[simple]),
        pa.array(np.r_[np.zeros(len(left), np.int64), t[logged] - t[call]], mask=single),
        pa.array(np.zeros(len(simple), bool)),
    ]
    more = zip(*hard) if hard else [()] * len(PAIRED)
    return pa.RecordBatch.from_arrays([pa.concat_arrays([c, pa.array(m, f.type)]) for c, m, f in zip(columns, more, PAIRED)], schema=PAIRED)


def _pair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks come one after the other; the last one of a batch may go on in the next."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        phone, start = batch.column("phone"), batch.column("start").to_numpy()
        same = pc.fill_null(pc.equal(phone, phone[-1]), False).to_numpy(zero_copy_only=False) & (start == start[-1])
        cut = len(same) - int(same[::-1].argmin()) if not same.all() else 0
        if cut or (waiting and (waiting[-1].column("phone")[-1], waiting[-1].column("start")[-1]) != (phone[0], batch.column("start")[0])):
            yield _settle(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        if cut < len(same):
            waiting.append(batch.slice(cut))
    if waiting:
        yield _settle(pa.Table.from_batches(waiting))


def reconcile(calls: DataFrame, erp: DataFrame) -> DataFrame:
    """Each call and ERP row once: in a pair, or left over by one of the two systems.

    ``calls`` has call_key, numa and call_ts; ``erp`` has calls_id, phone and call_datetime. Two rows may pair when
    their numbers are equal but for trailing spaces and their clock minutes differ by one at most. The closest
    pair forms first; ties go to the smallest call_key, then calls_id. Returns call_key, calls_id, status and gap_seconds.
    """
    spark = calls.sparkSession
    ship_package(spark)
    none = F.lit(None).cast("long")
    micros = lambda ts: (wall_seconds(ts) * 1_000_000).cast("long").alias("t")
    tracked = calls.select(F.rtrim("numa").alias("phone"), micros("call_ts"), "call_key", none.alias("calls_id"))
    logged = erp.select(F.rtrim("phone").alias("phone"), micros("call_datetime"), none.alias("call_key"), "calls_id")
    left, shift, done = tracked.unionByName(logged), 0, None
    while True:
        # Rows without a number or a time pair with nothing. They are dealt out by their keys.
        can_pair = F.col("phone").isNotNull() & F.col("t").isNotNull()
        start = F.when(can_pair, F.col("t") - F.pmod(F.col("t") + shift, F.lit(BLOCK * MINUTE))).otherwise(F.coalesce("call_key", "calls_id"))
        dealt = left.select(F.when(can_pair, F.col("phone")).alias("phone"), start.alias("start"), "t", "call_key", "calls_id").repartition("phone", "start")
        ordered = dealt.sortWithinPartitions("phone", "start", "t", F.col("call_key").isNull(), "call_key", "calls_id")
        paired = materialise(ordered.mapInArrow(_pair_blocks, ROWS))
        closed = paired.where("not open").drop("open")
        done = closed if done is None else done.unionByName(closed)
        left, shift = paired.where("open"), BLOCK // 2 * MINUTE - shift
        if left.isEmpty():
            break
    status = F.when(F.col("gap").isNotNull(), "paired").when(F.col("call_key").isNotNull(), "tracking_only").otherwise("erp_only")
    return done.select("call_key", "calls_id", status.alias("status"), (F.col("gap") / 1_000_000).alias("gap_seconds"))
