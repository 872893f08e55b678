"""Personal data in texts: exact patterns, and a trained tagger for what they miss.

The patterns find mail addresses, IPv4 addresses, payment card and phone numbers.
A character-level tagger (``dialtrail.llm.tagger``), trained on labelled spans,
adds what patterns do not describe, such as credentials in running text. It reads
every letter of every text, in overlapping windows; where windows overlap, their tag
scores are blended with more weight on the middle of each, and one best path over
the whole text gives spans that no window border can cut.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dialtrail.llm.tagger import best_paths, emissions, fit
from dialtrail.session import ship_package

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[int, int, int]
"""Start, kind (a place in ``KINDS``) and end, in code points."""

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"""(?i)\b(?:token|secret|password|api_?key)\s*[=:]\s*["']?([A-Za-z0-9_+/-]{16,})""")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def valid(kind: int, found: str) -> bool:
    """Whether a match has the numbers its kind asks for; mail addresses and credentials have none."""
    digits = "".join(c for c in found if "0" <= c <= "9")
    if KINDS[kind] == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return KINDS[kind] != "phone" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Mail addresses, IPv4 addresses, card and phone numbers by pattern, each kind leftmost first."""
    numbers = ((1, _IP), (2, _CARD), (3, _PHONE)) if any(digit in text for digit in "0123456789") else ()
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if local else None
        free = match.end() if match else at + 1
        if match:
            found.append((at - local, 0, free))
        at = text.find("@", free)
    for kind, pattern in numbers:
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(kind, m.group())]
    return sorted(found)


def labelled_spans(text: str) -> list[Span]:
    """Training labels: the patterns' spans and the values of named credentials."""
    return sorted(pattern_spans(text) + [(m.start(1), 4, m.end(1)) for m in _SECRET.finditer(text)])


SHORTEST = 6
"""The tagger's spans below this length are noise."""
WINDOW = 96
"""Letters in a window of the training texts; such windows begin every ``STRIDE`` letters."""
STRIDE = 48
"""Letters that two neighbouring windows share."""
LONGEST = 4 * WINDOW
"""Texts are read in windows of this length, the last one of each text as short as a multiple of ``WINDOW`` allows."""
GROUP_LETTERS = 1 << 19
"""Texts of about so many letters are read together, at most ``BATCH`` windows at a time."""
BATCH = 600
"""The matrix library multiplies small matrices in a faster way, which wider batches miss."""
_RISE = (np.arange(1, STRIDE + 1) / (STRIDE + 1)).astype(np.float32)
TAGS = 1 + 2 * len(KINDS)
"""Outside, then begin and inside for each kind."""

_CODES = np.zeros(129, np.int64)
for _c in range(128):
    _s = chr(_c)
    _CODES[_c] = 1 + (
        0 if _s.isdigit() else 1 if _s in "abcdef" else 2 if _s in "ABCDEF" else 3 if _s.islower() else 4 if _s.isupper()
        else 5 if _s.isspace() else 6 + "@.-+()=:\"'_%/".find(_s) if _s in "@.-+()=:\"'_%/" else 19
    )
_CODES[128] = 21
N_CODES = 22


def codes_of(text: str) -> np.ndarray:
    return _CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128)]


def _windows(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    spots = starts[:, None] + np.arange(WINDOW)
    return np.where(spots < len(codes), codes[np.minimum(spots, len(codes) - 1)], 0)


def reading_windows(letters: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the windows that cover a text; each shares ``STRIDE`` letters with the next."""
    starts = np.arange(0, max(letters - STRIDE, 1), LONGEST - STRIDE)
    return starts, np.minimum(LONGEST, -(-(letters - starts) // WINDOW) * WINDOW)


def possible_spans(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Where the best path can have a tag other than outside.

    A span is in the best path only if its tags gain more than all-outside would. The gain is bounded by the best
    tag of every letter and the best move; letters in no stretch with a gain by these bounds are outside for certain.
    """
    best = scores[:, 1].copy()
    for tag in range(2, scores.shape[1]):
        np.maximum(best, scores[:, tag], out=best)
    move = float(moves.max() - moves[0, 0])
    sums = np.concatenate([[0.0], np.cumsum(best - scores[:, 0] + move, dtype=float)])
    highest = np.maximum.accumulate(sums[:0:-1])[::-1]
    return highest - np.minimum.accumulate(sums[:-1]) >= -abs(move) - 0.01


def blend(total: np.ndarray, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, follows: np.ndarray, goes_on: np.ndarray) -> None:
    """Add the values (step, tag, window) of windows to those of the letters, in blocks of ``STRIDE``.

    Where a window follows another one or goes on in one, the two share a block, and each counts more towards its own middle.
    """
    for k in range(int(sizes.max(initial=0)) // STRIDE):
        count = np.count_nonzero(sizes > k * STRIDE)
        part = values[k * STRIDE : (k + 1) * STRIDE, :, :count].transpose(2, 0, 1).copy()
        if k == 0:
            part[follows] *= _RISE[:, None]
        part[(sizes[:count] == (k + 1) * STRIDE) & goes_on[:count]] *= _RISE[::-1, None]
        total[starts[:count] // STRIDE + k] += part


@dataclass
class Tagger:
    """Trained weights; ``tag`` finds spans in many texts at once."""

    weights: dict | None

    def tag(self, texts: list[str]) -> list[list[Span]]:
        out: list[list[Span]] = [[] for _ in texts]
        if self.weights is None:
            return out
        waiting, size = [], 0
        for i, text in enumerate(texts):
            if text:
                waiting.append(i)
                size += len(text)
            if waiting and (size >= GROUP_LETTERS or i == len(texts) - 1):
                for k, spans in zip(waiting, self._read([codes_of(texts[k]) for k in waiting])):
                    out[k] = spans
                waiting, size = [], 0
        return out

    def _read(self, texts: list[np.ndarray]) -> list[list[Span]]:
        """The spans of texts given as codes.

        Every window is scored. Of most letters only the best gain over the outside tag is then needed, as blended gains
        are never below the gains of blended scores; scores are blended in windows where these leave a span possible.
        """
        windows = [reading_windows(len(codes)) for codes in texts]
        begins = np.cumsum([0] + [int(starts[-1] + sizes[-1]) for starts, sizes in windows])
        codes = np.zeros(begins[-1] + LONGEST, np.int8)
        for begin, own in zip(begins, texts):
            codes[begin : begin + len(own)] = own
        starts, sizes = np.concatenate([b + s for b, (s, _) in zip(begins, windows)]), np.concatenate([s for _, s in windows])
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        edges = ~np.isin(starts, begins), ~np.isin(starts + sizes, begins)
        gains, read = np.zeros((begins[-1] // STRIDE, STRIDE, 2), np.float32), []
        for own in np.array_split(np.arange(len(order)), -(-len(order) // BATCH)):
            letters = np.lib.stride_tricks.sliding_window_view(codes, sizes[own[0]])[starts[own]]
            found = emissions(self.weights, letters.T.astype(np.int64), sizes[own])
            blend(gains[:, :, 1:], found[:, 1:].max(1, keepdims=True) - found[:, :1], starts[own], sizes[own], *(e[own] for e in edges))
            read.append((own, found))
        possible = possible_spans(gains.reshape(-1, 2), self.weights["moves"])
        before = np.concatenate([[0], np.cumsum(possible)])
        scores = np.zeros((*gains.shape[:2], TAGS), np.float32)
        for own, found in read:
            needed = before[starts[own] + sizes[own]] > before[starts[own]]
            own = own[needed]
            blend(scores, found[:, :, needed], starts[own], sizes[own], *(e[own] for e in edges))
        return self._decode(scores.reshape(-1, TAGS), begins, [len(own) for own in texts], possible)

    def _decode(self, scores: np.ndarray, begins: np.ndarray, letters: list[int], possible: np.ndarray | None = None) -> list[list[Span]]:
        """The spans of each text's best path, which is sought only where it can leave the outside tag."""
        out, runs = [[] for _ in letters], []
        if possible is None:
            possible = possible_spans(scores, self.weights["moves"])
        for i, (begin, size) in enumerate(zip(begins.tolist(), letters)):
            own = possible[begin : begin + size]
            edges = np.flatnonzero(np.diff(np.r_[False, own, False])) if own.any() else np.array([], int)
            runs += [(i, begin, max(first - 1, 0), min(last + 1, size), first > 0, last < size) for first, last in edges.reshape(-1, 2).tolist()]
        if not runs:
            return out
        _, base, first, last, opened, closed = np.array(runs).T
        sizes = last - first
        at = np.cumsum(sizes) - sizes
        own = scores[np.repeat(base + first - at, sizes) + np.arange(sizes.sum())]
        # The letters beside a run are outside.
        own[np.r_[at[opened > 0], (at + sizes - 1)[closed > 0]], 1:] = -1e6
        path = best_paths(own, at, sizes, self.weights["moves"])
        for (i, _, first, last, *_), start in zip(runs, at.tolist()):
            out[i] += [(s + first, k, e + first) for s, k, e in spans_of(path[start : start + last - first])]
        return out


def spans_of(path: np.ndarray) -> list[Span]:
    """Spans of a tag path: each begins with its begin tag and goes on through its inside tags."""
    found = []
    for start in np.flatnonzero((path > 0) & (path % 2 == 1)).tolist():
        end = start + 1
        while end < len(path) and path[end] == path[start] + 1:
            end += 1
        found.append((start, (int(path[start]) - 1) // 2, end))
    return found


def train_tagger(texts: list[str], spans: list[list[Span]]) -> Tagger:
    """Train on windows of labelled texts; without any labelled span there is no tagger.

    All windows with a digit, an at sign or a labelled letter are used, and half as many others, evenly drawn.
    """
    rows, tags = [], []
    for text, own in zip(texts, spans):
        codes = codes_of(text)
        labels = np.zeros(len(codes) + WINDOW, np.int64)
        for start, kind, end in own:
            labels[start:end] = 2 + 2 * kind
            labels[start] = 1 + 2 * kind
        if len(codes):
            starts = np.arange(0, max(len(codes) - STRIDE, 1), STRIDE)
            rows.append(_windows(codes, starts).astype(np.int8))
            tags.append(labels[starts[:, None] + np.arange(WINDOW)].astype(np.int8))
    if not rows or not any(spans):
        return Tagger(None)
    rows, tags = np.concatenate(rows), np.concatenate(tags)
    telling = ((rows == 1) | (rows == 7) | (tags > 0)).any(1)
    plain = np.flatnonzero(~telling)
    plain = plain[np.linspace(0, len(plain) - 1, min(len(plain), telling.sum() // 2)).astype(int)]
    used = np.r_[np.flatnonzero(telling), plain]
    weights = fit(rows[used].astype(np.int64), tags[used].astype(np.int64), N_CODES, TAGS)
    inside = np.arange(2, TAGS, 2)
    before = np.arange(TAGS)[:, None]
    weights["moves"][:, inside] += np.where((before == inside) | (before == inside - 1), 0, -1e4).astype(np.float32)
    return Tagger(weights)


_SMALL = "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = (_SMALL, _SMALL + _SMALL.upper(), _SMALL.upper(), "0123456789abcdef", _SMALL + _SMALL.upper() + "0123456789_-+/")


def practice_texts(texts: list[str], count: int = 1000) -> list[str]:
    """Short pieces of ``texts`` with a made-up credential in each, of letters alone in most.

    A corpus may hold credentials of one form only; these teach the tagger the others.
    """
    rng, out = random.Random(11), []
    for text in (texts[k % len(texts)] for k in range(count if texts else 0)):
        value = "".join(rng.choices(rng.choice(_ALPHABETS), k=rng.randint(16, 40)))
        quote = rng.choice(["", "'", '"'])
        name = rng.choice(["token", "secret", "password", "api_key", "apikey", "Password", "TOKEN"])
        named = f" {name}{rng.choice(['=', ' = ', ': ', ':'])}{quote}{value}{quote} "
        room = 2 * WINDOW - len(named)
        start = rng.randrange(max(len(text) - room, 1))
        around = text[start : start + room]
        cut = rng.randrange(len(around) + 1)
        out.append(around[:cut] + named + around[cut:])
    return out


def training_ids(documents: DataFrame, max_rows: int, max_letters: int) -> list[Row]:
    """The ids of at most ``max_rows`` documents in the order of their hashes, those with a digit or an at sign first.

    In a large table, documents with low hashes are looked through first. If enough of them have such a sign, no other
    document can come before those.
    """
    order, telling = F.xxhash64("doc_id"), F.col("text").rlike("[0-9@]")
    usable = F.length("text").between(1, max_letters) & F.col("doc_id").isNotNull()
    share = 16 * max_rows / max(documents.count(), 1)
    if share < 0.5:
        low = documents.filter(order < int((share - 0.5) * 2**64)).filter(usable).filter(telling)
        ids = low.select("doc_id").orderBy(order, "doc_id").limit(max_rows).collect()
        if len(ids) == max_rows:
            return ids
    return documents.filter(usable).select("doc_id").orderBy(~telling, order, "doc_id").limit(max_rows).collect()


def fit_tagger(documents: DataFrame, max_rows: int = 1500, max_letters: int = 20_000) -> Tagger:
    """Train on at most ``max_rows`` documents, drawn by hash, those that hold a digit or an at sign first.

    Training texts longer than ``max_letters`` are passed over; they are still searched.
    """
    ids = training_ids(documents, max_rows, max_letters)
    if not ids:
        return Tagger(None)
    picked = documents.sparkSession.createDataFrame(ids, documents.select("doc_id").schema).distinct()
    rows = documents.join(F.broadcast(picked), "doc_id").filter(F.length("text").between(1, max_letters)).select("text").limit(max_rows).collect()
    texts = sorted(r["text"] for r in rows)
    texts += practice_texts(texts)
    return train_tagger(texts, [labelled_spans(t) for t in texts])


def all_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int, bool]]]:
    """Pattern spans (marked True), and the tagger's valid spans that touch none of them."""
    out = []
    for text, more in zip(texts, tagger.tag(texts)):
        base = pattern_spans(text)
        taken = np.zeros(len(text) + 1 if more else 0, np.int64)
        for start, _, end in base if more else ():
            taken[start + 1 : end + 1] = 1
        taken = np.cumsum(taken)
        free = [x for x in more if x[2] - x[0] >= SHORTEST and taken[x[2]] == taken[x[0]]]
        added = [(s, k, e, False) for s, k, e in free if valid(k, text[s:e])]
        out.append(sorted([(s, k, e, True) for s, k, e in base] + added))
    return out


SPAN_TYPE = "array<struct<kind: string, start: int, end: int, pattern: boolean>>"


def personal_spans(documents: DataFrame, tagger: Tagger, text: str = "text") -> Column:
    """The column of spans in ``text``, by start and then kind; null and empty texts have none."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))

    @F.arrow_udf(SPAN_TYPE)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = all_spans(batch.fill_null("").to_pylist(), shared.value)
            yield pa.array([[{"kind": KINDS[k], "start": s, "end": e, "pattern": p} for s, k, e, p in own] for own in found], kind)

    return spans(documents[text])


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans by the first's."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(kept, F.lit("<"), span["kind"], F.lit(">"))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["done"], mark).alias("done"))

    finish = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, finish)).otherwise(text)
