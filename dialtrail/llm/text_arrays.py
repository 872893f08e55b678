"""Arrow string columns as flat numpy arrays, with vectorised word and window hashes.

Texts of a batch are handled as one byte array with document offsets, so
hashing costs a few array passes instead of a Python call for each word. All
hashes are 64 bits wide and depend on the bytes alone, so every executor gives
the same value for the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
"""Texts are handled in runs of about this many bytes; a longer text is a run of its own. Work on a run needs about forty times its size."""

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240611)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the offsets of each text in them."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes together."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least ``n`` - 1, modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1024), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps)
    return have


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes; differences give the hash of any stretch."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_STEP, len(data))[: len(data)], out=out[1:])
    return out


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end (exclusive), wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_STEP_INVERSE, len(sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word (A-Z only; ASCII white space divides) and word offsets of each text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[firsts] = solid[firsts]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[lasts] = solid[lasts]
    starts = np.flatnonzero(begins)
    hashes = stretch_hashes(prefix_sums(_LOWER[data]), starts, np.flatnonzero(ends) + 1)
    return hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words, sorted within each text, and their offsets.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    counts = np.diff(offsets)
    owners = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - offsets[owners]
    out = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        within = place + k < counts[owners]
        moved = np.zeros_like(hashes)
        moved[: len(hashes) - k] = hashes[k:] if k else hashes
        out = mix(out + np.where(within, moved, np.uint64(0))) if k else mix(moved)
    keep = (place + size <= counts[owners]) | (place == 0)
    owners, out = owners[keep], out[keep]
    order = np.lexsort((out, owners))
    owners, out = owners[order], out[order]
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (owners[1:] != owners[:-1])
    owners, out = owners[fresh], out[fresh]
    return out, np.searchsorted(owners, np.arange(len(counts) + 1))
