"""Toxicity scores from two class-conditional Kneser-Ney models of spelling.

Words are modelled letter by letter. Each class (toxic, ordinary) has its own
discounted counts of the longest letter sequences, taken over the documents
that hold a word; what the discount frees is spread by a lower-order
Kneser-Ney model whose continuation counts come from both classes together.
A rare expression thus gets nearly the same probability from both, and only
expressions that one class uses again and again speak for it.

Because both models fall back to the same shared model, its probability
cancels wherever neither class has seen a sequence. What is left of the
comparison is one log ratio for each seen sequence and one for each seen
context, which is all that the executors need.

The two log-likelihoods are compared after dividing by length, once over the
whole text and once over its ``TELLING_WORDS`` most telling distinct words, so
a few insults count the same in a long text as in a short one. A logistic
curve turns both differences into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtrail.llm.labelled import fit_logistic, labelled_sample, logistic
from dialtrail.llm.text_arrays import prefix_sums, stretch_hashes
from dialtrail.session import ship_package

ORDER = 7
CLASS_DISCOUNT = 3.0
SHARED_DISCOUNT = 0.75
TELLING_WORDS = 3
MEMORY_WORDS = 500_000
BATCH = 500
"""Texts that are scored at once."""

_LETTERS = bytes(
    32 if c < 128 and not chr(c).isalnum() else c + 32 if 65 <= c <= 90 else c for c in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words (A-Z); ASCII signs and white space divide them."""
    return (text or "").encode().translate(_LETTERS).split()


def _sequences(words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter of the words and the end of each: sequence, context and word number.

    A sequence holds at most ``order`` bytes and never reaches past the word's start.
    """
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    gaps = np.flatnonzero(data == 32).astype(np.int32)
    at = np.arange(1, len(data), dtype=np.int32)
    owner = np.cumsum(data == 32, dtype=np.int32)[:-1] - 1
    start = np.maximum(gaps[owner], at - order + 1)
    sums = prefix_sums(data)
    return stretch_hashes(sums, start, at + 1), stretch_hashes(sums, start, at), owner


class _Counts:
    """Discounted counts of sequences and, by context, what the discount frees."""

    def __init__(self, sequences: np.ndarray, contexts: np.ndarray, counts: np.ndarray, discount: float):
        self.keys, first, place = np.unique(sequences, return_index=True, return_inverse=True)
        total = np.bincount(place, counts, len(self.keys))
        self.contexts, owner = np.unique(contexts[first], return_inverse=True)
        mass = np.bincount(owner, total, len(self.contexts))
        self.freed = np.bincount(owner, np.minimum(total, discount), len(self.contexts)) / mass
        self.share = np.maximum(total - discount, 0) / mass[owner]

    def probability(self, sequences: np.ndarray, contexts: np.ndarray, below: np.ndarray) -> np.ndarray:
        return find(self.keys, self.share, sequences, 0.0) + find(self.contexts, self.freed, contexts, 1.0) * below


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """Values of the wanted keys in a sorted key array."""
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


@dataclass
class ToxicityModel:
    """Log ratios (toxic to ordinary) of seen sequences and contexts, and the calibration curve."""

    keys: np.ndarray
    ratios: np.ndarray
    curve: np.ndarray
    _known: dict = field(default_factory=dict, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {"keys": self.keys, "ratios": self.ratios, "curve": self.curve, "_known": {}}

    def _learn(self, words: list[bytes]) -> None:
        sequences, contexts, owner = _sequences(words, ORDER)
        ratio = find(self.keys, self.ratios, sequences, np.nan)
        fresh = np.isnan(ratio)
        ratio[fresh] = find(self.keys, self.ratios, ~contexts[fresh], 0.0)
        self._known.update(zip(words, np.bincount(owner, ratio, len(words)).tolist()))

    def evidence(self, texts) -> np.ndarray:
        """Log ratio per word of each text: over all words, and over the most telling ones (no words: 0)."""
        split = [split_words(t) for t in texts]
        if len(self._known) > MEMORY_WORDS:
            self._known.clear()
        if new := [w for w in set().union(*split) if w not in self._known]:
            self._learn(new)
        out = np.zeros((len(split), 2))
        for i, words in enumerate(split):
            if words:
                out[i, 0] = sum(map(self._known.__getitem__, words)) / len(words)
                out[i, 1] = sum(nlargest(TELLING_WORDS, map(self._known.__getitem__, set(words)))) / TELLING_WORDS
        return out

    def score(self, texts) -> np.ndarray:
        """Probability that each text is toxic (null and empty texts: as for no words)."""
        return logistic(self.evidence(texts) @ self.curve[:-1] + self.curve[-1])


def train(texts: list[str], labels: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Fit both models on half of each class and the curve on the other half."""
    turn = np.zeros(len(labels), int)
    for value in (0, 1):
        own = np.flatnonzero(labels == value)
        turn[own] = np.arange(len(own)) % 2
    model = _spelling([(t, y) for t, y, k in zip(texts, labels, turn) if k == 0])
    rest = np.flatnonzero(turn == 1) if (turn == 1).any() else np.arange(len(turn))
    evidence = np.concatenate([model.evidence([texts[i] for i in rest[at : at + BATCH]]) for at in range(0, len(rest), BATCH)])
    curve = fit_logistic(evidence, labels[rest], weights[rest])
    # One model at a time is in memory.
    del model
    final = _spelling(list(zip(texts, labels)))
    final.curve = curve
    return final


def _spelling(rows: list[tuple[str, int]]) -> ToxicityModel:
    used: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in dict(rows).items():
        used[label].update(set(split_words(text)))
    words = sorted(set(used[0]) | set(used[1]))
    if not words:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([0.0, 1.0, 0.0]))
    used_in = [np.array([counts[w] for w in words], np.float32) for counts in used]
    del used
    keys, kinds = np.unique(_sequences(words, ORDER)[0], return_index=True)
    shared = np.full(len(kinds), 1 / 256)
    # Each order is built, used and dropped before the next one.
    for order in range(1, ORDER):
        _, longer = np.unique(_sequences(words, order + 1)[0], return_index=True)
        found, before, _ = _sequences(words, order)
        counts = _Counts(found[longer], before[longer], np.ones(len(longer)), SHARED_DISCOUNT)
        shared = counts.probability(found[kinds], before[kinds], shared)
        del longer, found, before, counts
    sequences, contexts, owner = _sequences(words, ORDER)
    classes = []
    for counts in used_in:
        n = counts[owner]
        classes.append(_Counts(sequences[n > 0], contexts[n > 0], n[n > 0], CLASS_DISCOUNT))
    ordinary, toxic = (c.probability(keys, contexts[kinds], shared) for c in classes)
    seen = np.unique(contexts)
    freed = [find(c.contexts, c.freed, seen, 1.0) for c in classes]
    keys, ratios = np.concatenate([keys, ~seen]), np.log(np.concatenate([toxic / ordinary, freed[1] / freed[0]]))
    order = np.argsort(keys)
    return ToxicityModel(keys[order], ratios[order].astype(np.float32), np.array([0.0, 1.0, 0.0]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 48_000_000) -> ToxicityModel:
    """Fit on a sample of at most ``max_rows`` labelled texts a class and ``max_bytes`` in all."""
    sample = labelled_sample(documents, labels, "toxic", max_rows, max_bytes)
    if not sample.texts:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(3))
    return train(sample.texts, sample.labels, sample.weights)


def toxicity_score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The column of toxicity scores (0 to 1) of the whole texts in ``text``.

    Nulls and empty texts get the score of a text without words; every row gets a score.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [shared.value.score(batch.iloc[i : i + BATCH]) for i in range(0, len(batch), BATCH)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(documents[text])
