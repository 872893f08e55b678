"""Quality scores from how well good and bad example texts help to compress a text.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text is compressed with each, block by block so that the
dictionary rather than the text itself explains every part. The difference of
the two sizes, divided by their sum, is small for text like the bad examples
and large for text like the good ones; a logistic curve fitted to labelled
texts that the dictionaries have not seen turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtrail.llm.labelled import fit_logistic, labelled_sample, logistic
from dialtrail.session import ship_package

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 112_640


@dataclass
class QualityModel:
    """Dictionaries for bad and good text, and the calibration curve."""

    bad: bytes
    good: bytes
    curve: np.ndarray
    _tools: tuple = field(default=(), repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {"bad": self.bad, "good": self.good, "curve": self.curve, "_tools": ()}

    def preference(self, text: str | None) -> float:
        """Normalised size difference: positive when the good dictionary compresses better."""
        if not self._tools:
            self._tools = tuple(map(_compressor, (self.bad, self.good)))
        data = (text or "").encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)] or [b""]
        bad, good = (sum(len(tool.compress(b)) for b in blocks) for tool in self._tools)
        return (bad - good) / (bad + good)

    def score(self, texts) -> np.ndarray:
        """Probability that each text is good (null and empty texts: as for no text)."""
        return logistic(np.array([self.preference(t) for t in texts], float) * self.curve[0] + self.curve[1])


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(level=3, **plain)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, **plain)


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary from the texts' blocks; none (empty) when there are too few to build one."""
    blocks = [t[i : i + BLOCK_BYTES] for t in map(str.encode, texts) for i in range(0, len(t), BLOCK_BYTES)]
    order = np.random.default_rng(7).permutation(len(blocks))
    blocks = [blocks[i] for i in order]
    size = min(DICTIONARY_BYTES, sum(map(len, blocks)) // 4)
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes() if size >= 1024 else b""
    except zstandard.ZstdError:
        return b""


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 48_000_000) -> QualityModel:
    """Fit on a sample of at most ``max_rows`` labelled texts a class and ``max_bytes`` in all.

    Half of each class builds the dictionaries, the other half the curve.
    """
    sample = labelled_sample(documents, labels, "quality", max_rows, max_bytes)
    if not sample.texts:
        return QualityModel(b"", b"", np.zeros(2))
    turn = np.zeros(len(sample.labels), int)
    for value in (0, 1):
        own = np.flatnonzero(sample.labels == value)
        turn[own] = np.arange(len(own)) % 2
    part = lambda value: [t for t, y, k in zip(sample.texts, sample.labels, turn) if y == value and k == 0]
    model = QualityModel(_dictionary(part(0)), _dictionary(part(1)), np.array([1.0, 0.0]))
    rest = np.flatnonzero(turn == 1) if (turn == 1).any() else np.arange(len(turn))
    seen = np.array([model.preference(sample.texts[i]) for i in rest])
    model.curve = fit_logistic(seen, sample.labels[rest], sample.weights[rest])
    return model


def quality_score(documents: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The column of quality scores (0 to 1) of the whole texts in ``text``.

    Nulls and empty texts get the score of an empty text; every row gets a score.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(batch))

    return score(documents[text])
