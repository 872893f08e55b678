"""Bounded labelled samples and score calibration for the text classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds`` (a null id: as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


@dataclass
class Sample:
    """Labelled texts; ``weights`` restore the class shares of all labelled rows."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int) -> Sample:
    """At most ``max_rows`` texts for each class of the 0/1 column ``label``, ``max_bytes`` in all.

    Ids are drawn by hash, so the sample is the same in every run and spread over
    all sources. Rows without a label, an id or a text are passed over. Only the
    sample reaches the driver.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)")
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [
        row
        for value in (0, 1)
        for row in known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).collect()
    ]
    if not picked:
        return Sample([], np.zeros(0, int), np.zeros(0))
    ids = documents.sparkSession.createDataFrame(picked, known.schema).dropDuplicates(["doc_id"])
    rows = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(ids), "doc_id")
    texts, found, size = [], [], 0
    for row in rows.select("text", "label").toLocalIterator():
        size += len(row["text"])
        if size > max_bytes:
            break
        texts.append(row["text"])
        found.append(row["label"])
    found = np.array(found, int)
    shares = np.bincount(found, minlength=2)
    weights = np.array([totals.get(v, 0) / max(1, shares[v]) for v in (0, 1)])
    return Sample(texts, found, weights[found] / max(weights.max(), 1e-9))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 50) -> np.ndarray:
    """Slope(s) and intercept of a logistic curve through the labelled features.

    With one class only, the curve is flat at that class's smoothed share.
    """
    x = np.column_stack([features, np.ones(len(labels))])
    beta = np.zeros(x.shape[1])
    ridge = 1e-6 * np.eye(x.shape[1])
    if len(set(labels.tolist())) < 2:
        beta[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        return beta
    for _ in range(steps):
        p = logistic(x @ beta)
        slope = x.T @ (weights * (labels - p)) - ridge @ beta
        change = np.linalg.solve((x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, slope)
        beta = beta + np.clip(change, -20, 20)
        if np.abs(change).max() < 1e-8:
            break
    return beta


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))
