"""Bounded labelled samples and logistic curves for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> dict[int, list[str]]:
    """At most ``most`` labelled texts for each of the labels 0 and 1, first by a hash of their ids.

    Missing texts, labels and ids teach nothing and are left out.  The ids are
    chosen first, so texts outside the sample are never moved.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return {value: [r.text for r in rows if r.label == value] for value in (0, 1)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn one value into the chance of label 1, by Newton steps with a light penalty."""
    scale = float(np.abs(values).mean()) or 1.0
    x = np.stack([values / scale, np.ones(len(values))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        slope = x.T @ (p - labels) + 1e-3 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope).clip(-5, 5)
    return float(w[0] / scale), float(w[1])
