"""Hard negatives, against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<int>, rank string"


def plain_negatives(rows):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] for r in rows])
    vectors = np.array([r[2] for r in rows])
    found = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if j != a and labels[j] == labels[a]][:5]:
            inside = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found += [(ids[a], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(inside[:3])]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 30, (6, 20))
    vectors = np.floor(centres[rng.integers(0, 6, 400)] + rng.normal(0, 15, (400, 20))).astype(int)
    vectors[50:120] = vectors[50]  # many equal vectors
    vectors[7] = 0
    labels = np.where(rng.random(400) < 0.4, 1, rng.integers(0, 5, 400))
    labels[30] = 99  # the only one of its label
    return [(i, int(label), v.tolist(), "x") for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]


def mined(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())


def test_mining_equals_all_pairs(spark, rows):
    odd = [(1000, None, rows[0][2], "x"), (1010, 1, None, "x"), (1020, 1, [None] * 20, "x"), (None, 1, rows[0][2], "x"), rows[5]]
    assert mined(spark, rows + odd) == plain_negatives(rows)


def test_small_blocks_give_the_same(spark, rows, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS", 7)
    monkeypatch.setattr(mining, "ROWS", 60)
    assert mined(spark, rows) == plain_negatives(rows)


def test_empty_table(spark):
    assert mined(spark, []) == []


def test_index_finds_every_match():
    rng = np.random.default_rng(1)
    anchors, rows = rng.integers(-50, 50, (9, 30)), rng.integers(-50, 50, (200, 30)) * (rng.random((200, 1)) ** 3 * 2)
    rows = np.floor(rows).astype(int)
    scores = anchors @ rows.T
    thresholds = np.quantile(scores, 0.9, axis=1)
    for i, (near, found) in enumerate(mining.matches(anchors, thresholds, rows)):
        assert near.tolist() == np.flatnonzero(scores[i] >= thresholds[i]).tolist()
        assert found.tolist() == scores[i][near].tolist()
