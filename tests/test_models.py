"""Learned jobs: the wage regression equals ordinary least squares, the
imputation keeps observed values, k-means recovers planted clusters and
every player goes to its nearest centroid."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from touchline.operators import wages
from touchline.plans import build


@pytest.fixture(scope="module")
def mid_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_wage_model_matches_least_squares(spark, mid_root):
    split = build.split_training_set(spark, mid_root).cache()
    model = wages.fit_wage_model(split)
    train = [r for r in split.collect() if r.split == "train"]
    groups = sorted({r.position_group for r in train})
    x = np.array([[1.0, r.ln_value] + [1.0 if r.position_group == g else 0.0 for g in groups[:-1]] for r in train])
    y = np.array([r.ln_wage for r in train])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ beta
    ours = np.array([
        model.intercept + model.slope * r.ln_value + model.group_effects.get(r.position_group, 0.0) for r in train
    ])
    assert np.allclose(ours, fitted, rtol=1e-6, atol=1e-6)
    assert abs(model.slope - beta[1]) <= 1e-6 * max(1.0, abs(beta[1]))
    holdout = split.filter("split = 'holdout'").count()
    assert 0 < holdout < split.count()


def _points(spark, centres, sizes):
    """Distinct points around planted centres, for the passes of k-means."""
    rnd = random.Random(3)
    rows = [("CB", [v + rnd.gauss(0, 0.1) for v in c], 1 + i % 2) for c, n in zip(centres, sizes) for i in range(n)]
    return spark.createDataFrame(rows, "position_group string, x array<double>, w bigint")
