"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; the small scale and the ``odd`` copy (nulls, repeated rows and
keys) live beside them.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from touchline.plans.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(data_dir(), "odd")


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        # Dates and timestamps compare by their UTC wall-clock text.
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def canonical_rows(rows, columns) -> Counter:
    return Counter(tuple(_canon(r[c]) for c in columns) for r in rows)


def assert_same_rows(spark_df, duck_rows: list[dict], columns=None):
    """Multiset equality of two results, doubles to 6 decimals."""
    columns = columns or spark_df.columns
    got = canonical_rows([r.asDict() for r in spark_df.collect()], columns)
    want = canonical_rows(duck_rows, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
