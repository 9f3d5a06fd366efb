"""Exact quartiles from counts, against Spark's own percentile."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from touchline.operators import gold


def test_quartiles_equal_percentile(spark):
    # Invented wages with repeats, a missing one and a group of a single player.
    rng = random.Random(3)
    rows = [("L", rng.choice(["ATT", "MID"]), 1, f"P{i}", "C", float(rng.choice([5, 7, 7.5, 100, 1000]) * rng.randint(1, 3))) for i in range(301)]
    rows += [("L", "GK", 1, "Solo", "C", 12.0), ("L", "ATT", 1, "None", "C", None), (None, "ATT", 1, "X", "C", 1.0)]
    wages = spark.createDataFrame(rows, "league_name string, position_group string, league_tier long, player_name string, club_name string, wage_eur_annual double")
    values = spark.createDataFrame([("p1 ", "c", 100), ("P1", "C", 300), ("Solo", "C", 50)], "name string, club_name string, market_value_eur long")
    got = gold.wage_benchmarks(wages, values)
    exact = F.percentile("wage_eur_annual", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    want = gold._wage_benchmark_measures(gold.wage_benchmark_rows(wages, values), exact)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 3
