"""Approximate aggregates for very large histories.

Both use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary), which combine map-side, so memory per group stays bounded however
many rows or distinct values a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.gold import _wage_benchmark_measures, wage_benchmark_rows

# HLL++ relative standard deviation: 2% relative error at 95% needs at most
# 1% (two standard deviations); Spark rounds this to 0.86%.
COVERAGE_RSD = 0.01

# Quantile summary accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_league_coverage(player_rows: DataFrame, rsd: float = COVERAGE_RSD) -> DataFrame:
    """Per tournament, season and league: exact row count and approximate
    distinct players, teams and matches (empty ids excluded)."""
    def distinct(c: str):
        return F.approx_count_distinct(F.when(F.col(c) != "", F.col(c)), rsd).cast("bigint")

    return player_rows.groupBy("tournament_id", "season_id", "league_name").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct("player_id").alias("players"),
        distinct("team_id").alias("teams"),
        distinct("match_id").alias("matches"),
    )


def approx_wage_benchmarks(wages: DataFrame, valuations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Wage benchmarks with quartiles from a bounded quantile summary; the
    counts and means are exact."""
    q = F.percentile_approx(F.col("wage_eur_annual").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return _wage_benchmark_measures(wage_benchmark_rows(wages, valuations), q)
