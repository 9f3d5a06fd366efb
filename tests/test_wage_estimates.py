"""Summaries, calibration and histories of wage estimates, on made-up rows."""

from __future__ import annotations

import datetime as dt

from touchline.operators import wages

DAY, EARLIER = dt.date(2026, 7, 1), dt.date(2026, 6, 1)


def _estimates(spark):
    rows = [
        ("Ann", "Alpha", "L1", 1000.0, 1.0, 1000.0, DAY), ("ann", "ALPHA", "L1", 3000.0, 0.5, 1500.0, EARLIER),
        (" Ann", "Alpha", "L2", 2000.0, 0.3, 601.0, DAY), ("Bo", "Beta", "L3", 500.0, None, 500.0, DAY),
    ]
    return spark.createDataFrame(rows, "player_name string, club_name string, league_name string, raw_predicted_wage_eur_weekly double, "
                                       "league_multiplier double, predicted_wage_eur_weekly double, prediction_date date")


def test_summary_of_one_run(spark):
    assert tuple(wages.prediction_summary(_estimates(spark), "2026-07-01").first()) == (DAY, 3, 1, 700.0)
    assert tuple(wages.prediction_summary(_estimates(spark), "2020-01-01").first()) == (dt.date(2020, 1, 1), 0, 0, None)


def test_multipliers_meet_targets_but_for_top_leagues(spark):
    targets = spark.createDataFrame([("L1", 99.0), ("L2", 26000.0), ("L9", 1.0)], "league_name string, target_annual_eur double")
    leagues = spark.createDataFrame([("17", "L1"), ("54", "L2")], "tournament_id string, league_name string")
    got = wages.calibrate_multipliers(_estimates(spark), targets, leagues, "2026-07-01")
    assert sorted(map(tuple, got.collect())) == [("L1", 1.0), ("L2", 0.25)]


def test_history_ignores_case_but_not_spaces(spark):
    got = wages.wage_estimate_history(_estimates(spark), "ANN", "alpha").collect()
    assert [r.prediction_date for r in got] == [EARLIER, DAY]
