"""Scouting rules at their boundaries."""

from __future__ import annotations

import datetime as dt

from touchline.operators import scouting

AS_OF = "2026-08-01"


def _scouting_rows(spark, rows):
    schema = ("player_id string, team_name string, tournament_id string, season_id string, "
              "wage_eur_annual bigint, market_value_eur bigint, age bigint, contract_expiry date")
    return spark.createDataFrame(rows, schema)


def test_financial_fit_thresholds(spark):
    day = dt.date(2026, 8, 1)
    rows = [
        ("a", "t", "1", "1", None, None, None, None),                    # all unknown
        ("b", "t", "1", "1", 99999, 299999, 20, day + dt.timedelta(days=180)),   # 6 months: free
        ("c", "t", "1", "1", 100000, 300000, 21, day + dt.timedelta(days=181)),  # just over 6: expiring
        ("d", "t", "1", "1", 249999, 999999, 23, day + dt.timedelta(days=391)),  # over 13: by value
        ("e", "t", "1", "1", 250000, 1000000, 24, None),
        ("f", "t", "1", "1", 499999, 2999999, 27, None),
        ("g", "t", "1", "1", 500000, 3000000, 31, None),
        ("h", "t", "1", "1", 50000, 0, 28, day - dt.timedelta(days=45)),     # expired: free
    ]
    got = {r.player_id: r for r in scouting.financial_fit(_scouting_rows(spark, rows), AS_OF).collect()}
    assert (got["a"].wage_tier, got["a"].route, got["a"].age_profile, got["a"].verdict) == ("unknown", "unknown", "unknown", "amber")
    assert (got["b"].wage_tier, got["b"].route, got["b"].age_profile, got["b"].verdict) == ("very_affordable", "free", "youth", "green")
    assert (got["c"].wage_tier, got["c"].route, got["c"].age_profile) == ("affordable", "expiring", "young")
    assert (got["d"].wage_tier, got["d"].route, got["d"].verdict) == ("affordable", "loan_or_buy", "green")
    assert (got["e"].wage_tier, got["e"].route, got["e"].age_profile, got["e"].verdict) == ("costly", "loan", "prime", "amber")
    assert (got["f"].route, got["f"].age_profile) == ("loan", "prime")
    assert (got["g"].wage_tier, got["g"].route, got["g"].age_profile, got["g"].verdict) == ("out_of_budget", "fee_required", "veteran", "red")
    assert (got["h"].route, got["h"].age_profile, got["h"].months_left) == ("free", "experienced", -2.0)
    assert got["b"].months_left == 6.0 and got["a"].months_left is None


def test_fit_scores_parts(spark):
    ps = spark.createDataFrame([
        ("p1", "t", "L", "standard", "17", "1", "n1", "F", 0.5, 0.5, 7.0, 3000),
        ("p2", "t", "L", "standard", "999", "1", "n2", "M", None, None, 0.0, None),
        ("p3", "t", "L", "standard", "8", "1", "n3", "D", 0.0, 0.0, 5.0, 1000),
    ], "player_id string, team_name string, league_name string, dataset_source string, tournament_id string, "
       "season_id string, player_name string, position string, goals_p90 double, assists_p90 double, "
       "avg_rating double, total_minutes bigint")
    leagues = spark.createDataFrame([("17", 3.0), ("8", 2.5)], "tournament_id string, league_quality double")
    got = {r.player_id: r for r in scouting.fit_scores(ps, leagues).collect()}
    # need 3 + output min(3 + 0.5, 4) + league min(4, 2) + experience 1, capped at 10
    assert (got["p1"].need, got["p1"].output, got["p1"].league, got["p1"].experience, got["p1"].fit_score) == (3.0, 3.5, 2.0, 1.0, 9.5)
    # zero rating counts as 6.5; unknown league quality is 1.2; NULL minutes are 0
    assert (got["p2"].output, got["p2"].league, got["p2"].experience, got["p2"].fit_score) == (0.25, 0.4, 0.0, 2.7)
    # no lower bound on output
    assert (got["p3"].output, got["p3"].fit_score) == (-0.5, 3.0)


def _reports(spark, rows):
    metrics = [c for _, value, benchmark, _ in scouting.INDEX_METRICS for c in (value, benchmark)]
    schema = ("player_id string, team_name string, tournament_id string, season_id string, player_name string, league_name string, "
              "position string, age bigint, total_minutes bigint, market_value_eur bigint, wage_eur_annual bigint, months_left double, verdict string, "
              + ", ".join(f"{m} double" for m in metrics))
    return spark.createDataFrame([(*row, *[values.get(m) for m in metrics]) for *row, values in rows], schema)


def test_index_and_briefs_compare_with_benchmarks(spark):
    reports = _reports(spark, [
        ("p1", "Alpha", "17", "1", "Ann", "L1", "F", 20, 900, 1_200_000, 200_000, 13.0, "green",
         {"shots_p90": 2.0, "bm_avg_shots_p90": 2.0, "goals_p90": 0.9, "bm_avg_goals_p90": 0.3, "avg_rating": 7.5, "bm_avg_rating": 7.0, "touches_p90": 40.0}),
        ("p2", "Beta", "17", "1", None, "L1", None, None, None, 0, None, None, "amber", {}),
    ])
    index = {(r.player_id, r.metric): r for r in scouting.benchmark_index(reports).collect()}
    assert len(index) == 24
    assert index["p1", "shots_p90"][6:] == (2.0, 25.0, False, False)
    assert index["p1", "goals_p90"].flagged and index["p1", "goals_p90"].above_benchmark
    assert index["p1", "touches_p90"][5:] == (40.0, None, 0.0, False, None)
    briefs = {r.player_id: r for r in scouting.scouting_briefs(reports).collect()}
    assert briefs["p1"][4:7] == ("€1.2M", "€200k", "expiring")
    assert "above benchmark: goals_p90, rating |" in briefs["p1"].brief and "Alpha" in briefs["p1"].brief
    assert briefs["p2"][4:7] == (None, None, "plain") and "above benchmark: none" in briefs["p2"].brief


def test_search_filters_combine(spark):
    rows = [("Ann Reyes", "Alpha", "L1", "F"), ("Bo", "Reyes FC", "L1", "M"), ("Cy", None, "L2", "F"), (None, "Alpha", "L2", "F")]
    pool = spark.createDataFrame(rows, "player_name string, team_name string, league_name string, sofascore_position string")
    found = lambda **by: {rows.index(tuple(r)) for r in scouting.search_players(pool, **by).collect()}
    assert found() == {0, 1, 2, 3}
    assert found(text="REYES") == {0, 1}
    assert found(text="reyes", position="F") == {0}
    assert found(text="cy ·  · l2") == {2}
    assert found(league="L2") == {2, 3} and found(league="l2") == set()
    assert found(text="alpha", league="L2", position="F") == {3}
