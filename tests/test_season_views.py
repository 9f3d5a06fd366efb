"""Season views on a few made-up matches with hand-worked results."""

from __future__ import annotations

import datetime as dt

from touchline.operators import season_views

MATCH = ("match_id string, match_date date, match_round bigint, tournament_id string, season_id string, league_name string, dataset_source string, "
         "home_team_id string, home_team_name string, away_team_id string, away_team_name string, status string, home_score bigint, away_score bigint")


def _match(i, day, home, away, score, status="finished", tournament="17", round_=1):
    date = None if day is None else dt.date(2025, 9, day)
    source = "wc_26" if tournament == "16" else "standard"
    return (i, date, round_, tournament, "s", "L", source, home, home.upper(), away, away.upper(), status, *score)


def _matches(spark):
    return spark.createDataFrame([
        _match("m1", 1, "a", "b", (2, 0)), _match("m2", 2, "b", "a", (1, 1), round_=4), _match("m3", 2, "a", "c", (0, 3)),
        _match("m4", 3, "c", "b", (None, 1)), _match("m5", 4, "c", "b", (5, 0), status="postponed"),
        _match("m6", None, "c", "", (1, 0)), _match("m7", 5, "a", "c", (9, 0), tournament="16"),
    ], MATCH)


def test_league_table(spark):
    rows = {r.team_id: (r.played, r.won, r.drawn, r.lost, r.goals_for, r.goals_against, r.points, r.position)
            for r in season_views.league_table(_matches(spark)).collect()}
    assert rows == {"c": (2, 2, 0, 0, 4, 0, 6, 1), "a": (3, 1, 1, 1, 3, 4, 4, 2), "b": (2, 0, 1, 1, 1, 3, 1, 3)}


def test_level_teams_share_a_position(spark):
    table = season_views.league_table(spark.createDataFrame([_match("m1", 1, "a", "b", (1, 1)), _match("m2", 1, "c", "d", (0, 2))], MATCH))
    assert {r.team_id: r.position for r in table.collect()} == {"d": 1, "a": 2, "b": 2, "c": 4}


def test_team_form_has_one_row_a_date(spark):
    form = {(r.team_id, r.match_date.day): (r.matches, r.points, r.goal_difference) for r in season_views.team_form(_matches(spark)).collect()}
    assert form == {
        ("a", 1): (1, 3, 2), ("a", 2): (3, 4, -1), ("a", 5): (4, 7, 8), ("b", 1): (1, 0, -2), ("b", 2): (2, 1, -2),
        ("c", 2): (1, 3, 3), ("c", 5): (2, 3, -6),
    }
    many = spark.createDataFrame([_match(f"m{i}", i, "a", "b", (i, 0)) for i in range(1, 8)], MATCH)
    last = {(r.team_id, r.match_date.day): (r.matches, r.goal_difference) for r in season_views.team_form(many).collect()}
    assert last["a", 7] == (5, 3 + 4 + 5 + 6 + 7)


def test_season_gaps(spark):
    ids = lambda *names: spark.createDataFrame([(n,) for n in names for _ in range(2)], "match_id string")
    detailed = season_views.matches_with_details(_matches(spark), ids("m1", "m2", "m3", "m4", "m6", "m7"), ids("m1"), ids("m1", "m5", "m7"))
    gaps = {r.tournament_id: r for r in season_views.season_gaps(detailed).collect()}
    league, cup = gaps["17"], gaps["16"]
    assert (league.matches, league.finished_matches, league.teams, league.expected_matches) == (6, 5, 3, 6)
    assert (league.last_round, league.missing_rounds, league.last_match_date) == (4, 2, dt.date(2025, 9, 3))
    assert (league.without_players, league.without_team_stats, league.without_shots) == (0, 4, 4)
    assert cup.expected_matches is None and cup.missing_rounds == 0


def test_shot_profiles(spark):
    key = ("p", "T", "L", "standard", "17", "s")
    rows = [("1", *key, "left", "penalty", "P", "goal", 0.8), ("2", *key, "left", None, "P", "miss", None),
            ("3", *key, "left", None, "P", "goal", 0.2), ("", *key, "left", None, "P", "goal", 0.9)]
    shots = spark.createDataFrame(rows, "shot_id string, player_id string, team_name string, league_name string, dataset_source string, "
                                  "tournament_id string, season_id string, body_part string, situation string, player_name string, shot_type string, xg double")
    got = {r.situation: (r.shots, r.goals, r.xg, r.xg_per_shot, r.non_penalty_xg) for r in season_views.shot_profiles(shots).collect()}
    assert got == {"penalty": (1, 1, 0.8, 0.8, 0.0), None: (2, 1, 0.2, 0.2, 0.2)}


def test_team_styles_rank_within_their_league(spark):
    rows = [(t, t, league, "standard", "17", "s", 3, value, None) for league, t, value in
            [("L", "a", 2.0), ("L", "b", 4.0), ("L", "c", 4.0), ("L", "d", None), ("M", "e", 1.0)]]
    stats = spark.createDataFrame(rows, "team_id string, team_name string, league_name string, dataset_source string, tournament_id string, "
                                  "season_id string, matches bigint, avg_shots double, avg_fouls double")
    got = {(r.team_id, r.metric): (r.league_mean, r.league_rank) for r in season_views.team_style_profiles(stats).collect()}
    assert got["a", "avg_shots"] == (10 / 3, 3) and got["b", "avg_shots"] == got["c", "avg_shots"] == (10 / 3, 1)
    assert got["d", "avg_shots"] == (10 / 3, None) and got["e", "avg_shots"] == (1.0, 1) and got["a", "avg_fouls"] == (None, None)


def test_player_match_log_names_the_opponent(spark):
    rows = [("p", m, home, minutes) for m, home, minutes in [("m1", True, 90), ("m2", None, 5), ("gone", True, 7), ("m3", True, 0)]] + [("", "m1", True, 9)]
    stats = spark.createDataFrame(rows, "player_id string, match_id string, is_home boolean, minutes_played bigint").selectExpr(
        "*", "date'2025-09-01' match_date", "'17' tournament_id", "'s' season_id", "'L' league_name", "'P' player_name", "'A' team_name",
        "7.5D rating", "1L goals", "CAST(NULL AS BIGINT) goal_assists", "0.3D expected_goals", "0.1D expected_assists")
    log = {r.match_id: (r.opponent_name, r.minutes_played, r.goal_assists) for r in season_views.player_match_log(stats, _matches(spark)).collect()}
    assert log == {"m1": ("B", 90, None), "m2": ("B", 5, None), "gone": (None, 7, None)}
