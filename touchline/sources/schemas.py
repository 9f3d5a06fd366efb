"""Declared schemas of the landed (raw) tables and the lookups.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, D, B, DT, TS = StringType(), LongType(), DoubleType(), BooleanType(), DateType(), TimestampType()


def _struct(*cols):
    return StructType([StructField(n, t, True) for n, t in cols])


# Columns every match-feed table carries.
MATCH_CONTEXT = [
    ("match_id", S), ("match_date", DT), ("match_round", L), ("tournament_id", S),
    ("season_id", S), ("league_name", S), ("ingested_date", DT), ("ingested_at", TS),
]

MATCH_COLUMNS = [
    ("home_team_id", S), ("home_team_name", S), ("away_team_id", S), ("away_team_name", S),
    ("status", S), ("home_score", L), ("away_score", L),
]

# Player statistics, in landed column order.
PLAYER_DOUBLE_STATS = ["rating", "expected_goals", "expected_assists"]
PLAYER_LONG_STATS = [
    "minutes_played", "goals", "goal_assists", "total_passes", "accurate_passes",
    "total_long_balls", "accurate_long_balls", "total_crosses", "accurate_crosses",
    "key_passes", "total_shots", "shots_on_target", "aerial_won", "aerial_lost",
    "duel_won", "duel_lost", "challenge_lost", "total_tackle", "won_tackle",
    "interceptions", "total_clearance", "ball_recovery", "dispossessed", "was_fouled",
    "fouls", "touches", "possession_lost", "unsuccessful_touch", "yellow_cards",
    "red_cards", "saves",
]
PLAYER_COLUMNS = (
    [("player_id", S), ("player_name", S), ("team_id", S), ("team_name", S), ("position", S),
     ("is_home", B), ("is_substitute", B), ("captain", B), ("shirt_number", L)]
    + [(c, D) for c in PLAYER_DOUBLE_STATS]
    + [(c, L) for c in PLAYER_LONG_STATS]
)

TEAM_STATS = [
    "possession_pct", "total_shots", "shots_on_target", "shots_off_target", "blocked_shots",
    "shots_on_woodwork", "shots_inside_box", "shots_outside_box", "big_chances",
    "big_chances_scored", "big_chances_missed", "corners", "offsides", "fouls",
    "yellow_cards", "red_cards", "total_passes", "accurate_passes", "touches_in_opp_box",
    "final_third_entries", "total_tackles", "won_tackles", "interceptions", "clearances",
    "ball_recoveries", "errors_leading_to_shot", "goalkeeper_saves", "dispossessed",
    "accurate_long_balls", "total_long_balls", "accurate_crosses", "total_crosses",
    "ground_duels_won", "total_ground_duels", "aerial_duels_won", "total_aerial_duels",
    "dribbles_completed", "total_dribbles", "final_third_acc", "final_third_total",
]
TEAM_COLUMNS = [("team_id", S), ("team_name", S), ("side", S)] + [(c, L) for c in TEAM_STATS]

SHOT_COLUMNS = [
    ("shot_id", S), ("player_id", S), ("player_name", S), ("goal_mouth_location", S),
    ("body_part", S), ("shot_type", S), ("situation", S), ("is_home", B), ("minute", L),
    ("added_time", L), ("time_seconds", L), ("x", D), ("y", D), ("block_x", D), ("block_y", D),
    ("goal_mouth_x", D), ("goal_mouth_y", D), ("goal_mouth_z", D), ("xg", D),
]

VALUATION_COLUMNS = [
    ("player_id", S), ("name", S), ("jersey_number", S), ("position", S), ("nationality", S),
    ("nationality_all", S), ("height", S), ("foot", S), ("signed_from", S), ("signing_fee", S),
    ("club_id", S), ("club_slug", S), ("club_name", S), ("tm_league_code", S), ("league_name", S),
    ("season_id", L), ("age", L), ("market_value_eur", L), ("date_of_birth", DT),
    ("joined_date", DT), ("contract_expiry", DT), ("ingested_date", DT), ("ingested_at", TS),
]

WAGE_COLUMNS = [
    ("player_name", S), ("primary_position", S), ("position_group", S), ("club_name", S),
    ("nationality", S), ("league_name", S), ("age", L), ("league_tier", L),
    ("wage_eur_weekly", D), ("active", B), ("on_loan", B), ("ingested_date", DT),
]

ESTIMATE_COLUMNS = [
    ("player_name", S), ("club_name", S), ("league_name", S), ("tm_position", S),
    ("market_value_eur", L), ("raw_predicted_wage_eur_weekly", D), ("league_multiplier", D),
    ("predicted_wage_eur_weekly", D), ("predicted_wage_eur_annual", D), ("prediction_date", DT),
]

ALIAS_COLUMNS = [
    ("sofascore_team_name", S), ("league_name", S), ("tm_club_name", S), ("match_score", D),
    ("match_method", S), ("sofascore_team_id", S), ("tm_club_id", S),
]

DOCUMENT_COLUMNS = [
    ("doc_id", L), ("doc_kind", S), ("tournament_id", S), ("season_id", S), ("match_id", S),
    ("club_id", S), ("league_code", S), ("body", S), ("ingested_at", TS),
]

RAW_SCHEMAS = {
    "fixtures_raw": _struct(*MATCH_CONTEXT, ("dataset", S), *MATCH_COLUMNS),
    "player_match_raw": _struct(*MATCH_CONTEXT, ("dataset", S), *PLAYER_COLUMNS),
    "team_match_raw": _struct(*MATCH_CONTEXT, ("dataset", S), *TEAM_COLUMNS),
    "shots_raw": _struct(*MATCH_CONTEXT, ("dataset", S), *SHOT_COLUMNS),
    "squad_snapshots": _struct(*VALUATION_COLUMNS),
    "wage_reports": _struct(*WAGE_COLUMNS),
    "wage_estimates_raw": _struct(*ESTIMATE_COLUMNS),
    "club_aliases": _struct(*ALIAS_COLUMNS),
    "league_params": _struct(
        ("tournament_id", S), ("league_name", S), ("country", S), ("wage_multiplier", D),
        ("league_quality", D), ("tm_league_code", S),
    ),
    "link_baseline": _struct(("league_name", S), ("baseline_pct", D)),
    "feed_documents": _struct(*DOCUMENT_COLUMNS),
}

# The four match-feed tables, which share the context columns and the dataset tag.
MATCH_FEED_TABLES = ("fixtures_raw", "player_match_raw", "team_match_raw", "shots_raw")
