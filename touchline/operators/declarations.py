"""Declared data contracts of the built tables, checked by the quality operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, columns that must not be NULL)
NOT_NULL = [
    ("latest_matches", ["match_id", "match_date", "tournament_id", "season_id", "home_team_id", "away_team_id"]),
    ("latest_player_stats", ["match_id", "player_id", "match_date", "tournament_id"]),
    ("latest_team_stats", ["match_id", "match_date", "tournament_id", "team_id", "side"]),
    ("latest_shots", ["shot_id", "match_id", "match_date", "player_id"]),
    ("latest_club_squad", ["player_id"]),
    ("latest_valuations", ["player_id", "club_id", "season_id"]),
    ("latest_wages", ["player_name", "club_name", "league_name"]),
    ("latest_wage_estimates", ["player_name"]),
    ("player_season_stats", ["player_id", "total_minutes"]),
    ("team_season_stats", ["team_id"]),
    ("club_matches", ["match_id", "match_date", "result", "venue"]),
    ("market_values", ["player_id"]),
    ("scouting_player_season", ["player_id"]),
    ("squad_finances", ["player_id"]),
    ("league_benchmarks", ["league_name", "tournament_id", "season_id", "position"]),
    ("valuation_history", ["player_id"]),
    ("wage_history", ["player_name", "club_name", "league_name"]),
    ("wage_benchmarks", ["league_name", "position_group"]),
    ("dim_league", ["tournament_id"]),
    ("dim_team", ["team_id"]),
    ("dim_player", ["player_id"]),
    ("club_aliases", ["sofascore_team_name", "league_name", "tm_club_name"]),
    ("player_profiles", ["sofascore_id", "position_group"]),
    ("player_crosswalk", ["sofascore_player_id", "tm_player_id"]),
]

# (table, column whose non-NULL values must be unique)
UNIQUE = [
    ("latest_matches", "match_id"),
    ("latest_shots", "shot_id"),
    ("latest_club_squad", "player_id"),
    ("latest_wage_estimates", "player_name"),
    ("club_matches", "match_id"),
    ("dim_league", "tournament_id"),
    ("dim_team", "team_id"),
    ("dim_player", "player_id"),
    ("player_crosswalk", "sofascore_player_id"),
]

# (table, columns that together identify a row)
GRAIN = [
    ("latest_matches", ["match_id"]),
    ("latest_player_stats", ["match_id", "player_id"]),
    ("latest_team_stats", ["match_id", "team_id"]),
    ("latest_valuations", ["player_id", "club_id", "season_id"]),
    ("latest_wages", ["player_name", "club_name", "league_name"]),
    ("player_season_stats", ["player_id", "team_name", "tournament_id", "season_id"]),
    ("team_season_stats", ["team_id", "tournament_id", "season_id"]),
    ("market_values", ["player_id", "club_id", "season_id"]),
    ("scouting_player_season", ["player_id", "team_name", "tournament_id", "season_id"]),
    ("league_benchmarks", ["tournament_id", "season_id", "position"]),
    ("valuation_history", ["player_id", "club_id", "season_id", "ingested_date"]),
    ("wage_history", ["player_name", "club_name", "league_name", "ingested_date"]),
    ("wage_benchmarks", ["league_name", "position_group"]),
    ("player_profiles", ["sofascore_id", "team_name", "tournament_id", "season_id"]),
]

# Tournaments whose leagues the wage feed covers.
WAGE_FEED_TOURNAMENTS = ["17", "8", "35", "23", "34"]


def accepted_values(leagues: DataFrame) -> list:
    """(table, column, accepted values); league names come from the league table."""
    wage_leagues = leagues.filter(F.col("tournament_id").isin(WAGE_FEED_TOURNAMENTS)).select("league_name")
    return [
        ("latest_matches", "dataset_source", ["standard", "wc_26"]),
        ("latest_team_stats", "side", ["home", "away"]),
        ("latest_wages", "league_name", wage_leagues),
        ("club_matches", "result", ["W", "D", "L"]),
        ("club_matches", "venue", ["home", "away"]),
        ("player_profiles", "position_group", ["CB", "FB", "DM", "CM", "CAM", "Winger", "CF"]),
    ]
