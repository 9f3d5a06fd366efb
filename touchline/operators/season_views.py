"""Views for following a season: tables, form, styles, finishing, match logs and gaps in the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.gold import PLAYER_SEASON_KEYS, TEAM_SEASON_KEYS

LEAGUE_SEASON_KEYS = ["league_name", "dataset_source", "tournament_id", "season_id"]

# The cup, which has groups and brackets instead of a full round-robin.
CUP_TOURNAMENT = "16"


def team_results(matches: DataFrame) -> DataFrame:
    """Finished matches with both scores known, once from each side; sides without a team id are left out."""
    def side(own: str, other: str) -> Column:
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_team_name").alias("team_name"),
            F.col(f"{own}_score").alias("goals_for"), F.col(f"{other}_score").alias("goals_against"),
        )

    done = matches.filter("status = 'finished' AND home_score IS NOT NULL AND away_score IS NOT NULL")
    sides = done.select(
        "match_id", "match_date", "tournament_id", "season_id", "league_name", "dataset_source",
        F.inline(F.array(side("home", "away"), side("away", "home"))),
    )
    points = F.when(F.col("goals_for") > F.col("goals_against"), 3).when(F.col("goals_for") == F.col("goals_against"), 1).otherwise(0)
    return sides.filter("team_id != ''").withColumn("points", points.cast("bigint"))


def league_table(matches: DataFrame) -> DataFrame:
    """Results, goals, points and position of each team in every league season.

    Teams level on points, goal difference and goals scored share a position.
    """
    results = team_results(matches.filter("dataset_source = 'standard'"))
    table = results.groupBy("tournament_id", "season_id", "team_id").agg(
        F.min("league_name").alias("league_name"), F.min("team_name").alias("team_name"),
        F.count(F.lit(1)).alias("played"), F.count_if(F.col("points") == 3).alias("won"),
        F.count_if(F.col("points") == 1).alias("drawn"), F.count_if(F.col("points") == 0).alias("lost"),
        F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("goal_difference"), F.sum("points").alias("points"),
    )
    order = Window.partitionBy("tournament_id", "season_id").orderBy(*[F.desc(c) for c in ("points", "goal_difference", "goals_for")])
    return table.withColumn("position", F.rank().over(order).cast("bigint"))


def team_form(matches: DataFrame, last: int = 5) -> DataFrame:
    """Points and goal difference of each team's ``last`` matches as of every date on which it played."""
    results = team_results(matches).filter("match_date IS NOT NULL")
    order = Window.partitionBy("team_id").orderBy("match_date", "match_id")
    recent = order.rowsBetween(1 - last, 0)
    rows = results.select(
        "team_id", "match_date", F.coalesce("team_name", F.min("team_name").over(recent)).alias("team_name"),
        F.count(F.lit(1)).over(recent).alias("matches"), F.sum("points").over(recent).alias("points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).over(recent).alias("goal_difference"),
        F.lead("match_date").over(order).alias("_next"),
    )
    return rows.filter("_next IS NULL OR _next != match_date").drop("_next")


def shot_profiles(shots: DataFrame) -> DataFrame:
    """Shots, goals and expected goals of each player-season by body part and situation."""
    known = shots.filter("NOT shot_id <=> ''")
    grouped = known.groupBy(*PLAYER_SEASON_KEYS, "body_part", "situation").agg(
        F.min("player_name").alias("player_name"), F.count(F.lit(1)).alias("shots"),
        F.count_if(F.col("shot_type") == "goal").alias("goals"),
        F.sum("xg").alias("xg"), F.avg("xg").alias("xg_per_shot"),
    )
    return grouped.withColumn("non_penalty_xg", F.when(F.col("situation") == "penalty", 0.0).otherwise(F.col("xg")))


def player_match_log(player_stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Every match a player took part in, with opponent, rating, minutes and output."""
    played = player_stats.filter("minutes_played > 0 AND player_id != ''")
    sides = matches.select(F.col("match_id").alias("_match"), "home_team_name", "away_team_name")
    opponent = F.when(F.col("is_home"), F.col("away_team_name")).otherwise(F.col("home_team_name"))
    return played.join(sides, played["match_id"] == sides["_match"], "left").select(
        "player_id", "match_id", "match_date", "tournament_id", "season_id", "league_name", "player_name", "team_name",
        opponent.alias("opponent_name"), "minutes_played", "rating", "goals", "goal_assists", "expected_goals", "expected_assists",
    )


def team_style_profiles(team_season: DataFrame) -> DataFrame:
    """Each season average of a team beside its league's mean, with the team's rank; the greatest value ranks first."""
    metrics = [c for c in team_season.columns if c.startswith("avg_")]
    long = team_season.unpivot(TEAM_SEASON_KEYS, metrics, "metric", "value")
    league = Window.partitionBy(*LEAGUE_SEASON_KEYS, "metric")
    rank = F.rank().over(league.orderBy(F.col("value").desc_nulls_last())).cast("bigint")
    return long.select(
        "*", F.avg("value").over(league).alias("league_mean"), F.when(F.col("value").isNotNull(), rank).alias("league_rank")
    )


def matches_with_details(matches: DataFrame, players: DataFrame, teams: DataFrame, shots: DataFrame) -> DataFrame:
    """Matches, each with flags that tell which detail tables hold rows of it."""
    out = matches
    for flag, details in (("has_players", players), ("has_team_stats", teams), ("has_shots", shots)):
        ids = details.select("match_id").distinct().withColumn(flag, F.lit(True))
        out = out.join(ids, "match_id", "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
    return out


def season_gaps(detailed: DataFrame) -> DataFrame:
    """Per season, how complete its matches, rounds and match details are.

    A league season is complete when every pair of teams has met home and away.
    """
    done = F.col("status").eqNullSafe("finished")
    when_done = lambda c: F.when(done, F.col(c))
    lacking = lambda flag: F.count_if(done & ~F.col(flag))
    seasons = detailed.groupBy("tournament_id", "season_id").agg(
        F.min("league_name").alias("league_name"), F.count(F.lit(1)).alias("matches"), F.count_if(done).alias("finished_matches"),
        # A season has few teams and rounds, so these sets stay small.
        F.size(F.array_except(
            F.array_union(F.collect_set(when_done("home_team_id")), F.collect_set(when_done("away_team_id"))), F.array(F.lit(""))
        )).cast("bigint").alias("teams"),
        F.max(when_done("match_date")).alias("last_match_date"), F.max(when_done("match_round")).alias("last_round"),
        F.size(F.collect_set(F.when(done & (F.col("match_round") >= 1), F.col("match_round")))).alias("_rounds"),
        lacking("has_players").alias("without_players"), lacking("has_team_stats").alias("without_team_stats"),
        lacking("has_shots").alias("without_shots"),
    )
    pairs = F.when(~F.col("tournament_id").eqNullSafe(CUP_TOURNAMENT), F.col("teams") * (F.col("teams") - 1))
    missing = F.when(F.col("last_round").isNotNull(), F.greatest("last_round", F.lit(0)) - F.col("_rounds"))
    return seasons.select(
        "tournament_id", "season_id", "league_name", "matches", "finished_matches", "teams", pairs.alias("expected_matches"),
        "last_match_date", "last_round", missing.alias("missing_rounds"), "without_players", "without_team_stats", "without_shots",
    )
