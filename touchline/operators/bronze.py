"""Bronze: union the league and cup datasets, tag the source and repair names.

These stay lazy views; Catalyst pushes later filters and projections through
them into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.defaults import (
    ALWAYS_RENAMED_TOURNAMENTS,
    DETAIL_ALWAYS_RENAMED_TOURNAMENTS,
    FOCAL_CLUB_TEXT,
    MATCH_PLACEHOLDER_RENAMES,
)


def _tag_and_rename(raw: DataFrame, leagues: DataFrame, always: list[str], placeholders: dict[str, str]) -> DataFrame:
    # The league table holds each tournament id once, so the lookup needs no
    # deduplication (and no shuffle) before it is broadcast.
    names = (
        leagues.select(F.col("tournament_id").alias("_lp_tid"), F.col("league_name").alias("_lp_name"))
    )
    joined = raw.join(names, raw["tournament_id"] == names["_lp_tid"], "left")
    rule = F.col("tournament_id").isin(always)
    for tid, placeholder in placeholders.items():
        rule = rule | ((F.col("tournament_id") == tid) & (F.col("league_name") == placeholder))
    league = F.when(rule & F.col("_lp_name").isNotNull(), F.col("_lp_name")).otherwise(F.col("league_name"))
    cols = [league.alias("league_name") if c == "league_name" else F.col(c) for c in raw.columns if c != "dataset"]
    return joined.select(*cols, F.col("dataset").alias("dataset_source"))


def union_matches(fixtures: DataFrame, leagues: DataFrame) -> DataFrame:
    """Match rows of both datasets with ``dataset_source``; league names of the
    big leagues always, and cup placeholders only, take the league table's name."""
    return _tag_and_rename(fixtures, leagues, ALWAYS_RENAMED_TOURNAMENTS, MATCH_PLACEHOLDER_RENAMES)


def union_player_stats(players: DataFrame, leagues: DataFrame) -> DataFrame:
    """Player rows of both datasets; the cup keeps its landed league name."""
    return _tag_and_rename(players, leagues, DETAIL_ALWAYS_RENAMED_TOURNAMENTS, {})


def union_team_stats(teams: DataFrame, leagues: DataFrame) -> DataFrame:
    """Team-statistic rows of both datasets; the cup keeps its landed name."""
    return _tag_and_rename(teams, leagues, DETAIL_ALWAYS_RENAMED_TOURNAMENTS, {})


def union_shots(shots: DataFrame, leagues: DataFrame) -> DataFrame:
    """Shot rows of both datasets; the cup keeps its landed name."""
    return _tag_and_rename(shots, leagues, DETAIL_ALWAYS_RENAMED_TOURNAMENTS, {})


def club_rows(valuations: DataFrame, text: str = FOCAL_CLUB_TEXT) -> DataFrame:
    """Valuation rows whose lower-cased club name contains ``text``.

    A reserve side whose name contains the club's name matches as well.
    """
    return valuations.filter(F.lower(F.col("club_name")).contains(text.lower()))
