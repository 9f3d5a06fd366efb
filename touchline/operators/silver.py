"""Silver: the latest version of every entity.

All tables follow the rule of :func:`touchline.functions.common.latest`; the
large match-feed tables use its form for tables keyed by ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.common import latest, latest_by_id, norm, round_half_up

INGEST_COLUMNS = ["ingested_date", "ingested_at"]


def latest_matches(bronze: DataFrame) -> DataFrame:
    """One row per match_id: newest ``ingested_at``, then smallest source and
    league name; the ingest columns are dropped."""
    picked = latest(bronze, ["match_id"], [("ingested_at", "desc"), ("dataset_source", "asc"), ("league_name", "asc")])
    return picked.drop(*INGEST_COLUMNS)


def _team_from_match(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace team id and name with the match's home or away team by ``is_home``.

    NULL ``is_home`` means away; an unknown match gives NULL team columns.
    """
    m = matches.select(
        F.col("match_id").alias("_m_id"),
        F.col("home_team_id").alias("_h_id"), F.col("home_team_name").alias("_h_name"),
        F.col("away_team_id").alias("_a_id"), F.col("away_team_name").alias("_a_name"),
    )
    j = rows.join(m, rows["match_id"] == m["_m_id"], "left")
    home = F.col("is_home").eqNullSafe(True)
    known = F.col("_m_id").isNotNull()
    team_id = F.when(~known, F.lit(None)).when(home, F.col("_h_id")).otherwise(F.col("_a_id"))
    team_name = F.when(~known, F.lit(None)).when(home, F.col("_h_name")).otherwise(F.col("_a_name"))
    return j.withColumn("team_id", team_id).withColumn("team_name", team_name).drop("_m_id", "_h_id", "_h_name", "_a_id", "_a_name")


PLAYER_ROW = (["match_id", "player_id"], [("ingested_at", "desc"), ("player_name", "asc")])


def latest_player_rows(bronze: DataFrame) -> DataFrame:
    """One row per (match_id, player_id): newest ``ingested_at``, then smallest
    player name.  Keeps the ingest columns, so later folds can compare them."""
    known, missing = latest_by_id(bronze, *PLAYER_ROW)
    return known.union(missing)


def latest_player_stats(bronze: DataFrame, matches: DataFrame) -> DataFrame:
    """Newest player row per match and player, with the team taken from the
    newest match row by side."""
    # Joined part by part: rows with known ids already lie by match.
    known, missing = (_team_from_match(rows, matches) for rows in latest_by_id(bronze, *PLAYER_ROW))
    return known.union(missing).select(*[c for c in bronze.columns if c not in INGEST_COLUMNS])


def latest_team_stats(bronze: DataFrame) -> DataFrame:
    """One row per (match_id, team_id): newest ``ingested_at``, then smallest side."""
    known, missing = latest_by_id(bronze, ["match_id", "team_id"], [("ingested_at", "desc"), ("side", "asc")])
    return known.union(missing)


def latest_shots(bronze: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per shot_id (all id-less shots collapse into one), with the
    shooting team from the newest match row."""
    known, missing = latest_by_id(bronze, ["shot_id"], [("ingested_at", "desc"), ("match_id", "asc")])
    picked = known.union(missing)
    picked = picked.withColumn("team_id", F.lit(None).cast("string")).withColumn("team_name", F.lit(None).cast("string"))
    out = _team_from_match(picked, matches)
    cols = [c for c in bronze.columns if c not in INGEST_COLUMNS] + ["team_id", "team_name"]
    return out.select(*cols)


def latest_valuations(raw: DataFrame) -> DataFrame:
    """One row per (player_id, club_id, season_id), newest first; a height
    shifted into ``foot`` fills a NULL height and leaves ``foot`` NULL."""
    picked = latest(
        raw.filter(F.col("player_id").isNotNull()),
        ["player_id", "club_id", "season_id"],
        [("ingested_date", "desc"), ("ingested_at", "desc"), ("name", "asc")],
    )
    shifted = F.coalesce(F.col("foot").rlike(r"^\d+,\d+m$"), F.lit(False))
    return picked.withColumns({
        "height": F.when(shifted & F.col("height").isNull(), F.col("foot")).otherwise(F.col("height")),
        "foot": F.when(shifted, F.lit(None).cast("string")).otherwise(F.col("foot")),
    }).select(*raw.columns)


def latest_club_squad(club_rows: DataFrame) -> DataFrame:
    """One row per player among the focal club's rows; players who left stay."""
    return latest(
        club_rows, ["player_id"],
        [("ingested_date", "desc"), ("ingested_at", "desc"), ("season_id", "desc")],
    )


def _reported_wages(raw: DataFrame) -> DataFrame:
    """Positive wages not on loan; loans are filtered before any deduplication."""
    return raw.filter((F.col("wage_eur_weekly") > 0) & ~F.col("on_loan").eqNullSafe(True))


def annual_wage(weekly: str = "wage_eur_weekly"):
    """round(weekly * 52), half away from zero, as a whole number."""
    return round_half_up(F.col(weekly) * F.lit(52.0), 0).cast("bigint")


def latest_wages(raw: DataFrame) -> DataFrame:
    """Newest positive, non-loan wage per normalised player, club and league."""
    picked = latest(
        _reported_wages(raw),
        [norm("player_name"), norm("club_name"), "league_name"],
        [("ingested_date", "desc"), ("wage_eur_weekly", "desc")],
    )
    return picked.withColumn("wage_eur_annual", annual_wage())


def latest_wage_estimates(raw: DataFrame) -> DataFrame:
    """Newest estimate per normalised player name; namesakes at other clubs merge."""
    picked = latest(
        raw, [norm("player_name")],
        [("prediction_date", "desc"), ("predicted_wage_eur_weekly", "desc"), ("club_name", "asc")],
    )
    return picked.withColumn("player_name", norm("player_name"))
