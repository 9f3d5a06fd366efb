"""Scouting queries over the whole player-season table.

Lookups by name become filters and shortlists become per-league top-k, so one
plan serves every player instead of one request per player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.defaults import DEFAULT_LEAGUE_QUALITY, MIN_MINUTES
from touchline.functions.common import round_half_up


def position_bucket(position: Column) -> Column:
    """Squad sort bucket: first substring hit wins, case-sensitive."""
    return (
        F.when(position.contains("Portero"), 1)
        .when(position.contains("entral") | position.contains("efensa"), 2)
        .when(position.contains("entro") | position.contains("Pivote") | position.contains("Medio"), 3)
        .otherwise(4)
        .cast("bigint")
    )


def current_squad(club_squad: DataFrame) -> DataFrame:
    """The focal club's rows at the table's newest snapshot date, by position
    bucket and name."""
    newest = club_squad.select(F.max("ingested_date")).scalar()
    return (
        club_squad.filter(F.col("ingested_date") == newest)
        .select("player_id", "name", "position", "age", "nationality", "height", "market_value_eur",
                "jersey_number", F.coalesce(position_bucket(F.col("position")), F.lit(4).cast("bigint")).alias("bucket"))
        .orderBy("bucket", F.col("name").asc_nulls_last(), F.col("player_id").asc_nulls_last())
    )


def latest_season_rows(df: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Rows with enough minutes in their league's latest season.

    The latest season is the greatest ``season_id`` read as an integer among
    the league's qualifying rows.  The per-league maxima are one row per
    league, joined back by broadcast after a size check.
    """
    qual = df.filter((F.col("total_minutes") >= min_minutes) & F.col("league_name").isNotNull())
    seasons = qual.groupBy(F.col("league_name").alias("_ls_league")).agg(
        F.max(F.col("season_id").try_cast("bigint")).alias("_ls_season")
    )
    # One row per league, derived from the whole table: no hint, so the plan
    # is not run twice to size it; adaptive execution broadcasts it once the
    # shuffle has measured it small, and keeps a shuffled join otherwise.
    return qual.join(
        seasons,
        (qual["league_name"] == seasons["_ls_league"]) & (qual["season_id"].try_cast("bigint") == seasons["_ls_season"]),
    ).drop("_ls_league", "_ls_season")


def fit_candidates(player_season: DataFrame, exclude_league: str = "1RFEF", min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Distinct players with enough minutes in each league's latest season,
    less one league, ordered by league and name."""
    rows = latest_season_rows(player_season, min_minutes)
    rows = rows.filter(F.col("league_name") != exclude_league) if exclude_league is not None else rows
    return (
        rows.select("player_name", "team_name", "league_name", "season_id", "position", "avg_rating")
        .distinct()
        .orderBy("league_name", F.col("player_name").asc_nulls_last())
    )


POOL_COLUMNS = ["player_name", "team_name", "league_name", "season_id", "position", "sofascore_position",
                "avg_rating", "age", "nationality", "market_value_eur"]


def scouting_pool(scouting: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Each league's latest-season scouting rows with position, age,
    nationality and value; no exclusion and no de-duplication."""
    rows = latest_season_rows(scouting, min_minutes)
    return rows.select(
        "player_name", "team_name", "league_name", "season_id",
        F.coalesce(F.col("tm_position"), F.col("position")).alias("position"),
        F.col("position").alias("sofascore_position"),
        "avg_rating", "age", "nationality", "market_value_eur",
    ).orderBy("league_name", F.col("player_name").asc_nulls_last())


def search_players(pool: DataFrame, text: str = "", league: str | None = None, position: str | None = None) -> DataFrame:
    """Case-insensitive substring search over ``name · team · league`` with
    optional exact league and broad-position filters."""
    hay = F.lower(F.concat_ws(
        " · ", F.coalesce(F.col("player_name"), F.lit("")), F.coalesce(F.col("team_name"), F.lit("")),
        F.coalesce(F.col("league_name"), F.lit("")),
    ))
    out = pool.filter(hay.contains((text or "").lower())) if text else pool
    if league is not None:
        out = out.filter(F.col("league_name") == league)
    if position is not None:
        out = out.filter(F.col("sofascore_position") == position)
    return out


def fit_scores(player_season: DataFrame, leagues: DataFrame) -> DataFrame:
    """Fit out of ten from positional need, output, league quality and
    experience; parts at 2 dp, the total from the unrounded parts."""
    q = leagues.select(F.col("tournament_id").alias("_q_tid"), F.col("league_quality").alias("_q"))
    j = player_season.join(q, player_season["tournament_id"] == q["_q_tid"], "left")
    rating = F.when(F.col("avg_rating").isNull() | (F.col("avg_rating") == 0), F.lit(6.5)).otherwise(F.col("avg_rating"))
    need = F.when(F.col("position") == "F", 3.0).when(F.col("position") == "M", 2.0).otherwise(1.0)
    output = F.least(
        (F.coalesce(F.col("goals_p90"), F.lit(0.0)) + F.coalesce(F.col("assists_p90"), F.lit(0.0))) * 3.0 + (rating - 6.0) * 0.5,
        F.lit(4.0),
    )
    league = F.least((F.coalesce(F.col("_q"), F.lit(DEFAULT_LEAGUE_QUALITY)) - 1.0) * 2.0, F.lit(2.0))
    experience = F.least(F.coalesce(F.col("total_minutes"), F.lit(0)).cast("double") / 2000.0, F.lit(1.0))
    parts = j.select(
        "player_id", "team_name", "league_name", "dataset_source", "tournament_id", "season_id",
        "player_name", "total_minutes",
        need.alias("_need"), output.alias("_output"), league.alias("_league"), experience.alias("_exp"),
    )
    total = F.least(F.col("_need") + F.col("_output") + F.col("_league") + F.col("_exp"), F.lit(10.0))
    return parts.select(
        "player_id", "team_name", "league_name", "dataset_source", "tournament_id", "season_id",
        round_half_up("_need", 2).alias("need"), round_half_up("_output", 2).alias("output"),
        round_half_up("_league", 2).alias("league"), round_half_up("_exp", 2).alias("experience"),
        round_half_up(total, 1).alias("fit_score"),
        "player_name", "total_minutes",
    )


def financial_columns(as_of: str) -> dict[str, Column]:
    """Wage tier, transfer route, age profile, verdict and months left."""
    wage = F.coalesce(F.col("wage_eur_annual"), F.lit(0))
    value = F.coalesce(F.col("market_value_eur"), F.lit(0))
    age = F.coalesce(F.col("age"), F.lit(0))
    months = F.datediff(F.col("contract_expiry"), F.to_date(F.lit(as_of))) / F.lit(30.0)
    tier = (
        F.when(wage == 0, "unknown").when(wage < 100000, "very_affordable").when(wage < 250000, "affordable")
        .when(wage < 500000, "costly").otherwise("out_of_budget")
    )
    by_value = (
        F.when(value == 0, "unknown").when(value < 300000, "buy").when(value < 1000000, "loan_or_buy")
        .when(value < 3000000, "loan").otherwise("fee_required")
    )
    route = F.when(months.isNotNull() & (months <= 6), "free").when(months.isNotNull() & (months <= 13), "expiring").otherwise(by_value)
    profile = (
        F.when(age == 0, "unknown").when(age <= 20, "youth").when(age <= 23, "young").when(age <= 27, "prime")
        .when(age <= 30, "experienced").otherwise("veteran")
    )
    return {"wage_tier": tier, "route": route, "age_profile": profile, "months_left": F.bround(months, 0)}


def _verdict(tier: Column, route: Column) -> Column:
    green = tier.isin("very_affordable", "affordable") & route.isin("free", "expiring", "buy", "loan_or_buy")
    red = (tier == "out_of_budget") | (route == "fee_required")
    return F.when(green, "green").when(red, "red").otherwise("amber")


def financial_fit(scouting: DataFrame, as_of: str) -> DataFrame:
    """Per scouting row: wage tier, route, age profile and a traffic-light verdict."""
    return _with_financials(scouting, as_of).select(
        "player_id", "team_name", "tournament_id", "season_id", "wage_tier", "route", "age_profile", "verdict", "months_left"
    )


def _with_financials(scouting: DataFrame, as_of: str) -> DataFrame:
    cols = financial_columns(as_of)
    out = scouting.withColumns(cols)
    return out.withColumn("verdict", _verdict(F.col("wage_tier"), F.col("route")))


BENCHMARK_COLUMNS = [
    "players", "avg_rating", "avg_touches_p90", "avg_goals_p90", "avg_assists_p90", "avg_shots_p90",
    "avg_xg", "avg_key_passes_p90", "avg_tackles_p90", "avg_interceptions_p90", "avg_yellows_p90",
    "avg_pass_acc_pct", "avg_aerial_win_pct", "avg_duel_win_pct",
]

REPORT_IDENTITY = ["player_id", "player_name", "team_name", "league_name", "dataset_source", "tournament_id", "season_id", "position"]
REPORT_FINANCE = ["wage_tier", "route", "age_profile", "verdict", "months_left"]


def report_rows(
    scouting: DataFrame,
    benchmarks: DataFrame,
    as_of: str,
    player_name: str | None = None,
    season_id: str | None = None,
    league_name: str | None = None,
) -> DataFrame:
    """Scouting rows with financial fit and their benchmark row (``bm_``),
    keeping the player's own statistics for indexing and briefs."""
    rows = scouting
    if player_name is not None:
        rows = rows.filter(F.col("player_name") == player_name)
    if season_id is not None:
        rows = rows.filter(F.col("season_id") == season_id)
    if league_name is not None:
        rows = rows.filter(F.col("league_name") == league_name)
    rows = _with_financials(rows, as_of)
    bm = benchmarks.select(
        F.col("league_name").alias("_b_league"), F.col("tournament_id").alias("_b_tid"),
        F.col("season_id").alias("_b_season"), F.col("position").alias("_b_pos"),
        *[F.col(c).alias(f"bm_{c}") for c in BENCHMARK_COLUMNS],
    )
    cond = (
        (rows["league_name"] == bm["_b_league"]) & (rows["tournament_id"] == bm["_b_tid"])
        & (rows["season_id"] == bm["_b_season"]) & (rows["position"] == bm["_b_pos"])
    )
    # The benchmarks are derived from the whole player table; adaptive
    # execution picks the join once their size is measured.
    return rows.join(bm, cond, "left").drop("_b_league", "_b_tid", "_b_season", "_b_pos")


def scouting_reports(scouting: DataFrame, benchmarks: DataFrame, as_of: str, **lookup) -> DataFrame:
    """Every scouting row with its financial fit and its league, season and
    broad-position benchmark; optionally filtered by name, season and league."""
    wide = report_rows(scouting, benchmarks, as_of, **lookup)
    return wide.select(*REPORT_IDENTITY, *REPORT_FINANCE, *[f"bm_{c}" for c in BENCHMARK_COLUMNS])


# Metric, player column, benchmark column, scale.
INDEX_METRICS = [
    ("rating", "avg_rating", "bm_avg_rating", 1.3),
    ("goals_p90", "goals_p90", "bm_avg_goals_p90", 2.5),
    ("assists_p90", "assists_p90", "bm_avg_assists_p90", 2.5),
    ("xg", "avg_xg_per_match", "bm_avg_xg", 2.5),
    ("shots_p90", "shots_p90", "bm_avg_shots_p90", 2.0),
    ("key_passes_p90", "key_passes_p90", "bm_avg_key_passes_p90", 2.0),
    ("tackles_p90", "tackles_p90", "bm_avg_tackles_p90", 2.0),
    ("interceptions_p90", "interceptions_p90", "bm_avg_interceptions_p90", 2.0),
    ("touches_p90", "touches_p90", "bm_avg_touches_p90", 1.5),
    ("pass_acc_pct", "pass_acc_pct", "bm_avg_pass_acc_pct", 1.3),
    ("duel_win_pct", "duel_win_pct", "bm_avg_duel_win_pct", 1.3),
    ("aerial_win_pct", "aerial_win_pct", "bm_avg_aerial_win_pct", 1.3),
]


def benchmark_index(reports: DataFrame) -> DataFrame:
    """One row per report and metric: a 0-100 index of the player's value
    against benchmark x scale, flagged above 50.  Whether an unknown value or
    benchmark is exceeded is NULL."""
    metric = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(v).cast("double").alias("value"),
                 F.col(b).cast("double").alias("benchmark"), F.lit(s).alias("scale"))
        for m, v, b, s in INDEX_METRICS
    ])).alias("_m")
    long = reports.select("player_id", "team_name", "tournament_id", "season_id", metric).select(
        "player_id", "team_name", "tournament_id", "season_id", "_m.*"
    )
    usable = F.col("value").isNotNull() & F.col("benchmark").isNotNull() & (F.col("value") != 0) & (F.col("benchmark") != 0)
    index = F.when(usable, F.least(F.col("value") / (F.col("benchmark") * F.col("scale")) * 50.0, F.lit(100.0))).otherwise(F.lit(0.0))
    return long.select(
        "player_id", "team_name", "tournament_id", "season_id", "metric", "value", "benchmark",
        index.alias("index"),
        (index > 50).alias("flagged"),
        (F.col("value") > F.col("benchmark")).alias("above_benchmark"),
    )


def money_text(c: Column) -> Column:
    """'€1.2M' from one million up, else '€200k'; NULL or 0 gives NULL."""
    x = c.cast("double")
    millions = F.concat(F.lit("€"), F.format_string("%.1f", round_half_up(x / 1e6, 1)), F.lit("M"))
    thousands = F.concat(F.lit("€"), F.format_string("%.0f", round_half_up(x / 1e3, 0)), F.lit("k"))
    return F.when(x.isNull() | (x == 0), F.lit(None)).when(x >= 1e6, millions).otherwise(thousands)


def contract_note(months: Column) -> Column:
    return (
        F.when(months.isNull(), "plain").when(months <= 0, "expired").when(months <= 6, "near_free")
        .when(months <= 13, "expiring").otherwise("plain")
    )


def scouting_briefs(reports: DataFrame) -> DataFrame:
    """One text fact sheet per report: profile, statistics, the metrics above
    their benchmark, and finances."""
    above = F.concat_ws(", ", *[F.when(F.col(v) > F.col(b), F.lit(m)) for m, v, b, _ in sorted(INDEX_METRICS)])
    r = reports.withColumns({
        "value_text": money_text(F.col("market_value_eur")), "wage_text": money_text(F.col("wage_eur_annual")),
        "_above": F.when(above != "", above),
    })
    brief = F.concat_ws(
        " | ",
        F.concat_ws(", ", F.coalesce(F.col("player_name"), F.lit("unknown")), F.coalesce(F.col("team_name"), F.lit("")),
                    F.coalesce(F.col("league_name"), F.lit(""))),
        F.concat(F.lit("position "), F.coalesce(F.col("position"), F.lit("?")),
                 F.lit(", age "), F.coalesce(F.col("age").cast("string"), F.lit("?"))),
        F.concat(F.lit("rating "), F.coalesce(F.col("avg_rating").cast("string"), F.lit("?")),
                 F.lit(", minutes "), F.coalesce(F.col("total_minutes").cast("string"), F.lit("?"))),
        F.concat(F.lit("above benchmark: "), F.coalesce(F.col("_above"), F.lit("none"))),
        F.concat(F.lit("value "), F.coalesce(F.col("value_text"), F.lit("unknown")),
                 F.lit(", wage "), F.coalesce(F.col("wage_text"), F.lit("unknown"))),
        F.concat(F.lit("verdict "), F.col("verdict")),
    )
    return r.select(
        "player_id", "team_name", "tournament_id", "season_id", "value_text", "wage_text",
        contract_note(F.col("months_left")).alias("contract_note"), brief.alias("brief"),
    )


def scouting_shortlist(
    player_season: DataFrame,
    scouting: DataFrame,
    leagues: DataFrame,
    as_of: str,
    k: int = 20,
    exclude_league: str | None = "1RFEF",
    min_minutes: int = MIN_MINUTES,
) -> DataFrame:
    """Top ``k`` player-seasons by fit score per league's latest season, with
    the verdict of the cheapest matching scouting row.

    The rank filter right after the window lets Spark cut each partition to
    its top ``k`` before the shuffle, so a large league costs no more.
    """
    rows = latest_season_rows(player_season, min_minutes)
    if exclude_league is not None:
        rows = rows.filter(F.col("league_name") != exclude_league)
    scored = fit_scores(rows, leagues)
    keys = ["player_id", "team_name", "league_name", "dataset_source", "tournament_id", "season_id"]
    fin = _with_financials(scouting, as_of)
    cheapest = fin.groupBy(*keys).agg(
        F.min_by("verdict", F.struct(F.col("wage_eur_annual").isNull(), F.col("wage_eur_annual"), F.col("verdict"))).alias("verdict")
    )
    j = scored.join(cheapest, [scored[c].eqNullSafe(cheapest[c]) for c in keys], "left").select(scored["*"], cheapest["verdict"])
    w = Window.partitionBy("league_name").orderBy(
        F.col("fit_score").desc_nulls_last(), F.col("total_minutes").desc_nulls_last(), F.col("player_id").asc_nulls_last()
    )
    return (
        j.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("league_name", "rank", "player_id", "player_name", "team_name", "season_id", "fit_score", "verdict")
    )


def wage_coverage(scouting: DataFrame) -> DataFrame:
    """Rows and distinct players by wage source, per league and over all leagues."""
    src = F.coalesce(F.col("wage_source"), F.lit("none")).alias("wage_source")
    # One pass with two grouping sets: (source, league) and (source) alone.
    counted = scouting.rollup(src, "league_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("players"), F.grouping_id().alias("_gid")
    )
    return counted.filter(F.col("_gid") <= 1).select(
        F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("league_name")).alias("league_name"),
        "wage_source", "rows", "players",
    )
