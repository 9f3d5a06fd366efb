"""Gold: season facts, benchmarks, the scouting table, histories and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.defaults import FOCAL_TEAM_ID, MIN_MINUTES
from touchline.functions.common import (
    latest,
    norm,
    round_half_up,
    round_half_up_sql,
    row_number_within,
    safe_div,
    safe_div_sql,
)
from touchline.operators.silver import _reported_wages, annual_wage

PLAYER_SEASON_KEYS = ["player_id", "team_name", "league_name", "dataset_source", "tournament_id", "season_id"]

# Output name -> summed player statistic.
PLAYER_SEASON_SUMS = [
    ("total_minutes", "minutes_played"), ("goals", "goals"), ("assists", "goal_assists"),
    ("shots", "total_shots"), ("shots_on_target", "shots_on_target"), ("key_passes", "key_passes"),
    ("passes", "total_passes"), ("acc_passes", "accurate_passes"), ("long_balls", "total_long_balls"),
    ("crosses", "total_crosses"), ("tackles", "total_tackle"), ("tackles_won", "won_tackle"),
    ("interceptions", "interceptions"), ("clearances", "total_clearance"),
    ("aerials_won", "aerial_won"), ("aerials_lost", "aerial_lost"), ("duels_won", "duel_won"),
    ("duels_lost", "duel_lost"), ("touches", "touches"), ("fouls_committed", "fouls"),
    ("fouls_won", "was_fouled"), ("yellows", "yellow_cards"), ("reds", "red_cards"),
]

# Per-90 rates: (output, summed column, digits).
PLAYER_SEASON_RATES = [
    ("goals_p90", "goals", 2), ("assists_p90", "assists", 2), ("shots_p90", "shots", 2),
    ("key_passes_p90", "key_passes", 2), ("interceptions_p90", "interceptions", 2),
    ("tackles_p90", "tackles", 2), ("touches_p90", "touches", 2), ("yellows_p90", "yellows", 3),
]


def player_season_aggregates(rows: DataFrame) -> DataFrame:
    """The grouped sums behind :func:`player_season_stats`, before rates.

    Split out so that incremental jobs can reuse the exact same measures.
    """
    played = rows.filter("minutes_played > 0")
    aggs = [
        "min(player_name) AS player_name", "min(position) AS position",
        "count(match_id) AS matches", "avg(rating) AS _avg_rating", "avg(expected_goals) AS _avg_xg",
    ]
    aggs += [f"sum({src}) AS {out}" for out, src in PLAYER_SEASON_SUMS]
    aggs += ["sum(accurate_long_balls) AS _acc_long", "sum(accurate_crosses) AS _acc_cross"]
    return played.groupBy(*PLAYER_SEASON_KEYS).agg(*[F.expr(a) for a in aggs])


def finish_player_season(agg: DataFrame) -> DataFrame:
    """Rates, percentages and rounding on top of the grouped sums."""
    def pct(num: str, den: str) -> str:
        return round_half_up_sql(f"{safe_div_sql(num, den)} * 100.0", 1)

    rates = [
        f"{round_half_up_sql(safe_div_sql(src, 'total_minutes') + ' * 90.0', digits)} AS {out}"
        for out, src, digits in PLAYER_SEASON_RATES
    ]
    # Written as SQL text: one call builds the whole projection.
    return agg.selectExpr(
        *PLAYER_SEASON_KEYS, "player_name", "position", "matches",
        f"{round_half_up_sql('_avg_rating', 2)} AS avg_rating",
        f"{round_half_up_sql('_avg_xg', 3)} AS avg_xg_per_match",
        *[o for o, _ in PLAYER_SEASON_SUMS],
        *rates,
        f"{pct('goals', 'shots')} AS conversion_pct",
        f"{pct('acc_passes', 'passes')} AS pass_acc_pct",
        f"{pct('_acc_long', 'long_balls')} AS long_ball_acc_pct",
        f"{pct('_acc_cross', 'crosses')} AS cross_acc_pct",
        f"{pct('tackles_won', 'tackles')} AS tackle_win_pct",
        f"{pct('aerials_won', 'aerials_won + aerials_lost')} AS aerial_win_pct",
        f"{pct('duels_won', 'duels_won + duels_lost')} AS duel_win_pct",
    )


def player_season_stats(player_stats: DataFrame) -> DataFrame:
    """Per player, team, league, source, tournament and season: totals, per-90
    rates and percentages over rows with minutes played."""
    return finish_player_season(player_season_aggregates(player_stats))


TEAM_SEASON_KEYS = ["team_id", "team_name", "league_name", "dataset_source", "tournament_id", "season_id"]

# (output, column, digits) for the plain team means.
TEAM_MEANS = [
    ("avg_possession", "possession_pct", 1), ("avg_shots", "total_shots", 1),
    ("avg_sot", "shots_on_target", 1), ("avg_tackles", "total_tackles", 1),
    ("avg_interceptions", "interceptions", 1), ("avg_corners", "corners", 1),
    ("avg_fouls", "fouls", 1), ("avg_big_chances", "big_chances", 1),
    ("avg_dribbles_completed", "dribbles_completed", 1), ("avg_aerial_won", "aerial_duels_won", 1),
    ("avg_passes", "total_passes", 0), ("avg_yellows", "yellow_cards", 2),
]


def team_season_stats(team_stats: DataFrame) -> DataFrame:
    """Per-season team averages; pass accuracy is a ratio of means and aerial
    win share a mean of per-match ratios."""
    aerial = F.when(F.col("total_aerial_duels") > 0, F.col("aerial_duels_won") * F.lit(100.0) / F.col("total_aerial_duels"))
    agg = team_stats.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count("match_id").alias("matches"),
        *[F.avg(c).alias(f"_m_{o}") for o, c, _ in TEAM_MEANS],
        F.avg("accurate_passes").alias("_acc"), F.avg("total_passes").alias("_tot"),
        F.avg(aerial).alias("_aer"),
    )
    return agg.select(
        *TEAM_SEASON_KEYS, "matches",
        *[round_half_up(f"_m_{o}", d).alias(o) for o, _, d in TEAM_MEANS],
        round_half_up(safe_div(F.col("_acc"), F.col("_tot")) * F.lit(100.0), 1).alias("avg_pass_acc_pct"),
        round_half_up("_aer", 1).alias("avg_aerial_win_pct"),
    )


CLUB_MATCH_STATS = [
    "possession_pct", "total_shots", "shots_on_target", "total_passes", "accurate_passes",
    "total_tackles", "interceptions", "fouls", "big_chances", "corners",
]


def club_matches(matches: DataFrame, team_stats: DataFrame, team_id: str = FOCAL_TEAM_ID) -> DataFrame:
    """One club's matches from its own side, with its own match statistics.

    NULL scores compare as unknown and so fall through to a loss.
    """
    own = matches.filter((F.col("home_team_id") == team_id) | (F.col("away_team_id") == team_id))
    home = F.col("home_team_id") == team_id
    gf = F.when(home, F.col("home_score")).otherwise(F.col("away_score"))
    ga = F.when(home, F.col("away_score")).otherwise(F.col("home_score"))
    base = own.select(
        "match_id", "match_date", "tournament_id", "season_id", "league_name",
        F.when(home, "home").otherwise("away").alias("venue"),
        F.when(home, F.col("away_team_name")).otherwise(F.col("home_team_name")).alias("opponent"),
        gf.alias("goals_for"), ga.alias("goals_against"),
    ).withColumn(
        "result",
        F.when(F.col("goals_for") > F.col("goals_against"), "W")
        .when(F.col("goals_for") == F.col("goals_against"), "D").otherwise("L"),
    )
    stats = team_stats.filter(F.col("team_id") == team_id).select(
        F.col("match_id").alias("_ts_match"), *CLUB_MATCH_STATS
    )
    return base.join(stats, base["match_id"] == stats["_ts_match"], "left").drop("_ts_match")


# (output, player-season column, digits)
BENCHMARK_MEANS = [
    ("avg_rating", "avg_rating", 2), ("avg_touches_p90", "touches_p90", 2),
    ("avg_goals_p90", "goals_p90", 3), ("avg_assists_p90", "assists_p90", 3),
    ("avg_shots_p90", "shots_p90", 3), ("avg_xg", "avg_xg_per_match", 3),
    ("avg_key_passes_p90", "key_passes_p90", 3), ("avg_tackles_p90", "tackles_p90", 3),
    ("avg_interceptions_p90", "interceptions_p90", 3), ("avg_yellows_p90", "yellows_p90", 3),
    ("avg_pass_acc_pct", "pass_acc_pct", 1), ("avg_aerial_win_pct", "aerial_win_pct", 1),
    ("avg_duel_win_pct", "duel_win_pct", 1),
]


def league_benchmarks(player_season: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Per league, tournament, season and position: distinct players and
    unweighted means of the already rounded player-season rates."""
    return (
        player_season.filter(F.col("total_minutes") >= min_minutes)
        .groupBy("league_name", "tournament_id", "season_id", "position")
        .agg(
            F.count_distinct("player_id").alias("players"),
            *[round_half_up(F.avg(src), d).alias(out) for out, src, d in BENCHMARK_MEANS],
        )
    )


def market_values(valuations: DataFrame) -> DataFrame:
    """The latest valuation rows without the ingest timestamp."""
    return valuations.drop("ingested_at")


def _latest_value_per_name_club(values: DataFrame) -> DataFrame:
    keyed = values.withColumns({"_nk": norm("name"), "_ck": norm("club_name")})
    return latest(keyed, ["_nk", "_ck"], [("season_id", "desc"), ("market_value_eur", "desc")])


def scouting_player_season(
    player_season: DataFrame,
    aliases: DataFrame,
    values: DataFrame,
    wages: DataFrame,
    estimates: DataFrame,
) -> DataFrame:
    """Every player-season with its aliased club, latest market value and
    profile, and a reported wage or else an estimate.

    All four joins are left joins on lower(trim()) keys; they may multiply rows
    where a key repeats (wages are matched without their league on purpose).
    """
    base_cols = player_season.columns
    ps = player_season.withColumns({"_team_k": norm("team_name"), "_league_k": norm("league_name"), "_name_k": norm("player_name")})

    al = (aliases.select(
        norm("sofascore_team_name").alias("_al_team"), norm("league_name").alias("_al_league"),
        F.col("tm_club_name"),
    ))
    j = ps.join(al, (ps["_team_k"] == al["_al_team"]) & (ps["_league_k"] == al["_al_league"]), "left")
    j = j.withColumn("_club_k", F.coalesce(norm("tm_club_name"), F.col("_team_k")))

    v = _latest_value_per_name_club(values).select(
        F.col("_nk").alias("_v_name"), F.col("_ck").alias("_v_club"),
        F.col("player_id").alias("tm_player_id"), F.col("position").alias("_v_position"),
        F.col("nationality"), F.col("age"), F.col("market_value_eur"), F.col("contract_expiry"),
    )
    j = j.join(v, (j["_name_k"] == v["_v_name"]) & (j["_club_k"] == v["_v_club"]), "left")

    w = wages.select(
        norm("player_name").alias("_w_name"), norm("club_name").alias("_w_club"),
        F.col("wage_eur_annual").alias("_w_annual"),
    )
    j = j.join(w, (j["_name_k"] == w["_w_name"]) & (j["_team_k"] == w["_w_club"]), "left")

    e = estimates.select(norm("player_name").alias("_e_name"), F.col("predicted_wage_eur_annual").alias("_e_annual"))
    j = j.join(e, j["_name_k"] == e["_e_name"], "left")

    est = round_half_up("_e_annual", 0).cast("bigint")
    return j.select(
        *base_cols,
        "tm_club_name", "tm_player_id",
        F.coalesce(F.col("_v_position"), F.col("position")).alias("tm_position"),
        "nationality", "age", "market_value_eur", "contract_expiry",
        F.coalesce(F.col("_w_annual"), est).alias("wage_eur_annual"),
        F.when(F.col("_w_annual").isNotNull(), "capology_actual")
        .when(F.col("_e_annual").isNotNull(), "bqml_estimate").alias("wage_source"),
    )


def squad_finances(club_squad: DataFrame) -> DataFrame:
    """The focal club's current profiles and contracts, most valuable first."""
    return club_squad.select(
        "player_id", "name", "position", "age", "nationality", "height", "foot", "jersey_number",
        "date_of_birth", "joined_date", "signed_from", "signing_fee", "contract_expiry",
        "market_value_eur", "club_name", "season_id",
    ).orderBy(F.col("market_value_eur").desc_nulls_last(), F.col("player_id").asc_nulls_last())


def valuation_history(raw: DataFrame) -> DataFrame:
    """Every valuation snapshot with a value, ranked newest first per player,
    club and season; exact repeats stay and take consecutive ranks."""
    rows = raw.filter(F.col("market_value_eur").isNotNull()).select(
        "player_id", "name", "club_id", "club_name", "season_id", "market_value_eur", "ingested_date", "ingested_at"
    )
    ranked = row_number_within(
        rows, ["player_id", "club_id", "season_id"], "ingested_date", [F.col("ingested_at").desc_nulls_last()], "snapshot_rank",
    )
    return ranked.drop("ingested_at")


def wage_history(raw: DataFrame) -> DataFrame:
    """Distinct positive, non-loan wage snapshots ranked newest first per
    normalised player, club and league."""
    rows = _reported_wages(raw).distinct().withColumn("wage_eur_annual", annual_wage())
    return row_number_within(
        rows, [norm("player_name"), norm("club_name"), F.col("league_name")], "ingested_date",
        [F.col("wage_eur_weekly").desc_nulls_last(), F.col("player_name").asc_nulls_last()],
        "snapshot_rank",
    )


def wage_benchmark_rows(wages: DataFrame, valuations: DataFrame) -> DataFrame:
    """Latest wages left-joined to every matching valuation season."""
    v = valuations.select(norm("name").alias("_v_name"), norm("club_name").alias("_v_club"), "market_value_eur")
    w = wages.withColumns({"_w_name": norm("player_name"), "_w_club": norm("club_name")})
    return w.join(v, (w["_w_name"] == v["_v_name"]) & (w["_w_club"] == v["_v_club"]), "left")


def _wage_benchmark_columns(groups: DataFrame) -> DataFrame:
    """Publish groups with mean wage ``_w``, mean value ``_v`` and wage quartiles ``_q``."""
    return groups.select(
        "league_name", "position_group", "league_tier", "player_count",
        round_half_up("_w", 0).alias("avg_wage_eur"),
        round_half_up("_v", 0).alias("avg_value_eur"),
        round_half_up(safe_div(F.col("_w"), F.col("_v")) * F.lit(100.0), 2).alias("wage_to_value_pct"),
        F.col("_q")[0].cast("double").alias("p25_wage_eur"),
        F.col("_q")[1].cast("double").alias("p50_wage_eur"),
        F.col("_q")[2].cast("double").alias("p75_wage_eur"),
    )


def _wage_benchmark_measures(joined: DataFrame, quartiles) -> DataFrame:
    grouped = joined.filter(F.col("league_name").isNotNull() & F.col("position_group").isNotNull()).groupBy(
        "league_name", "position_group"
    )
    return _wage_benchmark_columns(grouped.agg(
        F.min("league_tier").alias("league_tier"),
        F.count(F.lit(1)).alias("player_count"),
        F.avg("wage_eur_annual").alias("_w"),
        F.avg("market_value_eur").alias("_v"),
        quartiles.alias("_q"),
    ))


def wage_benchmarks(wages: DataFrame, valuations: DataFrame) -> DataFrame:
    """Per league and position group: exact interpolated quartiles of annual
    wage, mean wage, mean value and the wage-to-value ratio.

    Rows are first counted per wage.  The quartiles are read off the running
    totals of these counts, which are sorted on disk if they do not fit, so no
    aggregate holds a group's wages in memory.
    """
    group = ["league_name", "position_group"]
    joined = wage_benchmark_rows(wages, valuations).filter(F.col("league_name").isNotNull() & F.col("position_group").isNotNull())
    counts = joined.groupBy(*group, F.col("wage_eur_annual").cast("double").alias("_wage")).agg(
        F.min("league_tier").alias("_tier"), F.count(F.lit(1)).alias("_rows"), F.count("wage_eur_annual").alias("_n"),
        F.sum("market_value_eur").alias("_value"), F.count("market_value_eur").alias("_values"),
    )
    ordered = Window.partitionBy(*group).orderBy("_wage")
    counts = counts.withColumns({
        "_end": F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_all": F.sum("_n").over(Window.partitionBy(*group)),
    })

    def quantile(share: float) -> Column:
        place = (F.col("_all") - 1) * share
        at = lambda i: F.max(F.when((F.col("_end") - F.col("_n") <= i) & (i < F.col("_end")), F.col("_wage")))
        part = F.max(place - F.floor(place))
        return at(F.floor(place)) * (1 - part) + at(F.ceil(place)) * part

    return _wage_benchmark_columns(counts.groupBy(*group).agg(
        F.min("_tier").alias("league_tier"),
        F.sum("_rows").alias("player_count"),
        safe_div(F.sum(F.col("_wage") * F.col("_n")), F.sum("_n")).alias("_w"),
        safe_div(F.sum("_value"), F.sum("_values")).alias("_v"),
        F.array(quantile(0.25), quantile(0.5), quantile(0.75)).alias("_q"),
    ))


def dim_league(existing: DataFrame | None, matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Upsert leagues: stored ids seen again take the newest name and country
    but keep their source; unseen ids are inserted."""
    incoming = latest(
        matches.filter(F.col("tournament_id").isNotNull()).select("tournament_id", "league_name", "dataset_source", "match_date", "match_id"),
        ["tournament_id"], [("match_date", "desc"), ("match_id", "desc")],
    )
    countries = leagues.select(F.col("tournament_id").alias("_c_tid"), "country")
    incoming = incoming.join(countries, incoming["tournament_id"] == countries["_c_tid"], "left").select(
        "tournament_id", "league_name", "dataset_source", "country"
    )
    if existing is None:
        return incoming
    s = existing.select(
        F.col("tournament_id").alias("_s_tid"), F.col("league_name").alias("_s_name"),
        F.col("dataset_source").alias("_s_src"), F.col("country").alias("_s_country"),
    )
    j = s.join(incoming, s["_s_tid"] == incoming["tournament_id"], "full_outer")
    seen = F.col("tournament_id").isNotNull()
    stored = F.col("_s_tid").isNotNull()
    return j.select(
        F.coalesce(F.col("_s_tid"), F.col("tournament_id")).alias("tournament_id"),
        F.when(seen, F.col("league_name")).otherwise(F.col("_s_name")).alias("league_name"),
        F.when(stored, F.col("_s_src")).otherwise(F.col("dataset_source")).alias("dataset_source"),
        F.when(seen, F.col("country")).otherwise(F.col("_s_country")).alias("country"),
    )


def _insert_new(existing: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    if existing is None:
        return incoming
    new = incoming.join(existing.select(F.col(key).alias("_s_key")), incoming[key] == F.col("_s_key"), "left_anti")
    return existing.select(*incoming.columns).unionByName(new)


def team_candidates(matches: DataFrame) -> DataFrame:
    """(team_id, team_name, match_date, match_id) for both sides, id not NULL."""
    sides = [("home_team_id", "home_team_name"), ("away_team_id", "away_team_name")]
    parts = [
        matches.select(F.col(i).alias("team_id"), F.col(n).alias("team_name"), "match_date", "match_id")
        for i, n in sides
    ]
    return parts[0].unionByName(parts[1]).filter(F.col("team_id").isNotNull())


def dim_team(existing: DataFrame | None, matches: DataFrame) -> DataFrame:
    """Insert teams not yet stored, named after their earliest match; stored
    names never change."""
    incoming = latest(team_candidates(matches), ["team_id"], [("match_date", "asc"), ("match_id", "asc")])
    return _insert_new(existing, incoming.select("team_id", "team_name"), "team_id")


def dim_player(
    existing: DataFrame | None,
    player_season: DataFrame,
    scouting: DataFrame,
    valuations: DataFrame,
) -> DataFrame:
    """Insert players not yet stored, with name, broad and detailed position,
    nationality, foot and height."""
    base = player_season.filter(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.min("player_name").alias("player_name"), F.min("position").alias("position")
    )
    prof = scouting.filter(F.col("player_id").isNotNull()).groupBy(F.col("player_id").alias("_p_id")).agg(
        F.min("tm_position").alias("detailed_position"), F.min("nationality").alias("nationality")
    )
    links = scouting.filter(F.col("player_id").isNotNull() & F.col("tm_player_id").isNotNull()).select(
        F.col("player_id").alias("_l_id"), "tm_player_id"
    ).distinct()
    body = valuations.select(F.col("player_id").alias("_b_tm"), "foot", "height")
    phys = links.join(body, links["tm_player_id"] == body["_b_tm"]).groupBy("_l_id").agg(
        F.min("foot").alias("foot"), F.min("height").alias("height")
    )
    incoming = (
        base.join(prof, base["player_id"] == prof["_p_id"], "left")
        .join(phys, base["player_id"] == phys["_l_id"], "left")
        .select("player_id", "player_name", "position", "detailed_position", "nationality", "foot", "height")
    )
    return _insert_new(existing, incoming, "player_id")
