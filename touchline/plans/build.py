"""Named table builds: each function takes ``(spark, root)``, reads the landed
tables under ``root`` and returns the table as a lazy DataFrame.

These compose the operators in dependency order (raw -> bronze -> silver ->
gold); nothing is collected, so every build is one Catalyst plan that prunes
columns and pushes filters into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import DEFAULT_AS_OF, FOCAL_CLUB_TEXT, FOCAL_TEAM_ID, MIN_MINUTES
from touchline.operators import approx, archetypes, bronze, extract, gold, linkage, quality, scouting, season_views, silver, wages
from touchline.sources.tables import read_raw


def raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed scan of one landed table."""
    return read_raw(spark, root, table)


# Bronze

def union_matches(spark: SparkSession, root: str) -> DataFrame:
    return bronze.union_matches(raw(spark, root, "fixtures_raw"), raw(spark, root, "league_params"))


def union_player_stats(spark: SparkSession, root: str) -> DataFrame:
    return bronze.union_player_stats(raw(spark, root, "player_match_raw"), raw(spark, root, "league_params"))


def union_team_stats(spark: SparkSession, root: str) -> DataFrame:
    return bronze.union_team_stats(raw(spark, root, "team_match_raw"), raw(spark, root, "league_params"))


def union_shots(spark: SparkSession, root: str) -> DataFrame:
    return bronze.union_shots(raw(spark, root, "shots_raw"), raw(spark, root, "league_params"))


def club_rows(spark: SparkSession, root: str, text: str = FOCAL_CLUB_TEXT) -> DataFrame:
    return bronze.club_rows(raw(spark, root, "squad_snapshots"), text)


# Silver

def latest_matches(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_matches(union_matches(spark, root))


def latest_player_stats(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_player_stats(union_player_stats(spark, root), latest_matches(spark, root))


def latest_team_stats(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_team_stats(union_team_stats(spark, root))


def latest_shots(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_shots(union_shots(spark, root), latest_matches(spark, root))


def latest_valuations(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_valuations(raw(spark, root, "squad_snapshots"))


def latest_club_squad(spark: SparkSession, root: str, text: str = FOCAL_CLUB_TEXT) -> DataFrame:
    return silver.latest_club_squad(club_rows(spark, root, text))


def latest_wages(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_wages(raw(spark, root, "wage_reports"))


def latest_wage_estimates(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_wage_estimates(raw(spark, root, "wage_estimates_raw"))


# Gold

def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.player_season_stats(latest_player_stats(spark, root))


def team_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.team_season_stats(latest_team_stats(spark, root))


def club_matches(spark: SparkSession, root: str, team_id: str = FOCAL_TEAM_ID) -> DataFrame:
    return gold.club_matches(latest_matches(spark, root), latest_team_stats(spark, root), team_id)


def league_benchmarks(spark: SparkSession, root: str, min_minutes: int = MIN_MINUTES) -> DataFrame:
    return gold.league_benchmarks(player_season_stats(spark, root), min_minutes)


def market_values(spark: SparkSession, root: str) -> DataFrame:
    return gold.market_values(latest_valuations(spark, root))


def scouting_player_season(spark: SparkSession, root: str) -> DataFrame:
    return gold.scouting_player_season(
        player_season_stats(spark, root),
        raw(spark, root, "club_aliases"),
        market_values(spark, root),
        latest_wages(spark, root),
        latest_wage_estimates(spark, root),
    )


def squad_finances(spark: SparkSession, root: str, text: str = FOCAL_CLUB_TEXT) -> DataFrame:
    return gold.squad_finances(latest_club_squad(spark, root, text))


def valuation_history(spark: SparkSession, root: str) -> DataFrame:
    return gold.valuation_history(raw(spark, root, "squad_snapshots"))


def wage_history(spark: SparkSession, root: str) -> DataFrame:
    return gold.wage_history(raw(spark, root, "wage_reports"))


def wage_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return gold.wage_benchmarks(latest_wages(spark, root), latest_valuations(spark, root))


def dim_league(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    return gold.dim_league(existing, latest_matches(spark, root), raw(spark, root, "league_params"))


def dim_team(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    return gold.dim_team(existing, latest_matches(spark, root))


def dim_player(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    return gold.dim_player(
        existing, player_season_stats(spark, root), scouting_player_season(spark, root), latest_valuations(spark, root)
    )


# Landed documents


def documents(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "feed_documents")


def finished_events(spark: SparkSession, root: str, round_start: int = 1, since: int | None = None) -> DataFrame:
    return extract.finished_events(documents(spark, root), round_start, since)


def cup_events(spark: SparkSession, root: str, cap: int = 50, since: int | None = None) -> DataFrame:
    return extract.cup_events(documents(spark, root), cap, since)


def flatten_matches(spark: SparkSession, root: str) -> DataFrame:
    return extract.landed_matches(documents(spark, root), raw(spark, root, "league_params"))


def flatten_lineups(spark: SparkSession, root: str) -> DataFrame:
    return extract.flatten_lineups(documents(spark, root), flatten_matches(spark, root))


def drop_statless_matches(spark: SparkSession, root: str) -> DataFrame:
    kept = quality.drop_statless_matches(raw(spark, root, "player_match_raw"))
    return kept.select("match_id", "ingested_at", "player_id", "minutes_played", "rating")


def pivot_team_stats(spark: SparkSession, root: str) -> DataFrame:
    return extract.pivot_team_stats(documents(spark, root), flatten_matches(spark, root))


def flatten_shots(spark: SparkSession, root: str) -> DataFrame:
    return extract.flatten_shots(documents(spark, root), flatten_matches(spark, root))


def season_catalog(spark: SparkSession, root: str) -> DataFrame:
    return extract.season_catalog(documents(spark, root), raw(spark, root, "league_params"))


def extract_clubs(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_clubs(documents(spark, root))


def extract_squad_rows(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_squad_rows(documents(spark, root))


TYPED_SQUAD_COLUMNS = ["doc_id", "player_id", "name", "position", "age", "market_value_eur", "date_of_birth",
                       "contract_expiry", "club_id", "season_id"]


def type_squad_rows(spark: SparkSession, root: str) -> DataFrame:
    return extract.type_squad_rows(extract.squad_rows(documents(spark, root))).select(*TYPED_SQUAD_COLUMNS)


def extract_wages(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_wages(documents(spark, root))


def run_log_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_log_outcomes(documents(spark, root))


# Linking

def resolve_club_ids(spark: SparkSession, root: str) -> DataFrame:
    return linkage.resolve_club_ids(raw(spark, root, "club_aliases"), latest_matches(spark, root), latest_valuations(spark, root))


def club_link_report(spark: SparkSession, root: str) -> DataFrame:
    return linkage.club_link_report(resolve_club_ids(spark, root), latest_matches(spark, root), latest_valuations(spark, root))


def link_candidates(spark: SparkSession, root: str) -> DataFrame:
    return linkage.link_candidates(latest_player_stats(spark, root), latest_valuations(spark, root), resolve_club_ids(spark, root))


def appearances(spark: SparkSession, root: str) -> DataFrame:
    return linkage.appearances(latest_player_stats(spark, root))


def _links_within_clubs(spark: SparkSession, root: str, players: DataFrame, scorer: str) -> DataFrame:
    # Equal names score alike, so two of them settle both the best and the runner-up.
    candidates = linkage.link_candidates(players, latest_valuations(spark, root), resolve_club_ids(spark, root), namesakes=2)
    return linkage.link_within_clubs(candidates, scorer)


def link_within_clubs(spark: SparkSession, root: str, scorer: str = "wratio") -> DataFrame:
    return _links_within_clubs(spark, root, latest_player_stats(spark, root), scorer)


def _links_by_name(spark: SparkSession, root: str, players: DataFrame, within: DataFrame, scorer: str) -> DataFrame:
    return linkage.link_by_name(linkage.unlinked_players(players, within), linkage.valuation_pool(latest_valuations(spark, root)), scorer)


def link_by_name(spark: SparkSession, root: str, scorer: str = "wratio") -> DataFrame:
    players = appearances(spark, root)
    return _links_by_name(spark, root, players, _links_within_clubs(spark, root, players, scorer), scorer)


def player_crosswalk(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, scorer: str = "wratio", players: DataFrame | None = None
) -> DataFrame:
    """Links of both kinds; ``players`` are the :func:`appearances`, if at hand."""
    players = appearances(spark, root) if players is None else players
    within = _links_within_clubs(spark, root, players, scorer).checkpoint()
    return linkage.player_crosswalk(within, _links_by_name(spark, root, players, within, scorer), as_of)


def build_club_aliases(spark: SparkSession, root: str, manual: DataFrame | None = None, scorer: str = "wratio") -> DataFrame:
    teams = linkage.match_feed_teams(latest_matches(spark, root))
    clubs = latest_valuations(spark, root).select("club_id", "club_name", "league_name")
    return linkage.build_club_aliases(teams, clubs, manual, scorer)


def crosswalk_audit(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return linkage.crosswalk_audit(scouting_player_season(spark, root), player_crosswalk(spark, root, as_of))


# Wage model

def wage_training_set(spark: SparkSession, root: str) -> DataFrame:
    return wages.wage_training_set(latest_wages(spark, root), raw(spark, root, "squad_snapshots"))


def split_training_set(spark: SparkSession, root: str) -> DataFrame:
    return wages.split_training_set(wage_training_set(spark, root))


def evaluate_wage_model(spark: SparkSession, root: str) -> DataFrame:
    split = split_training_set(spark, root)
    return wages.evaluate_wage_model(wages.fit_wage_model(split), split)


def prediction_summary(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    est = raw(spark, root, "wage_estimates_raw")
    day = est.select(F.max("prediction_date")).scalar() if run_date is None else run_date
    return wages.prediction_summary(est, day)


def wage_estimate_history(spark: SparkSession, root: str, player: str, club: str) -> DataFrame:
    return wages.wage_estimate_history(raw(spark, root, "wage_estimates_raw"), player, club)


# Archetypes

def profile_features(spark: SparkSession, root: str) -> DataFrame:
    return archetypes.profile_features(scouting_player_season(spark, root))


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    return archetypes.impute_features(profile_features(spark, root))


# Scouting

def current_squad(spark: SparkSession, root: str, text: str = FOCAL_CLUB_TEXT) -> DataFrame:
    return scouting.current_squad(latest_club_squad(spark, root, text))


def fit_candidates(spark: SparkSession, root: str, exclude_league: str = "1RFEF") -> DataFrame:
    return scouting.fit_candidates(player_season_stats(spark, root), exclude_league)


def scouting_pool(spark: SparkSession, root: str) -> DataFrame:
    return scouting.scouting_pool(scouting_player_season(spark, root))


def search_players(spark: SparkSession, root: str, text: str = "", league: str | None = None, position: str | None = None) -> DataFrame:
    return scouting.search_players(scouting_pool(spark, root), text, league, position)


def fit_scores(spark: SparkSession, root: str) -> DataFrame:
    scored = scouting.fit_scores(player_season_stats(spark, root), raw(spark, root, "league_params"))
    return scored.drop("player_name", "total_minutes")


def financial_fit(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scouting.financial_fit(scouting_player_season(spark, root), as_of)


def report_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scouting.report_rows(scouting_player_season(spark, root), league_benchmarks(spark, root), as_of)


def scouting_reports(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scouting.scouting_reports(scouting_player_season(spark, root), league_benchmarks(spark, root), as_of)


def benchmark_index(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scouting.benchmark_index(report_rows(spark, root, as_of))


def scouting_briefs(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scouting.scouting_briefs(report_rows(spark, root, as_of))


def scouting_shortlist(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    return scouting.scouting_shortlist(
        player_season_stats(spark, root), scouting_player_season(spark, root), raw(spark, root, "league_params"), as_of, k
    )


def wage_coverage(spark: SparkSession, root: str) -> DataFrame:
    return scouting.wage_coverage(scouting_player_season(spark, root))


# Following a season

def league_table(spark: SparkSession, root: str) -> DataFrame:
    return season_views.league_table(latest_matches(spark, root))


def team_form(spark: SparkSession, root: str) -> DataFrame:
    return season_views.team_form(latest_matches(spark, root))


def shot_profiles(spark: SparkSession, root: str) -> DataFrame:
    return season_views.shot_profiles(latest_shots(spark, root))


def player_match_log(spark: SparkSession, root: str) -> DataFrame:
    return season_views.player_match_log(latest_player_stats(spark, root), latest_matches(spark, root))


def team_style_profiles(spark: SparkSession, root: str) -> DataFrame:
    return season_views.team_style_profiles(team_season_stats(spark, root))


def unlinked_players(spark: SparkSession, root: str, scorer: str = "wratio") -> DataFrame:
    players = appearances(spark, root)
    candidates = linkage.link_candidates(players, latest_valuations(spark, root), resolve_club_ids(spark, root))
    return linkage.missing_values(scouting_player_season(spark, root), candidates, _links_within_clubs(spark, root, players, scorer))


# Quality and monitoring

def match_rate_regressions(spark: SparkSession, root: str) -> DataFrame:
    return quality.match_rate_regressions(scouting_player_season(spark, root), raw(spark, root, "link_baseline"))


def stale_tables(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    specs = [
        ("fixtures_raw", raw(spark, root, "fixtures_raw"), "ingested_date"),
        ("squad_snapshots", raw(spark, root, "squad_snapshots"), "ingested_date"),
        ("wage_reports", raw(spark, root, "wage_reports"), "ingested_date"),
        ("wage_estimates_raw", raw(spark, root, "wage_estimates_raw"), "prediction_date"),
    ]
    return quality.stale_tables(specs, as_of)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingest_summary(
        raw(spark, root, "fixtures_raw"), raw(spark, root, "player_match_raw"),
        raw(spark, root, "shots_raw"), raw(spark, root, "team_match_raw"),
    )


def daily_digest(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.daily_digest(match_rate_regressions(spark, root), stale_tables(spark, root, as_of), run_log_outcomes(spark, root))


# Approximate aggregates

def approx_league_coverage(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_league_coverage(union_player_stats(spark, root))


def approx_wage_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_wage_benchmarks(latest_wages(spark, root), latest_valuations(spark, root))
