"""Batch jobs that write: ingestion of landed documents, the nightly refresh,
raw snapshots, the wage-estimation run and the archetype run.

Each job takes ``(spark, root)`` plus options; outputs go under ``out_root``,
by default a new folder under the session's shared checkpoint folder.  Writes
are per run and versioned, so a rerun never duplicates rows.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import DEFAULT_AS_OF, FOCAL_CLUB_TEXT
from touchline.operators import archetypes, extract, gold, linkage, quality, season_views, silver, wages
from touchline.operators.declarations import NOT_NULL
from touchline.plans import build
from touchline.plans.session import run_folder
from touchline.sources import sinks
from touchline.sources.schemas import RAW_SCHEMAS
from touchline.sources.tables import load_seed, table_path

MATCH_COLUMNS = [
    "match_id", "match_date", "match_round", "tournament_id", "season_id", "league_name", "home_team_id",
    "home_team_name", "away_team_id", "away_team_name", "status", "home_score", "away_score", "ingested_date", "ingested_at",
]
JSON_KINDS = ["round", "event", "cuptree", "lineups", "statistics", "shotmap", "seasons"]


def _dataset(df: DataFrame) -> DataFrame:
    return df.withColumn("dataset", F.when(F.col("tournament_id") == "16", "wc_26").otherwise("standard"))


def ingest_match_feed(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    run_id: str = "landed",
    round_start: int = 1,
    since: int | None = None,
) -> DataFrame:
    """Landed match-feed documents into the four raw match-feed tables.

    Invalid JSON documents are quarantined by id; player rows of matches
    without statistics are dropped; each table gets this run's rows as one
    run partition.  Returns the match rows written.
    """
    out_root = out_root or run_folder(spark, "ingest_match_feed")
    docs = build.documents(spark, root)
    leagues = build.raw(spark, root, "league_params")
    matches = _dataset(extract.landed_matches(docs, leagues, round_start, since))
    lineups = _dataset(quality.drop_statless_matches(extract.flatten_lineups(docs, matches)))
    teams = _dataset(extract.pivot_team_stats(docs, matches))
    shots = _dataset(extract.flatten_shots(docs, matches))
    for name, df in [("fixtures_raw", matches), ("player_match_raw", lineups), ("team_match_raw", teams), ("shots_raw", shots),
                     ("quarantine", extract.unparseable(docs, JSON_KINDS))]:
        sinks.append_run(df, os.path.join(out_root, name), run_id)
    written = sinks.read_runs(spark, os.path.join(out_root, "fixtures_raw"))
    if written is None:
        return matches.select(*MATCH_COLUMNS).limit(0)
    return written.filter(F.col("run_id") == run_id).select(*MATCH_COLUMNS)


VALUATION_PAGE_COLUMNS = ["doc_id", "player_id", "name", "position", "age", "market_value_eur", "date_of_birth",
                          "contract_expiry", "club_id", "season_id", "ingested_date"]


def ingest_valuation_pages(spark: SparkSession, root: str, out_root: str | None = None, run_id: str = "landed") -> DataFrame:
    """Squad pages into complete valuation rows appended to the raw valuation
    table; pages without player rows are reported."""
    out_root = out_root or run_folder(spark, "ingest_valuation_pages")
    docs = build.documents(spark, root)
    rows = extract.valuation_rows(docs, build.raw(spark, root, "league_params"))
    sinks.append_run(rows, os.path.join(out_root, "squad_snapshots"), run_id)
    written = sinks.read_runs(spark, os.path.join(out_root, "squad_snapshots"))
    written = rows.limit(0) if written is None else written.filter(F.col("run_id") == run_id)
    pages = extract.documents_of(docs, "squad").select("doc_id", "ingested_at")
    empty = pages.join(written.select("doc_id").distinct(), "doc_id", "left_anti").withColumn("reason", F.lit("no player rows"))
    sinks.append_run(empty, os.path.join(out_root, "valuation_page_failures"), run_id)
    return written.select(*VALUATION_PAGE_COLUMNS)


WAGE_PAGE_COLUMNS = ["doc_id", "player_name", "club_name", "position_group", "wage_eur_weekly", "wage_eur_annual", "ingested_date"]


def ingest_wage_pages(spark: SparkSession, root: str, out_root: str | None = None, run_id: str = "landed") -> DataFrame:
    """Wage pages into wage rows appended to the raw wage table; pages without
    a data array are reported and the rest continue."""
    out_root = out_root or run_folder(spark, "ingest_wage_pages")
    docs = build.documents(spark, root)
    rows = extract.wage_rows(docs, build.raw(spark, root, "league_params"))
    sinks.append_run(rows, os.path.join(out_root, "wage_reports"), run_id)
    sinks.append_run(extract.wage_pages_without_data(docs), os.path.join(out_root, "wage_page_failures"), run_id)
    written = sinks.read_runs(spark, os.path.join(out_root, "wage_reports"))
    if written is None:
        return rows.select(*WAGE_PAGE_COLUMNS).limit(0)
    return written.filter(F.col("run_id") == run_id).select(*WAGE_PAGE_COLUMNS)


# Table -> (layer, partition columns, clustering columns)
LAYOUT = {
    "latest_matches": ("silver", [], ["match_date"]),
    "latest_player_stats": ("silver", [], ["match_date"]),
    "latest_team_stats": ("silver", [], ["match_date"]),
    "latest_shots": ("silver", [], ["match_date"]),
    "latest_valuations": ("silver", [], ["player_id"]),
    "latest_club_squad": ("silver", [], ["player_id"]),
    "latest_wages": ("silver", [], ["league_name"]),
    "latest_wage_estimates": ("silver", [], ["player_name"]),
    "player_season_stats": ("gold", ["season_id"], ["tournament_id", "player_id"]),
    "team_season_stats": ("gold", [], ["tournament_id"]),
    "club_matches": ("gold", [], ["match_date"]),
    "league_benchmarks": ("gold", [], ["tournament_id"]),
    "market_values": ("gold", [], ["player_id"]),
    "scouting_player_season": ("gold", ["season_id"], ["league_name", "player_id"]),
    "squad_finances": ("gold", [], []),
    "valuation_history": ("gold", [], ["player_id"]),
    "wage_history": ("gold", [], ["league_name"]),
    "wage_benchmarks": ("gold", [], []),
    "dim_league": ("gold", [], []),
    "dim_team": ("gold", [], []),
    "dim_player": ("gold", [], []),
    "player_profiles": ("gold", [], ["position_group"]),
}

DESCRIPTIONS = {
    "match_id": "Match-feed match id",
    "player_id": "Provider player id",
    "dataset_source": "Landed dataset: standard (leagues) or wc_26 (cup)",
    "total_minutes": "Minutes played over the season",
    "wage_source": "capology_actual (reported), bqml_estimate (model) or NULL",
}


def _store(df: DataFrame, out_root: str, name: str, target: str) -> DataFrame:
    """Write a table as a new version in its declared layout and read it back with its own types."""
    layer, parts, cluster = LAYOUT[name]
    path = sinks.materialize(df, out_root, layer, name, target, parts, cluster, DESCRIPTIONS)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _with_appended(landed: DataFrame, path: str) -> DataFrame:
    """A landed raw table together with the rows that jobs have appended under ``path``."""
    appended = sinks.read_runs(landed.sparkSession, path)
    return landed if appended is None else landed.unionByName(appended.select(*landed.columns))


def refresh_valuations(spark: SparkSession, root: str, out_root: str | None = None, run_id: str = "landed", target: str = "dev") -> DataFrame:
    """Append the landed squad pages to the raw valuations and rebuild the silver valuation table from both."""
    out_root = out_root or run_folder(spark, "refresh_valuations")
    ingest_valuation_pages(spark, root, out_root, run_id)
    rows = _with_appended(build.raw(spark, root, "squad_snapshots"), os.path.join(out_root, "squad_snapshots"))
    return _store(silver.latest_valuations(rows), out_root, "latest_valuations", target)


def refresh_wages(spark: SparkSession, root: str, out_root: str | None = None, run_id: str = "landed", target: str = "dev") -> DataFrame:
    """Append the landed wage pages to the raw wages and rebuild the silver wage table from both."""
    out_root = out_root or run_folder(spark, "refresh_wages")
    ingest_wage_pages(spark, root, out_root, run_id)
    rows = _with_appended(build.raw(spark, root, "wage_reports"), os.path.join(out_root, "wage_reports"))
    return _store(silver.latest_wages(rows), out_root, "latest_wages", target)


def season_gaps(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """How complete every season is; ids of finished matches that lack any detail go to ``matches_to_fetch``."""
    out_root = out_root or run_folder(spark, "season_gaps")
    details = [build.raw(spark, root, t) for t in ("player_match_raw", "team_match_raw", "shots_raw")]
    detailed = season_views.matches_with_details(build.latest_matches(spark, root), *details)
    lacking = detailed.filter("status = 'finished' AND NOT (has_players AND has_team_stats AND has_shots)")
    lacking.select("match_id", "tournament_id", "season_id", "has_players", "has_team_stats", "has_shots").write.mode(
        "errorifexists").parquet(os.path.join(out_root, "matches_to_fetch"))
    return season_views.season_gaps(detailed)


def compact_raw_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rewrite the append-only raw tables without exactly repeated rows under ``out_root``, which then serves as a root itself."""
    out_root = out_root or run_folder(spark, "compacted")
    report = []
    for name in RAW_DATASETS:
        # As stored, so that columns and types beyond the declared ones stay.
        landed = spark.read.parquet(table_path(root, name))
        path = table_path(out_root, name)
        # Repeated rows meet in small parts first: few rows repeat, so looking for them before the shuffle only fills memory.
        landed.repartition(*landed.columns).distinct().write.mode("errorifexists").parquet(path)
        before, after = landed.count(), spark.read.parquet(path).count()
        report.append((name, before, after, before - after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, rows_removed bigint")


def refresh_tables(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    target: str = "dev",
    profiles: bool = False,
    text: str = FOCAL_CLUB_TEXT,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild every silver and gold table from the raw tables in dependency
    order, writing each as a new version and reading it back for the next
    step (which also cuts lineage).  Dimensions merge with their stored
    versions.  Returns (table_name, row_count)."""
    _, counts = stored_tables(spark, root, out_root or run_folder(spark, "refresh_tables"), target, profiles, text)
    return spark.createDataFrame([(name, c["rows"]) for name, c in counts.items()], "table_name string, row_count bigint")


def stored_tables(
    spark: SparkSession,
    root: str,
    out_root: str,
    target: str = "dev",
    profiles: bool = False,
    text: str = FOCAL_CLUB_TEXT,
    only: Collection[str] | None = None,
) -> tuple[dict[str, DataFrame], dict[str, dict[str, int]]]:
    """Build the silver and gold tables, each once, and give them with what was counted while they were written.

    The counts are rows, and NULLs and blanks of the columns declared not null.
    With ``only``, the other tables are planned but neither stored nor counted.
    """
    raw = {t: build.raw(spark, root, t) for t in
           ["fixtures_raw", "player_match_raw", "team_match_raw", "shots_raw", "squad_snapshots", "wage_reports",
            "wage_estimates_raw", "club_aliases", "league_params"]}
    leagues = raw["league_params"]
    done: dict[str, DataFrame] = {}
    counts: dict[str, dict[str, int]] = {}
    declared = dict(NOT_NULL)

    def write(name: str, df: DataFrame) -> None:
        if only is not None and name not in only:
            done[name] = df
            return
        seen = Observation()
        done[name] = _store(df.observe(seen, *quality.null_counts(declared.get(name, []))), out_root, name, target)
        counts[name] = seen.get

    from touchline.operators import bronze

    write("latest_matches", silver.latest_matches(bronze.union_matches(raw["fixtures_raw"], leagues)))
    write("latest_player_stats", silver.latest_player_stats(bronze.union_player_stats(raw["player_match_raw"], leagues), done["latest_matches"]))
    write("latest_team_stats", silver.latest_team_stats(bronze.union_team_stats(raw["team_match_raw"], leagues)))
    write("latest_shots", silver.latest_shots(bronze.union_shots(raw["shots_raw"], leagues), done["latest_matches"]))
    write("latest_valuations", silver.latest_valuations(raw["squad_snapshots"]))
    write("latest_club_squad", silver.latest_club_squad(bronze.club_rows(raw["squad_snapshots"], text)))
    write("latest_wages", silver.latest_wages(raw["wage_reports"]))
    write("latest_wage_estimates", silver.latest_wage_estimates(raw["wage_estimates_raw"]))
    write("player_season_stats", gold.player_season_stats(done["latest_player_stats"]))
    write("team_season_stats", gold.team_season_stats(done["latest_team_stats"]))
    write("club_matches", gold.club_matches(done["latest_matches"], done["latest_team_stats"]))
    write("league_benchmarks", gold.league_benchmarks(done["player_season_stats"]))
    write("market_values", gold.market_values(done["latest_valuations"]))
    write("scouting_player_season", gold.scouting_player_season(
        done["player_season_stats"], raw["club_aliases"], done["market_values"], done["latest_wages"], done["latest_wage_estimates"]))
    write("squad_finances", gold.squad_finances(done["latest_club_squad"]))
    write("valuation_history", gold.valuation_history(raw["squad_snapshots"]))
    write("wage_history", gold.wage_history(raw["wage_reports"]))
    write("wage_benchmarks", gold.wage_benchmarks(done["latest_wages"], done["latest_valuations"]))
    stored = {d: sinks.read_latest_version(spark, out_root, "gold", d, target) for d in ("dim_league", "dim_team", "dim_player")}
    write("dim_league", gold.dim_league(stored["dim_league"], done["latest_matches"], leagues))
    write("dim_team", gold.dim_team(stored["dim_team"], done["latest_matches"]))
    write("dim_player", gold.dim_player(stored["dim_player"], done["player_season_stats"], done["scouting_player_season"], done["latest_valuations"]))
    if profiles:
        features = archetypes.impute_features(archetypes.profile_features(done["scouting_player_season"]))
        models = archetypes.fit_archetypes(features)
        centroids, scaling = archetypes.model_tables(models, spark)
        write("player_profiles", archetypes.player_profiles(features, centroids, scaling))
    return done, counts


RAW_DATASETS = {
    "fixtures_raw": "match_feed", "player_match_raw": "match_feed", "team_match_raw": "match_feed", "shots_raw": "match_feed",
    "squad_snapshots": "valuation_feed", "wage_reports": "wage_feed", "wage_estimates_raw": "wage_feed",
}


def snapshot_raw_tables(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    tables: list[str] | None = None,
) -> DataFrame:
    """Dated Parquet copies of the raw tables under date/dataset/table, with a
    report of what was written and what was missing."""
    out_root = out_root or run_folder(spark, "snapshots")
    tables = tables or list(RAW_DATASETS)
    chosen = {}
    for t in tables:
        dataset = RAW_DATASETS.get(t, "other")
        path = table_path(root, t)
        chosen[t] = (dataset, spark.read.parquet(path) if sinks.path_exists(spark, path) else None)
    return sinks.snapshot_tables(spark, chosen, out_root, as_of)


def _fitted_wage_model(spark: SparkSession, root: str, out_root: str) -> tuple[wages.WageModel, DataFrame]:
    """Fit the wage model and store it with its coefficients and the split into training and holdout rows."""
    split = wages.split_training_set(build.wage_training_set(spark, root))
    split_path = os.path.join(out_root, "wage_training_split")
    split.write.mode("errorifexists").parquet(split_path)
    split = spark.read.parquet(split_path)
    model = wages.fit_wage_model(split)
    model.pipeline.write().save(os.path.join(out_root, "wage_model"))
    wages.coefficients(model, spark).write.mode("errorifexists").parquet(os.path.join(out_root, "wage_model_coefficients"))
    return model, split


def _appended_predictions(spark: SparkSession, root: str, model: wages.WageModel, out_root: str, as_of: str) -> DataFrame:
    """Append this run's predictions to the estimates table; a rerun on the same day replaces them."""
    predictions = wages.predict_wages(model, build.raw(spark, root, "squad_snapshots"), build.raw(spark, root, "league_params"), as_of)
    path = os.path.join(out_root, "wage_estimates_raw")
    sinks.append_run(predictions, path, as_of)
    appended = sinks.read_runs(spark, path)
    return predictions.limit(0) if appended is None else appended.filter(F.col("run_id") == as_of).select(*predictions.columns)


def fit_wage_model(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Fit and store the wage model; returns its coefficients."""
    model, _ = _fitted_wage_model(spark, root, out_root or run_folder(spark, "wage_model"))
    return wages.coefficients(model, spark)


def predict_wages(spark: SparkSession, root: str, out_root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Score every current valuation and append the predictions to the estimates table."""
    out_root = out_root or run_folder(spark, "wage_predictions")
    model = wages.fit_wage_model(build.split_training_set(spark, root))
    return _appended_predictions(spark, root, model, out_root, as_of)


def wage_estimation_run(spark: SparkSession, root: str, out_root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Training set, split, fit, holdout evaluation, scoring and appended
    predictions, with coefficients, metrics and the run summary written."""
    out_root = out_root or run_folder(spark, "wage_estimation")
    model, split = _fitted_wage_model(spark, root, out_root)
    wages.evaluate_wage_model(model, split).write.mode("errorifexists").parquet(os.path.join(out_root, "wage_model_evaluation"))
    appended = _appended_predictions(spark, root, model, out_root, as_of)
    wages.prediction_summary(appended, as_of).write.mode("errorifexists").parquet(os.path.join(out_root, "prediction_summary"))
    return appended


def refresh_club_aliases(spark: SparkSession, root: str, list_path: str, out_root: str | None = None) -> DataFrame:
    """Renew both providers' club ids in the hand-kept alias list and write it back as CSV, with a coverage report.

    ``list_path`` is the CSV list, or the version that an earlier run wrote.
    Names, scores and methods stay as they are kept; an alias that resolves to no
    club loses its old id.  The list goes to ``club_aliases`` under ``out_root``
    and the report to ``club_link_report``.
    """
    out_root = out_root or run_folder(spark, "club_aliases")
    schema = RAW_SCHEMAS["club_aliases"]
    matches, valuations = build.latest_matches(spark, root), build.latest_valuations(spark, root)
    resolved = linkage.resolve_club_ids(load_seed(spark, list_path, schema), matches, valuations)
    ids = {"sofascore_team_id": F.col("resolved_team_id"), "tm_club_id": F.col("resolved_club_id")}
    written = sinks.export_csv(resolved.withColumns(ids).select(*schema.fieldNames()), os.path.join(out_root, "club_aliases"))
    renewed = load_seed(spark, written, schema)
    report = renewed.withColumnsRenamed({"sofascore_team_id": "resolved_team_id", "tm_club_id": "resolved_club_id"})
    sinks.append_run(linkage.club_link_report(report, matches, valuations), os.path.join(out_root, "club_link_report"), "newest")
    return renewed


def player_crosswalk(spark: SparkSession, root: str, out_root: str | None = None, as_of: str = DEFAULT_AS_OF, scorer: str = "wratio") -> DataFrame:
    """Link players across providers and publish the links as CSV, with a report of rows per method and coverage.

    Rows go to ``player_crosswalk`` under ``out_root`` and the report to ``player_crosswalk_report``.
    """
    out_root = out_root or run_folder(spark, "player_crosswalk")
    players = build.appearances(spark, root)
    links = build.player_crosswalk(spark, root, as_of, scorer, players)
    written = load_seed(spark, sinks.export_csv(links, os.path.join(out_root, "player_crosswalk")), links.schema, keep_empty=True)
    report = linkage.crosswalk_report(written, players)
    sinks.append_run(report, os.path.join(out_root, "player_crosswalk_report"), as_of)
    return written


def _features(spark: SparkSession, root: str) -> DataFrame:
    return archetypes.impute_features(build.profile_features(spark, root))


def fit_archetypes(spark: SparkSession, root: str) -> DataFrame:
    """Davies-Bouldin index per position group and k, the chosen k marked."""
    return archetypes.archetype_trials(archetypes.fit_archetypes(_features(spark, root)), spark)


def archetype_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Each group's fitted centroids per feature in original units."""
    centroids, scaling = archetypes.model_tables(archetypes.fit_archetypes(_features(spark, root)), spark)
    return archetypes.archetype_centroids(centroids, scaling)


def archetype_run(spark: SparkSession, root: str, out_root: str | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Features, per-group imputation, k-means per group and a profile for
    every player-season; model tables are written beside the profiles."""
    out_root = out_root or run_folder(spark, "archetypes")
    feats_path = os.path.join(out_root, "profile_features_imputed")
    _features(spark, root).write.mode("errorifexists").parquet(feats_path)
    features = spark.read.parquet(feats_path)
    models = archetypes.fit_archetypes(features)
    centroids, scaling = archetypes.model_tables(models, spark)
    archetypes.archetype_trials(models, spark).write.mode("errorifexists").parquet(os.path.join(out_root, "archetype_trials"))
    archetypes.archetype_centroids(centroids, scaling).write.mode("errorifexists").parquet(os.path.join(out_root, "archetype_centroids"))
    return archetypes.player_profiles(features, centroids, scaling, labels)

