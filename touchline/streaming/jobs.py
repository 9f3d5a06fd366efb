"""Streaming jobs over the landed tables and documents.

Each job reads its input with ``readStream`` (file source, declared schema) and
keeps its tables under ``out_root``; the checkpoint records progress, so a
stopped job resumes from the next unprocessed file.  Tables that change are
stored in parts by a key's hash, of which a batch reads and rewrites those its
rows fall in; readers see each batch whole or not at all.  A repeated batch
replaces its earlier attempt, and the order of arrival does not matter.
``trigger(availableNow)`` processes what has landed and stops, which is how a
scheduled run uses it.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import DEFAULT_AS_OF
from touchline.functions.common import latest
from touchline.operators import bronze, extract, gold, quality, silver
from touchline.plans.session import run_folder
from touchline.sources import parted, sinks
from touchline.sources.schemas import RAW_SCHEMAS
from touchline.sources.tables import read_raw, table_path

MATCH_COLUMNS = [
    "match_id", "match_date", "match_round", "tournament_id", "season_id", "league_name", "home_team_id",
    "home_team_name", "away_team_id", "away_team_name", "status", "home_score", "away_score", "ingested_date", "ingested_at",
]

#: What lineups, statistics and shots take from their match.
CONTEXT_COLUMNS = [
    "match_id", "match_date", "match_round", "league_name", "home_team_id", "home_team_name", "away_team_id", "away_team_name", "ingested_at",
]


def read_stream(spark: SparkSession, root: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over one landed table, be it a folder of part files or a single file."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, table)
    if sinks.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _dataset(df: DataFrame) -> DataFrame:
    return df.withColumn("dataset", F.when(F.col("tournament_id") == "16", "wc_26").otherwise("standard"))


def _appended(spark: SparkSession, path: str, like: DataFrame, before: str | None = None) -> DataFrame:
    """Everything appended under ``path``, or no rows with the columns of ``like``."""
    rows = sinks.read_runs(spark, path, before=before)
    return like.limit(0) if rows is None else rows.select(*like.columns)


def ingest_match_stream(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    days: int = 14,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Landed documents, read as a stream, into the four raw match-feed tables,
    keeping matches dated within ``days`` of ``as_of``.

    Documents land in any order.  Lineups, statistics and shots whose match is
    not known yet wait.  Known matches and waiting documents are stored in parts
    by match id, and a batch reads and writes only the parts of its own matches.
    Details without a match id belong to no match and are left out.  Cup matches
    need a bracket and its event, which may land far apart, so a batch that
    brings either resolves all of these few documents again.
    """
    out_root = out_root or run_folder(spark, "ingest_match_stream")
    leagues = read_raw(spark, root, "league_params")
    cutoff = (date.fromisoformat(as_of) - timedelta(days=days)).isoformat()
    recent = F.col("match_date") >= F.to_date(F.lit(cutoff))
    at = lambda name: os.path.join(out_root, name)
    document = spark.createDataFrame([], RAW_SCHEMAS["feed_documents"])

    def match_rows(events: DataFrame) -> DataFrame:
        return _dataset(extract.flatten_matches(events.select("tournament_id", "season_id", "ingested_at", "_e"), leagues))

    def cup_rows() -> DataFrame:
        return match_rows(extract.cup_event_rows(_appended(spark, at("cup_documents"), document)))

    def handle(docs: DataFrame, batch_id: int) -> None:
        run = f"{batch_id:012d}"
        matches = match_rows(extract.finished_event_rows(docs))
        sinks.append_run(matches, at("round_matches"), run)
        if sinks.append_run(docs.filter(F.col("doc_kind").isin("cuptree", "event")), at("cup_documents"), run):
            matches = matches.unionByName(cup_rows())
        details = docs.filter(F.col("doc_kind").isin("lineups", "statistics", "shotmap") & F.col("match_id").isNotNull())

        newest = lambda rows: latest(rows, ["match_id"], [("ingested_at", "desc")])
        arrived = newest(matches.select(*CONTEXT_COLUMNS))
        touched = parted.parts_of(arrived.select("match_id").union(details.select("match_id")), "match_id")
        if not touched:
            return
        before = parted.read_parts(arrived, at("known_matches"), touched, before=run)
        parted.replace_parts(newest(before.unionByName(arrived)), at("known_matches"), "match_id", touched, run, before=run)
        known = parted.read_parts(arrived, at("known_matches"), touched)
        details = details.unionByName(parted.read_parts(document, at("waiting_documents"), touched, before=run))
        waiting = details.join(known, "match_id", "left_anti").select(*document.columns)
        parted.replace_parts(waiting, at("waiting_documents"), "match_id", touched, run, before=run)

        ready = details.join(known.filter(recent), "match_id", "left_semi").select(*document.columns)
        lineups = quality.drop_statless_matches(extract.flatten_lineups(ready, known))
        for name, df in (("player_match_raw", lineups), ("team_match_raw", extract.pivot_team_stats(ready, known)),
                         ("shots_raw", extract.flatten_shots(ready, known))):
            sinks.append_run(_dataset(df), at(name), run)

    run_to_end(read_stream(spark, root, "feed_documents", files_per_batch), handle, at("_checkpoint"))
    cups = cup_rows()
    return _appended(spark, at("round_matches"), cups).unionByName(cups).filter(recent).select(*MATCH_COLUMNS)


def _latest_match_rows(rows: DataFrame) -> DataFrame:
    """Newest bronze match row per match, keeping the ingest columns."""
    return latest(rows, ["match_id"], [("ingested_at", "desc"), ("dataset_source", "asc"), ("league_name", "asc")])


def _fold_players(spark: SparkSession, root: str, out_root: str, name: str, key: str, result, files_per_batch: int | None) -> DataFrame:
    """Keep ``result``, a table made from the newest player rows with their teams, current while rows stream in.

    Three tables are stored: the newest match rows, the newest player rows and
    the result, the last two in parts by ``key``.  A batch of player rows renews
    the parts it falls in; a batch of match rows those whose players it gives
    another team.  ``result`` must need no rows of other parts.
    """
    leagues = read_raw(spark, root, "league_params")
    at = lambda table: os.path.join(out_root, table)
    player = bronze.union_player_stats(spark.createDataFrame([], RAW_SCHEMAS["player_match_raw"]), leagues)
    match = bronze.union_matches(spark.createDataFrame([], RAW_SCHEMAS["fixtures_raw"]), leagues)
    teams = ["match_id", "home_team_id", "home_team_name", "away_team_id", "away_team_name"]

    def stored_result(touched: set[int] | None) -> DataFrame:
        players = parted.read_parts(player, at("newest_players"), touched)
        matches = parted.read_parts(match, at("newest_matches"), touched if key == "match_id" else None)
        return result(silver._team_from_match(players, matches.select(*teams)))

    def handle_matches(rows: DataFrame, batch_id: int) -> None:
        run = f"{batch_id:012d}"
        arrived = _latest_match_rows(bronze.union_matches(rows, leagues))
        touched = parted.parts_of(arrived, "match_id")
        before = parted.read_parts(match, at("newest_matches"), touched, before=run)
        parted.replace_parts(_latest_match_rows(before.unionByName(arrived)), at("newest_matches"), "match_id", touched, run, before=run)
        changed = parted.read_parts(match, at("newest_matches"), touched).select(*teams).exceptAll(before.select(*teams))
        players = parted.read_parts(player, at("newest_players"), touched if key == "match_id" else None)
        moved = parted.parts_of(players.join(changed, "match_id", "left_semi"), key)
        if moved:
            parted.replace_parts(stored_result(moved), at(name), key, moved, f"matches-{run}")

    def handle_players(rows: DataFrame, batch_id: int) -> None:
        run = f"{batch_id:012d}"
        # The newest rows are picked once, together with the stored ones.
        arrived = bronze.union_player_stats(rows, leagues)
        touched = parted.parts_of(arrived, key)
        before = parted.read_parts(player, at("newest_players"), touched, before=run)
        parted.replace_parts(silver.latest_player_rows(before.unionByName(arrived)), at("newest_players"), key, touched, run, before=run)
        parted.replace_parts(stored_result(touched), at(name), key, touched, f"players-{run}")

    for table, handle in (("fixtures_raw", handle_matches), ("player_match_raw", handle_players)):
        run_to_end(read_stream(spark, root, table, files_per_batch), handle, at(f"_checkpoint_{table}"))
    return parted.read_parts(stored_result(set()), at(name))


PLAYER_OUT = [c for c in RAW_SCHEMAS["player_match_raw"].fieldNames() if c not in ("ingested_date", "ingested_at", "dataset")] + ["dataset_source"]


def upsert_latest_stream(spark: SparkSession, root: str, out_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Fold raw player rows, read as a stream, into the silver table stored as ``latest_player_stats``.

    The team columns follow the newest match row: a corrected match corrects
    them even if no player row comes with it.
    """
    out_root = out_root or run_folder(spark, "upsert_latest_stream")
    return _fold_players(spark, root, out_root, "latest_player_stats", "match_id", lambda rows: rows.select(*PLAYER_OUT), files_per_batch)


def stream_player_season_stats(spark: SparkSession, root: str, out_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Player-season statistics, stored as ``player_season_stats`` and kept current as player and match rows stream in.

    Statistics are formed from the newest rows of both streams, so a superseded
    row stops counting and a row that changes team or league leaves its group.
    """
    out_root = out_root or run_folder(spark, "stream_player_season_stats")
    return _fold_players(spark, root, out_root, "player_season_stats", "player_id", gold.player_season_stats, files_per_batch)


def stream_dim_team(spark: SparkSession, root: str, out_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Insert teams into the team dimension as match rows stream in.

    A team is inserted by the first batch that shows it, named as the batch
    dimension build would name it from that batch; stored names never change.
    """
    out_root = out_root or run_folder(spark, "stream_dim_team")
    leagues = read_raw(spark, root, "league_params")
    path = os.path.join(out_root, "dim_team")
    empty = spark.createDataFrame([], "team_id string, team_name string")

    def handle(rows: DataFrame, batch_id: int) -> None:
        run = f"{batch_id:012d}"
        teams = gold.dim_team(None, silver.latest_matches(bronze.union_matches(rows, leagues)))
        new = teams.join(_appended(spark, path, empty, before=run).select("team_id"), "team_id", "left_anti")
        sinks.append_run(new.select("team_id", "team_name"), path, run)

    run_to_end(read_stream(spark, root, "fixtures_raw", files_per_batch), handle, os.path.join(out_root, "_checkpoint"))
    return _appended(spark, path, empty)
