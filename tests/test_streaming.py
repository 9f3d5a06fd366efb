"""Streaming jobs give the batch results, and a rerun over the same
checkpoint adds nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from touchline.plans import build, jobs
from touchline.sources import parted, sinks
from touchline.streaming import jobs as stream_jobs


def test_upsert_stream_equals_batch_silver(spark, small_root, tmp_path):
    got = stream_jobs.upsert_latest_stream(spark, small_root, str(tmp_path / "up"))
    want = build.latest_player_stats(spark, small_root)
    assert_same_rows(got.select(*want.columns), [r.asDict() for r in want.collect()])


def test_a_batch_picks_the_newest_player_rows_once(spark, small_root, tmp_path, monkeypatch):
    picks, pick = [], stream_jobs.silver.latest_player_rows
    monkeypatch.setattr(stream_jobs.silver, "latest_player_rows", lambda rows: picks.append(1) or pick(rows))
    stream_jobs.upsert_latest_stream(spark, small_root, str(tmp_path / "out"))
    assert len(picks) == 1


def test_stream_dim_team_equals_batch(spark, small_root, tmp_path):
    got = stream_jobs.stream_dim_team(spark, small_root, str(tmp_path / "dim"))
    want = build.dim_team(spark, small_root)
    assert_same_rows(got, [r.asDict() for r in want.collect()])


def test_stream_player_season_equals_batch(spark, odd_root, tmp_path):
    got = stream_jobs.stream_player_season_stats(spark, odd_root, str(tmp_path / "ps"))
    want = build.player_season_stats(spark, odd_root)
    assert_same_rows(got.select(*want.columns), [r.asDict() for r in want.collect()])


def test_ingest_stream_equals_batch_and_resumes(spark, small_root, tmp_path):
    as_of = "2026-07-01"
    out = str(tmp_path / "ingest")
    first = stream_jobs.ingest_match_stream(spark, small_root, out, as_of=as_of, days=400)
    rows_first = sorted(map(tuple, first.collect()), key=str)
    again = stream_jobs.ingest_match_stream(spark, small_root, out, as_of=as_of, days=400)
    assert sorted(map(tuple, again.collect()), key=str) == rows_first
    batch = jobs.ingest_match_feed(spark, small_root, str(tmp_path / "batch"))
    want = batch.filter(F.col("match_date") >= F.date_sub(F.to_date(F.lit(as_of)), 400))
    assert len(rows_first) > 0
    assert_same_rows(first.select(*want.columns), [r.asDict() for r in want.collect()])


@pytest.fixture
def arriving(spark, small_root, tmp_path):
    """A copy of the tables whose streamed ones are folders; ``land`` moves part of their rows in, last ones first."""
    root = tmp_path / "tables"

    def land(part: int, *tables: str) -> None:
        for table in tables:
            rows = spark.read.parquet(f"{small_root}/{table}.parquet")
            share = F.pmod(F.xxhash64(*rows.columns), F.lit(3))
            rows.where(share == part).repartition(2).write.mode("append").parquet(str(root / f"{table}.parquet"))

    spark.read.parquet(f"{small_root}/league_params.parquet").write.parquet(str(root / "league_params.parquet"))
    return str(root), land


def test_stored_tables_equal_the_batch_result_whenever_rows_land(spark, arriving, tmp_path):
    root, land = arriving
    for part, tables in ((2, ["player_match_raw", "fixtures_raw"]), (0, ["player_match_raw"]), (0, ["fixtures_raw"]), (1, ["fixtures_raw", "player_match_raw"])):
        land(part, *tables)
        stats = stream_jobs.stream_player_season_stats(spark, root, str(tmp_path / "ps"))
        silver = stream_jobs.upsert_latest_stream(spark, root, str(tmp_path / "up"))
        for got, want in ((stats, build.player_season_stats(spark, root)), (silver, build.latest_player_stats(spark, root))):
            assert got.count() > 0
            assert_same_rows(got.select(*want.columns), [r.asDict() for r in want.collect()])


def test_a_batch_leaves_the_parts_of_other_matches_alone(spark, arriving, tmp_path):
    root, land = arriving
    land(0, "player_match_raw", "fixtures_raw")
    out = str(tmp_path / "up")
    stream_jobs.upsert_latest_stream(spark, root, out)
    before = parted.part_folders(spark, f"{out}/latest_player_stats")
    players = spark.read.parquet(f"{root}/player_match_raw.parquet")
    one = players.where("match_id is not null").first()["match_id"]
    corrected = players.where(F.col("match_id") == one).withColumns({"goals": F.lit(9).cast("long"), "ingested_at": F.lit("2030-01-01").cast("timestamp")})
    corrected.write.mode("append").parquet(f"{root}/player_match_raw.parquet")
    got = stream_jobs.upsert_latest_stream(spark, root, out)
    after = parted.part_folders(spark, f"{out}/latest_player_stats")
    assert len(before) > 10
    assert {p for p in after if after[p] != before.get(p)} == parted.parts_of(players.where(F.col("match_id") == one), "match_id")
    assert {r["goals"] for r in got.where(F.col("match_id") == one).collect()} == {9}


def test_parts_are_replaced_whole_and_a_repeated_batch_starts_afresh(spark, tmp_path):
    path, columns = str(tmp_path / "table"), "k string, n int"
    rows = lambda *pairs: spark.createDataFrame(pairs, columns)

    def add(new, run):
        touched = parted.parts_of(new, "k")
        held = parted.read_parts(new, path, touched, before=run)
        parted.replace_parts(held.union(new), path, "k", touched, run, before=run)
        return sorted(map(tuple, parted.read_parts(new, path).collect()), key=str)

    assert parted.read_parts(rows(("a", 1)), path).count() == 0
    assert add(rows(("a", 1), (None, 2)), "0") == [("a", 1), (None, 2)]
    assert add(rows(("a", 3)), "1") == [("a", 1), ("a", 3), (None, 2)]
    assert add(rows(("a", 3)), "1") == [("a", 1), ("a", 3), (None, 2)]
    gone = parted.parts_of(rows(("a", 0)), "k")
    parted.replace_parts(rows(), path, "k", gone, "2")
    assert [tuple(r) for r in parted.read_parts(rows(), path).collect()] == [(None, 2)]
    with pytest.raises(ValueError):
        parted.replace_parts(rows(("b", 1)), path, "k", [], "3")


def test_details_may_land_before_their_match(spark, small_root, tmp_path):
    docs = spark.read.parquet(f"{small_root}/feed_documents.parquet")
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    spark.read.parquet(f"{small_root}/league_params.parquet").write.parquet(f"{root}/league_params.parquet")
    details = F.col("doc_kind").isin("lineups", "statistics", "shotmap")
    for part in (details, ~details):
        docs.where(part).write.mode("append").parquet(f"{root}/feed_documents.parquet")
        stream_jobs.ingest_match_stream(spark, root, out, as_of="2026-07-01", days=4000)
    whole = str(tmp_path / "whole")
    stream_jobs.ingest_match_stream(spark, small_root, whole, as_of="2026-07-01", days=4000)
    for table in ("player_match_raw", "team_match_raw", "shots_raw"):
        got, want = (sinks.read_runs(spark, f"{folder}/{table}").drop("run_id") for folder in (out, whole))
        assert want.count() > 0
        assert_same_rows(got.select(*want.columns), [r.asDict() for r in want.collect()])
