"""Lists kept as CSV come back as they were, and the jobs that publish them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from touchline.plans import build, jobs
from touchline.sources import sinks
from touchline.sources.schemas import RAW_SCHEMAS
from touchline.sources.tables import load_seed

# Invented texts that CSV easily loses.
TEXTS = [None, "", ' "quoted", with comma ', "​zero width", '"', '""', "back\\slash", '\\"', " ", "#x", "null", "\t", "two\nlines", "é"]


def test_csv_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([(t, float(i), str(i)) for i, t in enumerate(TEXTS)], "name string, score double, id string")
    path = sinks.export_csv(rows, str(tmp_path))
    back = {r.id: r.name for r in load_seed(spark, path, rows.schema, keep_empty=True).collect()}
    assert [back[str(i)] for i in range(len(TEXTS))] == TEXTS
    assert {r.id for r in load_seed(spark, path, rows.schema).where("name is null").collect()} == {"0", "1"}


@pytest.mark.parametrize("end", ["\r\n", "\n"])
def test_lists_made_elsewhere(spark, tmp_path, end):
    lines = ["name,score,id", '"Veldt, ""B""",1.5,007', "Rio ,,", '"",2,"8"', ""]
    (tmp_path / "list.csv").write_bytes(end.join(lines).encode())
    schema = spark.createDataFrame([], "name string, score double, id string").schema
    rows = [tuple(r) for r in load_seed(spark, str(tmp_path / "list.csv"), schema).collect()]
    assert rows == [('Veldt, "B"', 1.5, "007"), ("Rio ", None, None), (None, 2.0, "8")]


def test_refreshed_aliases(spark, odd_root, tmp_path):
    aliases = build.raw(spark, odd_root, "club_aliases")
    kept = sinks.export_csv(aliases, str(tmp_path / "kept"))
    first = jobs.refresh_club_aliases(spark, odd_root, kept, str(tmp_path / "out"))
    blank = lambda c: F.when(F.col(c) != "", F.col(c)).alias(c)
    resolved = build.resolve_club_ids(spark, odd_root)
    want = resolved.select(
        blank("sofascore_team_name"), blank("league_name"), blank("tm_club_name"), "match_score", blank("match_method"),
        F.col("resolved_team_id").alias("sofascore_team_id"), F.col("resolved_club_id").alias("tm_club_id"),
    )
    assert first.columns == RAW_SCHEMAS["club_aliases"].fieldNames()
    assert_same_rows(first, [r.asDict() for r in want.collect()])
    # The written list is a list to run on, and a second run changes nothing.
    newest = sorted((tmp_path / "out" / "club_aliases").iterdir())[-1]
    again = jobs.refresh_club_aliases(spark, odd_root, str(newest), str(tmp_path / "out"))
    assert_same_rows(again, [r.asDict() for r in first.collect()])
    report = sinks.read_runs(spark, str(tmp_path / "out" / "club_link_report")).drop("run_id")
    assert_same_rows(report, [r.asDict() for r in build.club_link_report(spark, odd_root).collect()])


def test_published_crosswalk(spark, small_root, tmp_path):
    links = jobs.player_crosswalk(spark, small_root, str(tmp_path))
    assert_same_rows(links, [r.asDict() for r in build.player_crosswalk(spark, small_root).collect()])
    report = {r.match_method: r.value for r in sinks.read_runs(spark, str(tmp_path / "player_crosswalk_report")).collect()}
    players = build.latest_player_stats(spark, small_root).select("player_id").distinct().count()
    linked = links.select("sofascore_player_id").distinct().count()
    assert report.pop("coverage_pct") == pytest.approx(100 * linked / players, abs=0.051)
    assert sum(report.values()) == links.count()


def test_wage_jobs_store_what_they_make(spark, small_root, tmp_path):
    out = str(tmp_path)
    assert jobs.fit_wage_model(spark, small_root, out).count() > 0
    assert sinks.path_exists(spark, f"{out}/wage_model/metadata")
    assert spark.read.parquet(f"{out}/wage_training_split").count() == build.wage_training_set(spark, small_root).count()
    first = jobs.predict_wages(spark, small_root, out, as_of="2026-07-01").count()
    jobs.predict_wages(spark, small_root, out, as_of="2026-08-01")
    jobs.predict_wages(spark, small_root, out, as_of="2026-07-01")
    stored = {r.run_id: r["count"] for r in sinks.read_runs(spark, f"{out}/wage_estimates_raw").groupBy(F.col("run_id").cast("string").alias("run_id")).count().collect()}
    assert first > 0
    assert stored == {"2026-07-01": first, "2026-08-01": first}


def test_empty_rerun_replaces_rows(spark, tmp_path):
    rows = spark.range(3)
    assert sinks.append_run(rows, str(tmp_path / "a"), "one") == 3
    assert sinks.append_run(rows, str(tmp_path / "a"), "two") == 3
    assert sinks.append_run(rows.limit(0), str(tmp_path / "a"), "one") == 0
    assert [r.run_id for r in sinks.read_runs(spark, str(tmp_path / "a")).collect()] == ["two"] * 3
    assert sinks.append_run(rows.limit(0), str(tmp_path / "b"), "one") == 0
    assert sinks.read_runs(spark, str(tmp_path / "b")) is None
