"""Tables that jobs store: layout, newest versions, snapshots and the nightly refresh."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows
from touchline.plans import build, jobs
from touchline.sources import sinks


def test_materialized_tables_keep_layout_descriptions_and_the_newest_version(spark, tmp_path):
    rows, root = spark.createDataFrame([("a", 2), ("b", 1)], "k string, n int"), str(tmp_path)
    assert sinks.read_latest_version(spark, root, "gold", "t") is None
    first = sinks.materialize(rows, root, "gold", "t", partition_by=["k"], descriptions={"n": "a number", "other": "not there"})
    assert os.path.dirname(first) == f"{root}/dev_gold/t" and {"k=a", "k=b"} <= set(os.listdir(first))
    assert spark.read.parquet(first).schema["n"].metadata == {"comment": "a number"}
    sinks.materialize(rows.limit(1), root, "gold", "t", cluster_by=["n"])
    assert sinks.read_latest_version(spark, root, "gold", "t").count() == 1
    assert sinks.read_latest_version(spark, root, "gold", "t", target="prod") is None


def test_a_snapshot_gives_the_table_back(spark, odd_root, tmp_path):
    out = str(tmp_path)
    raw = build.raw(spark, odd_root, "wage_reports")
    for table in (raw.limit(1), raw):
        report = sinks.snapshot_tables(spark, {"wage_reports": ("wage_feed", table), "gone": ("wage_feed", None)}, out, "2026-07-01")
    assert {(r.table_name, r.written, r.row_count) for r in report.collect()} == {("wage_reports", True, raw.count()), ("gone", False, None)}
    assert_same_rows(sinks.restore_snapshot(spark, out, "2026-07-01", "wage_feed", "wage_reports"), [r.asDict() for r in raw.collect()])
    with pytest.raises(FileNotFoundError):
        sinks.restore_snapshot(spark, out, "2026-07-02", "wage_feed", "wage_reports")
