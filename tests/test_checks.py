"""Declared checks find planted violations, on given tables and on whole builds."""

from __future__ import annotations

import os

from touchline.operators import quality
from touchline.operators.declarations import GRAIN, NOT_NULL, UNIQUE
from touchline.plans import jobs


def test_every_kind_of_violation_is_found(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("A", " "), (None, "y"), (None, "y")], "k string, v string")
    tables, got = {"t": rows, "none": rows.limit(0)}, lambda df: sorted(map(tuple, df.collect()))
    declared = [("t", ["k", "v"]), ("none", ["k"])]
    assert got(quality.check_not_null(tables, declared)) == [("t", "k", 2, 0)]
    assert got(quality.check_not_null(tables, declared, count_blanks=True)) == [("t", "k", 2, 0), ("t", "v", 0, 1)]
    assert got(quality.check_unique(tables, [("t", "k"), ("none", "k")])) == [("t", "k", "a", 2)]
    assert got(quality.check_grain(tables, [("t", ["k", "v"]), ("none", ["k"])])) == [("t", "a|x", 2), ("t", "|y", 2)]
    assert got(quality.check_accepted_values(tables, [("t", "v", ["x", "y"]), ("none", "v", [])])) == [("t", "v", " ", 1)]


def test_counts_taken_while_writing_equal_those_of_the_stored_tables(spark, odd_root, tmp_path):
    only = {"latest_matches", "latest_player_stats", "wage_benchmarks", "latest_club_squad"}
    tables, counts = jobs.stored_tables(spark, odd_root, str(tmp_path / "out"), text="no club has this name", only=only)
    assert counts.keys() == only and counts["latest_club_squad"]["rows"] == 0
    for name, columns in NOT_NULL:
        if name in only:
            assert tables[name].agg(*quality.null_counts(columns)).first().asDict() == counts[name]


def test_every_declared_column_is_checked():
    assert (sum(len(c) for _, c in NOT_NULL), len(UNIQUE), len(GRAIN)) == (57, 9, 14)
