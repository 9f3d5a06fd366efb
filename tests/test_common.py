"""Shared expressions: newest-row-per-key, rounding and skew-safe numbering."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.functions.common import latest, latest_by_id, round_half_up, row_number_within, utc_date


def test_round_half_up_ties_and_signs(spark):
    df = spark.createDataFrame([(0.285,), (1.005,), (2.675,), (-0.125,), (None,), (0.0,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [0.29, 1.01, 2.68, -0.13, None, 0.0]


def test_latest_picks_newest_and_ignores_input_order(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", None, "n"), ("b", 2, "m"), (None, 5, "k"), (None, 4, "j")]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, ts int, v string")
    got = sorted(latest(df, ["k"], [("ts", "desc"), ("v", "asc")]).collect(), key=lambda r: (r.k is None, r.k or ""))
    assert [(r.k, r.ts, r.v) for r in got] == [("a", 3, "y"), ("b", 2, "m"), (None, 5, "k")]
    again = latest(latest(df, ["k"], [("ts", "desc"), ("v", "asc")]), ["k"], [("ts", "desc"), ("v", "asc")])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, got), key=str)


def test_latest_by_id_equals_latest_and_moves_rows_once(spark):
    rnd = random.Random(5)
    ids = ["", None, *map(str, range(9))]
    rows = [(rnd.choice(ids), rnd.choice(ids), rnd.choice([None, 1, 2, 3]), rnd.choice("xyz")) for _ in range(900)]
    df = spark.createDataFrame(rows, "k string, l string, ts int, v string")
    known, missing = latest_by_id(df, ["k", "l"], [("ts", "desc")])
    want = latest(df, ["k", "l"], [("ts", "desc")])
    assert sorted(map(tuple, known.union(missing).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    others = spark.createDataFrame([("1", 1)], "k string, n int")
    plan = known.join(others.hint("merge"), "k", "left")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "WindowGroupLimit" not in plan


def test_row_number_within_equals_a_plain_window(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(0, 50), rnd.choice(["p", "q", None])) for _ in range(6000)]
    rows += [(f"k{i % 40}", rnd.randint(0, 5), "r") for i in range(400)]
    rows += [(None, rnd.randint(0, 5), "n") for _ in range(30)]
    rows += [("hot", 7, "p")] * 5  # exact repeats take consecutive numbers
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = row_number_within(df, ["k"], "t", [], "rn")
    w = Window.partitionBy("k").orderBy(F.col("t").desc_nulls_last(), F.col("k").asc_nulls_first(),
                                        F.col("t").asc_nulls_first(), F.col("v").asc_nulls_first())
    want = df.withColumn("rn", F.row_number().over(w).cast("bigint"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_utc_dates_do_not_follow_the_session(spark):
    times = spark.sql("SELECT timestamp_seconds(1735689600) AS t UNION ALL SELECT timestamp_seconds(1735689599) UNION ALL SELECT NULL")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("Asia/Tokyo", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [str(r[0]) for r in times.select(utc_date(F.col("t"))).collect()] == ["2025-01-01", "2024-12-31", "None"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
