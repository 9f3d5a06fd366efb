"""Stored tables that change part by part.

A table's rows are dealt to a fixed number of parts by the hash of one column.
A batch reads the parts that its keys fall in, and writes those parts anew; all
others stay as they are.  A small list of where each part lies is written last,
so readers see a batch whole or not at all.

Layout under the table's folder: ``rows/<stamp>/_part=<number>`` holds what one
batch wrote, ``versions/run_id=<run>/v=<stamp>`` the list of parts after it.
Files that only older versions name stay in place, as a reader may still use them.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources import sinks

#: Parts of a table.  All batches of one table must use the same number.
PARTS = 64


def part_number(key: str, parts: int = PARTS) -> Column:
    """The part of a row, by the hash of its key; NULL keys share one part."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(parts)).cast("int")


def parts_of(rows: DataFrame, key: str, parts: int = PARTS) -> set[int]:
    """The parts that these rows fall in, at most ``parts`` numbers."""
    return {r[0] for r in rows.select(part_number(key, parts)).distinct().collect()}


def part_folders(spark: SparkSession, path: str, before: str | None = None) -> dict[int, str]:
    """Where each part lies in the newest version, or in the newest of runs before ``before``."""
    base = os.path.join(path, "versions")
    newest = ("", "")
    for run in sinks.list_dirs(spark, base):
        if before is None or run < f"run_id={before}":
            for version in sinks.list_dirs(spark, os.path.join(base, run)):
                if (version, run) > newest and sinks.path_exists(spark, os.path.join(base, run, version, "_SUCCESS")):
                    newest = (version, run)
    if not newest[0]:
        return {}
    rows = spark.read.schema("part int, folder string").parquet(os.path.join(base, newest[1], newest[0])).collect()
    return {r["part"]: r["folder"] for r in rows}


def read_parts(like: DataFrame, path: str, parts: Collection[int] | None = None, before: str | None = None) -> DataFrame:
    """A stored table with the columns of ``like``, or some parts of it; no rows where nothing is stored."""
    spark = like.sparkSession
    folders = [os.path.join(path, f) for p, f in sorted(part_folders(spark, path, before).items()) if parts is None or p in parts]
    return spark.read.schema(like.schema).parquet(*folders) if folders else spark.createDataFrame([], like.schema)


def replace_parts(rows: DataFrame, path: str, key: str, touched: Collection[int], run: str, before: str | None = None, parts: int = PARTS) -> None:
    """Put ``rows`` in place of all that the ``touched`` parts hold.

    All rows must fall in touched parts.  With ``before``, the other parts are
    taken from the newest run before it, so a repeated batch starts from what
    its first attempt started from.  A large part is written as several files.
    """
    spark, stamp = rows.sparkSession, sinks._stamp()
    dealt = rows.withColumn("_part", part_number(key, parts))
    dealt = spark.sql("SELECT /*+ REBALANCE(_part) */ * FROM {dealt}", dealt=dealt)
    dealt.write.mode("errorifexists").partitionBy("_part").parquet(os.path.join(path, "rows", stamp))
    written = {int(d.partition("=")[2]): os.path.join("rows", stamp, d) for d in sinks.list_dirs(spark, os.path.join(path, "rows", stamp))
               if d.startswith("_part=")}
    if not written.keys() <= set(touched):
        raise ValueError(f"rows fall in parts {sorted(written.keys() - set(touched))}, which this batch does not replace")
    kept = {p: f for p, f in part_folders(spark, path, before).items() if p not in touched}
    version = spark.createDataFrame(sorted({**kept, **written}.items()), "part int, folder string")
    version.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "versions", f"run_id={run}", f"v={stamp}"))
