"""Shared-folder writes and exact distributed numbering used by the operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="llm-"))
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage, so a lost executor costs one stage and not the
    whole chain, and later passes do not repeat the work.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def running_total(
    df: DataFrame, group: list[str], order: list[Column], size: Column, out: str, rows_per_part: int = 20_000
) -> DataFrame:
    """Add ``out``: the total of ``size`` over the rows before this one in its group.

    A group may hold most of the table, so no task sorts a whole group: rows
    are spread over hashed parts of about ``rows_per_part`` rows, each part is
    totalled by a window of its own, and the offsets of earlier parts are added
    from a small table of part totals.  The order is by part, then ``order``;
    it is fixed by the rows, so a retried task gives the same totals.
    """
    parts = max(1, -(-df.count() // rows_per_part))
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts))).withColumn("_size", size.cast("long"))
    keys = [*group, "_part"]
    totals = df.groupBy(*keys).agg(F.sum("_size").alias("_part_size"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_part_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = df.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    same = [counted[k].eqNullSafe(offsets[k]) for k in keys]
    joined = counted.join(offsets, same, "left")
    kept = [counted[c] for c in df.columns if c not in ("_part", "_size")]
    return joined.select(*kept, (F.col("_inside") + F.col("_offset")).alias(out))


def small_or_shuffled(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` with a broadcast hint if it is counted to be small, else as it is, for a shuffled join."""
    return F.broadcast(df) if df.count() <= most_rows else df
