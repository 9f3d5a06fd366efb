"""Writers: idempotent run appends, CSV exports, dated snapshots and
versioned table materialisation.

Every write either replaces one run's partition or creates a new version
directory, so a retried task or a rerun job never leaves a second copy and a
job never overwrites the files it is reading.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.common import utc_date
from touchline.sources.schemas import RAW_SCHEMAS
from touchline.sources.tables import CSV_FORMAT


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def clean_batch(df: DataFrame) -> DataFrame:
    """NaN doubles become NULL and empty date strings are already NULL in
    typed columns; nothing else is changed."""
    out = df
    for f in df.schema.fields:
        if f.dataType.typeName() == "double":
            out = out.withColumn(f.name, F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)))
    return out


def _stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def append_run(df: DataFrame, path: str, run_id: str, run_ts: datetime | None = None) -> int:
    """Append one run's rows as a new attempt under ``path/run_id=<id>/v=<stamp>``.

    Readers (:func:`read_runs`) keep only the newest attempt of each run, so
    rerunning the same run replaces its rows without a second copy and without
    deleting anything.  An empty batch writes nothing, unless it replaces an
    earlier attempt.  Returns rows written.
    """
    stamped = clean_batch(df)
    if "ingested_at" not in df.columns and run_ts is not None:
        stamped = stamped.withColumn("ingested_at", F.lit(run_ts).cast("timestamp"))
    if "ingested_date" not in df.columns and "ingested_at" in stamped.columns:
        stamped = stamped.withColumn("ingested_date", utc_date(F.col("ingested_at")))
    run = os.path.join(path, f"run_id={run_id}")
    if stamped.isEmpty() and not path_exists(stamped.sparkSession, run):
        return 0
    target = os.path.join(run, f"v={_stamp()}")
    stamped.write.mode("errorifexists").parquet(target)
    return stamped.sparkSession.read.parquet(target).count()


def read_runs(spark: SparkSession, path: str, schema=None, before: str | None = None) -> DataFrame | None:
    """All runs of an appended table, or those before run ``before``; of each run its newest finished attempt."""
    fs, folder = _fs(spark, path)
    finished = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "run_id=*/v=*/_SUCCESS"))
    newest: dict[str, str] = {}
    for status in finished or []:
        attempt = status.getPath().getParent().toString()
        run = attempt.rpartition("/run_id=")[2].partition("/")[0]
        if before is None or run < before:
            newest[run] = max(newest.get(run, ""), attempt)
    if not newest:
        return None
    out = spark.read.option("basePath", path).parquet(*newest.values()).drop("v")
    if schema is not None:
        out = out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], "run_id")
    return out


def export_csv(df: DataFrame, folder: str) -> str:
    """Write a table as headed UTF-8 CSV with CRLF line ends, as a new version under ``folder``; returns its path.

    NULL is an empty field and empty text a quoted one, so that
    :func:`~touchline.sources.tables.load_seed` gives back what was written.
    """
    path = os.path.join(folder, f"v={_stamp()}")
    df.write.mode("errorifexists").options(**CSV_FORMAT, lineSep="\r\n", nullValue="", emptyValue='""').csv(path)
    return path


def snapshot_tables(
    spark: SparkSession,
    tables: Mapping[str, tuple[str, DataFrame | None]],
    root: str,
    as_of: str,
) -> DataFrame:
    """Copy tables to Snappy Parquet under ``root/as_of/dataset/table``.

    ``tables`` maps a table name to (dataset, DataFrame or None when missing).
    A rerun on the same day adds a newer copy that replaces the earlier one
    for every reader, so counts never double.  Returns one report row
    per requested table.
    """
    report = []
    for name, (dataset, df) in tables.items():
        if df is None:
            report.append((name, as_of, False, None))
            continue
        target = os.path.join(root, as_of, dataset, name, f"v={_stamp()}")
        df.write.mode("errorifexists").option("compression", "snappy").parquet(target)
        count = spark.read.parquet(target).count()
        report.append((name, as_of, True, count))
    return spark.createDataFrame(report, "table_name string, snapshot_date string, written boolean, row_count bigint").select(
        "table_name", F.to_date("snapshot_date").alias("snapshot_date"), "written", "row_count"
    )


def restore_snapshot(spark: SparkSession, root: str, date: str, dataset: str, table: str) -> DataFrame:
    """One table as it was in one dated snapshot, with its declared schema.

    A missing snapshot raises instead of returning an empty table.
    """
    base = os.path.join(root, date, dataset, table)
    complete = [v for v in list_dirs(spark, base) if path_exists(spark, os.path.join(base, v, "_SUCCESS"))]
    if not complete:
        raise FileNotFoundError(f"no snapshot of {dataset}.{table} on {date} under {root}")
    path = os.path.join(base, complete[-1])
    schema = RAW_SCHEMAS.get(table)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def layer_name(layer: str, target: str = "dev") -> str:
    """``prod`` writes to the layer itself; any other target to ``dev_<layer>``."""
    return layer if target == "prod" else f"dev_{layer}"


def materialize(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    target: str = "dev",
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    descriptions: Mapping[str, str] | None = None,
) -> str:
    """Write ``df`` as a new version of ``root/<layer name>/<name>`` and return
    the version's path.

    Column descriptions travel as column metadata; rows are sorted within
    partitions by ``cluster_by`` so Parquet min/max statistics prune scans.
    """
    out = df
    for col, text in (descriptions or {}).items():
        if col in out.columns:
            out = out.withMetadata(col, {"comment": text})
    if cluster_by:
        out = out.sortWithinPartitions(*cluster_by)
    path = os.path.join(root, layer_name(layer, target), name, f"v={_stamp()}")
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest_version(spark: SparkSession, root: str, layer: str, name: str, target: str = "dev") -> DataFrame | None:
    """The newest complete version of a materialised table, or None."""
    base = os.path.join(root, layer_name(layer, target), name)
    for version in reversed(list_dirs(spark, base)):
        path = os.path.join(base, version)
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return spark.read.parquet(path)
    return None
