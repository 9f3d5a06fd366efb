"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and benchmarks: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("touchline")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="touchline-"))
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    A session must name it in ``spark.checkpoint.dir``, as only its owner knows
    a folder that the driver and all executors share.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared working folder for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
