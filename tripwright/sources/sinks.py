"""Stored tables: each write goes to a fresh version folder, then is published by appending to a log.

A table lives under ``root``: data in ``root/versions/<id>/`` and a publish log
of one-line JSON records in ``root/_log/``.  Readers take the latest published
version, so a write stopped midway is never seen, and the previous version stays
in place until the next publish.  Paths may be on any Hadoop file system.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version string, path string, row_count bigint, published_at timestamp"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def write_counted(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite ``path`` with ``df`` as Parquet and return the rows written (counted during the write)."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def new_version_path(root: str) -> str:
    return os.path.join(root, "versions", uuid.uuid4().hex)


def publish(spark: SparkSession, root: str, path: str, row_count: int) -> None:
    """Append one record naming ``path`` as the current version of the table at ``root``."""
    record = spark.createDataFrame(
        [(os.path.basename(path), path, int(row_count), dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA
    )
    record.coalesce(1).write.mode("append").json(os.path.join(root, "_log"))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the latest published version, or None when nothing was published."""
    log_path = os.path.join(root, "_log")
    if not path_exists(spark, log_path):
        return None
    log = spark.read.schema(LOG_SCHEMA).json(log_path)
    latest = log.orderBy(F.col("published_at").desc(), F.col("version").desc()).select("path").take(1)
    return latest[0]["path"] if latest else None


def read_table(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(path)


def replace_table(
    spark: SparkSession, df: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> tuple[str, int]:
    """Write ``df`` as a new version of the table at ``root`` and publish it; returns (path, rows)."""
    path = new_version_path(root)
    rows = write_counted(df, path, partition_by)
    publish(spark, root, path, rows)
    return path, rows


def publish_views(frames: dict[str, DataFrame]) -> None:
    """Make relations queryable by name in the session (``spark.table(name)`` or SQL) without storing them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
