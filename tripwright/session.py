"""Spark session settings the warehouse relies on, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume.  ANSI mode makes decimal overflow an error instead of
# a silent NULL; AQE coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A whole-stage method above 8000 bytes of bytecode is never JIT-compiled by
    # the JVM and runs interpreted; fall back to per-operator code for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the DataFrames that made them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tripwright", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Spark's default for the whole-stage method size limit.
_DEFAULT_HUGE_METHOD_LIMIT = "65535"

# Least number of partitions of a tuned shuffle, before adaptive execution merges the small ones.
FINE_SHUFFLE_PARTITIONS = 1000

# Sorting whole trips takes about 20 times their size in Parquet, so a task reads little of it.
SMALL_INPUT_SPLIT = "16m"

# A task reads at least one row group, so stored files have row groups no larger than a split.
SMALL_ROW_GROUP = str(16 << 20)


def tune_session(spark: SparkSession) -> None:
    """Apply runtime settings the jobs depend on for speed and memory, where the session has none of its own.

    Above 8000 bytes of bytecode the JVM does not JIT-compile a whole-stage method, and
    the staging projection exceeds it.  De-duplication sorts whole trips before and after
    its shuffle; small input splits and many shuffle partitions keep each of these sorts
    small however many trips there are.  Files written on the way get small row groups for
    the same reason, and so that one large file can be read by many tasks.  Stored trips hold hashes and amounts, which Zstandard
    packs more tightly than Spark's default codec.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, _DEFAULT_HUGE_METHOD_LIMIT) == _DEFAULT_HUGE_METHOD_LIMIT:
        spark.conf.set(key, RECOMMENDED_CONF[key])
    partitions = max(FINE_SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for key, value in {
        "spark.sql.files.maxPartitionBytes": SMALL_INPUT_SPLIT,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.parquet.compression.codec": "zstd",
        "parquet.block.size": SMALL_ROW_GROUP,
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for stored tables and stream progress.

    It is the session's ``spark.checkpoint.dir``; when that is unset, the SQL
    warehouse folder (where Spark stores managed tables) is used instead, on one machine
    only: a cluster's executors can't see the driver's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_tripwright")
    return str(root)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "tripwright", purpose, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: use the configured checkpoint folder, else the shared root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return str(current)
    root = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(shared_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return str(spark.sparkContext.getCheckpointDir())
