"""Trip files processed as they land, with Structured Streaming.

The stream is a file-notification stream: the ``binaryFile`` source lists new
Parquet files in the landing folder and, because only ``path`` is selected,
never reads their bytes.  Its checkpoint records which files each micro-batch
took, so after a stop the query resumes where it left off and every file is
taken once.  Each micro-batch (``foreachBatch``) reads its files with their own
schemas, checks each file's columns against the known layouts, aligns them and
writes its output idempotently, so replaying a batch after a failure gives the
same tables.

* ``ingest``: append each file's rows to the raw trips table, partitioned by
  batch id; a file name seen in an earlier batch adds nothing.
* ``maintain``: merge each batch into an ``IncrementalFact`` (kept trips, fact,
  zone rollup and hourly partial sums), so late rows update their own days and a
  late twin replaces a kept row only when it wins de-duplication.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.timeparts import instant
from tripwright.plans.incremental import IncrementalFact
from tripwright.sources.sinks import path_exists
from tripwright.sources.trips import align_layout, check_layout

BATCH = "batch_id"

# The fixed schema of the binaryFile source; only ``path`` is used, so contents are never read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landed_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of newly landed Parquet file paths (file contents are not read here)."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
        .select("path", "modificationTime")
    )


def _batch_paths(batch: DataFrame) -> list[str]:
    """Paths taken by one micro-batch: at most ``maxFilesPerTrigger`` names, not data."""
    return sorted(r.path for r in batch.select("path").collect())


def read_landed(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of the given trip files, each read with its own schema and aligned to the raw schema."""
    frames = []
    for path in paths:
        df = spark.read.parquet(path)
        check_layout(df, path)
        frames.append(align_layout(df))
    return reduce(lambda a, b: a.unionByName(b), frames)


def delivery(path: str) -> str:
    """The folder a file landed in; its files with one ``filename`` are parts of one delivery and add up."""
    return path.rstrip("/").rpartition("/")[0]


def whole_deliveries(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, list[str]]:
    """The rows of landed files with all parts that landed beside them, and the files' names."""
    arrived = read_landed(spark, paths)
    own = [p.replace("file:/", "file:///", 1) if re.match("file:/[^/]", p) else p for p in paths]
    names = {r.filename for r in arrived.select("filename").distinct().collect() if r.filename is not None}
    if names <= set(own):  # plain files, each a delivery of its own
        return arrived, own
    beside: list[str] = []
    for folder in sorted({delivery(p) for p in paths}):
        files = spark.read.option("pathGlobFilter", "*.parquet").format("binaryFile").load(folder)
        beside += map(unquote, files.inputFiles())
    return read_landed(spark, sorted(beside)).filter(F.col("filename").isin(*names)), sorted(names)


def _run(files: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        files.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(spark: SparkSession, landing_dir: str, raw_root: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Append landed trip files to the raw trips table at ``raw_root`` until no new file is left."""
    rows_path = os.path.join(raw_root, "rows")
    files_path = os.path.join(raw_root, "files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = _batch_paths(batch)
        if not paths:
            return
        folders = [read_landed(spark, [p for p in paths if delivery(p) == d]).withColumn("delivery", F.lit(d)) for d in sorted({*map(delivery, paths)})]
        raw = reduce(lambda a, b: a.unionByName(b), folders)
        if path_exists(spark, files_path):
            # A file comes from its first delivery; later parts of that one are new, other deliveries repeat it.
            seen = spark.read.parquet(files_path).filter(F.col(BATCH) < batch_id)
            repeated = (raw.filename == seen.filename) & (raw.delivery != seen.delivery)
            raw = raw.join(seen, repeated, "left_anti")
        stamp = instant(dt.datetime.now(dt.timezone.utc))
        out = raw.withColumn("_loaded_at", stamp).withColumn(BATCH, F.lit(batch_id))
        part = os.path.join(rows_path, f"{BATCH}={batch_id}")
        out.drop(BATCH).write.mode("overwrite").parquet(part)
        loaded = spark.read.parquet(part).select("filename", "delivery").distinct()
        loaded.write.mode("overwrite").parquet(os.path.join(files_path, f"{BATCH}={batch_id}"))

    _run(landed_files(spark, landing_dir, max_files_per_trigger), handle, checkpoint)


def raw_table(spark: SparkSession, raw_root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(raw_root, "rows")).drop(BATCH, "delivery")


def maintain(
    spark: SparkSession,
    landing_dir: str,
    store: IncrementalFact,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Merge landed trip files into ``store`` until no new file is left."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = _batch_paths(batch)
        if paths:
            store.merge(*whole_deliveries(spark, paths))

    _run(landed_files(spark, landing_dir, max_files_per_trigger), handle, checkpoint)
