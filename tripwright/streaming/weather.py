"""Weather replies processed as they land, with Structured Streaming.

Replies land as Parquet files; each micro-batch parses its replies, sends the
bad ones to a quarantine table (partitioned by batch id, overwritten on replay)
and folds the good replies' day rows into the staged weather table: per date
the row of the latest fetch wins (ties to the larger fetch id).  Choosing the
latest is order-free and idempotent, so replays and out-of-order arrival give
the same table.  The table holds one row per calendar day, so each batch
rewrites it whole as a new published version.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.timeparts import instant
from tripwright.sources import sinks
from tripwright.sources.weather import MEASURES, latest_day_rows, quarantined_replies, reply_day_rows

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("requested_start", T.DateType()),
        T.StructField("requested_end", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

DAY_ROW_SCHEMA = (
    "fetch_id bigint, fetched_at timestamp, position int, observation_date date, "
    + ", ".join(f"{m} double" for m in MEASURES)
    + ", _batch_loaded_at timestamp"
)


def landed_replies(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(REPLY_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def maintain(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Keep the staged weather table at ``out_root/weather`` current until no new reply is left."""
    table = os.path.join(out_root, "weather")
    quarantine = os.path.join(out_root, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantined_replies(batch).write.mode("overwrite").parquet(
            os.path.join(quarantine, f"batch_id={batch_id}")
        )
        current = sinks.current_version(spark, table)
        known = (
            spark.read.parquet(current) if current else spark.createDataFrame([], DAY_ROW_SCHEMA)
        )
        stamp = instant(dt.datetime.now(dt.timezone.utc))
        arriving = reply_day_rows(batch).withColumn("_batch_loaded_at", stamp)
        merged = latest_day_rows(known.unionByName(arriving))
        sinks.replace_table(spark, merged, table)

    query = (
        landed_replies(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def staged_weather(spark: SparkSession, out_root: str) -> DataFrame:
    """The staged weather table: one row per date, ``_loaded_at`` the batch that wrote it."""
    rows = sinks.read_table(spark, os.path.join(out_root, "weather"))
    return rows.select("observation_date", *MEASURES, F.col("_batch_loaded_at").alias("_loaded_at"))
