"""Load a landing zone of plain files: monthly trip files and one JSON file per weather reply.

Each load replaces the stored raw tables in full.  A reader sees the old version until the
new one is complete.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.money import SUM_TYPE, money_sum
from tripwright.functions.timeparts import file_month
from tripwright.operators import dedup, staging, validation
from tripwright.sources import sinks
from tripwright.sources import trips as trip_source
from tripwright.sources import weather as weather_source

log = logging.getLogger(__name__)


def load_landed_files(
    spark: SparkSession, trip_folder: str, weather_folder: str, root: str, loaded_at: dt.datetime | None = None
) -> dict[str, int]:
    """Store every landed file's rows in the tables below ``root``; returns the rows of each.

    ``raw_trips`` keeps each row's monthly file, ``raw_weather`` has one row per observed
    day, and ``quarantined_weather_files`` names the files that hold no good reply.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    replies = weather_source.read_weather_files(spark, weather_folder, loaded_at)
    tables = {
        "raw_trips": trip_source.ingest_trip_months(spark, [trip_folder], loaded_at=loaded_at),
        "raw_weather": weather_source.ingest_weather_replies(replies),
        "quarantined_weather_files": weather_source.quarantined_replies(replies),
    }
    rows = {}
    for name, table in tables.items():
        _, rows[name] = sinks.replace_table(spark, table, os.path.join(root, name))
        log.info("loaded %s: %d rows", name, rows[name])
    return rows


def daily_trips_and_weather(raw_trips: DataFrame, weather: DataFrame, as_of: dt.date = validation.DEFAULT_AS_OF) -> DataFrame:
    """Per day with trips or weather: trips, revenue, the file months they came from, and the weather."""
    valid = validation.validate_trips(staging.stage_trips(raw_trips), as_of)
    daily = dedup.deduplicate_trips(valid).groupBy(F.to_date("pickup_at").alias("date_day")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        money_sum(F.col("total_amount")).alias("total_revenue"),
        F.sort_array(F.collect_set(file_month(F.col("source_file")))).alias("file_months"),
    )
    observed = weather.select(F.col("observation_date").alias("date_day"), *weather_source.MEASURES)
    return daily.join(observed, "date_day", "full").select(
        "date_day",
        F.coalesce("trip_count", F.lit(0)).alias("trip_count"),
        F.coalesce("total_revenue", F.lit(0)).cast(SUM_TYPE).alias("total_revenue"),
        F.coalesce("file_months", F.array().cast("array<string>")).alias("file_months"),
        *weather_source.MEASURES,
    )
