"""Daily-weather replies: JSON bodies of parallel arrays turned into one row per day.

A reply is *good* when its HTTP status is 200 and its body parses as JSON with a
``daily`` object holding all six arrays.  Other replies are quarantined with a
reason.  A good reply gives one row per array position up to its shortest array.
When several good replies give the same day, the latest fetch wins (ties to the
larger fetch id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.labels import weather_condition
from tripwright.functions.timeparts import instant

# JSON array under ``daily`` -> staged column.
DAILY_ARRAYS: list[tuple[str, str]] = [
    ("time", "observation_date"),
    ("temperature_2m_max", "temperature_max_c"),
    ("temperature_2m_min", "temperature_min_c"),
    ("precipitation_sum", "precipitation_mm"),
    ("snowfall_sum", "snowfall_cm"),
    ("wind_speed_10m_max", "wind_speed_max_kmh"),
]

MEASURES = [staged for _, staged in DAILY_ARRAYS[1:]]

REPLY_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "daily",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(name, T.ArrayType(T.DoubleType())) for name, _ in DAILY_ARRAYS[1:]]
            ),
        )
    ]
)

WEATHER_COLUMNS = ["observation_date", *MEASURES, "_loaded_at"]


def read_weather_replies(spark: SparkSession, path: str) -> DataFrame:
    """Landed replies: ``fetch_id, requested_start, requested_end, fetched_at, http_status, body``."""
    return spark.read.parquet(path)


def read_weather_files(spark: SparkSession, folder: str, loaded_at: dt.datetime) -> DataFrame:
    """Replies landed as one JSON file each, anywhere below ``folder``, in the form of ``read_weather_replies``.

    A file's path stands for its fetch id, so of two files that give a day the one whose
    path sorts last wins.  The files don't tell the window asked for.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("fetch_id"),
        F.lit(None).cast("date").alias("requested_start"),
        F.lit(None).cast("date").alias("requested_end"),
        instant(loaded_at).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def _parsed(replies: DataFrame) -> DataFrame:
    parsed = F.from_json(F.col("body"), REPLY_BODY_SCHEMA, {"mode": "PERMISSIVE"})
    return replies.withColumn("_parsed", parsed).withColumn(
        "_is_json", F.get_json_object("body", "$").isNotNull()
    )


def _has_arrays() -> Column:
    daily = F.col("_parsed.daily")
    cond = daily.isNotNull()
    for name, _ in DAILY_ARRAYS:
        cond = cond & daily[name].isNotNull()
    return cond


def _reason() -> Column:
    return (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200),
               F.concat(F.lit("http status "), F.coalesce(F.col("http_status").cast("string"), F.lit("NULL"))))
        .when(~F.col("_is_json"), F.lit("body is not valid JSON"))
        .when(~_has_arrays(), F.lit("body lacks the daily arrays"))
    )


def quarantined_replies(replies: DataFrame) -> DataFrame:
    """Replies that are not good, with ``fetch_id``, ``fetched_at``, ``http_status`` and ``reason``."""
    return (
        _parsed(replies)
        .withColumn("reason", _reason())
        .filter(F.col("reason").isNotNull())
        .select("fetch_id", "fetched_at", "http_status", "reason")
    )


def reply_day_rows(replies: DataFrame) -> DataFrame:
    """Every day row of every good reply, before the latest fetch is chosen.

    Columns: ``fetch_id, fetched_at, position`` and the six staged columns.  A
    time text that is not a date gives no row.
    """
    good = _parsed(replies).filter(_reason().isNull())
    daily = F.col("_parsed.daily")
    n = F.least(*[F.size(daily[name]) for name, _ in DAILY_ARRAYS])
    zipped = F.arrays_zip(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))).alias("position"),
        *[F.slice(daily[name], 1, n).alias(staged) for name, staged in DAILY_ARRAYS],
    )
    rows = good.select("fetch_id", "fetched_at", F.inline(zipped))
    return rows.select(
        "fetch_id",
        "fetched_at",
        "position",
        F.try_to_date(F.col("observation_date")).alias("observation_date"),
        *MEASURES,
    ).filter(F.col("observation_date").isNotNull())


def _latest_first() -> Window:
    return Window.partitionBy("observation_date").orderBy(
        F.col("fetched_at").desc(), F.col("fetch_id").desc(), F.col("position").desc()
    )


def latest_day_rows(day_rows: DataFrame) -> DataFrame:
    """One row per date: the one from the latest fetch (ties to the larger fetch id)."""
    ranked = day_rows.withColumn("_rank", F.row_number().over(_latest_first()))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def ingest_weather_replies(replies: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Staged weather: one typed row per observed day, latest good fetch winning.

    ``_loaded_at`` is ``loaded_at`` when given, else the reply's fetch instant.
    """
    latest = latest_day_rows(reply_day_rows(replies))
    stamp = instant(loaded_at) if loaded_at is not None else F.col("fetched_at")
    return latest.select("observation_date", *MEASURES, stamp.alias("_loaded_at"))


def stage_weather(observations: DataFrame) -> DataFrame:
    """Staged weather columns with the date and wind speed typed."""
    return observations.select(
        F.col("observation_date").cast("date").alias("observation_date"),
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
        F.col("_loaded_at").cast("timestamp").alias("_loaded_at"),
    )


def classify_weather_days(weather: DataFrame) -> DataFrame:
    """Each observed day with its weather condition."""
    return weather.select(
        "observation_date",
        "snowfall_cm",
        "precipitation_mm",
        weather_condition(F.col("snowfall_cm"), F.col("precipitation_mm")).alias("weather_condition"),
    )


def weather_reply_conflicts(replies: DataFrame) -> DataFrame:
    """Days given by two or more good replies whose five measures differ, with the winning fetch."""
    rows = reply_day_rows(replies)
    winners = latest_day_rows(rows).select(
        "observation_date", F.col("fetch_id").alias("winning_fetch_id")
    )
    measures = F.struct(*[F.col(m) for m in MEASURES])
    stats = rows.groupBy("observation_date").agg(
        F.count_distinct("fetch_id").alias("reply_count"),
        F.count_distinct(measures).alias("variant_count"),
    )
    return (
        stats.filter((F.col("reply_count") >= 2) & (F.col("variant_count") >= 2))
        .join(winners, "observation_date")
        .select(
            "observation_date",
            F.col("reply_count").cast("bigint"),
            F.col("variant_count").cast("bigint"),
            F.col("winning_fetch_id").cast("bigint"),
        )
    )


def weather_history(replies: DataFrame) -> DataFrame:
    """Every version of each day's weather with the time in which it was current.

    A version starts with a good reply that changes one of the five measures (NULL equal
    to NULL) and lasts until the next change; the last one has no ``known_until``.  Of
    replies fetched at the same instant, only the one with the largest id ever counts.
    """
    order = F.struct("fetch_id", "position")
    last = F.max_by(F.struct("fetch_id", *MEASURES), order).alias("reply")
    fetched = reply_day_rows(replies).groupBy("observation_date", "fetched_at").agg(last)
    values = F.struct(*(F.col(f"reply.{m}").alias(m) for m in MEASURES))
    fetched = fetched.select("observation_date", F.col("fetched_at").alias("known_from"), "reply.fetch_id", values.alias("values"))
    by_time = Window.partitionBy("observation_date").orderBy("known_from")
    changes = fetched.withColumn("before", F.lag("values").over(by_time)).where("not (values <=> before)")
    return changes.select(
        F.col("observation_date").cast("date").alias("observation_date"),
        "known_from",
        F.lead("known_from").over(by_time).alias("known_until"),
        "fetch_id",
        *(F.col(f"values.{m}").cast("double").alias(m) for m in MEASURES),
    )
