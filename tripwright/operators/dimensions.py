"""Zone and date dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.timeparts import iso_day_of_week

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2027, 1, 1)  # exclusive


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zones with ``is_airport``: the name contains 'airport' in any case, or the service zone is ``Airports``.

    NULL only when the name is NULL and the service zone is not ``Airports``.
    """
    by_service = F.col("service_zone").eqNullSafe(F.lit("Airports"))
    by_name = F.lower(F.col("zone_name")).contains("airport")
    return zones.select(
        "location_id",
        "zone_name",
        "borough",
        "service_zone",
        F.when(by_service, F.lit(True)).otherwise(by_name).alias("is_airport"),
    )


def calendar_days(start: dt.date, end: dt.date) -> int:
    return max((end - start).days, 0)


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, end exclusive."""
    return spark.range(calendar_days(start, end)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def dim_dates(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each day; weekdays run Monday 1 to Sunday 7."""
    day = F.col("date_day")
    iso = iso_day_of_week(day)
    return spine.select(
        day.alias("date_day"),
        F.year(day).cast("bigint").alias("year"),
        F.month(day).cast("bigint").alias("month_of_year"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).cast("bigint").alias("day_of_month"),
        F.date_format(day, "EEEE").alias("day_name"),
        iso.alias("iso_day_of_week"),
        iso.isin(6, 7).alias("is_weekend"),
    )
