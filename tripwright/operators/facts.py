"""The trip fact: one row per kept trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.staging import STAGED_MONEY

FACT_COLUMNS = [
    "trip_id",
    "vendor_id",
    "vendor_name",
    "pickup_at",
    "dropoff_at",
    "pickup_date",
    "pickup_hour",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone_name",
    "dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone_name",
    "passenger_count",
    "trip_distance_miles",
    "trip_duration_minutes",
    "average_speed_mph",
    "rate_code_description",
    "payment_type_id",
    "payment_type_description",
    *STAGED_MONEY,
    "tip_percentage",
]


def fct_trips(enriched: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """The 30 fact columns in order, adding ``pickup_date`` and ``pickup_hour``, then the ``extras``."""
    with_parts = enriched.withColumn("pickup_date", F.to_date(F.col("pickup_at"))).withColumn(
        "pickup_hour", F.hour(F.col("pickup_at")).cast("bigint")
    )
    return with_parts.select(*FACT_COLUMNS, *extras)
