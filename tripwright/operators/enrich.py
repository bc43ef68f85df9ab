"""Zone labels and derived metrics for each kept trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.money import round_to
from tripwright.functions.timeparts import seconds_between
from tripwright.operators.broadcast import bounded_broadcast


def _zone_side(zones: DataFrame, role: str) -> DataFrame:
    return zones.select(
        F.col("location_id").alias(f"{role}_location_id"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone_name").alias(f"{role}_zone_name"),
    )


def add_zone_labels(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join the zone lookup twice, once per role; unmatched ids keep NULL labels."""
    zones = bounded_broadcast(zones)
    return trips.join(_zone_side(zones, "pickup"), "pickup_location_id", "left").join(
        _zone_side(zones, "dropoff"), "dropoff_location_id", "left"
    )


def enrich_trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add zone labels, duration (minutes), speed (mph) and tip percentage.

    The tip percentage is computed in double precision and rounded to two
    decimals half away from zero on the binary value: tip 0.18 on fare 3.20 is
    5.62.
    """
    seconds = seconds_between(F.col("pickup_at"), F.col("dropoff_at"))
    fare = F.col("fare_amount").cast("double")
    tip = F.col("tip_amount").cast("double")
    labelled = add_zone_labels(trips, zones)
    return labelled.select(
        *trips.columns,
        "pickup_borough",
        "pickup_zone_name",
        "dropoff_borough",
        "dropoff_zone_name",
        (seconds / F.lit(60.0)).alias("trip_duration_minutes"),
        F.when(seconds != 0, F.col("trip_distance_miles") / (seconds / F.lit(3600.0))).alias(
            "average_speed_mph"
        ),
        F.when(fare != 0, round_to(tip / fare * F.lit(100.0), 2)).alias("tip_percentage"),
    )
