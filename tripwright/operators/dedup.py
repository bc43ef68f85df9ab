"""Deterministic de-duplication of valid staged trips.

Rows sharing the six key columns (NULLs match) are one trip.  The kept row is the
first under a fixed ascending order with NULLs last, so reruns and other
partition counts keep the same row.  ``row_number() == 1`` lets Catalyst insert a
partial per-group limit before the shuffle, so a hot key is reduced to one row
per map task before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.keys import surrogate_key

TRIP_KEY = [
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
]

KEEP_ORDER = [
    "source_file",
    "passenger_count",
    "trip_distance_miles",
    "rate_code_id",
    "payment_type_id",
    "is_store_and_forward",
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "congestion_surcharge_amount",
    "airport_fee_amount",
]

# Columns outside the order that may still differ between tied rows; they only
# make the choice among interchangeable rows reproducible.
_TIE_BREAK = ["rate_code_description", "_loaded_at"]


def keep_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in KEEP_ORDER + _TIE_BREAK]


def trip_id() -> Column:
    return surrogate_key(*[F.col(c) for c in TRIP_KEY])


def deduplicate_trips(validated: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per trip key with its ``trip_id`` first, then the staged columns.

    Rows that differ in a column of ``within`` are not compared.
    """
    window = Window.partitionBy(*within, *TRIP_KEY).orderBy(*keep_order())
    kept = (
        validated.withColumn("_row", F.row_number().over(window))
        .filter(F.col("_row") == 1)
        .drop("_row")
    )
    return kept.select(trip_id().alias("trip_id"), *validated.columns)
