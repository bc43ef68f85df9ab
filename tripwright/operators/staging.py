"""Staging: type, rename and decode raw trip rows into the 24-column staged relation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.labels import (
    is_store_and_forward,
    payment_type_description,
    rate_code_description,
    vendor_name,
)
from tripwright.functions.money import to_money

# Raw money column -> staged money column.
MONEY_COLUMNS: list[tuple[str, str]] = [
    ("fare_amount", "fare_amount"),
    ("extra", "extra_amount"),
    ("mta_tax", "mta_tax_amount"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge_amount"),
    ("congestion_surcharge", "congestion_surcharge_amount"),
    ("airport_fee", "airport_fee_amount"),
    ("total_amount", "total_amount"),
]

STAGED_MONEY = [staged for _, staged in MONEY_COLUMNS]

STAGED_COLUMNS = [
    "vendor_id",
    "vendor_name",
    "pickup_at",
    "dropoff_at",
    "passenger_count",
    "trip_distance_miles",
    "rate_code_id",
    "rate_code_description",
    "is_store_and_forward",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "payment_type_description",
    *STAGED_MONEY,
    "source_file",
    "_loaded_at",
]


def to_int(raw: Column) -> Column:
    """Integer from a raw numeric: fractions round to nearest, halves to even; overflow raises."""
    return F.rint(raw.cast("double")).cast("int")


def stage_trips(raw: DataFrame) -> DataFrame:
    """One staged row per raw row (repeats kept); labels decode the raw values."""
    return raw.select(
        to_int(F.col("vendorid")).alias("vendor_id"),
        vendor_name(F.col("vendorid")).alias("vendor_name"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_at"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_at"),
        to_int(F.col("passenger_count")).alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance_miles"),
        to_int(F.col("ratecodeid")).alias("rate_code_id"),
        rate_code_description(F.col("ratecodeid")).alias("rate_code_description"),
        is_store_and_forward(F.col("store_and_fwd_flag")).alias("is_store_and_forward"),
        to_int(F.col("pulocationid")).alias("pickup_location_id"),
        to_int(F.col("dolocationid")).alias("dropoff_location_id"),
        to_int(F.col("payment_type")).alias("payment_type_id"),
        payment_type_description(F.col("payment_type")).alias("payment_type_description"),
        *[to_money(F.col(raw_name)).alias(staged) for raw_name, staged in MONEY_COLUMNS],
        F.col("filename").alias("source_file"),
        F.col("_loaded_at").cast("timestamp").alias("_loaded_at"),
    )
