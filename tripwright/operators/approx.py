"""Quantiles and distinct counts per group of trips.

Quantiles are taken from a table of how many trips have each value: fares are whole
cents and durations under a day, so it stays small however many trips there are, and
no group's trips ever meet in one task.

``approx_count_distinct`` is HyperLogLog++ with mergeable partial sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def group_quantiles(
    df: DataFrame, group: str, value: Column, quantiles: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per ``group``: ``trip_count`` and, per quantile q, the value at position ceil(q * n) of its n values in order.

    NULL values count as trips but have no position.
    """
    counts = df.select(group, value.alias("_v")).groupBy(group, "_v").agg(
        F.count(F.lit(1)).alias("_trips"), F.count("_v").alias("_n")
    )
    whole = Window.partitionBy(group)
    ranked = counts.withColumns({"_upto": F.sum("_n").over(whole.orderBy("_v")), "_all": F.sum("_n").over(whole)})
    return ranked.groupBy(group).agg(
        F.sum("_trips").alias("trip_count"),
        *[
            F.min(F.when(F.col("_upto") >= F.ceil(F.lit(q) * F.col("_all")), F.col("_v"))).alias(name)
            for q, name in zip(quantiles, names, strict=True)
        ],
    )


def approx_duration_quantiles_by_hour(fct: DataFrame) -> DataFrame:
    return group_quantiles(
        fct, "pickup_hour", F.col("trip_duration_minutes"), [0.5, 0.9],
        ["p50_duration_minutes", "p90_duration_minutes"],
    )


def approx_fare_quantiles_by_zone(fct: DataFrame) -> DataFrame:
    return group_quantiles(
        fct, "pickup_location_id", F.col("fare_amount").cast("double"), [0.5, 0.95], ["p50_fare", "p95_fare"]
    )


def approx_distinct_routes_daily(fct: DataFrame) -> DataFrame:
    route = F.struct("pickup_location_id", "dropoff_location_id")
    return fct.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.approx_count_distinct(route, DISTINCT_RSD).cast("double").alias("distinct_routes_estimate"),
    )
