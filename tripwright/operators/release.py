"""Trips in groups that are large enough to publish."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.money import money_sum
from tripwright.functions.timeparts import month_start, ntz_of_microseconds
from tripwright.operators.fleet import HOUR
from tripwright.session import new_run_folder


def release_trip_groups(fct: DataFrame, k: int = 10) -> DataFrame:
    """Groups of ``k`` trips or more, each in the finest detail that allows it.

    Detail falls in four levels: hour and zones, date and zones, date and boroughs, month
    and boroughs.  A level groups only what no finer one published; what is left after
    the last is withheld.  The trips are summed once, to the finest level, which is stored;
    each further level sums the rest of the one before.
    """
    sums = [F.sum("trip_count").alias("trip_count"), money_sum(F.col("total_revenue")).alias("total_revenue"),
            F.sum("minutes").alias("minutes"), F.sum("timed").alias("timed")]
    borough = lambda c: F.coalesce(F.min(c), F.lit("Unknown")).alias(c)
    hour = F.unix_date("pickup_date").cast("bigint") * 24 + F.col("pickup_hour")
    finest = fct.groupBy(
        ntz_of_microseconds(hour * HOUR).alias("period_start"),
        F.col("pickup_location_id").cast("string").alias("pickup_area"),
        F.col("dropoff_location_id").cast("string").alias("dropoff_area"),
    ).agg(
        F.count("*").alias("trip_count"), money_sum(F.col("total_amount")).alias("total_revenue"),
        F.sum("trip_duration_minutes").alias("minutes"), F.count("trip_duration_minutes").alias("timed"),
        borough("pickup_borough"), borough("dropoff_borough"),
    )
    folder = new_run_folder(fct.sparkSession, "release_groups")
    finest.write.parquet(folder)
    groups = fct.sparkSession.read.schema(finest.schema).parquet(folder)
    boroughs = ["pickup_borough", "dropoff_borough"]
    day, month = F.to_date("period_start").cast("timestamp_ntz"), month_start(F.to_date("period_start")).cast("timestamp_ntz")
    areas = [F.col(b).alias(a) for b, a in zip(boroughs, ("pickup_area", "dropoff_area"))]
    published = []
    for level, (period, keys) in enumerate([(None, []), (day, ["pickup_area", "dropoff_area"]), (day, areas), (month, areas)], 1):
        if period is not None:
            # A zone's borough is part of the key only for the levels to come.
            groups = groups.where(F.col("trip_count") < k).groupBy(period.alias("period_start"), *keys, *boroughs).agg(*sums)
        mean = F.try_divide(F.col("minutes"), F.col("timed")).cast("double").alias("avg_trip_duration_minutes")
        published.append(groups.where(F.col("trip_count") >= k).select(
            F.lit(level).alias("level"), "period_start", "pickup_area", "dropoff_area", "trip_count", "total_revenue", mean
        ))
    return reduce(DataFrame.union, published)
