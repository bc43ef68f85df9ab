"""Forecast of trips per pickup zone and hour for the coming week.

The forecast of a slot (weekday and hour of a zone) blends two figures of the last four
weeks: the slot's own mean, which is noisy where trips are few, and the zone's total
spread over the week as all zones' trips are.  How far a zone's week departs from the
common one, beyond what chance gives, decides how much its own slots count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 4
SLOTS = 7 * 24
DEFAULT_FIRST_DAY = dt.date(2025, 6, 24)


def forecast_zone_demand(fct: DataFrame, first_day: dt.date = DEFAULT_FIRST_DAY) -> DataFrame:
    """Per pickup zone seen before ``first_day``, day of the week from then on, and hour: forecast and actual trips.

    Only trips before ``first_day`` enter the forecast.  The trips are read once and
    become one row per zone and slot; all later steps work on those.
    """
    start = F.lit(first_day)
    day = F.date_diff("pickup_date", start)
    past, recent = day < 0, (day < 0) & (day >= -7 * WEEKS)
    slots = fct.groupBy("pickup_location_id", (F.pmod(day, F.lit(7)) * 24 + F.col("pickup_hour")).alias("slot")).agg(
        F.count_if(past).alias("past"),
        F.count_if(recent).alias("recent"),
        F.count_if((day >= 0) & (day < 7)).alias("actual"),
    )
    seen = F.map_from_entries(F.collect_list(F.struct("slot", F.struct("recent", "actual"))))
    zones = slots.groupBy("pickup_location_id").agg(
        F.sum("past").alias("past"), F.sum("recent").alias("zone_trips"), seen.alias("seen")
    )
    zones = zones.where("past > 0").withColumn("all_trips", F.sum("zone_trips").over(Window.partitionBy()))
    week = zones.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1)).cast("array<bigint>")))
    counts = F.col("seen")[F.col("slot")]
    week = week.select(
        "pickup_location_id",
        "slot",
        "zone_trips",
        "all_trips",
        F.coalesce(counts["recent"], F.lit(0)).alias("own"),
        F.coalesce(counts["actual"], F.lit(0)).alias("actual"),
    )
    # Trips the slot would have had in the four weeks, were the zone's week like all zones'.
    share = F.sum("own").over(Window.partitionBy("slot")) / F.nullif("all_trips", F.lit(0))
    week = week.withColumn("usual", F.coalesce(F.col("zone_trips") * share, F.lit(0.0)))
    zone = Window.partitionBy("pickup_location_id")
    surplus = F.sum(F.pow(F.col("own") - F.col("usual"), 2) - F.col("usual")).over(zone)
    spread = F.greatest(surplus, F.lit(0.0)) / F.sum(F.col("usual") * F.col("usual")).over(zone)
    # The own count's weight: real differences between slots against those plus chance.
    week = week.withColumn("departure", F.when(F.col("zone_trips") > 0, spread).otherwise(0.0) * F.col("usual"))
    weight = F.col("departure") / (F.col("departure") + 1)
    forecast = (F.col("usual") + weight * (F.col("own") - F.col("usual"))) / WEEKS
    return week.select(
        "pickup_location_id",
        F.date_add(start, F.floor(F.col("slot") / 24).cast("int")).alias("pickup_date"),
        (F.col("slot") % 24).alias("pickup_hour"),
        forecast.alias("predicted_trips"),
        F.col("actual").alias("actual_trips"),
    )
