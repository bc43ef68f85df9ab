"""Distinct routes in any period, from one small sketch a day.

Distinct counts of days don't add up to that of a month, since most routes repeat.  A
day's sketch can be merged with those of other days, so the trips are read once and
every later question about a period reads a few kilobytes a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's registers: 14 keeps the standard error under 1%.
SKETCH_BITS = 14


def daily_route_sketches(fct: DataFrame) -> DataFrame:
    """Per pickup date: ``trip_count`` and ``routes``, a mergeable sketch of the pickup and dropoff zone pairs."""
    route = F.xxhash64("pickup_location_id", "dropoff_location_id")
    return fct.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"), F.hll_sketch_agg(route, F.lit(SKETCH_BITS)).alias("routes")
    )


def routes_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Trips and distinct routes of each period.

    ``periods`` has the columns period, period_start and period_end (dates, both included); periods
    may overlap.  A period without trips has zeros, as has one that ends before it starts.
    """
    keys = ["period", "period_start", "period_end"]
    periods = periods.select(keys).distinct()
    days = periods.where("period_start <= period_end").withColumn(
        "pickup_date", F.explode(F.sequence("period_start", "period_end"))
    )
    merged = days.join(sketches, "pickup_date").groupBy(keys).agg(
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes_estimate"),
    )
    return periods.join(merged, keys, "left").fillna(0, ["trip_count", "distinct_routes_estimate"])


def calendar_periods(days: DataFrame) -> DataFrame:
    """The months, quarters and years that hold a ``pickup_date``, and the four weeks up to each one."""
    date = F.col("pickup_date")
    units = {"month": "1 month", "quarter": "3 months", "year": "1 year"}
    periods = [
        F.struct(
            F.lit(unit).alias("period"),
            F.trunc(date, unit).alias("period_start"),
            F.date_sub((F.trunc(date, unit) + F.expr(f"interval {length}")).cast("date"), 1).alias("period_end"),
        )
        for unit, length in units.items()
    ]
    periods.append(
        F.struct(F.lit("four weeks").alias("period"), F.date_sub(date, 27).alias("period_start"), date.alias("period_end"))
    )
    return days.select(F.explode(F.array(*periods)).alias("p")).select("p.*").distinct()
