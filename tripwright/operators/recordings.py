"""Rides that were recorded several times with shifted clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.timeparts import microsecond_index
from tripwright.operators.components import connected_components


def repeated_trip_recordings(fct: DataFrame, max_seconds: int = 120) -> DataFrame:
    """Groups of trips that look like one ride: ride_id (the smallest trip_id), trip_id, recordings.

    Two trips are linked when vendor, both zones and total agree (NULLs match) and both
    pickup and dropoff times differ by ``max_seconds`` or less; linked trips' links count
    too.  Only trips with a neighbour in time are compared, and only with those in the
    same or the next stretch of ``max_seconds``.
    """
    reach = max_seconds * 1_000_000
    same = F.struct("vendor_id", "pickup_location_id", "dropoff_location_id", "total_amount").alias("same")
    trips = fct.select("trip_id", same, *(microsecond_index(F.col(f"{c}_at")).alias(c) for c in ("pickup", "dropoff")))
    by_time = Window.partitionBy("same").orderBy("pickup")
    gaps = [F.col("pickup") - F.lag("pickup").over(by_time), F.lead("pickup").over(by_time) - F.col("pickup")]
    near = trips.withColumn("gap", F.least(*gaps)).where(F.col("gap") <= reach).drop("gap")
    cell = F.expr(f"pickup div {max(reach, 1)}")
    later = near.withColumn("cell", cell)
    earlier = near.select("same", F.explode(F.array(cell, cell + 1)).alias("cell"), *(F.col(c).alias(f"a_{c}") for c in ("trip_id", "pickup", "dropoff")))
    pairs = earlier.join(later, ["same", "cell"]).where(
        f"pickup - a_pickup between 0 and {reach} and abs(dropoff - a_dropoff) <= {reach} and trip_id != a_trip_id"
    )
    rides = connected_components(pairs.select(F.col("a_trip_id").alias("a"), F.col("trip_id").alias("b")))
    sizes = rides.groupBy("component").agg(F.count("*").alias("recordings"))
    return rides.join(sizes, "component").select(F.col("component").alias("ride_id"), F.col("node").alias("trip_id"), "recordings")
