"""How many cabs are under way, and where they gather."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.timeparts import microsecond_index, ntz_of_microseconds
from tripwright.operators.broadcast import bounded_broadcast

HOUR = 3_600_000_000  # microseconds


def cabs_in_use_hourly(fct: DataFrame) -> DataFrame:
    """Per date and hour: the most trips under way at one instant, when that was first so, and the mean number.

    A trip is under way from its pickup up to, not including, its dropoff.  It is cut at
    full hours; each part adds one trip at its start and takes one away at its end.
    These changes are summed per instant before they are put in order, so an hour has no
    more rows than instants at which something changes.
    """
    spans = fct.select(microsecond_index(F.col("pickup_at")).alias("start"), microsecond_index(F.col("dropoff_at")).alias("end"))
    spans = spans.where("end > start").withColumn("hour", F.explode(F.expr(f"sequence(start div {HOUR}, (end - 1) div {HOUR})")))
    spans = spans.selectExpr("hour", f"greatest(start, hour * {HOUR}) as start", f"least(end, (hour + 1) * {HOUR}) as end")
    changes = spans.select("hour", F.inline(F.expr("array(struct(start as at, 1 as change, end - start as busy), struct(end as at, -1 as change, 0L as busy))")))
    changes = changes.groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("busy").alias("busy"))
    under_way = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hours = changes.withColumn("trips", under_way).groupBy("hour").agg(
        F.max(F.struct("trips", (-F.col("at")).alias("before"))).alias("peak"), (F.sum("busy") / HOUR).alias("avg_trips")
    )
    return hours.select(
        F.date_from_unix_date((F.floor(F.col("hour") / 24)).cast("int")).alias("date_day"),
        F.pmod("hour", F.lit(24)).cast("bigint").alias("hour"),
        F.col("peak.trips").alias("peak_trips"),
        ntz_of_microseconds(-F.col("peak.before")).alias("peak_at"),
        "avg_trips",
    )


def flow_shares(flows: pd.DataFrame, follow: float) -> pd.DataFrame:
    """Long-run share of moves that end in each zone; ``flows`` has pickup, dropoff and trips once per pair."""
    zones, ends = np.unique(np.concatenate([flows["pickup"], flows["dropoff"]]), return_inverse=True)
    start, end, trips = ends[: len(flows)], ends[len(flows) :], flows["trips"].to_numpy(float)
    n = len(zones)
    pickups, dropoffs = np.bincount(start, trips, n), np.bincount(end, trips, n)
    chance = follow * trips / pickups[start]
    stays = np.where(pickups > 0, follow, 0.0)  # the rest of a zone's cabs move anywhere
    share, change = np.full(n, 1 / n), 1.0
    while change > 1e-13:
        moved = np.bincount(end, share[start] * chance, n) + (share * (1 - stays)).sum() / n
        moved /= moved.sum()
        share, change = moved, np.abs(moved - share).sum()
    return pd.DataFrame({"location_id": zones, "pickups": pickups.astype("int64"), "dropoffs": dropoffs.astype("int64"), "flow_share": share})


def zone_flow_share(fct: DataFrame, dim_zones: DataFrame, follow: float = 0.85) -> DataFrame:
    """In which zones cabs gather that keep following passengers.

    A cab takes one of its zone's trips with chance ``follow``, else it moves to any zone
    of the result, all alike; from a zone without pickups it always does the latter.
    The trips are summed to one row per pair of zones.  Only that table, whose size
    depends on the map and not on the trips, is worked on in one task.
    """
    flows = fct.groupBy(F.col("pickup_location_id").alias("pickup"), F.col("dropoff_location_id").alias("dropoff"))
    flows = flows.agg(F.count("*").alias("trips")).where("pickup is not null and dropoff is not null")

    def shares(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(parts)
        if sum(map(len, found)):
            yield flow_shares(pd.concat(found), follow)

    result = flows.coalesce(1).mapInPandas(shares, "location_id int, pickups bigint, dropoffs bigint, flow_share double")
    labels = bounded_broadcast(dim_zones.select("location_id", "zone_name", "borough"))
    return result.join(labels, "location_id", "left").select("location_id", "zone_name", "borough", "pickups", "dropoffs", "flow_share")
