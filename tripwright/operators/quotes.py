"""Quote a trip's fare and travel time before it starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.operators.broadcast import bounded_broadcast

FIRST_DAY = dt.date(2025, 6, 24)

# What is quoted, in whole units: cents and seconds.
MEASURES = {"fare": ("fare_amount", 100), "minutes": ("trip_duration_minutes", 60)}
ROUTE = ["pickup_location_id", "dropoff_location_id"]


def _spread(trips: int, routes: int, total: float, squares: float, by_route: float, crowded: float) -> float:
    """How much routes differ, as a multiple of how much a route's trips do.

    Takes numbers of trips and routes, the values' sum and sum of squares, the sum over
    routes of squared sums by trips, and the sum of squared numbers of trips.
    """
    if routes < 2 or trips <= routes:
        return 0.0
    within = (squares - by_route) / (trips - routes)
    between = (by_route - total * total / trips - (routes - 1) * within) / (trips - crowded / trips)
    return round(max(between, 0.0) / within, 9) if within > 0 else float(trips)


def _route_sums(measure: str) -> Column:
    """What :func:`_spread` takes, from one row per route."""
    n, total = F.col(f"{measure}_n"), F.col(f"{measure}_sum")
    sums = [
        F.sum(n), F.count_if(n > 0), F.sum(total), F.sum(f"{measure}_squares"),
        F.sum(F.when(n > 0, total * total / n)), F.sum(n * n),
    ]
    return F.array(*(s.cast("double") for s in sums)).alias(measure)


def quote_trips(fct: DataFrame, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Quotes for all trips from ``first_day`` on, beside what the meter recorded.

    A quote lies between the route's median and that of all trips before ``first_day``.
    The more trips a route has, and the more routes differ from each other, the nearer it
    is to the route's own.  A new route gets the median of all.  Sums are of whole cents and
    seconds, so the same trips give the same quotes.
    """
    past = fct.where(F.col("pickup_date") < F.lit(first_day))
    past = past.select(*ROUTE, *(F.round(F.col(c).cast("double") * unit).cast("bigint").alias(m) for m, (c, unit) in MEASURES.items()))
    total = lambda value: F.sum(value.cast("decimal(30,0)")).cast("double")
    routes = past.groupBy(*ROUTE).agg(
        F.count("*").alias("trips"),
        *(f.alias(f"{m}_{name}") for m in MEASURES for name, f in (
            ("median", F.median(m)), ("n", F.count(m)), ("sum", total(F.col(m))), ("squares", total(F.col(m) * F.col(m))),
        )),
    )
    medians = past.agg(*(F.median(m).alias(m) for m in MEASURES)).first()
    new = fct.where(F.col("pickup_date") >= F.lit(first_day))
    quotes = {}
    sums = routes.agg(*(_route_sums(m) for m in MEASURES)).first()
    for m, (_, unit) in MEASURES.items():
        if medians[m] is None:  # no history
            return new.where(F.lit(False)).select(*_columns(F.lit(0.0), F.lit(0.0)))
        known = F.coalesce(F.col(f"{m}_n"), F.lit(0)) * F.lit(_spread(*sums[m]))
        own = F.coalesce(F.col(f"{m}_median"), F.lit(medians[m]))
        quotes[m] = F.round((known * own + F.lit(medians[m])) / (known + 1) / unit, 2)
    learned = bounded_broadcast(routes.select(*ROUTE, *(f"{m}_{c}" for m in MEASURES for c in ("n", "median"))))
    return new.join(learned, ROUTE, "left").select(*_columns(quotes["fare"], quotes["minutes"]))


def _columns(fare: Column, minutes: Column) -> list[Column]:
    return [
        F.col("trip_id"), fare.alias("quoted_fare"), F.col("fare_amount").alias("actual_fare"),
        minutes.alias("quoted_minutes"), F.col("trip_duration_minutes").cast("double").alias("actual_minutes"),
    ]
