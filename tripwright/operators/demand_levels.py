"""Weeks in which a zone's level of demand shifted lastingly."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.timeparts import file_month

SHORTEST = 4  # weeks
SAME = 1e-9  # costs that differ by less, relative to their size, are a tie


def loaded_months(trips: DataFrame) -> list[str]:
    """The months (``YYYY-MM``) that have a trip file, from the rows' file names."""
    months = trips.select(file_month(F.col("filename")).alias("month")).distinct().where("month != ''")
    return sorted(r.month for r in months.collect())


def full_weeks(months: list[str]) -> list[dt.date]:
    """The Mondays of all weeks whose seven days lie in the given months."""
    weeks = set()
    for first in (dt.date.fromisoformat(f"{m}-01") for m in months):
        monday = first - dt.timedelta(first.weekday())
        weeks |= {monday + dt.timedelta(7 * i) for i in range(6)}
    inside = lambda monday: all(f"{monday + dt.timedelta(i):%Y-%m}" in months for i in (0, 6))
    return sorted(w for w in weeks if inside(w))


def level_runs(counts: list[int]) -> list[int]:
    """Where the runs of a series begin that cost least together.

    A run costs its squared deviations from its mean plus ``4 ln(n) v``, where v is half the
    mean squared difference of neighbours.  Ties go to fewer runs, then to earlier starts.
    """
    n = len(counts)
    if n < 2 * SHORTEST:
        return [0]
    noise = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) / 2
    price = 4 * math.log(n) * noise
    sums, squares = [0], [0]
    for c in counts:
        sums.append(sums[-1] + c)
        squares.append(squares[-1] + c * c)
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * n
    for end in range(SHORTEST, n + 1):
        for start in range(end - SHORTEST + 1):
            if best[start] is None:
                continue
            length, total = end - start, sums[end] - sums[start]
            spread = (length * (squares[end] - squares[start]) - total * total) / length
            cost, runs = best[start][0] + spread + price, best[start][1] + [start]
            if best[end] is not None:
                gap = cost - best[end][0]
                tied = abs(gap) <= SAME * max(cost, 1.0)
                if not tied and gap > 0 or tied and (len(runs), runs) >= (len(best[end][1]), best[end][1]):
                    continue
            best[end] = cost, runs
    return best[n][1]


def zone_demand_levels(fct: DataFrame, months: list[str]) -> DataFrame:
    """Each pickup zone's weekly trips, split into runs of at least four weeks on one level.

    Weeks run from Monday to Sunday and count if all their days lie in ``months``.  Trips
    are counted per zone and week in Spark, so a task gets one number per week of a zone.
    """
    weeks = full_weeks(months)
    week = F.date_sub("pickup_date", F.weekday("pickup_date")).alias("week")
    counts = fct.groupBy("pickup_location_id", week).agg(F.count("*").alias("trips")).where(F.col("week").isin(weeks))

    def runs(zone: pd.DataFrame) -> pd.DataFrame:
        trips = dict(zip(pd.to_datetime(zone["week"]).dt.date, zone["trips"].tolist()))
        series = [trips.get(w, 0) for w in weeks]
        starts = level_runs(series)
        spans = list(zip(starts, [*starts[1:], len(series)]))
        return pd.DataFrame({
            "pickup_location_id": zone["pickup_location_id"].iloc[0],
            "first_week": [weeks[a] for a, _ in spans],
            "last_week": [weeks[b - 1] for _, b in spans],
            "mean_weekly_trips": [sum(series[a:b]) / (b - a) for a, b in spans],
        })

    schema = "pickup_location_id int, first_week date, last_week date, mean_weekly_trips double"
    return counts.groupBy("pickup_location_id").applyInPandas(runs, schema)
