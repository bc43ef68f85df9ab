"""Distinct routes of periods, merged from daily sketches, against exact counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tripwright import jobs
from tripwright.operators.route_sketches import calendar_periods, daily_route_sketches, routes_in_periods


def test_routes_that_repeat_on_several_days_count_once(spark):
    day = lambda d, month=1: date(2025, month, d)
    trips = [(day(1), 1, 2), (day(1), 1, 2), (day(1), 2, 1), (day(2), 1, 2), (day(2), 3, 3), (day(5), 4, 4)]
    sketches = daily_route_sketches(
        spark.createDataFrame(trips, "pickup_date date, pickup_location_id int, dropoff_location_id int")
    )
    asked = [("a", day(1), day(2)), ("a", day(1), day(2)), ("b", day(2), day(5)), ("c", day(3), day(4)), ("d", day(5), day(1))]
    periods = spark.createDataFrame(asked, "period string, period_start date, period_end date")
    got = {r.period: (r.trip_count, r.distinct_routes_estimate) for r in routes_in_periods(sketches, periods).collect()}
    assert got == {"a": (5, 3), "b": (3, 3), "c": (0, 0), "d": (0, 0)}
    assert routes_in_periods(sketches.limit(0), periods).count() == 4


def test_periods_of_a_leap_day(spark):
    days = spark.createDataFrame([(date(2024, 2, 29),)], "pickup_date date")
    assert {tuple(r) for r in calendar_periods(days).collect()} == {
        ("month", date(2024, 2, 1), date(2024, 2, 29)),
        ("quarter", date(2024, 1, 1), date(2024, 3, 31)),
        ("year", date(2024, 1, 1), date(2024, 12, 31)),
        ("four weeks", date(2024, 2, 2), date(2024, 2, 29)),
    }


def test_monthly_routes_are_near_the_exact_count(spark, small_dir):
    months = jobs.routes_by_period(spark, small_dir).where("period = 'month'")
    exact = jobs.fct_trips(spark, small_dir).groupBy(F.trunc("pickup_date", "month").alias("period_start"))
    exact = exact.agg(F.count("*").alias("trips"), F.count_distinct("pickup_location_id", "dropoff_location_id").alias("routes"))
    rows = months.join(exact, "period_start", "full").collect()
    assert rows and all(r.trip_count == r.trips and abs(r.distinct_routes_estimate - r.routes) <= 0.03 * r.routes + 1 for r in rows)
