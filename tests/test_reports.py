"""Each report on five made-up trips, with the rows worked out by hand.

Two trips share a route; one has no fare; one starts in a zone that the lookup lacks.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.builders import zone_seed
from tripwright.operators import reports
from tripwright.operators.dimensions import dim_zones
from tripwright.operators.staging import STAGED_MONEY
from tripwright.sources.zones import stage_zones

MON, TUE, LATER, FEB = dt.date(2025, 1, 6), dt.date(2025, 1, 7), dt.date(2025, 1, 14), dt.date(2025, 2, 3)
JAN1, FEB1 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
ISLE, NORTH = "Central Isle", "Northvale"

FACT = (
    "pickup_date date, pickup_hour bigint, pickup_location_id int, pickup_borough string, "
    "dropoff_location_id int, dropoff_borough string, dropoff_at timestamp_ntz, vendor_id int, vendor_name string, "
    "trip_distance_miles double, trip_duration_minutes double, average_speed_mph double, "
    "rate_code_description string, payment_type_id int, payment_type_description string, "
    "tip_percentage double, fare_amount decimal(10,2), tip_amount decimal(10,2), total_amount decimal(10,2)"
)


def at(day):
    return dt.datetime(day.year, day.month, day.day, 23, 59)


TRIPS = [
    (MON, 8, 161, ISLE, 236, ISLE, at(MON), 1, "A", 3.0, 15.0, 12.0, "Standard", 1, "Card", 20.0, D(15), D(3), D(22)),
    (MON, 8, 161, ISLE, 236, ISLE, at(MON), 2, "B", 5.0, 25.0, 12.0, "Standard", 2, "Cash", 0.0, D(25), D(0), D(30)),
    (MON, 23, 132, NORTH, 999, None, at(TUE), 1, "A", 10.0, 30.0, 20.0, "Airport", 1, "Card", None, D(0), D(5), D(10)),
    (LATER, 8, 999, None, 132, NORTH, at(LATER), 1, "A", 2.0, 5.0, 24.0, None, None, None, 0.0, D(10), D(0), D(12)),
    (FEB, 0, 236, ISLE, 161, ISLE, at(FEB), 2, "B", 4.0, 20.0, 12.0, "Standard", 1, "Card", 25.0, D(20), D(5), D(28)),
]


@pytest.fixture(scope="module")
def fct(spark):
    return spark.createDataFrame(TRIPS, FACT)


@pytest.fixture(scope="module")
def zones(spark):
    return dim_zones(stage_zones(zone_seed(spark)))


@pytest.fixture(scope="module")
def daily_zone(spark):
    """Zone 1 rests for a week; zones 1 and 2 tie on revenue on the first day."""
    rows = [
        (MON, 1, "One", "X", 4, D(50)),
        (MON, 2, "Two", "X", 1, D(50)),
        (MON, None, None, None, 2, D(70)),
        (dt.date(2025, 1, 12), 1, "One", "X", 3, D(10)),
        (dt.date(2025, 1, 13), 1, "One", "X", 7, D(20)),
    ]
    columns = "pickup_date date, pickup_location_id int, zone_name string, borough string, trip_count bigint, total_revenue decimal(38,2)"
    return spark.createDataFrame(rows, columns)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_monthly_trip_summary(fct):
    assert rows(reports.monthly_trip_summary(fct)) == {
        (JAN1, 4, D(74), 12.5, 5.0, 18.75, 1),
        (FEB1, 1, D(28), 20.0, 4.0, 20.0, 0),
    }


def test_revenue_components_keep_a_missing_amount_missing(spark):
    money = ", ".join(f"{c} decimal(10,2)" for c in STAGED_MONEY)
    amounts = [D(n) for n in range(1, 10)]
    amounts[7] = None
    df = spark.createDataFrame([(MON, *amounts), (LATER, *amounts)], f"pickup_date date, {money}")
    assert rows(reports.revenue_components_monthly(df)) == {
        (JAN1, 2, D(2), D(4), D(6), D(8), D(10), D(12), D(14), None, D(18))
    }


def test_payment_mix_by_month(fct):
    assert rows(reports.payment_mix_by_month(fct)) == {
        (JAN1, "Card", 2, 0.5),
        (JAN1, "Cash", 1, 0.25),
        (JAN1, None, 1, 0.25),
        (FEB1, "Card", 1, 1.0),
    }


def test_borough_flow_monthly(fct):
    assert rows(reports.borough_flow_monthly(fct)) == {
        (JAN1, ISLE, ISLE, 2, D(52)),
        (JAN1, NORTH, None, 1, D(10)),
        (JAN1, None, NORTH, 1, D(12)),
        (FEB1, ISLE, ISLE, 1, D(28)),
    }


def test_airport_trips_daily(fct, zones):
    assert rows(reports.airport_trips_daily(fct, zones)) == {
        (MON, 3, 1, 0, D(10)),
        (LATER, 1, 0, 1, D(0)),
        (FEB, 1, 0, 0, D(0)),
    }


def test_daily_dropoff_zone_performance(fct, zones):
    assert rows(reports.daily_dropoff_zone_performance(fct, zones)) == {
        (MON, 236, "Upper East", ISLE, 2, D(52), 4.0, 20.0),
        (TUE, 999, None, None, 1, D(10), 10.0, 30.0),
        (LATER, 132, "Kestrel International", NORTH, 1, D(12), 2.0, 5.0),
        (FEB, 161, "Midtown Center", ISLE, 1, D(28), 4.0, 20.0),
    }


def test_borough_daily_summary(fct):
    assert rows(reports.borough_daily_summary(fct)) == {
        (MON, ISLE, True, 2, D(52), 20.0),
        (MON, NORTH, True, 1, D(10), 0.0),
        (LATER, None, False, 1, D(12), 10.0),
        (FEB, ISLE, True, 1, D(28), 20.0),
    }


def test_vendor_daily_summary(fct):
    assert rows(reports.vendor_daily_summary(fct)) == {
        (MON, 1, "A", 2, D(32), 22.5),
        (MON, 2, "B", 1, D(30), 25.0),
        (LATER, 1, "A", 1, D(12), 5.0),
        (FEB, 2, "B", 1, D(28), 20.0),
    }


def test_zone_date_hour_demand(fct):
    assert rows(reports.zone_date_hour_demand(fct)) == {
        (161, MON, 8, 2, D(52), 20.0),
        (132, MON, 23, 1, D(10), 30.0),
        (999, LATER, 8, 1, D(12), 5.0),
        (236, FEB, 0, 1, D(28), 20.0),
    }


def test_rolling_week_counts_days_without_trips(daily_zone):
    assert rows(reports.zone_rolling_7day_trips(daily_zone)) == {
        (MON, 1, 4, 4, 4 / 7),
        (MON, 2, 1, 1, 1 / 7),
        (MON, None, 2, 2, 2 / 7),
        (dt.date(2025, 1, 12), 1, 3, 7, 1.0),
        (dt.date(2025, 1, 13), 1, 7, 10, 10 / 7),
    }


def test_revenue_rank_breaks_ties_by_zone(daily_zone):
    assert rows(reports.daily_zone_revenue_rank(daily_zone, k=2)) == {
        (MON, 1, None, None, 2, D(70)),
        (MON, 2, 1, "One", 4, D(50)),
        (dt.date(2025, 1, 12), 1, 1, "One", 3, D(10)),
        (dt.date(2025, 1, 13), 1, 1, "One", 7, D(20)),
    }


def test_top_pickup_zones(daily_zone):
    assert rows(reports.top_pickup_zones(daily_zone, k=2)) == {
        (1, 1, "One", "X", 14, D(80)),
        (2, None, None, None, 2, D(70)),
    }


def test_speed_by_hour(fct):
    assert rows(reports.speed_by_hour(fct)) == {(0, 1, 12.0), (8, 3, 16.0), (23, 1, 20.0)}


def test_route_travel_time_by_hour(fct):
    assert rows(reports.route_travel_time_by_hour(fct)) == {
        (161, 236, 8, 2, 20.0, 4.0, 12.0),
        (132, 999, 23, 1, 30.0, 10.0, 20.0),
        (999, 132, 8, 1, 5.0, 2.0, 24.0),
        (236, 161, 0, 1, 20.0, 4.0, 12.0),
    }


def test_top_routes_break_ties_by_zones(fct):
    assert rows(reports.top_routes(fct, k=3)) == {
        (1, 161, 236, 2, 20.0, 26.0),
        (2, 132, 999, 1, 30.0, 10.0),
        (3, 236, 161, 1, 20.0, 28.0),
    }


def test_tipping_by_zone_and_its_correlation(fct, zones):
    tipping = reports.tipping_by_zone(fct, zones)
    assert rows(tipping) == {
        (161, "Midtown Center", ISLE, 2, 1, 0.5, 10.0, 20.0),
        (132, "Kestrel International", NORTH, 1, 1, 1.0, None, None),
        (999, None, None, 1, 0, 0.0, 0.0, None),
        (236, "Upper East", ISLE, 1, 1, 1.0, 25.0, 25.0),
    }
    # Zone 132 has no tip percentage and stays out: (10, 0.5), (0, 0) and (25, 1) remain.
    found = reports.tip_card_correlation(tipping).first()
    assert found.zone_count == 3
    assert found.correlation == pytest.approx(12.5 / (950 / 3 * 0.5) ** 0.5)


def test_tip_by_payment_type(fct):
    assert rows(reports.tip_by_payment_type(fct)) == {
        (1, "Card", 3, 13 / 3, 22.5),
        (2, "Cash", 1, 0.0, 0.0),
        (None, None, 1, 0.0, 0.0),
    }


def test_rate_code_summary(fct):
    assert rows(reports.rate_code_summary(fct)) == {
        ("Standard", 3, D(80), 20.0, 4.0),
        ("Airport", 1, D(10), 0.0, 10.0),
        (None, 1, D(12), 10.0, 2.0),
    }


def test_duration_buckets_hold_their_lower_bound(fct):
    assert rows(reports.trip_duration_histogram(fct, width=10)) == {(0, 1, 0.2), (10, 1, 0.2), (20, 2, 0.4), (30, 1, 0.2)}


def test_demand_heatmap_fills_empty_hours(spark):
    hourly = spark.createDataFrame([(1, "Monday", 0, 5), (1, "Monday", 23, 7)], "iso_day_of_week bigint, day_name string, pickup_hour bigint, trip_count bigint")
    assert rows(reports.demand_heatmap(hourly)) == {(1, "Monday", 5, *[0] * 22, 7)}


def test_weather_effects_and_correlations(spark):
    days = [("Rain", 10, D(100), 4.0, 9.0), ("Rain", 20, D(300), 2.0, 9.0), ("Clear", 30, D(500), 0.0, 9.0), (None, 5, D(50), None, None)]
    summary = spark.createDataFrame(days, "weather_condition string, trip_count bigint, total_revenue decimal(38,2), precipitation_mm double, temperature_max_c double")
    assert rows(reports.weather_effects(summary)) == {("Rain", 2, 15.0, 200.0), ("Clear", 1, 30.0, 500.0), (None, 1, 5.0, 50.0)}
    found = reports.weather_demand_correlation(summary).first()
    # Trips fall evenly with rain; the temperature never changes, so it has no correlation.
    assert (found.days, found.corr_trips_temperature) == (4, None)
    assert found.corr_trips_precipitation == pytest.approx(-1.0)
