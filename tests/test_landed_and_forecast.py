"""Loading plain files, how days fill up, weather gaps, revenue gaps and the demand forecast."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.builders import raw_trips, replies, trip, weather_body
from tripwright.operators import dedup, staging, validation
from tripwright.operators.arrivals import daily_totals_by_file_month
from tripwright.operators.audits import weather_gap_days
from tripwright.operators.forecast import forecast_zone_demand
from tripwright.operators.reports import unexplained_revenue_monthly
from tripwright.plans.landed import daily_trips_and_weather, load_landed_files
from tripwright.sources.sinks import read_table
from tripwright.sources.weather import ingest_weather_replies

AS_OF = dt.date(2025, 3, 31)
DAY = dt.date(2025, 1, 6)
FEB_FILE = "/landing/trips_2025-02.parquet"


def valid(spark, rows):
    return validation.validate_trips(staging.stage_trips(raw_trips(spark, rows)), AS_OF)


def test_a_trip_is_known_from_its_first_file_on(spark):
    trips = [
        trip(),
        trip(filename=FEB_FILE),  # known since January
        trip(filename=FEB_FILE, total_amount=30.0),
        trip(total_amount=40.0, trip_distance=0.0),  # invalid in January, so known from February
        trip(filename=FEB_FILE, total_amount=40.0),
    ]
    assert {tuple(r) for r in daily_totals_by_file_month(valid(spark, trips)).collect()} == {
        (DAY, "2025-01", 1, D(22), 1, D(22)),
        (DAY, "2025-02", 2, D(70), 3, D(92)),
    }


def test_revenue_gaps(spark):
    trips = [
        trip(),  # adds up
        trip(total_amount=22.75),
        trip(total_amount=22.75, pulocationid=57),
        trip(total_amount=21.0),
        trip(total_amount=19.5, congestion_surcharge=None, airport_fee=None),  # missing amounts count as 0
    ]
    gaps = unexplained_revenue_monthly(dedup.deduplicate_trips(valid(spark, trips)))
    month = dt.date(2025, 1, 1)
    assert {tuple(r) for r in gaps.collect()} == {(month, D("0.75"), 2, D("1.50")), (month, D("-1.00"), 1, D("-1.00"))}


def test_weather_gaps_name_the_fetches_of_their_month(spark):
    def on(month, day):
        start = dt.datetime(2025, month, day, 8)
        return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=9))

    at = dt.datetime(2025, 3, 1)
    fetches = replies(spark, [
        (9, dt.date(2025, 1, 30), dt.date(2025, 2, 1), at, 200, weather_body(dt.date(2025, 1, 30), 3)),
        (4, dt.date(2024, 12, 1), dt.date(2025, 1, 1), at, 429, "{}"),
        (5, dt.date(2025, 2, 9), dt.date(2025, 2, 1), at, 200, "{}"),  # ends before it starts
    ])
    trips = valid(spark, [on(1, 29), on(2, 2), on(3, 1)])
    gaps = {r.gap_date: r.month_fetch_ids for r in weather_gap_days(trips, ingest_weather_replies(fetches), fetches).collect()}
    assert gaps == {
        dt.date(2025, 1, 29): [4, 9],
        **{dt.date(2025, 2, d): [9] for d in range(2, 29)},
        dt.date(2025, 3, 1): [],
    }


def test_landed_files_load_in_any_number_of_parts(spark, scratch_dir):
    def write(rows, month, parts):
        plain = raw_trips(spark, rows).drop("filename", "_loaded_at")
        plain.withColumn("new_fee", F.lit(1)).repartition(parts).write.parquet(f"{folder}/trips/2025/trips_{month}.parquet")

    january = [trip(passenger_count=float(n)) for n in range(1, 7)] + [trip(total_amount=30.0)]
    found = []
    for parts in (1, 5):
        folder = os.path.join(scratch_dir, str(parts))
        write(january, "2025-01", parts)
        write([trip(), trip(total_amount=50.0)], "2025-02", 1)
        os.makedirs(f"{folder}/weather")
        rain = weather_body(DAY, 2, precipitation_sum=[5.0, 5.0])
        for name, body in {"1.json": weather_body(DAY, 2), "2.json": rain, "3.json": rain[:50]}.items():
            with open(f"{folder}/weather/{name}", "w") as file:
                file.write(body)
        rows = load_landed_files(spark, f"{folder}/trips", f"{folder}/weather", f"{folder}/tables")
        assert rows == {"raw_trips": 9, "raw_weather": 2, "quarantined_weather_files": 1}
        raw = read_table(spark, f"{folder}/tables/raw_trips")
        assert {r[0].split("/")[-1] for r in raw.select("filename").distinct().collect()} == {
            "trips_2025-01.parquet", "trips_2025-02.parquet"
        }
        kept = dedup.deduplicate_trips(staging.stage_trips(raw))
        assert kept.where("total_amount = 22").first().passenger_count == 1
        daily = daily_trips_and_weather(raw, read_table(spark, f"{folder}/tables/raw_weather"))
        found.append({r.date_day: (r.trip_count, r.total_revenue, r.file_months, r.precipitation_mm) for r in daily.collect()})
    assert found[0] == found[1] == {
        DAY: (3, D(102), ["2025-01", "2025-02"], 5.0),
        dt.date(2025, 1, 7): (0, D(0), [], 5.0),
    }


def demand(spark, changed=0):
    """Zone 1 has ten trips each Monday at 8 and two on other days; zone 2 had one trip long ago."""
    first = dt.date(2025, 1, 6)
    rows = [(1, first + dt.timedelta(d), 8) for d in range(35) for _ in range(10 if d % 7 == 0 else 2)]
    rows += [(2, dt.date(2024, 1, 1), 5)] + [(1, dt.date(2025, 2, 3), 9)] * changed + [(3, dt.date(2025, 2, 3), 9)]
    return spark.createDataFrame(rows, "pickup_location_id int, pickup_date date, pickup_hour bigint")


def test_forecast_follows_the_week_and_only_the_past(spark):
    start = dt.date(2025, 2, 3)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in forecast_zone_demand(demand(spark), start).collect()}
    assert len(found) == 2 * 7 * 24  # zone 3 is new
    assert found[1, start, 8] == (10.0, 10)
    assert found[1, start + dt.timedelta(6), 8] == (2.0, 2)
    assert found[1, start, 9] == found[2, start, 5] == (0.0, 0)
    later = forecast_zone_demand(demand(spark, changed=50), start).collect()
    assert {tuple(r)[:3]: r.predicted_trips for r in later} == {key: f for key, (f, _) in found.items()}


def test_forecast_without_recent_trips_is_zero(spark):
    old = demand(spark).where("pickup_location_id = 2")
    assert {r.predicted_trips for r in forecast_zone_demand(old, dt.date(2025, 2, 3)).collect()} == {0.0}
