"""Loading inputs (trip layouts, weather replies, zone lookup) and the dimensions."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import shutil

import pytest
from pyspark.sql import functions as F

from tests.builders import raw_trips, replies, trip, weather_body, zone_seed
from tripwright.functions.timeparts import file_month
from tripwright.plans.warehouse import TripWarehouse, WarehouseInputs
from tripwright.operators import dimensions
from tripwright.sources import trips as trip_source
from tripwright.sources import weather
from tripwright.sources import zones as zone_source

FETCH = dt.datetime(2025, 2, 2, 6, 0, 0)


def test_month_window_is_checked_before_reading(spark, sample_dir):
    with pytest.raises(ValueError):
        trip_source.ingest_trip_months(spark, ["/does/not/exist"], "2025-03", "2025-01")
    with pytest.raises(ValueError):
        trip_source.ingest_trip_months(spark, ["/does/not/exist"], "2025-13", "2025-14")


def test_ingest_aligns_both_layouts_by_name(spark, small_dir):
    paths = [os.path.join(small_dir, f"{t}.parquet") for t in ("trip_records", "trip_records_legacy")]
    raw = trip_source.ingest_trip_months(spark, paths, "2023-10", "2025-06")
    assert [f.name for f in raw.schema] == [n for n, _ in trip_source.RAW_TRIP_COLUMNS]
    assert dict(raw.dtypes)["vendorid"] == "bigint" and dict(raw.dtypes)["passenger_count"] == "double"
    legacy = raw.filter(raw.filename.contains("2023-1"))
    assert legacy.count() > 0
    assert legacy.filter(legacy.airport_fee.isNotNull() | legacy.cbd_congestion_fee.isNotNull()).count() == 0
    window = trip_source.ingest_trip_months(spark, paths, "2024-07", "2024-07")
    assert {r.filename.split("/")[-1] for r in window.select("filename").distinct().collect()} == {
        "trips_2024-07.parquet"
    }


def test_ingest_stamps_load_instant(spark, small_dir):
    paths = [os.path.join(small_dir, "trip_records.parquet")]
    at = dt.datetime(2026, 1, 1, 12, 0, 0)
    raw = trip_source.ingest_trip_months(spark, paths, loaded_at=at)
    assert [r[0] for r in raw.select("_loaded_at").distinct().collect()] == [at]


def test_layout_check_rejects_files_that_lack_columns(spark):
    df = spark.createDataFrame([(1, "x")], "id int, body string")
    with pytest.raises(trip_source.LayoutError):
        trip_source.check_layout(df, "made-up.parquet")


def plain(spark, months, **changes):
    """Made-up rows of a monthly file as delivered: no file name, no load time."""
    return raw_trips(spark, [trip(total_amount=float(m), **changes) for m in months]).drop("filename", "_loaded_at")


def test_a_folder_of_plain_monthly_files_loads_every_row(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "trips")
    # One month in two parts, one after mid-2025, one with a new fee, one in the older layout.
    plain(spark, range(8)).repartition(2).write.parquet(f"{folder}/trips_2025-01.parquet")
    plain(spark, range(3)).coalesce(1).write.parquet(f"{folder}/month=2025-07")
    plain(spark, range(2)).withColumn("new_fee", F.lit(1.0)).coalesce(1).write.parquet(f"{folder}/2025-08")
    old = plain(spark, range(4)).withColumn("VendorID", F.col("vendorid").cast("int")).drop("airport_fee")
    old.coalesce(1).write.parquet(f"{folder}/trips_2023-11.parquet")
    files = [str(p) for p in pathlib.Path(folder).rglob("*.parquet") if p.is_file()]
    raw = TripWarehouse(spark, WarehouseInputs(tuple(files), "", "")).raw_trips
    counts = {r[0]: r[1] for r in raw.groupBy(file_month(F.col("filename"))).count().collect()}
    assert counts == {"2025-01": 8, "2025-07": 3, "2025-08": 2, "2023-11": 4}
    assert raw.columns == [n for n, _ in trip_source.RAW_TRIP_COLUMNS]
    # The same files in one flat folder.
    flat = os.path.join(scratch_dir, "flat")
    os.mkdir(flat)
    for i, f in enumerate(files):
        shutil.copy(f, f"{flat}/{trip_source.month_of_path(f)}_{i}.parquet")
    assert trip_source.ingest_trip_months(spark, [flat]).count() == 17
    assert trip_source.ingest_trip_months(spark, [flat], "2025-01", "2025-07").count() == 11
    plain(spark, [1]).coalesce(1).write.parquet(f"{scratch_dir}/other")
    with pytest.raises(trip_source.LayoutError):
        trip_source.ingest_trip_months(spark, [f"{scratch_dir}/other"])


def test_the_month_is_the_last_one_in_the_path():
    month = trip_source.month_of_path
    assert month("/in/2024-12/trips_2025-01.parquet/part-00000-12ab3c4d-2020-11ab-9f00-0123456789ab-c000.parquet") == "2025-01"
    assert month("/in/2024-12/trips.parquet") == "2024-12"
    for path in ("/in/12025-01.parquet", "/in/2025-13.parquet", "/in/2025-011.parquet"):
        with pytest.raises(trip_source.LayoutError):
            month(path)


def test_weather_replies_quarantine_and_latest_fetch(spark):
    start = dt.date(2025, 1, 1)
    rows = [
        # A good reply for three days (made up for the test).
        (1, start, start, FETCH, 200, weather_body(start, 3)),
        # A body cut off mid-way: not valid JSON.
        (2, start, start, FETCH, 200, weather_body(start, 3)[:40]),
        # A rate-limit error.
        (3, start, start, FETCH, 429, '{"error": true, "reason": "Too many requests"}'),
        # Valid JSON without the daily arrays.
        (4, start, start, FETCH, 200, '{"error": true}'),
        # A later reply that changes day 2 and whose wind array is one short.
        (5, start, start, FETCH + dt.timedelta(days=1), 200,
         weather_body(start, 3, precipitation_sum=[0.0, 7.5, None], wind_speed_10m_max=[5.0, 6.0])),
    ]
    df = replies(spark, rows)
    bad = {r.fetch_id: r.reason for r in weather.quarantined_replies(df).collect()}
    assert set(bad) == {2, 3, 4}
    staged = {r.observation_date: r for r in weather.ingest_weather_replies(df).collect()}
    assert sorted(staged) == [start, start + dt.timedelta(days=1), start + dt.timedelta(days=2)]
    assert staged[start + dt.timedelta(days=1)].precipitation_mm == 7.5
    # Day 3 comes only from reply 1, since reply 5 is cut at its shortest array.
    assert staged[start + dt.timedelta(days=2)].wind_speed_max_kmh == 20.0
    conflicts = weather.weather_reply_conflicts(df).orderBy("observation_date").collect()
    # Days 1 and 2 differ between replies 1 and 5 (wind, and precipitation on day 2).
    assert [(c.observation_date, c.reply_count, c.variant_count, c.winning_fetch_id) for c in conflicts] == [
        (start, 2, 2, 5),
        (start + dt.timedelta(days=1), 2, 2, 5),
    ]


def test_weather_condition_classes(spark):
    cases = [(0.1, 20.0, "Snow"), (0.1, None, "Snow"), (0.0, 5.0, "Heavy rain"), (0.0, 4.9, "Light rain"),
             (0.0, 0.0, "Dry"), (None, 0.0, "Dry"), (0.0, None, "Unknown"), (None, None, "Unknown")]
    df = spark.createDataFrame(
        [(dt.date(2025, 1, i + 1), s, p) for i, (s, p, _) in enumerate(cases)],
        "observation_date date, snowfall_cm double, precipitation_mm double",
    )
    got = [r.weather_condition for r in weather.classify_weather_days(df).orderBy("observation_date").collect()]
    assert got == [c for _, _, c in cases]


def test_zone_lookup_csv_keeps_literal_na(spark, scratch_dir):
    path = os.path.join(scratch_dir, "zones.csv")
    with open(path, "w") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\n')
        fh.write('1,"Harborside","Harbor Field Airport","Port"\n')
        fh.write('264,"Unknown","N/A","N/A"\n')
        fh.write('265,"N/A","Beyond Service Area","N/A"\n')
    zones = zone_source.stage_zones(zone_source.read_zone_lookup(spark, path)).orderBy("location_id").collect()
    assert [z.zone_name for z in zones] == ["Harbor Field Airport", "N/A", "Beyond Service Area"]
    assert zones[2].borough == "N/A" and zones[1].service_zone == "N/A"


def test_zone_key_problems(spark):
    rows = [(1, "A", "a", "x"), (1, "B", "b", "y"), (None, "C", "c", "z"), (2, "D", "d", "w")]
    zones = zone_source.stage_zones(zone_seed(spark, rows))
    assert {r.location_id for r in zone_source.zone_key_problems(zones).collect()} == {1, None}


def test_dim_zones_airport_flag(spark):
    dim = {r.location_id: r.is_airport for r in dimensions.dim_zones(zone_source.stage_zones(zone_seed(spark))).collect()}
    assert dim[1] and dim[132] and dim[200]
    assert dim[161] is False and dim[264] is False


def test_dim_dates_calendar(spark):
    dates = dimensions.dim_dates(dimensions.date_spine(spark))
    assert dates.count() == 1096
    first = dates.orderBy("date_day").first()
    assert first.date_day == dt.date(2024, 1, 1) and first.day_name == "Monday" and first.iso_day_of_week == 1
    sunday = dates.filter(dates.date_day == dt.date(2025, 9, 7)).first()
    assert sunday.month_name == "September" and sunday.iso_day_of_week == 7 and sunday.is_weekend
    assert dates.agg({"date_day": "max"}).first()[0] == dt.date(2026, 12, 31)


def test_months_in_window():
    assert trip_source.months_in_window("2024-11", "2025-02") == ["2024-11", "2024-12", "2025-01", "2025-02"]
    assert trip_source.months_in_window("2025-03", "2025-03") == ["2025-03"]


def test_read_trip_months_reads_only_the_window(spark, scratch_dir):
    for month in ("2025-01", "2025-02", "2025-03"):
        df = raw_trips(spark, [trip(filename=f"/landing/trips_{month}.parquet")]).drop("filename", "_loaded_at")
        df.write.parquet(os.path.join(scratch_dir, f"trips_{month}.parquet"))
    template = os.path.join(scratch_dir, "trips_{month}.parquet")
    at = dt.datetime(2025, 4, 1)
    raw = trip_source.read_trip_months(spark, template, "2025-02", "2025-03", loaded_at=at)
    months = {trip_source.month_of_path(r.filename) for r in raw.select("filename").collect()}
    assert months == {"2025-02", "2025-03"} and raw.count() == 2
    with pytest.raises(FileNotFoundError):
        trip_source.read_trip_months(spark, template, "2025-03", "2025-04")
