"""The gated build: every relation is stored, tests run on the stored tables, and only
a build without error-level failures is published."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.builders import raw_trips, trip, zone_seed
from tripwright.plans.build import build_warehouse, published_relation
from tripwright.plans.warehouse import BuildParams, WarehouseInputs
from tripwright.sources.zones import ZoneKeyError

PARAMS = BuildParams(start_month="2025-01", end_month="2025-02", as_of=dt.date(2025, 3, 31))


def _inputs(spark, folder, trips, zones=None):
    trip_path = os.path.join(folder, "trips.parquet")
    zone_path = os.path.join(folder, "zones.parquet")
    weather_path = os.path.join(folder, "weather.parquet")
    raw_trips(spark, trips).drop("cbd_congestion_fee").write.parquet(trip_path)
    (zone_seed(spark, zones) if zones else zone_seed(spark)).write.parquet(zone_path)
    spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), dt.date(2025, 1, 31), dt.datetime(2025, 2, 1), 429, "{}")],
        "fetch_id bigint, requested_start date, requested_end date, fetched_at timestamp, http_status int, body string",
    ).write.parquet(weather_path)
    return WarehouseInputs((trip_path,), zone_path, weather_path)


def test_clean_build_is_published_and_readable(spark, scratch_dir):
    rows = [trip(), trip(total_amount=30.0), trip(filename="/landing/trips_2025-02.parquet", total_amount=31.0)]
    inputs = _inputs(spark, os.path.join(scratch_dir, "in"), rows)
    out = os.path.join(scratch_dir, "out")
    result = build_warehouse(spark, inputs, out, PARAMS)
    assert result.published
    assert result.row_counts["fct_trips"] == 3 and result.row_counts["dim_dates"] == 1096
    assert result.quarantined_replies == 1 and result.raw_rows == 3 and result.quarantined_trips == 0
    assert spark.table("int_trips_validated").count() == 3
    fact = published_relation(spark, out, "fct_trips")
    assert fact.count() == 3 and "pickup_month" not in fact.columns
    # A rerun with the same parameters gives the same tables.
    again = build_warehouse(spark, inputs, out, PARAMS)
    assert again.row_counts == result.row_counts
    first = spark.read.parquet(os.path.join(result.path, "daily_zone_performance"))
    second = spark.read.parquet(os.path.join(again.path, "daily_zone_performance"))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_error_level_failure_keeps_previous_build(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    good = build_warehouse(spark, _inputs(spark, os.path.join(scratch_dir, "a"), [trip()]), out, PARAMS)
    assert good.published
    orphan = [trip(), trip(pulocationid=999, total_amount=9.0)]  # a zone id with no zone row
    bad = build_warehouse(spark, _inputs(spark, os.path.join(scratch_dir, "b"), orphan), out, PARAMS)
    assert not bad.published
    failing = {r.test_name for r in bad.test_report.filter("status = 'fail'").collect()}
    assert failing == {"relationships_fct_trips_pickup_location_id__dim_zones_location_id"}
    assert published_relation(spark, out, "fct_trips").count() == 1


def test_warnings_do_not_block(spark, scratch_dir):
    rows = [trip(), trip(passenger_count=None)]  # a conflicting duplicate: warn level
    result = build_warehouse(spark, _inputs(spark, os.path.join(scratch_dir, "in"), rows), os.path.join(scratch_dir, "out"), PARAMS)
    statuses = {r.test_name: r.status for r in result.test_report.collect()}
    assert statuses["conflicting_duplicate_trips"] == "warn"
    assert result.published


def test_repeated_zone_id_fails_the_load(spark, scratch_dir):
    zones = [(1, "A", "a", "x"), (1, "B", "b", "y")]
    inputs = _inputs(spark, os.path.join(scratch_dir, "in"), [trip()], zones)
    with pytest.raises(ZoneKeyError):
        build_warehouse(spark, inputs, os.path.join(scratch_dir, "out"), PARAMS)
