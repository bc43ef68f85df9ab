"""The incremental merge and the streaming jobs equal a batch rebuild over the current files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import raw_trips, trip, zone_seed
from tripwright.operators import dedup, enrich, facts, staging, validation
from tripwright.plans.incremental import LOG_SCHEMA, IncrementalFact
from tripwright.sources.zones import stage_zones
from tripwright.streaming import trip_files

AS_OF = dt.date(2025, 6, 30)
JAN, FEB, MAR = "/landing/trips_2025-01.parquet", "/landing/trips_2025-02.parquet", "/landing/trips_2025-03.parquet"


def batch_fact(spark, rows):
    kept = dedup.deduplicate_trips(validation.validate_trips(staging.stage_trips(raw_trips(spark, rows)), AS_OF))
    return facts.fct_trips(enrich.enrich_trips_with_zones(kept, stage_zones(zone_seed(spark))))


def same_rows(a, b):
    cols = a.columns
    assert cols == b.columns
    rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in a.dtypes]
    x, y = a.select(*rounded), b.select(*rounded)
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def files_v1():
    return [
        trip(filename=JAN),
        trip(filename=JAN, total_amount=30.0),
        trip(filename=JAN, total_amount=31.0, passenger_count=3.0),
        trip(filename=FEB, total_amount=30.0, trip_distance=9.0),  # a twin in a later file: loses
        trip(filename=FEB, tpep_pickup_datetime=dt.datetime(2025, 2, 1, 9), tpep_dropoff_datetime=dt.datetime(2025, 2, 1, 9, 30)),
    ]


def test_a_stopped_merge_changes_nothing_and_can_run_again(spark, scratch_dir, monkeypatch):
    store = IncrementalFact(spark, os.path.join(scratch_dir, "store"), stage_zones(zone_seed(spark)), AS_OF)
    v1 = files_v1()
    january, february = ([r for r in v1 if r["filename"] == name] for name in (JAN, FEB))
    store.merge(raw_trips(spark, january))

    def stop(*_):
        raise RuntimeError("stopped before the log record")

    with monkeypatch.context() as patch:
        patch.setattr(IncrementalFact, "_publish", stop)
        with pytest.raises(RuntimeError):
            store.merge(raw_trips(spark, february))
    same_rows(store.fact(), batch_fact(spark, january))
    store.merge(raw_trips(spark, february))
    same_rows(store.fact(), batch_fact(spark, v1))


def test_a_merge_writes_one_file_per_small_day(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    days = [dt.datetime(2025, 1, day, 8) for day in range(1, 11)]
    rows = [
        trip(filename=JAN, tpep_pickup_datetime=d, tpep_dropoff_datetime=d + dt.timedelta(minutes=n)) for d in days for n in range(1, 9)
    ]
    IncrementalFact(spark, root, stage_zones(zone_seed(spark)), AS_OF).merge(raw_trips(spark, rows).repartition(8))
    files = [f for _, _, names in os.walk(f"{root}/fact") for f in names if f.endswith(".parquet")]
    assert len(files) == len(days)


def test_a_merge_writes_only_the_trips_of_its_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    store = IncrementalFact(spark, root, stage_zones(zone_seed(spark)), AS_OF)
    january = [trip(filename=JAN, total_amount=20.0 + n) for n in range(5)]
    late = [trip(filename=FEB, total_amount=20.0), trip(filename=FEB, total_amount=50.0)]  # on the same day; one is a twin
    store.merge(raw_trips(spark, january))
    merge = store.merge(raw_trips(spark, late))
    assert spark.read.parquet(f"{root}/fact/merge={merge.merge_id}").count() == merge.affected_trips == 2
    same_rows(store.fact(), batch_fact(spark, january + late))


def land(spark, rows, folder):
    raw_trips(spark, rows).drop("cbd_congestion_fee").coalesce(1).write.mode("overwrite").parquet(folder)


def test_stream_ingest_takes_each_file_once_across_restarts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "ckpt")
    v1 = files_v1()
    land(spark, [r for r in v1 if r["filename"] == JAN], os.path.join(landing, "jan"))
    trip_files.ingest(spark, landing, out, ckpt)
    assert trip_files.raw_table(spark, out).count() == 3
    # A restart with a new file and the January file landed again under the same name.
    land(spark, [r for r in v1 if r["filename"] == FEB], os.path.join(landing, "feb"))
    land(spark, [r for r in v1 if r["filename"] == JAN], os.path.join(landing, "jan-again"))
    trip_files.ingest(spark, landing, out, ckpt)
    raw = trip_files.raw_table(spark, out)
    assert raw.count() == 5
    assert raw.filter(F.col("filename") == JAN).count() == 3


def test_stream_maintains_the_fact_with_late_twins(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    zones = stage_zones(zone_seed(spark))
    store = IncrementalFact(spark, os.path.join(scratch_dir, "store"), zones, AS_OF)
    ckpt = os.path.join(scratch_dir, "ckpt")
    v1 = files_v1()
    # February lands first; January, with the winning twin, arrives late.
    land(spark, [r for r in v1 if r["filename"] == FEB], os.path.join(landing, "feb"))
    trip_files.maintain(spark, landing, store, ckpt)
    land(spark, [r for r in v1 if r["filename"] == JAN], os.path.join(landing, "jan"))
    trip_files.maintain(spark, landing, store, ckpt)
    same_rows(store.fact(), batch_fact(spark, v1))
    assert store.kept_trips().count() == 4


def test_weather_stream_replaces_days_across_restarts(spark, scratch_dir):
    from tests.builders import replies, weather_body
    from tripwright.streaming import weather as weather_stream

    landing, out, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ckpt"))
    start = dt.date(2025, 1, 1)
    first = dt.datetime(2025, 2, 2, 6, 0)
    batch1 = [
        (1, start, start, first, 200, weather_body(start, 3)),
        # A rate-limit reply, made up for the test.
        (2, start, start, first, 429, '{"error": true}'),
    ]
    replies(spark, batch1).coalesce(1).write.parquet(os.path.join(landing, "a"))
    weather_stream.maintain(spark, landing, out, ckpt)
    assert weather_stream.staged_weather(spark, out).count() == 3
    # After a restart, a later fetch changes day 2.
    later = [(3, start, start, first + dt.timedelta(days=3), 200, weather_body(start, 3, precipitation_sum=[0.0, 9.0, 0.0]))]
    replies(spark, later).coalesce(1).write.parquet(os.path.join(landing, "b"))
    weather_stream.maintain(spark, landing, out, ckpt)
    days = {r.observation_date: r.precipitation_mm for r in weather_stream.staged_weather(spark, out).collect()}
    assert days == {start: 0.0, start + dt.timedelta(days=1): 9.0, start + dt.timedelta(days=2): 0.0}
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [r.fetch_id for r in quarantined] == [2]


def test_files_without_valid_rows_leave_no_trips(spark, scratch_dir):
    store = IncrementalFact(spark, os.path.join(scratch_dir, "store"), stage_zones(zone_seed(spark)), AS_OF)
    bad = trip(filename=JAN, trip_distance=0.0)
    store.merge(raw_trips(spark, [bad]))  # the first file, with no valid row
    store.merge(raw_trips(spark, [trip(filename=FEB), trip(filename=MAR, total_amount=40.0)]))
    assert store.fact().count() == 2
    store.merge(raw_trips(spark, [trip(filename=FEB, trip_distance=0.0)]))  # restated: all invalid
    same_rows(store.fact(), batch_fact(spark, [trip(filename=MAR, total_amount=40.0)]))
    store.merge(raw_trips(spark, []), [MAR])  # restated: empty
    assert store.fact().count() == 0


def test_parts_of_a_month_add_up_over_batches(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    rows = [trip(filename=JAN, total_amount=20.0 + i) for i in range(6)]
    raw_trips(spark, rows[:3]).coalesce(1).write.parquet(f"{landing}/jan")
    store = IncrementalFact(spark, os.path.join(scratch_dir, "store"), stage_zones(zone_seed(spark)), AS_OF)
    raw, ckpt = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "ckpt")
    for _ in range(2):
        trip_files.ingest(spark, landing, raw, ckpt + "-raw")
        trip_files.maintain(spark, landing, store, ckpt)
        raw_trips(spark, rows[3:]).coalesce(1).write.mode("append").parquet(f"{landing}/jan")
    assert trip_files.raw_table(spark, raw).count() == 6
    same_rows(store.fact(), batch_fact(spark, rows))


def test_a_store_with_a_thousand_merges_is_read_and_merged(spark, scratch_dir):
    root, zones = os.path.join(scratch_dir, "store"), stage_zones(zone_seed(spark))
    store = IncrementalFact(spark, root, zones, AS_OF)
    store.merge(raw_trips(spark, files_v1()))
    log = spark.read.schema(LOG_SCHEMA).json(f"{root}/_merges")
    # Each further merge rewrote one made-up day or file and left it empty.
    numbers = spark.range(1, 1001, numPartitions=1).withColumnRenamed("id", "later")
    touched = lambda _, table: table.withField("touched", F.array(F.concat(F.lit("gone-"), F.col("later").cast("string"))))
    more = numbers.join(log.where("number = 0")).select(
        F.col("later").alias("number"), F.concat(F.lit("m"), "later").alias("merge_id"), F.transform_values("tables", touched).alias("tables")
    )
    more.write.mode("append").json(f"{root}/_merges")
    same_rows(store.fact(), batch_fact(spark, files_v1()))
    late = [trip(filename=MAR, total_amount=55.0)]
    store.merge(raw_trips(spark, late))
    same_rows(store.fact(), batch_fact(spark, files_v1() + late))
