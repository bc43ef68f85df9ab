"""Each data test and audit on a clean input and on one with planted violations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import raw_trips, trip, zone_seed
from tripwright import jobs
from tripwright.operators import audits, checks, dedup, dimensions, enrich, facts, staging, validation
from tripwright.sources.zones import stage_zones

AS_OF = dt.date(2025, 3, 31)


def test_unique_reports_repeated_non_null_values(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "v int")
    assert [tuple(r) for r in checks.unique(df, "v").collect()] == [("1", 2)]
    assert checks.unique(df.filter("v = 2"), "v").count() == 0


def test_accepted_values_is_exact(spark):
    df = spark.createDataFrame([("Cash",), ("cash",), (None,), ("Cash ",), ("Cash",)], "v string")
    got = {r.value: r.row_count for r in checks.accepted_values(df, "v", ["Cash"]).collect()}
    assert got == {"cash": 1, "Cash ": 1}


def test_relationships_skip_null_children(spark):
    child = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert [tuple(r) for r in checks.relationships(child, "k", parent, "id").collect()] == [("3", 1)]


def test_unique_combination_writes_null_as_empty(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), None), (dt.date(2025, 1, 1), None), (dt.date(2025, 1, 2), 5)],
                               "d date, z int")
    assert [tuple(r) for r in checks.unique_combination(df, ["d", "z"]).collect()] == [("2025-01-01|", 2)]


def test_determines_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, None), (3, "d"), (3, "d"), (None, "x")],
                               "a int, b string")
    got = {r.determinant_value: r.dependent_values for r in checks.determines(df, "a", "b").collect()}
    assert got == {"1": 2, "2": 2}


def test_primary_key_counts_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 3), (3, 3), (3, 3)], "a int, b int")
    row = checks.primary_key(df, ["a", "b"]).first()
    assert (row.null_rows, row.repeated_keys) == (1, 2)


def test_in_range_passes_nulls(spark):
    df = spark.createDataFrame([(0,), (1,), (7,), (8,), (None,)], "v int")
    assert df.agg(checks.in_range("v", ge=1, le=7)).first()[0] == 2
    assert df.agg(checks.in_range("v", gt=0)).first()[0] == 1


def _fact(spark, rows):
    staged = staging.stage_trips(raw_trips(spark, rows))
    kept = dedup.deduplicate_trips(validation.validate_trips(staged, AS_OF))
    return staged, facts.fct_trips(enrich.enrich_trips_with_zones(kept, stage_zones(zone_seed(spark))))


def test_conflicting_duplicates(spark):
    rows = [
        trip(), trip(),  # exact twins: no conflict
        trip(total_amount=30.0), trip(total_amount=30.0, passenger_count=None),  # NULL passengers differ
        trip(total_amount=31.0), trip(total_amount=31.0, trip_distance=0.0),  # invalid twin still counts
        trip(total_amount=32.0), trip(total_amount=32.0, tip_amount=None),  # NULL tip is not a variant
    ]
    staged = staging.stage_trips(raw_trips(spark, rows))
    got = {r.total_amount: r for r in checks.conflicting_duplicates(staged).collect()}
    assert set(got) == {Decimal("30.00"), Decimal("31.00")}
    assert got[Decimal("30.00")].passenger_count_variants == 2
    assert got[Decimal("31.00")].trip_distance_variants == 2 and got[Decimal("31.00")].row_count == 2


def test_dedup_ties_need_differing_rows_in_first_file(spark):
    rows = [
        trip(), trip(),
        trip(total_amount=30.0), trip(total_amount=30.0, passenger_count=2.0),
        trip(total_amount=31.0), trip(total_amount=31.0, passenger_count=2.0, filename="/landing/trips_2025-02.parquet"),
    ]
    valid = validation.validate_trips(staging.stage_trips(raw_trips(spark, rows)), AS_OF)
    got = audits.dedup_ties(valid).collect()
    assert [(r.total_amount, r.tied_rows, r.variants) for r in got] == [(Decimal("30.00"), 2, 2)]


def test_null_group_collapse_and_name_collisions(spark):
    _, fct = _fact(spark, [trip(pulocationid=998), trip(pulocationid=999, total_amount=1.0),
                           trip(pulocationid=56, total_amount=2.0), trip(pulocationid=57, total_amount=3.0)])
    dim = dimensions.dim_zones(stage_zones(zone_seed(spark)))
    got = audits.null_group_collapse(fct, dim).collect()
    assert [(r.zone_name, r.borough, r.location_ids, r.trip_count) for r in got] == [(None, None, 2, 2)]
    names = audits.zone_name_collisions(dim).collect()
    assert [(r.zone_name, r.id_count, r.location_ids, r.boroughs) for r in names] == [
        ("Osprey Heights", 2, [56, 57], ["Central Isle", "Eastmere"])
    ]


def test_join_fanout_and_coverage_of_all_four_lookups(spark):
    at = lambda day, hour: dt.datetime(2025, 1, day, hour)
    trips = [(1, at(1, 8), 10, 20), (1, at(1, 9), 10, 30), (2, at(2, 8), 10, 10), (2, at(3, 8), None, 20)]
    rows = [(v, t, t, pickup, dropoff, 5.0) for v, t, pickup, dropoff in trips]
    schema = "vendor_id int, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, pickup_location_id int, dropoff_location_id int, total_amount double"
    lookup = spark.createDataFrame([(10,), (30,), (None,), (None,)], "location_id int")
    left = audits.trip_join_keys(spark.createDataFrame(rows + rows[:1], schema), lookup)  # the repeated row is one trip
    zones = spark.createDataFrame([(10,), (10,), (10,), (20,), (None,), (None,)], "zone int")
    weather = spark.createDataFrame([(dt.date(2025, 1, d),) for d in (1, 1, 3)], "day date")
    dates = spark.createDataFrame([(dt.date(2025, 1, d),) for d in (1, 1, 2)], "day date")
    right = audits.lookup_keys(
        pickup_zone=(zones, "zone"), dropoff_zone=(zones, "zone"), weather_day=(weather, "day"), calendar_day=(dates, "day")
    )
    assert {tuple(r) for r in audits.join_fanout(left, right).collect()} == {
        ("pickup_zone", "10", 3, 3, 6), ("dropoff_zone", "10", 1, 3, 2),
        ("weather_day", "2025-01-01", 1, 2, 1), ("calendar_day", "2025-01-01", 2, 2, 2),
    }
    assert {tuple(r) for r in audits.join_coverage(left, right).collect()} == {
        ("pickup_zone", None, 1), ("dropoff_zone", "30", 1), ("weather_day", "2025-01-02", 1), ("calendar_day", "2025-01-03", 1),
    }


def test_a_repeated_zone_id_counts_in_the_fact(spark, small_dir, scratch_dir):
    for name in ("trip_records", "trip_records_legacy", "weather_replies"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    zones = spark.read.parquet(f"{small_dir}/zone_lookup.parquet")
    again = zones.where("LocationID in (161, 236)")
    zones.union(again).union(again.where("LocationID = 161")).write.parquet(f"{scratch_dir}/zone_lookup.parquet")
    fct = jobs.fct_trips(spark, scratch_dir)
    rollup = jobs.daily_zone_performance(spark, scratch_dir).agg({"trip_count": "sum"}).first()[0]
    rows = fct.count()
    assert rows > jobs.deduplicate_trips(spark, scratch_dir).count()
    differ = [(rows, rollup)] if rows != rollup else []
    assert [tuple(r) for r in jobs.reconcile_zone_rollup(spark, scratch_dir).collect()] == differ
    lost = jobs.join_coverage_audit(spark, scratch_dir).where("join_name = 'calendar_day'").agg({"lost_rows": "sum"}).first()[0]
    assert lost == fct.join(jobs.dim_dates(spark, scratch_dir), fct.pickup_date == F.col("date_day"), "left_anti").count()


def test_join_audits_read_each_trip_file_once(spark, small_dir):
    for job in (jobs.join_fanout_audit, jobs.join_coverage_audit):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert sum("FileScan" in line and "total_amount" in line for line in plan.splitlines()) == 2


def test_null_category_leak(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1), None, 0.0), (dt.date(2025, 1, 2), 1.0, None), (dt.date(2025, 1, 3), None, None)],
        "observation_date date, snowfall_cm double, precipitation_mm double",
    )
    from tripwright.sources.weather import classify_weather_days

    got = {(r.weather_condition, r.null_measure): r.day_count for r in audits.null_category_leak(classify_weather_days(df)).collect()}
    assert got == {("Dry", "snowfall_cm"): 1, ("Snow", "precipitation_mm"): 1}


def test_file_level_audits(spark):
    rows = [
        trip(),
        trip(filename="/landing/trips_2025-02.parquet"),  # the same trip again in the next file
        trip(tpep_pickup_datetime=dt.datetime(2024, 12, 31, 23, 0), tpep_dropoff_datetime=dt.datetime(2024, 12, 31, 23, 10),
             total_amount=9.0),  # a late record in the January file
    ]
    staged = staging.stage_trips(raw_trips(spark, rows))
    cross = audits.cross_file_duplicates(staged).collect()
    assert [(r.file_count, r.first_file, r.last_file) for r in cross] == [
        (2, "/landing/trips_2025-01.parquet", "/landing/trips_2025-02.parquet")
    ]
    off = audits.off_month_records(staged).collect()
    # The late December record, and the January trip delivered again in February.
    assert sorted((r.file_month, r.pickup_month, r.row_count) for r in off) == [
        ("2025-01", "2024-12", 1),
        ("2025-02", "2025-01", 1),
    ]
    valid = validation.validate_trips(staged, AS_OF)
    summary = {r.source_file: (r.valid_rows, r.kept_rows, r.removed_rows)
               for r in audits.duplicate_removal_summary(valid, dedup.deduplicate_trips(valid)).collect()}
    assert summary == {"/landing/trips_2025-01.parquet": (2, 2, 0), "/landing/trips_2025-02.parquet": (1, 0, 1)}


def test_declared_suites_on_the_small_sample(spark, small_dir):
    rel = jobs.checked(spark, small_dir)
    assert checks.not_null_violations(rel).count() == 16
    assert checks.range_violations(rel).count() == 10
    keys = checks.primary_key_checks(rel).collect()
    assert len(keys) == 7 and all(r.passed for r in keys)
    report = {r.test_name: r for r in checks.data_test_report(rel).collect()}
    assert len(report) == 34
    assert report["conflicting_duplicate_trips"].severity == "warn"
    assert report["unique_fct_trips_trip_id"].status == "pass"
    assert report["relationships_fct_trips_pickup_date__dim_dates_date_day"].status == "fail"


def test_rows_with_unique_keys_are_left_out_of_grouping(spark):
    from tripwright.operators.joins import maybe_repeated

    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (1, "b", 3), (None, "a", 4), (None, "a", 5), (2, None, 6)], "x int, y string, n int")
    assert sorted(r.n for r in maybe_repeated(rows, ["x", "y"]).collect()) == [1, 2, 4, 5]
