"""Approximate statistics against brute force, result invariants, and the shape of the plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripwright import jobs
from tripwright.operators import dedup
from tripwright.operators.approx import group_quantiles


def test_quantiles_are_the_values_at_their_position(spark):
    values = {1: [5.0] * 5 + [7.0] * 95, 2: [3.0], 3: [float(v) for v in range(1, 21)], None: [2.0, 1.0, None]}
    rows = [(group, v) for group, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "zone int, fare double").repartition(5)
    got = group_quantiles(df, "zone", F.col("fare"), [0.5, 0.95], ["p50", "p95"]).collect()
    assert {tuple(r) for r in got} == {(1, 100, 7.0, 7.0), (2, 1, 3.0, 3.0), (3, 20, 10.0, 19.0), (None, 3, 1.0, 2.0)}


def test_fare_quantiles_match_sorted_fares(spark, small_dir):
    fares = {}
    for r in jobs.fct_trips(spark, small_dir).select("pickup_location_id", "fare_amount").collect():
        fares.setdefault(r[0], []).append(float(r[1]))
    at = lambda values, percent: sorted(values)[-(-len(values) * percent // 100) - 1]
    got = {tuple(r) for r in jobs.approx_fare_quantiles_by_zone(spark, small_dir).collect()}
    assert got == {(zone, len(v), at(v, 50), at(v, 95)) for zone, v in fares.items()}


def test_quantiles_read_the_trips_once(spark, small_dir):
    for job in (jobs.approx_fare_quantiles_by_zone, jobs.approx_duration_quantiles_by_hour):
        assert _plan(job(spark, small_dir)).count("FileScan") == _plan(jobs.fct_trips(spark, small_dir)).count("FileScan")


def test_distinct_routes_within_five_percent(spark, sample_dir):
    fct = jobs.fct_trips(spark, sample_dir)
    exact = fct.groupBy("pickup_date").agg(
        F.count_distinct("pickup_location_id", "dropoff_location_id").alias("exact")
    )
    got = jobs.approx_distinct_routes_daily(spark, sample_dir).join(exact, "pickup_date")
    worst = got.agg(F.max(F.abs(F.col("distinct_routes_estimate") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, small_dir):
    def snapshot():
        return sorted(tuple(r) for r in jobs.deduplicate_trips(spark, small_dir).drop("_loaded_at").collect())

    base = snapshot()
    old = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])


def test_deduplication_is_idempotent(spark, small_dir):
    kept = jobs.deduplicate_trips(spark, small_dir)
    again = dedup.deduplicate_trips(kept.drop("trip_id"))
    assert again.exceptAll(kept).count() == 0 and kept.exceptAll(again).count() == 0


def test_rollups_add_up_to_the_fact(spark, small_dir):
    fct = jobs.fct_trips(spark, small_dir)
    n, revenue = fct.agg(F.count(F.lit(1)), F.sum("total_amount")).first()
    for name in ("daily_zone_performance", "zone_date_hour_demand", "daily_dropoff_zone_performance"):
        got = getattr(jobs, name)(spark, small_dir).agg(F.sum("trip_count"), F.sum("total_revenue")).first()
        assert (got[0], got[1]) == (n, revenue), name
    heat = jobs.demand_heatmap(spark, small_dir)
    hours = heat.select(sum(F.col(f"h{h:02d}") for h in range(24)).alias("s")).agg(F.sum("s")).first()[0]
    assert hours == jobs.hourly_demand_patterns(spark, small_dir).agg(F.sum("trip_count")).first()[0]
    shares = jobs.payment_mix_by_month(spark, small_dir).groupBy("pickup_month").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in shares.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast_and_no_python_runs(spark, small_dir):
    plan = _plan(jobs.daily_zone_performance(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for name in ("fct_trips", "daily_weather_trip_summary", "hourly_demand_patterns", "data_test_report"):
        text = _plan(getattr(jobs, name)(spark, small_dir))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_deduplication_limits_each_key_before_the_shuffle(spark, small_dir):
    df = jobs.deduplicate_trips(spark, small_dir)
    df.explain()  # planning only
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = jobs.validation_reject_summary(spark, small_dir)._jdf.queryExecution().explainString(mode)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "pickup" in line]
    assert schemas and not any("airport_fee" in s or "store_and_fwd_flag" in s for s in schemas)


def test_validation_bounds_reach_the_parquet_scan(spark, small_dir):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = jobs.validate_trips(spark, small_dir)._jdf.queryExecution().explainString(mode)
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "LessThan(trip_distance,200.0)" in plan
