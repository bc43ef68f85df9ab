"""Runnable jobs: each takes a session and the folder of landed inputs and returns a DataFrame.

The folder holds ``trip_records.parquet`` (current layout), ``trip_records_legacy.parquet``
(older layout), ``zone_lookup.parquet`` and ``weather_replies.parquet``.  Every job
builds its answer from those inputs with the default build parameters
(every trip file, ``as_of`` 2025-06-30, calendar 2024-2026).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.plans.warehouse import BuildParams, TripWarehouse, WarehouseInputs
from tripwright.session import new_run_folder
from tripwright.sources.zones import check_zone_keys
from tripwright.sources import weather as weather_source


def warehouse(spark: SparkSession, data_dir: str, store_kept_trips: bool = False) -> TripWarehouse:
    return TripWarehouse(spark, WarehouseInputs.from_directory(data_dir), store_kept_trips=store_kept_trips)


def checked(spark: SparkSession, data_dir: str):
    """Relations for jobs that test many of them: the kept trips are computed once."""
    return warehouse(spark, data_dir, store_kept_trips=True).checked_relations()


# -- sources and staging -----------------------------------------------------
def ingest_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months 2023-10 to 2025-06; all other jobs take every file."""
    window = BuildParams(start_month="2023-10", end_month="2025-06")
    return TripWarehouse(spark, WarehouseInputs.from_directory(data_dir), window).raw_trips


def load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fails when a location id is NULL or repeated."""
    zones = warehouse(spark, data_dir).stg_zones
    check_zone_keys(zones)
    return zones


def ingest_weather_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_weather


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_trips


def classify_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_source.classify_weather_days(warehouse(spark, data_dir).stg_weather)


def weather_reply_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_source.weather_reply_conflicts(warehouse(spark, data_dir).weather_replies)


# -- intermediate --------------------------------------------------------------
def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).validated_trips


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).quarantined_trips


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).deduplicated_trips


def enrich_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).enriched_trips


# -- marts ---------------------------------------------------------------------
def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fct_trips


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_zones


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_dates


def daily_zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).daily_zone_performance


def daily_weather_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).daily_weather_trip_summary


def hourly_demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).hourly_demand_patterns


def validation_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.validation import validation_reject_summary as summary

    wh = warehouse(spark, data_dir)
    return summary(wh.stg_trips, wh.params.as_of)


# -- reports ---------------------------------------------------------------------
def _reports():
    from tripwright.operators import reports

    return reports


def monthly_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().monthly_trip_summary(warehouse(spark, data_dir).fct_trips)


def revenue_components_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().revenue_components_monthly(warehouse(spark, data_dir).fct_trips)


def unexplained_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().unexplained_revenue_monthly(warehouse(spark, data_dir).deduplicated_trips)


def daily_totals_by_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.arrivals import daily_totals_by_file_month as run

    return run(warehouse(spark, data_dir).validated_trips)


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.forecast import forecast_zone_demand as run

    return run(warehouse(spark, data_dir).fct_trips)


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().payment_mix_by_month(warehouse(spark, data_dir).fct_trips)


def borough_flow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().borough_flow_monthly(warehouse(spark, data_dir).fct_trips)


def airport_trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return _reports().airport_trips_daily(wh.fct_trips, wh.dim_zones)


def daily_dropoff_zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return _reports().daily_dropoff_zone_performance(wh.fct_trips, wh.dim_zones)


def borough_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().borough_daily_summary(warehouse(spark, data_dir).fct_trips)


def vendor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().vendor_daily_summary(warehouse(spark, data_dir).fct_trips)


def zone_date_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().zone_date_hour_demand(warehouse(spark, data_dir).fct_trips)


def zone_rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().zone_rolling_7day_trips(warehouse(spark, data_dir).daily_zone_performance)


def daily_zone_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().daily_zone_revenue_rank(warehouse(spark, data_dir).daily_zone_performance)


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().speed_by_hour(warehouse(spark, data_dir).fct_trips)


def route_travel_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().route_travel_time_by_hour(warehouse(spark, data_dir).fct_trips)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().top_routes(warehouse(spark, data_dir).fct_trips)


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().top_pickup_zones(warehouse(spark, data_dir).daily_zone_performance)


def tipping_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return _reports().tipping_by_zone(wh.fct_trips, wh.dim_zones)


def tip_card_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().tip_card_correlation(tipping_by_zone(spark, data_dir))


def tip_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().tip_by_payment_type(warehouse(spark, data_dir).fct_trips)


def rate_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().rate_code_summary(warehouse(spark, data_dir).fct_trips)


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().trip_duration_histogram(warehouse(spark, data_dir).fct_trips)


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().demand_heatmap(warehouse(spark, data_dir).hourly_demand_patterns)


def weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().weather_effects(warehouse(spark, data_dir).daily_weather_trip_summary)


def weather_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().weather_demand_correlation(warehouse(spark, data_dir).daily_weather_trip_summary)


def revenue_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().revenue_with_subtotals(warehouse(spark, data_dir).fct_trips)


def cabs_in_use_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.fleet import cabs_in_use_hourly as run

    return run(warehouse(spark, data_dir).fct_trips)


def zone_flow_share(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.fleet import zone_flow_share as run

    wh = warehouse(spark, data_dir)
    return run(wh.fct_trips, wh.dim_zones)


def zone_demand_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.demand_levels import loaded_months, zone_demand_levels as run

    wh = warehouse(spark, data_dir)
    return run(wh.fct_trips, loaded_months(wh.raw_trips))


def quote_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.quotes import quote_trips as run

    return run(warehouse(spark, data_dir, store_kept_trips=True).fct_trips)


def release_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.release import release_trip_groups as run

    return run(warehouse(spark, data_dir).fct_trips)


def weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_source.weather_history(warehouse(spark, data_dir).weather_replies)


# -- approximate statistics --------------------------------------------------------
def approx_duration_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.approx import approx_duration_quantiles_by_hour as run

    return run(warehouse(spark, data_dir).fct_trips)


def approx_fare_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.approx import approx_fare_quantiles_by_zone as run

    return run(warehouse(spark, data_dir).fct_trips)


def approx_distinct_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwright.operators.approx import approx_distinct_routes_daily as run

    return run(warehouse(spark, data_dir).fct_trips)


def routes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes per month, quarter, year and trailing four weeks; the day's sketches are stored once."""
    from tripwright.operators import route_sketches

    folder = new_run_folder(spark, "route_sketches")
    route_sketches.daily_route_sketches(warehouse(spark, data_dir).fct_trips).write.parquet(folder)
    sketches = spark.read.parquet(folder)
    return route_sketches.routes_in_periods(sketches, route_sketches.calendar_periods(sketches))


# -- data tests ----------------------------------------------------------------------
def _data_tests():
    from tripwright.operators import checks

    return checks


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().not_null_violations(checked(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().unique_violations(checked(spark, data_dir))


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().accepted_values_violations(warehouse(spark, data_dir).checked_relations())


def relationship_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().relationship_orphans(checked(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().foreign_key_orphans(checked(spark, data_dir))


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().grain_violations(checked(spark, data_dir))


def primary_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().primary_key_checks(checked(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().range_violations(checked(spark, data_dir))


def functional_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().functional_dependency_violations(checked(spark, data_dir))


def negative_amount_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().negative_amount_trips(warehouse(spark, data_dir).fct_trips)


def reconcile_zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir, store_kept_trips=True)
    return _data_tests().reconcile_zone_rollup(wh.fct_trips, wh.daily_zone_performance)


def conflicting_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().conflicting_duplicates(warehouse(spark, data_dir).stg_trips)


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data_tests().data_test_report(checked(spark, data_dir))


# -- audits ----------------------------------------------------------------------------
def _audits():
    from tripwright.operators import audits

    return audits


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, a = warehouse(spark, data_dir), _audits()
    lookups = a.lookup_keys(
        pickup_zone=(wh.zone_seed, "LocationID"),
        dropoff_zone=(wh.zone_seed, "LocationID"),
        weather_day=(weather_source.reply_day_rows(wh.weather_replies), "observation_date"),
        calendar_day=(wh.dim_dates, "date_day"),
    )
    return a.join_fanout(a.trip_join_keys(wh.validated_trips, wh.stg_zones), lookups)


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, a = warehouse(spark, data_dir), _audits()
    lookups = a.lookup_keys(
        pickup_zone=(wh.stg_zones, "location_id"),
        dropoff_zone=(wh.stg_zones, "location_id"),
        weather_day=(wh.stg_weather, "observation_date"),
        calendar_day=(wh.dim_dates, "date_day"),
    )
    return a.join_coverage(a.trip_join_keys(wh.validated_trips, wh.stg_zones), lookups)


def null_group_collapse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return _audits().null_group_collapse(wh.fct_trips, wh.dim_zones)


def dedup_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _audits().dedup_ties(warehouse(spark, data_dir).validated_trips)


def null_category_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _audits().null_category_leak(classify_weather_days(spark, data_dir))


def weather_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return _audits().weather_gap_days(wh.validated_trips, wh.stg_weather, wh.weather_replies)


def zone_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _audits().zone_name_collisions(warehouse(spark, data_dir).dim_zones)


def duplicate_removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return _audits().duplicate_removal_summary(wh.validated_trips, wh.deduplicated_trips)


def off_month_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _audits().off_month_records(warehouse(spark, data_dir).stg_trips)


def cross_file_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _audits().cross_file_duplicates(warehouse(spark, data_dir).stg_trips)


# -- whole build -----------------------------------------------------------------------
def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and (when no error-level test fails) publish under a fresh folder of the shared root."""
    from tripwright.plans.build import build_warehouse as build
    from tripwright.session import new_run_folder

    result = build(spark, WarehouseInputs.from_directory(data_dir), new_run_folder(spark, "warehouse"))
    return result.row_count_frame(spark)


def vendor_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return _audits().vendor_feed_quality(wh.stg_trips, wh.deduplicated_trips, wh.params.as_of)
