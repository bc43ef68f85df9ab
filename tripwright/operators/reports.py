"""Analytics over the trip fact and the rollups: the tables behind the dashboard views.

All aggregate with partial (map-side) aggregation before any shuffle; windows
run only over already-aggregated rows whose number per partition is bounded by
the number of zones, days or buckets, never by the number of trips.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.money import SUM_TYPE, money_mean, money_sum
from tripwright.functions.timeparts import month_start
from tripwright.operators.broadcast import bounded_broadcast
from tripwright.operators.dedup import TRIP_KEY
from tripwright.operators.staging import STAGED_MONEY


def _count() -> Column:
    return F.count(F.lit(1)).alias("trip_count")


def _zone_labels(dim_zones: DataFrame, key: str) -> DataFrame:
    return bounded_broadcast(
        dim_zones.select(F.col("location_id").alias(key), "zone_name", "borough")
    )


def _guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are not NULL; NULL below two rows or for a constant series."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    varied = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    # ``corr`` itself divides by zero on a constant series.
    return F.when(varied, F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys)))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank``.

    ``orderBy().limit(k)`` keeps a per-partition top-k before one merge, so only
    ``k`` rows per task travel; the rank window then runs over those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# -- monthly -------------------------------------------------------------------
def monthly_trip_summary(fct: DataFrame) -> DataFrame:
    return fct.groupBy(month_start(F.col("pickup_date")).alias("pickup_month")).agg(
        _count(),
        money_sum(F.col("total_amount")).alias("total_revenue"),
        money_mean(F.col("fare_amount")).alias("avg_fare_amount"),
        F.avg("trip_distance_miles").alias("avg_trip_distance_miles"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"),
    )


def revenue_components_monthly(fct: DataFrame) -> DataFrame:
    return fct.groupBy(month_start(F.col("pickup_date")).alias("pickup_month")).agg(
        _count(), *[money_sum(F.col(c)).alias(f"sum_{c}") for c in STAGED_MONEY]
    )


def unexplained_revenue_monthly(kept: DataFrame) -> DataFrame:
    """Per pickup month and gap between a trip's total and its eight parts: trips with exactly that gap.

    A missing amount counts as 0.  Fees without a staged column show up here.
    """
    parts = [F.coalesce(F.col(c), F.lit(0)).cast(SUM_TYPE) for c in STAGED_MONEY if c != "total_amount"]
    gap = reduce(lambda rest, part: rest - part, parts, F.coalesce(F.col("total_amount"), F.lit(0)).cast(SUM_TYPE))
    gaps = kept.select(month_start(F.to_date("pickup_at")).alias("pickup_month"), gap.cast(SUM_TYPE).alias("gap_amount"))
    return (
        gaps.where("gap_amount != 0")
        .groupBy("pickup_month", "gap_amount")
        .agg(_count(), money_sum(F.col("gap_amount")).alias("gap_revenue"))
    )


def payment_mix_by_month(fct: DataFrame) -> DataFrame:
    counts = fct.groupBy(
        month_start(F.col("pickup_date")).alias("pickup_month"), "payment_type_description"
    ).agg(_count())
    month_total = F.sum("trip_count").over(Window.partitionBy("pickup_month"))
    return counts.withColumn("share", F.col("trip_count") / month_total.cast("double"))


def borough_flow_monthly(fct: DataFrame) -> DataFrame:
    return fct.groupBy(
        month_start(F.col("pickup_date")).alias("pickup_month"), "pickup_borough", "dropoff_borough"
    ).agg(_count(), money_sum(F.col("total_amount")).alias("total_revenue"))


# -- daily -----------------------------------------------------------------------
def airport_trips_daily(fct: DataFrame, dim_zones: DataFrame) -> DataFrame:
    flags = bounded_broadcast(dim_zones.select("location_id", "is_airport"))
    pickup = flags.select(
        F.col("location_id").alias("pickup_location_id"), F.col("is_airport").alias("_pu_airport")
    )
    dropoff = flags.select(
        F.col("location_id").alias("dropoff_location_id"), F.col("is_airport").alias("_do_airport")
    )
    joined = fct.join(pickup, "pickup_location_id", "left").join(dropoff, "dropoff_location_id", "left")
    pu = F.coalesce(F.col("_pu_airport"), F.lit(False))
    do = F.coalesce(F.col("_do_airport"), F.lit(False))
    return joined.groupBy("pickup_date").agg(
        _count(),
        F.count_if(pu).alias("airport_pickups"),
        F.count_if(do).alias("airport_dropoffs"),
        F.coalesce(money_sum(F.when(pu, F.col("total_amount"))), F.lit(0).cast(SUM_TYPE)).alias(
            "airport_pickup_revenue"
        ),
    )


def daily_dropoff_zone_performance(fct: DataFrame, dim_zones: DataFrame) -> DataFrame:
    daily = fct.groupBy(F.to_date(F.col("dropoff_at")).alias("dropoff_date"), "dropoff_location_id").agg(
        _count(),
        money_sum(F.col("total_amount")).alias("total_revenue"),
        F.avg("trip_distance_miles").alias("avg_trip_distance_miles"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )
    return daily.join(_zone_labels(dim_zones, "dropoff_location_id"), "dropoff_location_id", "left").select(
        "dropoff_date", "dropoff_location_id", "zone_name", "borough", "trip_count",
        "total_revenue", "avg_trip_distance_miles", "avg_trip_duration_minutes",
    )


def borough_daily_summary(fct: DataFrame) -> DataFrame:
    return fct.groupBy("pickup_date", "pickup_borough").agg(
        _count(),
        money_sum(F.col("total_amount")).alias("total_revenue"),
        money_mean(F.col("fare_amount")).alias("avg_fare_amount"),
    ).select(
        "pickup_date",
        "pickup_borough",
        F.col("pickup_borough").isNotNull().alias("is_matched"),
        "trip_count",
        "total_revenue",
        "avg_fare_amount",
    )


def vendor_daily_summary(fct: DataFrame) -> DataFrame:
    return fct.groupBy("pickup_date", "vendor_id", "vendor_name").agg(
        _count(),
        money_sum(F.col("total_amount")).alias("total_revenue"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )


def zone_date_hour_demand(fct: DataFrame) -> DataFrame:
    return fct.groupBy("pickup_location_id", "pickup_date", "pickup_hour").agg(
        _count(),
        money_sum(F.col("total_amount")).alias("total_revenue"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )


def zone_rolling_7day_trips(daily_zone: DataFrame) -> DataFrame:
    """Trailing seven-day trips per zone; a day without a row counts 0 (a range frame over day numbers)."""
    day = F.unix_date(F.col("pickup_date"))
    window = Window.partitionBy("pickup_location_id").orderBy(day).rangeBetween(-6, 0)
    trips_7d = F.sum("trip_count").over(window).cast("bigint")
    return daily_zone.select(
        "pickup_date",
        "pickup_location_id",
        "trip_count",
        trips_7d.alias("trips_7d"),
        (trips_7d / F.lit(7.0)).alias("avg_daily_trips_7d"),
    )


def daily_zone_revenue_rank(daily_zone: DataFrame, k: int = 5) -> DataFrame:
    window = Window.partitionBy("pickup_date").orderBy(
        F.col("total_revenue").desc(), F.col("pickup_location_id").asc()
    )
    ranked = daily_zone.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k).select(
        "pickup_date", "rank", "pickup_location_id", "zone_name", "trip_count", "total_revenue"
    )


# -- hourly and zonal ------------------------------------------------------------
def speed_by_hour(fct: DataFrame) -> DataFrame:
    return fct.groupBy("pickup_hour").agg(_count(), F.avg("average_speed_mph").alias("avg_speed_mph"))


def route_travel_time_by_hour(fct: DataFrame) -> DataFrame:
    return fct.groupBy("pickup_location_id", "dropoff_location_id", "pickup_hour").agg(
        _count(),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        F.avg("trip_distance_miles").alias("avg_trip_distance_miles"),
        F.avg("average_speed_mph").alias("avg_speed_mph"),
    )


def top_routes(fct: DataFrame, k: int = 20) -> DataFrame:
    routes = fct.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _count(),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        money_mean(F.col("total_amount")).alias("avg_total_amount"),
    )
    order = [F.col("trip_count").desc(), F.col("pickup_location_id").asc(), F.col("dropoff_location_id").asc()]
    return _ranked(routes, order, k).select(
        "rank", "pickup_location_id", "dropoff_location_id", "trip_count",
        "avg_trip_duration_minutes", "avg_total_amount",
    )


def top_pickup_zones(daily_zone: DataFrame, k: int = 10) -> DataFrame:
    zones = daily_zone.groupBy("pickup_location_id", "zone_name", "borough").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        F.sum("total_revenue").cast(SUM_TYPE).alias("total_revenue"),
    )
    order = [F.col("trip_count").desc(), F.col("pickup_location_id").asc()]
    return _ranked(zones, order, k).select(
        "rank", "pickup_location_id", "zone_name", "borough", "trip_count", "total_revenue"
    )


def tipping_by_zone(fct: DataFrame, dim_zones: DataFrame) -> DataFrame:
    card = F.col("payment_type_id") == 1
    zones = fct.groupBy("pickup_location_id").agg(
        _count(),
        F.count_if(card).alias("card_trip_count"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
        F.avg(F.when(card, F.col("tip_percentage"))).alias("card_avg_tip_percentage"),
    )
    return zones.join(_zone_labels(dim_zones, "pickup_location_id"), "pickup_location_id", "left").select(
        "pickup_location_id",
        "zone_name",
        "borough",
        "trip_count",
        "card_trip_count",
        (F.col("card_trip_count") / F.col("trip_count").cast("double")).alias("card_share"),
        "avg_tip_percentage",
        "card_avg_tip_percentage",
    )


def tip_card_correlation(tipping: DataFrame) -> DataFrame:
    zones = tipping.filter(F.col("avg_tip_percentage").isNotNull())
    return zones.agg(
        F.count(F.lit(1)).alias("zone_count"),
        _guarded_corr(F.col("avg_tip_percentage"), F.col("card_share")).alias("correlation"),
    )


def tip_by_payment_type(fct: DataFrame) -> DataFrame:
    return fct.groupBy("payment_type_id", "payment_type_description").agg(
        _count(),
        money_mean(F.col("tip_amount")).alias("avg_tip_amount"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
    )


def rate_code_summary(fct: DataFrame) -> DataFrame:
    return fct.groupBy("rate_code_description").agg(
        _count(),
        money_sum(F.col("total_amount")).alias("total_revenue"),
        money_mean(F.col("fare_amount")).alias("avg_fare_amount"),
        F.avg("trip_distance_miles").alias("avg_trip_distance_miles"),
    )


def trip_duration_histogram(fct: DataFrame, width: int = 5) -> DataFrame:
    """Counts per ``width``-minute bucket; the number of buckets is bounded by the 24-hour rule."""
    bucket = (F.lit(width) * F.floor(F.col("trip_duration_minutes") / F.lit(float(width)))).cast("int")
    counts = fct.groupBy(bucket.alias("bucket_start_minutes")).agg(_count())
    total = F.sum("trip_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("trip_count") / total.cast("double"))


def revenue_with_subtotals(fct: DataFrame) -> DataFrame:
    """Trips and revenue by pickup month, borough and payment type, with every subtotal and the grand total.

    ``grouped_by`` names the columns a row is grouped by, so a NULL borough stays apart
    from a subtotal.  The eight groupings are made from the finest one, not from the trips.
    """
    keys = ["pickup_month", "pickup_borough", "payment_type_description"]
    trips = fct.withColumn("pickup_month", month_start(F.col("pickup_date")))
    finest = trips.groupBy(*keys).agg(F.count("*").alias("_n"), money_sum(F.col("total_amount")).alias("_revenue"))
    names = F.concat_ws(",", *(F.when(F.grouping(k) == 0, F.lit(k)) for k in keys))
    totals = finest.cube(*keys).agg(
        names.alias("grouped_by"), F.sum("_n").alias("trip_count"), money_sum(F.col("_revenue")).alias("total_revenue")
    )
    grouped_by = F.when(F.col("grouped_by") == "", "all").otherwise(F.col("grouped_by")).alias("grouped_by")
    return totals.select(grouped_by, *keys, "trip_count", "total_revenue")


def net_revenue_monthly(fct: DataFrame, staged: DataFrame) -> DataFrame:
    """Revenue per pickup month without the charges that a negative record took back.

    A staged row with a negative total reverses the trip that agrees in the other five
    key columns and has the opposite total.  Trips and reversals of the same charge meet
    in one aggregation over that key, where NULLs match.
    """
    key = [c for c in TRIP_KEY if c != "total_amount"]
    total = F.col("total_amount").cast(SUM_TYPE)
    trips = fct.select(*key, total.alias("amount"), F.lit(1).alias("trip"), F.lit(0).alias("taken_back"))
    back = staged.where("total_amount < 0").select(*key, (-total).cast(SUM_TYPE).alias("amount"), F.lit(0), F.lit(1))
    charges = trips.union(back).groupBy(*key, "amount").agg(F.sum("trip").alias("trips"), F.max("taken_back").alias("taken_back"))
    both, alone = F.expr("taken_back = 1 and trips > 0"), F.expr("taken_back = 1 and trips = 0")
    paid = (F.col("amount") * F.col("trips")).cast(SUM_TYPE)
    sums = charges.groupBy(month_start(F.to_date("pickup_at")).alias("pickup_month")).agg(
        money_sum(paid).alias("gross_revenue"),
        F.sum(F.when(both, F.col("trips")).otherwise(0)).alias("reversed_trips"),
        money_sum(F.when(both, paid).otherwise(0)).alias("reversed_revenue"),
        F.count_if(alone).alias("unmatched_reversals"),
        money_sum(F.when(alone, -F.col("amount")).otherwise(0)).alias("unmatched_amount"),
    )
    net = (F.col("gross_revenue") - F.col("reversed_revenue")).cast(SUM_TYPE).alias("net_revenue")
    return sums.select(
        "pickup_month", "gross_revenue", "reversed_trips", "reversed_revenue", net, "unmatched_reversals", "unmatched_amount"
    )


# -- over the mart rollups -------------------------------------------------------
def demand_heatmap(hourly: DataFrame) -> DataFrame:
    """Weekday rows by 24 hour columns of trip counts, empty slots 0."""
    hours = list(range(24))
    grid = hourly.groupBy("iso_day_of_week", "day_name").pivot("pickup_hour", hours).agg(
        F.sum("trip_count")
    )
    return grid.select(
        "iso_day_of_week",
        "day_name",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in hours],
    )


def weather_effects(summary: DataFrame) -> DataFrame:
    return summary.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("trip_count").alias("avg_daily_trips"),
        (F.sum("total_revenue").cast("double") / F.count("total_revenue")).alias("avg_daily_revenue"),
    )


def weather_demand_correlation(summary: DataFrame) -> DataFrame:
    trips = F.col("trip_count").cast("double")
    return summary.agg(
        F.count(F.lit(1)).alias("days"),
        _guarded_corr(trips, F.col("precipitation_mm")).alias("corr_trips_precipitation"),
        _guarded_corr(trips, F.col("temperature_max_c")).alias("corr_trips_temperature"),
    )
