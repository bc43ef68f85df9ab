"""Data tests: each returns the violating rows or groups; empty means the test passes.

Generic tests (``not_null``, ``unique``, ``accepted_values``, ``relationships``,
``unique_combination``, ``determines``, ``in_range``, ``primary_key``) take any
DataFrame.  The declared suites below apply them to the warehouse relations,
passed as a mapping from relation name to DataFrame.  Every test aggregates
before it joins, so the work is one partial aggregation per relation and the
joins see one row per key value, not one per trip.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.keys import key_text
from tripwright.operators.broadcast import bounded_broadcast
from tripwright.operators.dedup import TRIP_KEY
from tripwright.operators.joins import maybe_repeated

Relations = Mapping[str, DataFrame]

ERROR, WARN = "error", "warn"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- generic tests ---------------------------------------------------------------
def null_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with, per column, the number of NULLs (one pass over ``df``)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by more than one row: ``value, occurrences``."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(key_text(F.col("_v")).alias("value"), "occurrences")
    )


def accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison): ``value, row_count``."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys with no parent row: ``key_value, row_count``."""
    keys = child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    parents = bounded_broadcast(parent.select(F.col(field).alias("_k")).distinct())
    return keys.join(parents, "_k", "left_anti").select(
        key_text(F.col("_k")).alias("key_value"), "row_count"
    )


def grain_text(cols: Sequence[str]) -> Column:
    """Key values as text joined by ``|``; NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(key_text(F.col(c)), F.lit("")) for c in cols])


def unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Composite keys held by more than one row: ``grain_key, occurrences``."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(grain_text(cols).alias("grain_key"), "occurrences")
    )


def determines(df: DataFrame, a: str, b: str) -> DataFrame:
    """Values of ``a`` seen with more than one value of ``b`` (NULL is a value on both sides)."""
    pairs = df.select(a, b).distinct()
    return (
        pairs.groupBy(a)
        .agg(F.count(F.lit(1)).alias("dependent_values"))
        .filter(F.col("dependent_values") > 1)
        .select(key_text(F.col(a)).alias("determinant_value"), "dependent_values")
    )


def in_range(
    col: str, ge: float | None = None, gt: float | None = None, le: float | None = None
) -> Column:
    """Count of rows outside the bounds; NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if ge is not None:
        bad = bad | (c < ge)
    if gt is not None:
        bad = bad | (c <= gt)
    if le is not None:
        bad = bad | (c > le)
    return F.count_if(F.coalesce(bad, F.lit(False)))


def primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``null_rows`` (any key column NULL) and ``repeated_keys`` (non-NULL keys on several rows)."""
    any_null = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in cols])
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("repeated_keys"),
    )


# -- singular tests ----------------------------------------------------------------
def negative_amount_trips(fct: DataFrame) -> DataFrame:
    """Fact trips with a negative fare, tip or total."""
    neg = (F.col("fare_amount") < 0) | (F.col("tip_amount") < 0) | (F.col("total_amount") < 0)
    return fct.filter(F.coalesce(neg, F.lit(False))).select(
        "trip_id", "fare_amount", "tip_amount", "total_amount"
    )


def reconcile_zone_rollup(fct: DataFrame, zone_rollup: DataFrame) -> DataFrame:
    """One row ``fct_trip_count, agg_trip_count`` when the rollup's counts do not add up to the fact."""
    sides = fct.select(F.lit(1).alias("_f"), F.lit(0).cast("bigint").alias("_a")).unionByName(
        zone_rollup.select(F.lit(0).alias("_f"), F.col("trip_count").cast("bigint").alias("_a"))
    )
    totals = sides.agg(
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("fct_trip_count"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("agg_trip_count"),
    )
    return totals.filter(F.col("fct_trip_count") != F.col("agg_trip_count"))




def conflicting_duplicates(staged: DataFrame) -> DataFrame:
    """Duplicate key groups whose rows disagree on passengers, distance, fare or tip.

    The distinct counts run over the few keys that repeat.  NULL is a value for passengers only.
    """
    measures = ["passenger_count", "trip_distance_miles", "fare_amount", "tip_amount"]
    dup_rows = maybe_repeated(staged.select(*TRIP_KEY, *measures), TRIP_KEY)
    variants = dup_rows.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct(F.struct(F.col("passenger_count"))).cast("bigint").alias("passenger_count_variants"),
        F.count_distinct(F.col("trip_distance_miles")).cast("bigint").alias("trip_distance_variants"),
        F.count_distinct(F.col("fare_amount")).cast("bigint").alias("fare_amount_variants"),
        F.count_distinct(F.col("tip_amount")).cast("bigint").alias("tip_amount_variants"),
    )
    return variants.filter(
        (F.col("passenger_count_variants") > 1)
        | (F.col("trip_distance_variants") > 1)
        | (F.col("fare_amount_variants") > 1)
        | (F.col("tip_amount_variants") > 1)
    )


# -- declared suites ---------------------------------------------------------------
NOT_NULL_TESTS: list[tuple[str, str]] = [
    ("zone_lookup", "LocationID"),
    ("stage_trips", "pickup_at"),
    ("stage_trips", "dropoff_at"),
    ("stage_trips", "pickup_location_id"),
    ("stage_trips", "dropoff_location_id"),
    ("stage_trips", "total_amount"),
    ("load_zone_lookup", "location_id"),
    ("load_zone_lookup", "borough"),
    ("ingest_weather_replies", "observation_date"),
    ("deduplicate_trips", "trip_id"),
    ("fct_trips", "trip_id"),
    ("fct_trips", "pickup_location_id"),
    ("fct_trips", "dropoff_location_id"),
    ("dim_zones", "location_id"),
    ("dim_dates", "date_day"),
    ("daily_weather_trip_summary", "date_day"),
]

UNIQUE_TESTS: list[tuple[str, str]] = [
    ("zone_lookup", "LocationID"),
    ("load_zone_lookup", "location_id"),
    ("dim_zones", "location_id"),
    ("ingest_weather_replies", "observation_date"),
    ("deduplicate_trips", "trip_id"),
    ("fct_trips", "trip_id"),
    ("dim_dates", "date_day"),
    ("daily_weather_trip_summary", "date_day"),
]

PAYMENT_LABELS = ["Flex fare", "Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip"]
CONDITION_LABELS = ["Snow", "Heavy rain", "Light rain", "Dry", "Unknown"]

ACCEPTED_VALUES_TESTS: list[tuple[str, str, list[str]]] = [
    ("stage_trips", "payment_type_description", PAYMENT_LABELS),
    ("daily_weather_trip_summary", "weather_condition", CONDITION_LABELS),
]

# (child relation, child column, parent relation, parent column)
RELATIONSHIP_TESTS: list[tuple[str, str, str, str]] = [
    ("fct_trips", "pickup_location_id", "dim_zones", "location_id"),
    ("fct_trips", "dropoff_location_id", "dim_zones", "location_id"),
    ("fct_trips", "pickup_date", "dim_dates", "date_day"),
]

FOREIGN_KEYS = RELATIONSHIP_TESTS + [
    ("daily_zone_performance", "pickup_location_id", "dim_zones", "location_id"),
]

GRAIN_TESTS: list[tuple[str, list[str]]] = [
    ("daily_zone_performance", ["pickup_date", "pickup_location_id"]),
    ("hourly_demand_patterns", ["iso_day_of_week", "pickup_hour"]),
]

PRIMARY_KEYS: list[tuple[str, list[str]]] = [
    ("ingest_weather_replies", ["observation_date"]),
    ("dim_zones", ["location_id"]),
    ("dim_dates", ["date_day"]),
    ("fct_trips", ["trip_id"]),
    ("daily_weather_trip_summary", ["date_day"]),
    *GRAIN_TESTS,
]

# (relation, column, ge, gt, le)
RANGE_BOUNDS: list[tuple[str, str, float | None, float | None, float | None]] = [
    ("ingest_weather_replies", "precipitation_mm", 0, None, None),
    ("ingest_weather_replies", "snowfall_cm", 0, None, None),
    ("ingest_weather_replies", "wind_speed_max_kmh", 0, None, None),
    ("dim_dates", "iso_day_of_week", 1, None, 7),
    ("fct_trips", "pickup_hour", 0, None, 23),
    ("daily_weather_trip_summary", "trip_count", None, 0, None),
    ("daily_zone_performance", "trip_count", None, 0, None),
    ("hourly_demand_patterns", "iso_day_of_week", 1, None, 7),
    ("hourly_demand_patterns", "pickup_hour", 0, None, 23),
    ("hourly_demand_patterns", "trip_count", None, 0, None),
]

# (relation, determinant, dependent)
FUNCTIONAL_DEPENDENCIES: list[tuple[str, str, str]] = [
    ("stage_trips", "vendor_id", "vendor_name"),
    ("stage_trips", "rate_code_id", "rate_code_description"),
    ("stage_trips", "payment_type_id", "payment_type_description"),
    ("dim_zones", "location_id", "borough"),
    ("dim_zones", "location_id", "zone_name"),
    ("dim_dates", "iso_day_of_week", "is_weekend"),
    ("fct_trips", "pickup_location_id", "pickup_borough"),
    ("fct_trips", "dropoff_location_id", "dropoff_borough"),
    ("hourly_demand_patterns", "iso_day_of_week", "day_name"),
    ("hourly_demand_patterns", "iso_day_of_week", "is_weekend"),
]


def _by_relation(tests):
    grouped: dict[str, list] = {}
    for test in tests:
        grouped.setdefault(test[0], []).append(test)
    return grouped


def not_null_violations(rel: Relations) -> DataFrame:
    """One row per declared not-NULL test: ``relation, column_name, null_rows``."""
    frames = []
    for relation, tests in _by_relation(NOT_NULL_TESTS).items():
        cols = [c for _, c in tests]
        counts = null_count(rel[relation], cols)
        stacked = counts.unpivot([], cols, "column_name", "null_rows")
        frames.append(
            stacked.select(
                F.lit(relation).alias("relation"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return _union(frames)


def unique_violations(rel: Relations) -> DataFrame:
    return _union(
        [
            unique(rel[r], c).select(
                F.lit(r).alias("relation"), F.lit(c).alias("column_name"), "value",
                F.col("occurrences").cast("bigint"),
            )
            for r, c in UNIQUE_TESTS
        ]
    )


def accepted_values_violations(rel: Relations) -> DataFrame:
    return _union(
        [
            accepted_values(rel[r], c, values).select(
                F.lit(r).alias("relation"), F.lit(c).alias("column_name"), "value",
                F.col("row_count").cast("bigint"),
            )
            for r, c, values in ACCEPTED_VALUES_TESTS
        ]
    )


def relationship_orphans(rel: Relations) -> DataFrame:
    return _union(
        [
            relationships(rel[child], col, rel[parent], field).select(
                F.lit(col).alias("column_name"), "key_value", F.col("row_count").cast("bigint")
            )
            for child, col, parent, field in RELATIONSHIP_TESTS
        ]
    )


def foreign_key_orphans(rel: Relations) -> DataFrame:
    return _union(
        [
            relationships(rel[child], col, rel[parent], field).select(
                F.lit(child).alias("relation"), F.lit(col).alias("column_name"), "key_value",
                F.col("row_count").cast("bigint"),
            )
            for child, col, parent, field in FOREIGN_KEYS
        ]
    )


def grain_violations(rel: Relations) -> DataFrame:
    return _union(
        [
            unique_combination(rel[r], cols).select(
                F.lit(r).alias("relation"), "grain_key", F.col("occurrences").cast("bigint")
            )
            for r, cols in GRAIN_TESTS
        ]
    )


def primary_key_checks(rel: Relations) -> DataFrame:
    return _union(
        [
            primary_key(rel[r], cols).select(
                F.lit(r).alias("relation"),
                F.lit(", ".join(cols)).alias("key_columns"),
                "null_rows",
                F.col("repeated_keys").cast("bigint"),
                ((F.col("null_rows") == 0) & (F.col("repeated_keys") == 0)).alias("passed"),
            )
            for r, cols in PRIMARY_KEYS
        ]
    )


def range_violations(rel: Relations) -> DataFrame:
    frames = []
    for relation, bounds in _by_relation(RANGE_BOUNDS).items():
        aliases = [f"_b{i}" for i in range(len(bounds))]
        counts = rel[relation].agg(
            *[in_range(col, ge, gt, le).alias(a) for a, (_, col, ge, gt, le) in zip(aliases, bounds)]
        )
        names = F.create_map(*[x for a, b in zip(aliases, bounds) for x in (F.lit(a), F.lit(b[1]))])
        stacked = counts.unpivot([], aliases, "_alias", "violating_rows")
        frames.append(
            stacked.select(
                F.lit(relation).alias("relation"),
                names[F.col("_alias")].alias("column_name"),
                F.col("violating_rows").cast("bigint"),
            )
        )
    return _union(frames)


def functional_dependency_violations(rel: Relations) -> DataFrame:
    return _union(
        [
            determines(rel[r], a, b).select(
                F.lit(r).alias("relation"), F.lit(a).alias("determinant"), F.lit(b).alias("dependent"),
                "determinant_value", F.col("dependent_values").cast("bigint"),
            )
            for r, a, b in FUNCTIONAL_DEPENDENCIES
        ]
    )


def _report_row(name: str | Column, relation: str, severity: str, failures: DataFrame) -> DataFrame:
    """``failures`` has a column ``failures`` and one row per test, whose name may be an expression over it."""
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.lit(severity) == WARN, F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return failures.select(
        F.lit(name).alias("test_name"),
        F.lit(relation).alias("relation"),
        F.lit(severity).alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
        status.alias("status"),
    )


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def _summed(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).alias("failures"))


def data_tests(rel: Relations) -> list[tuple[str | Column, str, str, DataFrame]]:
    """Every declared data test as ``(name, relation, severity, failures frame)``.

    A relation's not-NULL tests share one frame, with a row and so a name for each column.
    """
    tests: list[tuple[str | Column, str, str, DataFrame]] = []
    for relation, tests_of in _by_relation(NOT_NULL_TESTS).items():
        cols = [c for _, c in tests_of]
        counts = null_count(rel[relation], cols).unpivot([], cols, "column_name", "failures")
        tests.append((F.concat(F.lit(f"not_null_{relation}_"), "column_name"), relation, ERROR, counts))
    for r, c in UNIQUE_TESTS:
        tests.append((f"unique_{r}_{c}", r, ERROR, _rows(unique(rel[r], c))))
    for child, col, parent, field in RELATIONSHIP_TESTS:
        orphans = relationships(rel[child], col, rel[parent], field)
        tests.append((f"relationships_{child}_{col}__{parent}_{field}", child, ERROR, _summed(orphans, "row_count")))
    for r, c, values in ACCEPTED_VALUES_TESTS:
        tests.append((f"accepted_values_{r}_{c}", r, ERROR, _rows(accepted_values(rel[r], c, values))))
    for r, cols in GRAIN_TESTS:
        tests.append((f"unique_combination_of_columns_{r}", r, ERROR, _rows(unique_combination(rel[r], cols))))
    tests.append(("negative_amount_trips", "fct_trips", ERROR, _rows(negative_amount_trips(rel["fct_trips"]))))
    tests.append(
        (
            "reconcile_zone_rollup",
            "daily_zone_performance",
            ERROR,
            _rows(reconcile_zone_rollup(rel["fct_trips"], rel["daily_zone_performance"])),
        )
    )
    tests.append(("conflicting_duplicate_trips", "stage_trips", WARN, _rows(conflicting_duplicates(rel["stage_trips"]))))
    return tests


def data_test_report(rel: Relations) -> DataFrame:
    """One row per declared data test: ``test_name, relation, severity, failures, status``."""
    return _union([_report_row(n, r, s, f) for n, r, s, f in data_tests(rel)])
