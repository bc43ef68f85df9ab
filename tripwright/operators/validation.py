"""Validation rules V1-V7 on staged trips.

Each rule is a non-NULL boolean Column: a NULL operand fails the rule, except in
V7, where a NULL passenger count passes.  ``validate_trips`` and
``quarantine_invalid_trips`` split the staged rows with no overlap and nothing
missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.timeparts import hours_between, ntz_midnight

DEFAULT_AS_OF = dt.date(2025, 6, 30)
EARLIEST_PICKUP = dt.date(2020, 1, 1)
MAX_HOUR_BOUNDARIES = 24
MAX_DISTANCE_MILES = 200
PASSENGERS_MIN, PASSENGERS_MAX = 1, 8

RULE_NAMES = ["V1", "V2", "V3", "V4", "V5", "V6", "V7"]


def _plain_rules(as_of: dt.date) -> dict[str, Column]:
    """Rule name -> predicate; NULL when an operand is NULL (except V7)."""
    pickup, dropoff = F.col("pickup_at"), F.col("dropoff_at")
    distance = F.col("trip_distance_miles")
    passengers = F.col("passenger_count")
    raw = {
        "V1": pickup < dropoff,
        "V2": pickup >= ntz_midnight(EARLIEST_PICKUP),
        "V3": pickup < ntz_midnight(as_of + dt.timedelta(days=1)),
        "V4": hours_between(pickup, dropoff) < MAX_HOUR_BOUNDARIES,
        "V5": (distance > 0) & (distance < MAX_DISTANCE_MILES),
        "V6": (F.col("fare_amount") >= 0) & (F.col("total_amount") >= 0) & (F.col("tip_amount") >= 0),
        "V7": passengers.isNull() | passengers.between(PASSENGERS_MIN, PASSENGERS_MAX),
    }
    return raw


def rules(as_of: dt.date = DEFAULT_AS_OF) -> dict[str, Column]:
    """Rule name -> Column that is true when the row passes and false otherwise (never NULL)."""
    return {name: F.coalesce(cond, F.lit(False)) for name, cond in _plain_rules(as_of).items()}


def passes_all(as_of: dt.date = DEFAULT_AS_OF) -> Column:
    cond = None
    for c in rules(as_of).values():
        cond = c if cond is None else cond & c
    return cond


def validate_trips(staged: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Staged rows that pass all seven rules, unchanged.

    A filter drops rows whose predicate is NULL, so the plain predicates give the
    same rows as the NULL-as-failure form; written plainly, the bounds on pickup
    time and distance reach the Parquet scan and skip row groups outside them.
    """
    cond = None
    for c in _plain_rules(as_of).values():
        cond = c if cond is None else cond & c
    return staged.filter(cond)


def failed_rules(as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Names of the failing rules, in order V1 to V7."""
    return F.array_compact(
        F.array(*[F.when(~cond, F.lit(name)) for name, cond in rules(as_of).items()])
    )


def quarantine_invalid_trips(staged: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Staged rows failing at least one rule, with ``failed_rules``."""
    return staged.filter(~passes_all(as_of)).withColumn("failed_rules", failed_rules(as_of))


def validation_reject_summary(staged: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per source file: rows read, kept, and failing each rule."""
    rule_cols = rules(as_of)
    return staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(passes_all(as_of)).alias("rows_kept"),
        *[F.count_if(~cond).alias(f"{name.lower()}_failed") for name, cond in rule_cols.items()],
    )
