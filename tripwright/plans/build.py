"""The warehouse build: load, stage, build every relation, test, and publish only when tests pass.

Each relation is written to a new build folder and read back before its
dependants are computed, so every relation is computed once and later steps
read stored Parquet (column pruning and filter push-down apply).  After the
build, the data tests run over the stored relations.  The build is published
(appended to the build log) only when no error-level test fails; warnings do not
block.  A stopped build is never published, and rerunning it builds a fresh
folder from the same inputs, giving the same tables.
"""

from __future__ import annotations

import logging
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import checks
from tripwright.plans.warehouse import BuildParams, TripWarehouse, WarehouseInputs
from tripwright.sources import sinks
from tripwright.sources import weather as weather_source
from tripwright.sources.zones import check_zone_keys

log = logging.getLogger(__name__)

# Built relation -> the warehouse attribute holding it, in build order.
BUILD_ORDER: list[tuple[str, str]] = [
    ("raw_trips", "raw_trips"),
    ("stg_trips", "stg_trips"),
    ("stg_zones", "stg_zones"),
    ("stg_weather", "stg_weather"),
    ("int_trips_validated", "deduplicated_trips"),
    ("fct_trips", "fct_trips"),
    ("dim_zones", "dim_zones"),
    ("dim_dates", "dim_dates"),
    ("daily_zone_performance", "daily_zone_performance"),
    ("daily_weather_trip_summary", "daily_weather_trip_summary"),
    ("hourly_demand_patterns", "hourly_demand_patterns"),
]

# Relations reported by a build; the raw table and quarantines are stored beside them.
REPORTED = [name for name, _ in BUILD_ORDER if name != "raw_trips"]

# Staging and intermediate relations registered as temporary views after a build.
VIEWS = ["stg_trips", "stg_zones", "stg_weather", "int_trips_validated"]

# The fact is stored partitioned by pickup month so date-bounded reads prune files.
FACT_PARTITION = "pickup_month"


@dataclass
class BuildResult:
    build_id: str
    path: str
    published: bool
    row_counts: dict[str, int]
    test_report: DataFrame
    quarantined_replies: int
    quarantined_trips: int
    raw_rows: int

    def row_count_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.row_counts.items()), "relation string, row_count bigint")


def _store(wh: TripWarehouse, attr: str, path: str) -> int:
    df = getattr(wh, attr)
    if attr == "fct_trips":
        rows = sinks.write_counted(
            df.withColumn(FACT_PARTITION, F.date_format("pickup_date", "yyyy-MM")), path, [FACT_PARTITION]
        )
        stored = wh.spark.read.parquet(path).drop(FACT_PARTITION).select(*df.columns)
    else:
        rows = sinks.write_counted(df, path)
        stored = wh.spark.read.parquet(path)
    # Later relations read the stored copy instead of recomputing the lineage.
    wh.__dict__[attr] = stored
    return rows


def record_build(spark: SparkSession, out_root: str, build_id: str, status: str) -> None:
    """Append a build's outcome to the build log."""
    row = spark.createDataFrame([(build_id, status)], "build_id string, status string")
    row.withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").json(os.path.join(out_root, "build_log"))


def build_warehouse(
    spark: SparkSession,
    inputs: WarehouseInputs,
    out_root: str,
    params: BuildParams | None = None,
) -> BuildResult:
    """Build every relation under ``out_root/builds/<id>/``, test them, publish on success."""
    wh = TripWarehouse(spark, inputs, params or BuildParams())
    check_zone_keys(wh.stg_zones)
    build_id = uuid.uuid4().hex
    build_dir = os.path.join(out_root, "builds", build_id)

    quarantined = sinks.write_counted(
        weather_source.quarantined_replies(wh.weather_replies), os.path.join(build_dir, "_quarantined_replies")
    )
    counts: dict[str, int] = {}
    for relation, attr in BUILD_ORDER:
        counts[relation] = _store(wh, attr, os.path.join(build_dir, relation))
        log.info("built %s: %d rows", relation, counts[relation])
        if relation == "stg_trips":
            rejected = sinks.write_counted(wh.quarantined_trips, os.path.join(build_dir, "_quarantined_trips"))
            log.info("quarantined %d trip rows", rejected)
    sinks.publish_views({view: spark.read.parquet(os.path.join(build_dir, view)) for view in VIEWS})

    report_path = os.path.join(build_dir, "_test_report")
    sinks.write_counted(checks.data_test_report(wh.checked_relations()), report_path)
    report = spark.read.parquet(report_path)
    failing = report.filter(F.col("status") != "pass").collect()
    for row in failing:
        log.warning("data test %s on %s: %s with %d failures", row.test_name, row.relation, row.status, row.failures)
    blocked = any(row.status == "fail" for row in failing)
    record_build(spark, out_root, build_id, "failed" if blocked else "passed")
    if not blocked:
        sinks.publish(spark, os.path.join(out_root, "published"), build_dir, counts["fct_trips"])
    raw_rows = counts.pop("raw_trips")
    return BuildResult(build_id, build_dir, not blocked, counts, report, quarantined, rejected, raw_rows)


def published_relation(spark: SparkSession, out_root: str, relation: str) -> DataFrame:
    """A relation of the latest published build."""
    build_dir = sinks.current_version(spark, os.path.join(out_root, "published"))
    if build_dir is None:
        raise FileNotFoundError(f"no published build under {out_root}")
    df = spark.read.parquet(os.path.join(build_dir, relation))
    return df.drop(FACT_PARTITION) if relation == "fct_trips" else df
