"""The zone lookup: one row per taxi zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from Parquet or a quoted CSV with a header, against a fixed schema.

    The literal text ``N/A`` stays text: the CSV reader is told that no value means NULL.
    """
    if path.lower().endswith(".csv"):
        return (
            spark.read.schema(ZONE_LOOKUP_SCHEMA)
            .option("header", True)
            .option("nullValue", None)
            .option("quote", '"')
            .option("mode", "FAILFAST")
            .csv(path)
        )
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_LOOKUP_SCHEMA])


def stage_zones(seed: DataFrame) -> DataFrame:
    """Rename to ``location_id, borough, zone_name, service_zone``; values unchanged."""
    return seed.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone").alias("service_zone"),
    )


def zone_key_problems(zones: DataFrame) -> DataFrame:
    """Location ids that are NULL or repeated, with their row counts; empty when the key holds."""
    return (
        zones.groupBy("location_id")
        .count()
        .filter(F.col("location_id").isNull() | (F.col("count") > 1))
    )


class ZoneKeyError(ValueError):
    """The zone lookup has a NULL or repeated location id."""


def check_zone_keys(zones: DataFrame) -> None:
    """Fail when a location id is NULL or repeated."""
    problems = zone_key_problems(zones).take(20)
    if problems:
        raise ZoneKeyError(f"zone lookup has NULL or repeated location ids: {problems}")
