"""Incremental maintenance of the trip fact as monthly files land or are restated.

State under ``root``:

* ``fact/``: the trip fact with the staged columns it lacks, one row per trip and
  file, in folders by pickup day;
* ``twins/``: which of these rows give way to the same trip in an earlier file, by pickup day;
* ``file_days/``: which pickup days hold rows of each file, so a restated file's
  earlier rows are found without scanning the history;
* ``daily_zone_performance/`` and ``hourly_partials/``: the zone rollup and
  additive weekday-by-hour sums, by pickup day;
* ``_merges/``: a log of finished merges, with the files or days each one rewrote.

A merge writes the rows of its files once and never copies those of other files,
so its cost follows the files, not the history.  Twins share their pickup time, so
only the days that its files touch, before or now, can change: their twins are
sought again, and their rollup rows recomputed.  So a later twin displaces a trip only
when it comes first under the fixed order, and a trip whose only source was a replaced
file disappears.

Each merge writes to folders of its own (``fact/merge=<id>/...``), and one record in the
log makes all of them current; readers take each file or day from the last logged merge
that rewrote it.  A merge that stops before its record changes nothing and can be run
again.  Superseded folders stay for readers that still use them.  Merging the same files
again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators import dedup, enrich, facts, rollups, staging, validation
from tripwright.functions.money import money_sum
from tripwright.operators.broadcast import bounded_broadcast, broadcast_known
from tripwright.operators.dimensions import CALENDAR_END, CALENDAR_START, calendar_days, date_spine, dim_dates
from tripwright.operators.dimensions import dim_zones as build_dim_zones
from tripwright.operators.joins import maybe_repeated
from tripwright.sources.sinks import path_exists

FILE_KEY = "_file_key"
DAY = "pickup_day"

MERGE = "merge"

# Stored tables and the column by whose values a merge replaces their rows.
STORED_TABLES = {
    "fact": FILE_KEY,
    "twins": DAY,
    "daily_zone_performance": DAY,
    "hourly_partials": DAY,
    "file_days": FILE_KEY,
}

# Staged columns that are stored beside the fact's own.
STAGED_EXTRAS = ["rate_code_id", "is_store_and_forward", "source_file", "_loaded_at"]

# The file index: which pickup days hold valid rows of each loaded file.
FILE_DAYS_SCHEMA = T.StructType([T.StructField(DAY, T.StringType()), T.StructField(FILE_KEY, T.StringType())])

# One record per merge: for each table, the files or days rewritten and the schema of the rows.
LOG_SCHEMA = "number bigint, merge_id string, tables map<string, struct<touched: array<string>, columns: string>>"


@dataclass
class MergeResult:
    merge_id: str
    files: int
    touched_days: list[str]
    # The ids of the files' trips, earlier ones included; a trip may come more than once.
    trip_ids: DataFrame

    @property
    def affected_trips(self) -> int:
        return self.trip_ids.distinct().count()


def _file_key():
    return F.md5(F.coalesce(F.col("source_file"), F.lit("")))


def _day(col: str = "pickup_date"):
    return F.coalesce(F.date_format(F.to_date(F.col(col)), "yyyy-MM-dd"), F.lit("none"))


class IncrementalFact:
    """The stored fact and zone rollup, kept equal to a full rebuild over all current files."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: DataFrame,
        as_of: dt.date = validation.DEFAULT_AS_OF,
        calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    ) -> None:
        self.spark = spark
        self.root = root
        self.zones = zones
        self.as_of = as_of
        start, end = calendar
        self.dates = broadcast_known(dim_dates(date_spine(spark, start, end)), calendar_days(start, end))

    # -- paths and stored state --------------------------------------------------
    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _merges(self) -> list[Row]:
        """The finished merges, oldest first: a record per merge, with the days or files it rewrote."""
        if not path_exists(self.spark, self._path("_merges")):
            return []
        return self.spark.read.schema(LOG_SCHEMA).json(self._path("_merges")).orderBy("number").collect()

    def _stored(self, name: str, merges: list[Row]) -> DataFrame:
        """The current rows of a table, with its file and day columns; only the folders in use are read."""
        newest = {value: m.merge_id for m in merges for value in m.tables[name].touched}
        # One list, however many merges: a condition per merge would nest too deep to be planned.
        current = F.concat(F.col(MERGE), F.lit("/"), F.col(STORED_TABLES[name])).isin([f"{merge_id}/{value}" for value, merge_id in newest.items()])
        schema = T.StructType.fromJson(json.loads(merges[-1].tables[name].columns)).add(MERGE, T.StringType())
        rows = self.spark.read.schema(schema).parquet(self._path(name))
        return rows.where(F.col(MERGE).isin(sorted({*newest.values()})) & current).drop(MERGE)

    def _logged(self) -> list[Row]:
        merges = self._merges()
        if not merges:
            raise FileNotFoundError(f"no finished merge under {self.root}")
        return merges

    def _trips(self) -> DataFrame:
        merges = self._logged()
        return without_twins(self._stored("fact", merges), self._stored("twins", merges))

    def fact(self) -> DataFrame:
        """The stored fact (without the columns stored beside it)."""
        return self._trips().select(*facts.FACT_COLUMNS)

    def daily_zone_performance(self) -> DataFrame:
        return self._stored("daily_zone_performance", self._logged()).drop(DAY)

    def kept_trips(self) -> DataFrame:
        """The de-duplicated trips (one per trip id, with source file and staged columns)."""
        return self._trips().select("trip_id", *staging.STAGED_COLUMNS)

    def hourly_demand_patterns(self) -> DataFrame:
        """Weekday-by-hour demand over calendar days, from the stored per-day partial sums."""
        return hourly_from_partials(self._stored("hourly_partials", self._logged()).drop(DAY))

    # -- merge -------------------------------------------------------------------
    def merge(self, raw_files: DataFrame, file_names: Iterable[str] = ()) -> MergeResult:
        """Merge the raw rows of newly landed or restated files (aligned raw trip schema).

        The rows of a file replace all that it delivered before.  ``file_names`` names
        files that may have no rows left, so that their earlier rows go too.
        """
        merges, merge_id = self._merges(), uuid.uuid4().hex
        columns: dict[str, str] = {}

        def before(name: str, schema: T.StructType) -> DataFrame:
            return self._stored(name, merges) if merges else self.spark.createDataFrame([], schema)

        def write(name: str, rows: DataFrame, folders: str = DAY) -> DataFrame:
            """Write the merge's rows of a table and return them as stored."""
            path = self._path(name, f"{MERGE}={merge_id}")
            rows.write.partitionBy(folders).parquet(path)
            columns[name] = rows.schema.json()
            return self.spark.read.schema(rows.schema).parquet(path)

        def by_day(rows: DataFrame) -> DataFrame:
            """Few rows for many days: a given number of tasks keeps one task from writing all days' files in turn."""
            return rows.repartition(self.spark.sparkContext.defaultParallelism, DAY)

        staged = staging.stage_trips(raw_files)
        # One value per file of this merge: bounded by the files landed, not by trips.
        found = staged.select(_file_key().alias(FILE_KEY)).distinct().collect()
        touched_files = sorted({r[FILE_KEY] for r in found} | {hashlib.md5(n.encode()).hexdigest() for n in file_names})

        # Dealt by day, the rows are de-duplicated, stored and summed up without another shuffle of them.
        valid = validation.validate_trips(staged, self.as_of).withColumns({FILE_KEY: _file_key(), DAY: _day("pickup_at")})
        trips = dedup.deduplicate_trips(valid.repartition(DAY), within=[DAY, FILE_KEY])
        labelled = enrich.enrich_trips_with_zones(trips, self.zones)
        new = write("fact", facts.fct_trips(labelled, STAGED_EXTRAS + [FILE_KEY, DAY]))
        new_days = write("file_days", new.select(DAY, FILE_KEY).distinct().coalesce(1), FILE_KEY)

        # Days holding rows of these files, before and now; twins share the pickup time, so no other day changes.
        from_files = F.col(FILE_KEY).isin(touched_files)
        old_days = before("file_days", FILE_DAYS_SCHEMA).where(from_files)
        touched_days = sorted(r[DAY] for r in old_days.select(DAY).union(new_days.select(DAY)).distinct().collect())
        stored = before("fact", new.schema)
        current = stored.where(F.col(DAY).isin(touched_days) & ~from_files).unionByName(new)
        twins = write("twins", by_day(later_twins(current)))
        fact = without_twins(current, twins)
        rollup = rollups.daily_zone_performance(fact, build_dim_zones(self.zones))
        write("daily_zone_performance", by_day(rollup.withColumn(DAY, _day())))
        write("hourly_partials", by_day(hourly_partials(fact, self.dates).withColumn(DAY, _day())))

        rewritten = {name: touched_files if by == FILE_KEY else touched_days for name, by in STORED_TABLES.items()}
        self._publish(merge_id, len(merges), {name: (rewritten[name], columns[name]) for name in STORED_TABLES})
        touched_trips = stored.where(from_files).select("trip_id").union(new.select("trip_id"))
        return MergeResult(merge_id, len(touched_files), touched_days, touched_trips)

    def _publish(self, merge_id: str, number: int, tables: dict[str, tuple[list[str], str]]) -> None:
        """Make a merge's partitions current, all at once."""
        record = self.spark.createDataFrame([(number, merge_id, tables)], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._path("_merges"))


def later_twins(trips: DataFrame) -> DataFrame:
    """Rows that give way to the same trip in an earlier file; each file has a trip once."""
    suspects = maybe_repeated(trips.select("trip_id", "source_file", FILE_KEY, DAY), ["trip_id"])
    first = Window.partitionBy("trip_id").orderBy(F.col("source_file").asc_nulls_last())
    ranked = suspects.withColumn("_row", F.row_number().over(first))
    return ranked.where("_row > 1").select("trip_id", FILE_KEY, DAY)


def without_twins(trips: DataFrame, twins: DataFrame) -> DataFrame:
    later = twins.select(F.col("trip_id").alias("_twin"), F.col(FILE_KEY).alias("_twin_file"))
    return trips.join(bounded_broadcast(later), (F.col("trip_id") == F.col("_twin")) & (F.col(FILE_KEY) == F.col("_twin_file")), "left_anti")


def hourly_partials(fct: DataFrame, dates: DataFrame) -> DataFrame:
    """Additive sums per pickup date's weekday and hour, for calendar-covered trips."""
    days = dates.select(F.col("date_day").alias("pickup_date"), "iso_day_of_week", "day_name", "is_weekend")
    return (
        fct.join(days, "pickup_date", "inner")
        .groupBy("pickup_date", "iso_day_of_week", "day_name", "is_weekend", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            money_sum(F.col("total_amount")).alias("sum_total_amount"),
            F.sum("trip_distance_miles").alias("sum_trip_distance_miles"),
            F.count("trip_distance_miles").alias("n_trip_distance_miles"),
            F.sum("trip_duration_minutes").alias("sum_trip_duration_minutes"),
            F.count("trip_duration_minutes").alias("n_trip_duration_minutes"),
        )
    )


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """``hourly_demand_patterns`` from the partial sums of any set of days."""
    grouped = partials.groupBy("iso_day_of_week", "day_name", "is_weekend", "pickup_hour").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        F.sum("sum_total_amount").alias("_total"),
        F.sum("sum_trip_distance_miles").alias("_dist"),
        F.sum("n_trip_distance_miles").alias("_n_dist"),
        F.sum("sum_trip_duration_minutes").alias("_dur"),
        F.sum("n_trip_duration_minutes").alias("_n_dur"),
    )
    return grouped.select(
        "iso_day_of_week",
        "day_name",
        "is_weekend",
        "pickup_hour",
        "trip_count",
        (F.col("_total").cast("double") / F.col("trip_count")).alias("avg_total_amount"),
        (F.col("_dist") / F.col("_n_dist")).alias("avg_trip_distance_miles"),
        (F.col("_dur") / F.col("_n_dur")).alias("avg_trip_duration_minutes"),
    )
