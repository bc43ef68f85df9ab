"""The warehouse lineage as one lazily built set of relations.

``TripWarehouse`` wires sources and operators together and memoizes each
relation as a ``DataFrame`` (a logical plan, not data), so every job that needs
the fact, a dimension or a rollup gets the same plan and Catalyst optimizes the
whole chain from the Parquet scans to the output.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import dedup, dimensions, enrich, facts, rollups, staging, validation
from tripwright.operators.broadcast import broadcast_known
from tripwright.session import new_run_folder, tune_session
from tripwright.sources import trips as trip_source
from tripwright.sources import weather as weather_source
from tripwright.sources import zones as zone_source


@dataclass(frozen=True)
class WarehouseInputs:
    """Where the landed inputs are: trip files of any layout, the weather replies and the zone lookup."""

    trip_paths: tuple[str, ...]
    zone_path: str
    weather_path: str

    @classmethod
    def from_directory(cls, root: str) -> WarehouseInputs:
        """Inputs laid out as ``trip_records``, ``trip_records_legacy``, ``zone_lookup`` and ``weather_replies`` Parquet."""
        return cls(
            trip_paths=(
                os.path.join(root, "trip_records.parquet"),
                os.path.join(root, "trip_records_legacy.parquet"),
            ),
            zone_path=os.path.join(root, "zone_lookup.parquet"),
            weather_path=os.path.join(root, "weather_replies.parquet"),
        )


@dataclass(frozen=True)
class BuildParams:
    """Parameters of a build; the same parameters over the same files give the same tables.

    Without a first or last month, all files are loaded.
    """

    start_month: str | None = None
    end_month: str | None = None
    as_of: dt.date = validation.DEFAULT_AS_OF
    loaded_at: dt.datetime | None = None
    calendar_start: dt.date = dimensions.CALENDAR_START
    calendar_end: dt.date = dimensions.CALENDAR_END

    @property
    def calendar_rows(self) -> int:
        return dimensions.calendar_days(self.calendar_start, self.calendar_end)


@dataclass
class TripWarehouse:
    """Every staged, intermediate and mart relation of one build, as lazy DataFrames."""

    spark: SparkSession
    inputs: WarehouseInputs
    params: BuildParams = field(default_factory=BuildParams)
    # Write the kept trips once to the shared folder, for jobs that read them many times.
    # The fact and the rollups follow from them without another de-duplication.
    store_kept_trips: bool = False

    def __post_init__(self) -> None:
        tune_session(self.spark)

    # -- sources -----------------------------------------------------------
    @cached_property
    def raw_trips(self) -> DataFrame:
        p = self.params
        return trip_source.ingest_trip_months(
            self.spark, self.inputs.trip_paths, p.start_month, p.end_month, p.loaded_at
        )

    @cached_property
    def zone_seed(self) -> DataFrame:
        return zone_source.read_zone_lookup(self.spark, self.inputs.zone_path)

    @cached_property
    def weather_replies(self) -> DataFrame:
        return weather_source.read_weather_replies(self.spark, self.inputs.weather_path)

    # -- staging -----------------------------------------------------------
    @cached_property
    def stg_trips(self) -> DataFrame:
        return staging.stage_trips(self.raw_trips)

    @cached_property
    def stg_zones(self) -> DataFrame:
        return zone_source.stage_zones(self.zone_seed)

    @cached_property
    def stg_weather(self) -> DataFrame:
        return weather_source.stage_weather(
            weather_source.ingest_weather_replies(self.weather_replies, self.params.loaded_at)
        )

    # -- intermediate --------------------------------------------------------
    @cached_property
    def validated_trips(self) -> DataFrame:
        return validation.validate_trips(self.stg_trips, self.params.as_of)

    @cached_property
    def quarantined_trips(self) -> DataFrame:
        return validation.quarantine_invalid_trips(self.stg_trips, self.params.as_of)

    @cached_property
    def deduplicated_trips(self) -> DataFrame:
        kept = dedup.deduplicate_trips(self.validated_trips)
        if not self.store_kept_trips:
            return kept
        folder = new_run_folder(self.spark, "kept_trips")
        kept.write.parquet(folder)
        return self.spark.read.schema(kept.schema).parquet(folder)

    @cached_property
    def enriched_trips(self) -> DataFrame:
        return enrich.enrich_trips_with_zones(self.deduplicated_trips, self.stg_zones)

    # -- marts ---------------------------------------------------------------
    @cached_property
    def fct_trips(self) -> DataFrame:
        return facts.fct_trips(self.enriched_trips)

    @cached_property
    def dim_zones(self) -> DataFrame:
        return dimensions.dim_zones(self.stg_zones)

    @cached_property
    def dim_dates(self) -> DataFrame:
        p = self.params
        spine = dimensions.date_spine(self.spark, p.calendar_start, p.calendar_end)
        return broadcast_known(dimensions.dim_dates(spine), p.calendar_rows)

    @cached_property
    def daily_zone_performance(self) -> DataFrame:
        return rollups.daily_zone_performance(self.fct_trips, self.dim_zones)

    @cached_property
    def daily_weather_trip_summary(self) -> DataFrame:
        return rollups.daily_weather_trip_summary(self.fct_trips, self.stg_weather, self.dim_dates)

    @cached_property
    def hourly_demand_patterns(self) -> DataFrame:
        return rollups.hourly_demand_patterns(self.fct_trips, self.dim_dates)

    def checked_relations(self) -> dict[str, DataFrame]:
        """The relations the data tests read, by the names the tests use."""
        return {
            "zone_lookup": self.zone_seed,
            "stage_trips": self.stg_trips,
            "load_zone_lookup": self.stg_zones,
            "ingest_weather_replies": self.stg_weather,
            "deduplicate_trips": self.deduplicated_trips,
            "fct_trips": self.fct_trips,
            "dim_zones": self.dim_zones,
            "dim_dates": self.dim_dates,
            "daily_zone_performance": self.daily_zone_performance,
            "daily_weather_trip_summary": self.daily_weather_trip_summary,
            "hourly_demand_patterns": self.hourly_demand_patterns,
        }

    def relations(self) -> dict[str, DataFrame]:
        """Every built relation by its stored name."""
        return {
            "stg_trips": self.stg_trips,
            "stg_zones": self.stg_zones,
            "stg_weather": self.stg_weather,
            "int_trips_validated": self.deduplicated_trips,
            "fct_trips": self.fct_trips,
            "dim_zones": self.dim_zones,
            "dim_dates": self.dim_dates,
            "daily_zone_performance": self.daily_zone_performance,
            "daily_weather_trip_summary": self.daily_weather_trip_summary,
            "hourly_demand_patterns": self.hourly_demand_patterns,
        }
