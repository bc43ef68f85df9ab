"""Hazard audits: measure on the data the ways a join, group or window can go silently wrong.

* fan-out: right-side keys that would multiply left rows;
* coverage: left keys an inner join would drop;
* NULL-group collapse: groups by labels that merge different ids;
* window ties: de-duplication groups whose first place depends on scan order;
* NULL-category leak: real categories given to rows with a missing measurement;
* name collisions, removal counts, off-month records and cross-file repeats.

Every audit counts per key first (partial aggregation) and joins the counts, so
no audit pairs up rows within a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.keys import key_text
from tripwright.functions.timeparts import file_month, month_start, month_text
from tripwright.operators.broadcast import bounded_broadcast
from tripwright.operators.dedup import TRIP_KEY
from tripwright.operators.joins import null_safe_join
from tripwright.operators.staging import STAGED_COLUMNS


def trip_join_keys(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """The left side of the trips' four lookup joins: join_name, key_value and left_rows, from one pass.

    A kept trip is a distinct key of the valid rows, so nothing but the key is read.  The
    weather join has one left row per pickup day.  The calendar join's left side is the
    fact, which has a row more for each further row of ``zones`` (column location_id)
    that a trip's zone ids match.
    """
    trips = valid.select(*TRIP_KEY).distinct()
    day = F.to_date("pickup_at")
    per_day = trips.groupBy("pickup_location_id", "dropoff_location_id", day.alias("day")).agg(F.count("*").alias("_n"))
    repeated = zones.groupBy("location_id").agg(F.count("*").alias("_rows")).where("_rows > 1 and location_id is not null")
    repeated = bounded_broadcast(repeated)
    per_day = per_day.withColumn("_fact_rows", F.col("_n"))
    for side in ("pickup_location_id", "dropoff_location_id"):
        per_day = per_day.join(repeated.withColumnRenamed("location_id", side), side, "left")
        per_day = per_day.withColumn("_fact_rows", F.col("_fact_rows") * F.coalesce("_rows", F.lit(1))).drop("_rows")
    keys = {
        "pickup_zone": "pickup_location_id", "dropoff_zone": "dropoff_location_id", "weather_day": "day", "calendar_day": "day",
    }
    key = F.explode(F.array(*(
        F.struct(
            F.lit(name).alias("join_name"), key_text(F.col(c)).alias("key_value"),
            F.col("_fact_rows" if name == "calendar_day" else "_n").alias("_n"),
        ) for name, c in keys.items()
    )))
    rows = per_day.select(key.alias("_k")).groupBy("_k.join_name", "_k.key_value").agg(F.sum("_k._n").alias("left_rows"))
    return rows.withColumn("left_rows", F.when(F.col("join_name") == "weather_day", 1).otherwise(F.col("left_rows")))


def lookup_keys(**lookups: tuple[DataFrame, str]) -> DataFrame:
    """The right side of joins, given as name=(rows, key column): join_name, key_value and right_rows."""
    parts = [
        rows.where(F.col(key).isNotNull()).groupBy(key_text(F.col(key)).alias("key_value"))
        .agg(F.count("*").alias("right_rows")).select(F.lit(name).alias("join_name"), "key_value", "right_rows")
        for name, (rows, key) in lookups.items()
    ]
    return reduce(DataFrame.union, parts)


def join_fanout(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keys held by two or more right rows and by a left row; NULL keys never match."""
    both = left.join(right.where("right_rows >= 2"), ["join_name", "key_value"])
    return both.withColumn("extra_rows", F.expr("left_rows * (right_rows - 1)"))


def join_coverage(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left keys with no right row (a NULL key never matches) and the left rows holding them."""
    return left.join(right, ["join_name", "key_value"], "left_anti").withColumnRenamed("left_rows", "lost_rows")


def null_group_collapse(fct: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Zone-label groups per pickup date that would merge several pickup zone ids."""
    per_zone = fct.groupBy("pickup_date", "pickup_location_id").agg(F.count(F.lit(1)).alias("_n"))
    labels = bounded_broadcast(
        dim_zones.select(F.col("location_id").alias("pickup_location_id"), "zone_name", "borough")
    )
    labelled = per_zone.join(labels, "pickup_location_id", "left")
    groups = labelled.groupBy("pickup_date", "zone_name", "borough").agg(
        F.count_distinct("pickup_location_id").cast("bigint").alias("location_ids"),
        F.sum("_n").cast("bigint").alias("trip_count"),
    )
    return groups.filter(F.col("location_ids") >= 2)


def dedup_ties(validated: DataFrame) -> DataFrame:
    """Key groups whose rows in the first source file are two or more and not all equal."""
    firsts = (
        validated.groupBy(*TRIP_KEY)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("source_file").alias("first_file"))
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )
    tied = null_safe_join(validated, firsts, TRIP_KEY).filter(
        F.col("source_file") == F.col("first_file")
    )
    row = F.struct(*[F.col(c) for c in STAGED_COLUMNS])
    stats = tied.groupBy(*TRIP_KEY, "first_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("tied_rows"),
        F.count_distinct(row).cast("bigint").alias("variants"),
    )
    return stats.filter((F.col("tied_rows") >= 2) & (F.col("variants") >= 2))


def null_category_leak(classified: DataFrame) -> DataFrame:
    """Days given a real condition although precipitation or snowfall is NULL."""
    real = classified.filter(F.col("weather_condition") != "Unknown")
    frames = [
        real.filter(F.col(m).isNull())
        .groupBy("weather_condition")
        .agg(F.count(F.lit(1)).alias("day_count"))
        .select("weather_condition", F.lit(m).alias("null_measure"), "day_count")
        for m in ("precipitation_mm", "snowfall_cm")
    ]
    return frames[0].unionByName(frames[1])


def zone_name_collisions(dim_zones: DataFrame) -> DataFrame:
    """Zone names held by two or more ids, with the ids and their boroughs ascending.

    The lists are bounded by the size of the zone dimension.
    """
    return (
        dim_zones.filter(F.col("zone_name").isNotNull())
        .groupBy("zone_name")
        .agg(
            F.count(F.lit(1)).alias("id_count"),
            F.sort_array(F.collect_list("location_id")).alias("location_ids"),
            F.sort_array(F.collect_set("borough")).alias("boroughs"),
        )
        .filter(F.col("id_count") >= 2)
    )


def duplicate_removal_summary(validated: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Per source file: valid rows, rows kept by de-duplication, and rows removed."""
    valid = validated.groupBy("source_file").agg(F.count(F.lit(1)).alias("valid_rows"))
    kept = deduplicated.groupBy("source_file").agg(F.count(F.lit(1)).alias("kept_rows"))
    joined = null_safe_join(valid, kept, ["source_file"], "left")
    kept_rows = F.coalesce(F.col("kept_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "source_file",
        F.col("valid_rows").cast("bigint"),
        kept_rows.alias("kept_rows"),
        (F.col("valid_rows") - kept_rows).cast("bigint").alias("removed_rows"),
    )


def off_month_records(staged: DataFrame) -> DataFrame:
    """Staged rows whose pickup month differs from the month of their file, per file and pickup month."""
    fm = F.nullif(file_month(F.col("source_file")), F.lit(""))
    pm = month_text(F.col("pickup_at"))
    return (
        staged.select("source_file", fm.alias("file_month"), pm.alias("pickup_month"))
        .filter(~F.col("file_month").eqNullSafe(F.col("pickup_month")))
        .groupBy("source_file", "file_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def cross_file_duplicates(staged: DataFrame) -> DataFrame:
    """Trip keys delivered by two or more distinct source files."""
    groups = staged.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file").cast("bigint").alias("file_count"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )
    return groups.filter(F.col("file_count") >= 2)


def vendor_feed_quality(staged: DataFrame, deduplicated: DataFrame, as_of) -> DataFrame:
    """Per meter vendor and file month: rows read, rows failing each rule, valid rows and
    rows removed as duplicates, to watch each provider's feed quality over time.

    Both inputs are aggregated to one row per vendor and month before they are joined.
    """
    from tripwright.operators.validation import passes_all, rules

    fm = file_month(F.col("source_file"))
    read = staged.groupBy("vendor_id", fm.alias("file_month")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        *[F.count_if(~cond).alias(f"{name.lower()}_failed") for name, cond in rules(as_of).items()],
        F.count_if(passes_all(as_of)).alias("valid_rows"),
    )
    kept = deduplicated.groupBy("vendor_id", fm.alias("file_month")).agg(F.count(F.lit(1)).alias("kept_rows"))
    joined = null_safe_join(read, kept, ["vendor_id", "file_month"], "left")
    kept_rows = F.coalesce(F.col("kept_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "vendor_id",
        "file_month",
        "rows_read",
        *[f"{name.lower()}_failed" for name in rules(as_of)],
        "valid_rows",
        (F.col("valid_rows") - kept_rows).cast("bigint").alias("duplicates_removed"),
    )


def weather_gap_days(trips: DataFrame, weather: DataFrame, replies: DataFrame) -> DataFrame:
    """Days from the first to the last pickup date without staged weather, with the fetches that asked for their month.

    ``month_fetch_ids`` holds every fetch, good or not, whose window touches the month.
    """
    day = F.to_date("pickup_at")
    period = trips.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    days = period.select(F.explode(F.sequence("first", "last")).alias("gap_date"))
    gaps = days.join(weather, days.gap_date == weather.observation_date, "left_anti")
    start, end = month_start(F.col("requested_start")), month_start(F.col("requested_end"))
    fetches = (
        replies.where("requested_start <= requested_end")
        .select("fetch_id", F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("month"))
        .groupBy(F.to_date("month").alias("month"))
        .agg(F.sort_array(F.collect_set("fetch_id")).alias("ids"))
    )
    no_fetch = F.array().cast("array<bigint>")
    return gaps.join(fetches, month_start(gaps.gap_date) == fetches.month, "left").select(
        "gap_date", F.coalesce("ids", no_fetch).alias("month_fetch_ids")
    )
