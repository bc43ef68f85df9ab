"""Monthly trip files of both layouts, aligned into one raw trips table.

Each file is read with its own schema (the layouts disagree on types and on the
case of column names, so a single merged-schema read fails), column names are
lower-cased, and every frame is projected onto the wide raw schema below.
Absent columns become NULL.  The union is a narrow ``Union`` of scans: no shuffle.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.timeparts import MONTH_IN_PATH, file_month, instant, monthly_file

# Raw trip columns after aligning both layouts, with their widened types.
RAW_TRIP_COLUMNS: list[tuple[str, str]] = [
    ("vendorid", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("ratecodeid", "double"),
    ("store_and_fwd_flag", "string"),
    ("pulocationid", "bigint"),
    ("dolocationid", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
    ("filename", "string"),
    ("_loaded_at", "timestamp"),
]

# Columns every known layout carries; a file lacking one of them is rejected.
REQUIRED_TRIP_COLUMNS = frozenset(
    {
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    }
)

_MONTH = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")


class LayoutError(ValueError):
    """A trip file whose columns match no known layout."""


def parse_month(text: str) -> str:
    if not _MONTH.match(text or ""):
        raise ValueError(f"month must be YYYY-MM, got {text!r}")
    return text


def check_window(start_month: str, end_month: str) -> tuple[str, str]:
    start, end = parse_month(start_month), parse_month(end_month)
    if start > end:
        raise ValueError(f"start month {start} is after end month {end}")
    return start, end


def months_in_window(start_month: str, end_month: str) -> list[str]:
    """Every ``YYYY-MM`` from ``start_month`` to ``end_month``, both inclusive."""
    start, end = check_window(start_month, end_month)
    year, month = int(start[:4]), int(start[5:])
    out = []
    while f"{year:04d}-{month:02d}" <= end:
        out.append(f"{year:04d}-{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


def read_trip_months(
    spark: SparkSession,
    path_template: str,
    start_month: str,
    end_month: str,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Raw trips from one file per month, ``path_template`` holding ``{month}`` (``YYYY-MM``).

    Only the window's files are listed and read, so months outside it cost
    nothing.  A month whose file is missing is an error.
    """
    from tripwright.sources.sinks import path_exists

    paths = [path_template.format(month=m) for m in months_in_window(start_month, end_month)]
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"monthly trip files not found: {missing}")
    return ingest_trip_months(spark, paths, start_month, end_month, loaded_at)


def check_layout(df: DataFrame, source: str = "") -> None:
    """Raise ``LayoutError`` when a frame lacks a column that every trip layout has; new columns are no fault."""
    names = {c.lower() for c in df.columns}
    missing = REQUIRED_TRIP_COLUMNS - names
    if missing:
        raise LayoutError(f"{source or 'trip file'} lacks columns {sorted(missing)}")


def align_layout(df: DataFrame) -> DataFrame:
    """Project one layout onto the raw schema: names matched case-insensitively, types widened, other columns dropped.

    Without a ``filename`` column, each row gets the path of its monthly file.  Parts in one
    folder named for the month share the folder's path, so their number changes no result.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for name, dtype in RAW_TRIP_COLUMNS:
        if name in by_lower:
            cols.append(F.col(f"`{by_lower[name]}`").cast(dtype).alias(name))
        elif name == "filename":
            cols.append(monthly_file(F.col("_metadata.file_path")).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def month_of_path(path: str) -> str:
    """The month that a monthly file's path names; an error when it names none."""
    found = re.match(MONTH_IN_PATH, path)
    if not found:
        raise LayoutError(f"no month (YYYY-MM) in the path of trip file {path}")
    return found[1]


def read_plain_files(spark: SparkSession, files: Iterable[str], start: str | None, end: str | None) -> list[DataFrame]:
    """Trip files that name their month in their path, one frame per schema; only the window's files are read."""
    months: dict[str, list[str]] = {}
    for file in files:
        months.setdefault(month_of_path(file), []).append(file)
    schemas: dict[str, list[str]] = {}
    for month, parts in sorted(months.items()):
        if (start is None or start <= month) and (end is None or month <= end):
            schemas.setdefault(spark.read.parquet(*parts).schema.json(), []).extend(parts)
    return [spark.read.parquet(*parts) for parts in schemas.values()]


def ingest_trip_months(
    spark: SparkSession,
    paths: Iterable[str],
    start_month: str | None = None,
    end_month: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Raw trips of the monthly files at ``paths``, which are files or folders.

    Files with a ``filename`` column (already landed rows) are taken as one table per
    path.  Plain monthly files need their month in their path, in a folder's or the
    file's name; a folder may mix layouts and hold months in several parts.

    With ``start_month`` or ``end_month``, only rows whose file month lies in the window
    are kept; without, all are.  Rows are kept as delivered (repeats included, no
    clipping by pickup time).  ``_loaded_at`` is set to ``loaded_at`` when given;
    otherwise the landing instant stored with the rows is kept.  ``start_month`` after
    ``end_month`` raises before any data is read.
    """
    if start_month or end_month:
        check_window(start_month or "0000-01", end_month or "9999-12")
    frames = []
    for path in paths:
        files = spark.read.option("recursiveFileLookup", "true").parquet(path)
        if "filename" in {c.lower() for c in files.columns}:
            df = spark.read.parquet(path)
            check_layout(df, path)
            landed = align_layout(df)
            month = file_month(F.col("filename"))
            if start_month:
                landed = landed.filter(month >= start_month)
            if end_month:
                landed = landed.filter(month <= end_month)
            frames.append(landed)
            continue
        for plain in read_plain_files(spark, map(unquote, files.inputFiles()), start_month, end_month):
            check_layout(plain, path)
            frames.append(align_layout(plain))
    if not frames:
        raise ValueError("no trip files given, or none in the month window")
    raw = reduce(lambda a, b: a.unionByName(b), frames)
    return raw if loaded_at is None else raw.withColumn("_loaded_at", instant(loaded_at))
