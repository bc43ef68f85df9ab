"""Small raw inputs built in the tests.

Trip rows start from one base trip and override columns; zones and weather
replies are tiny made-up tables with the quirks the warehouse must handle.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripwright.sources.trips import RAW_TRIP_COLUMNS
from tripwright.sources.zones import ZONE_LOOKUP_SCHEMA

_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}

RAW_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in RAW_TRIP_COLUMNS])

LOADED_AT = dt.datetime(2025, 4, 1, 6, 0, 0)

# The base trip: Monday 2025-01-06 08:00-08:15, zone 161 to 236, fare 15, tip 3, total 22.
BASE_TRIP = {
    "vendorid": 2,
    "tpep_pickup_datetime": dt.datetime(2025, 1, 6, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2025, 1, 6, 8, 15, 0),
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "ratecodeid": 1.0,
    "store_and_fwd_flag": "N",
    "pulocationid": 161,
    "dolocationid": 236,
    "payment_type": 1,
    "fare_amount": 15.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 22.0,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
    "cbd_congestion_fee": None,
    "filename": "/landing/trips_2025-01.parquet",
    "_loaded_at": LOADED_AT,
}

BASE_TRIP_ID = "8db56b1500087553737943d1d6cb79fe"


def trip(**changes) -> dict:
    row = dict(BASE_TRIP)
    row.update(changes)
    return row


def raw_trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[n] for n, _ in RAW_TRIP_COLUMNS) for r in rows], RAW_SCHEMA)


# Made-up zones: an airport by name only, two ids sharing a name, literal N/A text,
# a street whose name contains "Airport", and an airport by service zone.
ZONES = [
    (1, "Harborside", "Harbor Field Airport", "Port"),
    (56, "Eastmere", "Osprey Heights", "Boro Zone"),
    (57, "Central Isle", "Osprey Heights", "Boro Zone"),
    (132, "Northvale", "Kestrel International", "Airports"),
    (161, "Central Isle", "Midtown Center", "Yellow Zone"),
    (200, "Westbrook", "Airport Road", "Boro Zone"),
    (236, "Central Isle", "Upper East", "Yellow Zone"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "N/A", "Beyond Service Area", "N/A"),
]


def zone_seed(spark: SparkSession, rows=ZONES) -> DataFrame:
    return spark.createDataFrame(rows, ZONE_LOOKUP_SCHEMA)


def weather_body(start: dt.date, days: int, **arrays) -> str:
    """A made-up daily-weather reply body; ``arrays`` override the six arrays."""
    daily = {
        "time": [(start + dt.timedelta(days=i)).isoformat() for i in range(days)],
        "temperature_2m_max": [10.0 + i for i in range(days)],
        "temperature_2m_min": [1.0 + i for i in range(days)],
        "precipitation_sum": [0.0] * days,
        "snowfall_sum": [0.0] * days,
        "wind_speed_10m_max": [20.0] * days,
    }
    daily.update(arrays)
    return json.dumps({"latitude": 0.0, "daily_units": {"time": "iso8601"}, "daily": daily})


REPLY_SCHEMA = (
    "fetch_id bigint, requested_start date, requested_end date, fetched_at timestamp, "
    "http_status int, body string"
)


def replies(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPLY_SCHEMA)
