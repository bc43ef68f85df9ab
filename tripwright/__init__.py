"""Trip analytics warehouse on Spark.

Loads monthly taxi-trip files of two layouts, daily-weather replies and a zone
lookup; stages, validates and deterministically de-duplicates the trips; builds a
star schema (trip fact, zone and date dimensions) with daily, hourly and weather
rollups; and checks the result with data tests and join audits.  Every step is a
plain ``DataFrame -> DataFrame`` function so Catalyst plans the whole lineage.
"""

__version__ = "0.1.0"
