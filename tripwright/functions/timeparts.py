"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

Differences count unit boundaries crossed, not elapsed whole units:
10:59 to next-day 10:01 crosses 24 hour boundaries although only 23 h 2 min
elapse, and 08:00:00.9 to 08:00:01.1 crosses one second boundary.  Each instant
is turned into an integer index of its hour or second (days since 1970 from the
calendar date, then the clock fields), and the indexes are subtracted.  Only
calendar and clock fields are read, so no time zone or daylight-saving rule is
involved, whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_index(ts: Column) -> Column:
    """Hours from 1970-01-01 00:00 to the start of the hour holding ``ts`` (wall clock)."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(24) + F.hour(ts)


def second_index(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to the start of the second holding ``ts`` (wall clock)."""
    return hour_index(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.second(ts)


def microsecond_index(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to ``ts`` (wall clock)."""
    minutes = hour_index(ts) * F.lit(60) + F.minute(ts)
    return minutes * F.lit(60_000_000) + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")


def ntz_of_microseconds(index: Column) -> Column:
    """The ``timestamp_ntz`` with the given :func:`microsecond_index`."""
    seconds = (index.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return ntz_midnight(dt.date(1970, 1, 1)) + F.make_dt_interval(secs=seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (negative if reversed)."""
    return second_index(end) - second_index(start)


def hours_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (negative if reversed)."""
    return hour_index(end) - hour_index(start)


def ntz_midnight(day: dt.date) -> Column:
    """Midnight at the start of ``day`` as a ``timestamp_ntz`` literal (built from text, so zone-free)."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def instant(value: dt.datetime) -> Column:
    """An instant as a ``timestamp`` literal; a naive ``value`` is taken as UTC.

    Built from epoch microseconds, so neither the Python process nor the session
    time zone shifts it.
    """
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def iso_day_of_week(day: Column) -> Column:
    """Monday 1 to Sunday 7, as bigint."""
    return (F.weekday(day) + 1).cast("bigint")


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def month_text(ts: Column) -> Column:
    """Year and month as ``YYYY-MM``."""
    return F.date_format(ts, "yyyy-MM")


# The last YYYY-MM of a path that is no part of a longer number or word, as in a part file's random name.
MONTH_IN_PATH = r"^.*(?<![0-9])([0-9]{4}-(?:0[1-9]|1[0-2]))(?![0-9A-Za-z])"


def file_month(path: Column) -> Column:
    """The month (``YYYY-MM``) that a monthly file's path names, in a folder's or the file's own name; else empty."""
    return F.regexp_extract(path, MONTH_IN_PATH, 1)


def monthly_file(path: Column) -> Column:
    """The path up to the file or folder that names the month; the whole path when none does."""
    found = F.regexp_extract(path, f"{MONTH_IN_PATH}[^/]*", 0)
    return F.when(found != "", found).otherwise(path)
