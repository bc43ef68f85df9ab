"""How each day's trips became known as monthly files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.money import SUM_TYPE, money_sum
from tripwright.functions.timeparts import file_month
from tripwright.operators.dedup import TRIP_KEY


def daily_totals_by_file_month(validated: DataFrame) -> DataFrame:
    """Per pickup date and file month: trips first delivered by that month's files, and the total known by then.

    A trip counts once, in the earliest file month that holds a valid row of it, so a
    later file never changes an earlier month's rows.  The running sums go over one row
    per file month of a date.
    """
    first_seen = validated.groupBy(*TRIP_KEY).agg(F.min(file_month(F.col("source_file"))).alias("file_month"))
    monthly = first_seen.groupBy(F.to_date("pickup_at").alias("pickup_date"), "file_month").agg(
        F.count(F.lit(1)).alias("new_trips"), money_sum(F.col("total_amount")).alias("new_revenue")
    )
    so_far = Window.partitionBy("pickup_date").orderBy("file_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "pickup_date",
        "file_month",
        "new_trips",
        "new_revenue",
        F.sum("new_trips").over(so_far).alias("known_trips"),
        F.sum("new_revenue").over(so_far).cast(SUM_TYPE).alias("known_revenue"),
    )
