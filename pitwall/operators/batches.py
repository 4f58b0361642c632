"""Weekly delivery batches.

Deliveries close every Sunday at 22:00; a week runs from one Sunday 22:00
(included) to the next (excluded).  Batch ``v`` is the week that closes ``v`` weeks
after Sunday 1950-01-01 22:00, the first close of the feed.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first weekly close of the feed; batch v closes v weeks later.
FIRST_CLOSE = datetime(1950, 1, 1, 22, 0, 0)
WEEK = timedelta(days=7)
# Epoch (Thursday 1970-01-01 00:00) to the next Sunday 22:00, the window offset.
WEEK_OFFSET = "3 days 22 hours"


def week_close_of_version(version: int) -> datetime:
    return FIRST_CLOSE + version * WEEK


def version_of_file_date(file_date: date | str) -> int:
    """The batch that closes on ``file_date`` (a Sunday): whole weeks since the first close."""
    d = date.fromisoformat(file_date) if isinstance(file_date, str) else file_date
    return (d - FIRST_CLOSE.date()).days // 7


def file_date_of(day: Column) -> Column:
    """The date of the delivery that brings a day's races: the first Sunday on or after it."""
    return F.next_day(F.date_sub(day, 1), "Sunday")


def weekly_batches(df: DataFrame, ts: str = "changed_at", key: str = "result_id") -> DataFrame:
    """One row per week holding at least one arrival: bounds, file date and counts.

    ``arrivals`` counts rows (identical repeats included); ``results`` counts distinct
    keys.  Empty weeks have no row.
    """
    weeks = df.withColumn("__w", F.window(F.col(ts), "7 days", startTime=WEEK_OFFSET))
    return (
        weeks.groupBy("__w")
        .agg(F.count(F.lit(1)).alias("arrivals"), F.countDistinct(key).alias("results"))
        .select(
            F.col("__w.start").cast("timestamp_ntz").alias("week_start"),
            F.col("__w.end").cast("timestamp_ntz").alias("week_end"),
            F.to_date(F.col("__w.end")).alias("file_date"),
            "arrivals",
            "results",
        )
    )
