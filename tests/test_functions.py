"""Column expressions on hand-built rows, including the awkward values the sources hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions.columns import (
    display_name,
    lap_time_ms,
    position_score,
    race_start_timestamp,
    text_or_null,
)


def test_race_start_timestamp_is_null_for_bad_clock_times(spark):
    rows = [(dt.date(2010, 3, 14), "14:00:00"), (dt.date(2010, 3, 14), "14:00"),
            (dt.date(2010, 3, 14), "25:10:00"), (dt.date(2010, 3, 14), "TBC"),
            (dt.date(2010, 3, 14), None), (dt.date(2010, 3, 14), "\\N")]
    df = spark.createDataFrame(rows, "d DATE, t STRING")
    got = [r[0] for r in df.select(race_start_timestamp("d", text_or_null("t"))).collect()]
    assert got == [dt.datetime(2010, 3, 14, 14, 0, 0), None, None, None, None, None]


def test_lap_time_parsing(spark):
    df = spark.createDataFrame([("1:23.456",), ("12:01.002",), ("\\N",), ("",), (None,), ("83.456",),
                                ("1:2.345",)], "t STRING")
    got = [r[0] for r in df.select(lap_time_ms("t")).collect()]
    assert got == [83456, 721002, None, None, None, None, None]


def test_text_or_null_keeps_everything_but_the_token(spark):
    df = spark.createDataFrame([("\\N",), ("",), (" Müller ",), ("\\N ",)], "t STRING")
    assert [r[0] for r in df.select(text_or_null("t")).collect()] == [None, "", " Müller ", "\\N "]
    assert [r[0] for r in df.select(text_or_null("t", also_empty=True)).collect()] == [None, None, " Müller ", "\\N "]


def test_display_name_is_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("Ada", "Stone "), ("Bo", None)], "f STRING, s STRING")
    assert [r[0] for r in df.select(display_name("f", "s")).collect()] == ["Ada Stone ", None]


def test_position_score(spark):
    df = spark.range(1, 12).select(F.col("id").cast("int").alias("p"))
    assert [r[0] for r in df.select(position_score("p")).collect()] == list(range(10, -1, -1))


def test_week_close_and_version_round_trip():
    from pitwall.operators.batches import version_of_file_date, week_close_of_version

    # Batch 3131 closes on Sunday 2010-01-03 at 22:00.
    assert week_close_of_version(3131) == dt.datetime(2010, 1, 3, 22, 0, 0)
    assert week_close_of_version(3131).weekday() == 6
    for version in (0, 1, 3131, 3924):
        assert version_of_file_date(week_close_of_version(version).date()) == version
    assert version_of_file_date("2010-01-03") == 3131
