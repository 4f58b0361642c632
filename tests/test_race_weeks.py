"""Race weeks are published once; what changes later is kept apart.  The changes are made up for the test."""

from __future__ import annotations

import datetime as dt

from pitwall.sources.specs import RESULT_CHANGES_SCHEMA
from pitwall.streaming.race_weeks import RaceWeeks

RACE = dt.date(2021, 3, 28)  # a Sunday, so published on 4 April at 22:00


def change(result, driver, points, version, day, hour, op="upsert", race=1):
    return (result, race, driver, 9, 1, "1", points, "1", version, dt.datetime(2021, *day, hour), op)


def test_weeks_are_published_once_and_late_changes_kept_apart(spark, tmp_folder):
    races = spark.createDataFrame([(1, RACE), (2, dt.date(2021, 4, 1))], "race_id long, race_date date")
    weeks = RaceWeeks(spark, f"{tmp_folder}/weeks", races)
    assert weeks.published().count() == 0

    def deliver(name, *rows):
        spark.createDataFrame(list(rows), RESULT_CHANGES_SCHEMA).write.parquet(f"{tmp_folder}/feed/{name}")
        RaceWeeks(spark, f"{tmp_folder}/weeks", races).take_changes(f"{tmp_folder}/feed/*/*.parquet")

    def published():
        return sorted((r["file_date"], r["driver_id"], r["results"], r["points"]) for r in weeks.published().collect())

    twice = change(11, 5, 18.0, 1, (3, 28), 18)
    deliver("a", change(10, 4, 25.0, 1, (3, 28), 18), twice, twice, change(12, 5, None, 1, (3, 28), 19), change(13, 6, 3.0, 1, (3, 28), 18))
    weeks.publish(dt.datetime(2021, 4, 4, 21, 59))
    assert published() == []
    deliver("b", change(10, 4, 15.0, 2, (4, 4), 21), change(11, 5, 25.0, 3, (4, 4), 22), change(13, None, None, 2, (4, 2), 1, "delete"),
            change(20, 4, 8.0, 2, (4, 2), 1, race=2), change(30, 4, 8.0, 2, (4, 2), 1, race=99))
    first = [(RACE, 4, 1, 15.0), (RACE, 5, 2, 18.0)]
    weeks.publish(dt.datetime(2021, 4, 4, 22))
    assert published() == first
    deliver("c", change(10, 4, 0.0, 4, (4, 20), 1), change(12, 5, 1.0, 2, (4, 1), 1))
    for day in (9, 11, 18):
        weeks.publish(dt.datetime(2021, 4, day, 22))
    assert published() == [*first, (dt.date(2021, 4, 4), 4, 1, 8.0)]
    assert sorted((r["result_id"], r["version"]) for r in weeks.late_changes().collect()) == [(10, 4), (11, 3), (12, 2)]
