"""Dated deliveries can be loaded in any order and again; the deliveries are made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators.batches import file_date_of
from pitwall.plans import deliveries
from pitwall.plans.tables import RacingTables
from pitwall.sources.deliveries import DeliveryStore
from pitwall.sources.specs import SPECS

FIRST, SECOND, THIRD = (dt.date(2021, 3, day) for day in (14, 21, 28))


def counts(store):
    return {(r["table_name"], r["file_date"]): (r["file_source"], r["row_count"]) for r in deliveries.delivery_counts(store).collect()}


def test_deliveries_replace_their_own_dates_only(spark, tiny, tmp_folder):
    tables = RacingTables(spark, tiny)
    for day, names in ((FIRST, ("races", "results")), (SECOND, ("results",))):
        for name in names:
            tables.raw(name).limit(50).write.parquet(f"{tmp_folder}/in/{day}/{name}.parquet")
    store = DeliveryStore(spark, f"{tmp_folder}/store")
    assert counts(store) == {} and store.read("results") is None

    def load(*days):
        deliveries.ingest_deliveries(store, deliveries.delivered_files(spark, f"{tmp_folder}/in", days), "weekly_feed")

    load(THIRD)
    assert counts(store) == {}
    load(FIRST, SECOND)
    n_races = min(50, tables.raw("races").count())
    want = {("races", FIRST): ("weekly_feed", n_races), ("results", FIRST): ("weekly_feed", 50), ("results", SECOND): ("weekly_feed", 50)}
    assert counts(store) == want
    load(SECOND)
    assert counts(store) == want
    tables.raw("results").limit(7).write.mode("overwrite").parquet(f"{tmp_folder}/in/{SECOND}/results.parquet")
    load(SECOND)
    assert counts(store) == want | {("results", SECOND): ("weekly_feed", 7)}
    assert store.read("results").columns == [*SPECS["results"].output_columns, "file_source", "file_date"]


def test_a_load_that_stops_changes_nothing(spark, tiny, tmp_folder):
    store = DeliveryStore(spark, tmp_folder)
    races = RacingTables(spark, tiny).raw("races").withColumn("file_date", F.lit(FIRST))
    deliveries.ingest_deliveries(store, {"races": races}, "a")
    before = counts(store)
    broken = races.withColumn("date", F.expr("cast(raise_error('stopped') as date)"))
    with pytest.raises(Exception, match="stopped"):
        deliveries.ingest_deliveries(store, {"circuits": RacingTables(spark, tiny).raw("circuits").withColumn("file_date", F.lit(FIRST)),
                                             "races": broken}, "b")
    assert counts(store) == before


def test_file_dates_are_the_next_sunday(spark):
    days = spark.createDataFrame([(dt.date(2021, 3, 21 + i),) for i in range(8)], "day date")
    assert [r[0].day for r in days.select(file_date_of(F.col("day"))).collect()] == [21, *[28] * 7]


def test_lap_percentiles_stay_within_their_bound(spark, sf001, tmp_folder):
    tables = RacingTables(spark, sf001)
    laps = (tables.lap_times().join(tables.races().select("race_id", "circuit_id", "race_year"), "race_id")
            .withColumn("file_date", F.make_date("race_year", F.col("race_id") % 12 + 1, F.lit(1))))
    store = DeliveryStore(spark, tmp_folder)
    assert deliveries.circuit_lap_percentiles(store).count() == 0
    for third in (0, 1, 2, 1):
        deliveries.add_lap_sketches(store, laps.where(F.col("race_year") % 3 == third))
    times = {}
    for r in laps.where("milliseconds is not null").select("circuit_id", "race_id", "driver_id", "lap", "milliseconds").distinct().collect():
        times.setdefault(r["circuit_id"], []).append(r["milliseconds"])
    got = {r["circuit_id"]: r for r in deliveries.circuit_lap_percentiles(store).collect()}
    assert set(got) == set(times)
    for circuit, values in times.items():
        values.sort()
        n = len(values)
        assert got[circuit]["laps"] == n
        for share, value in ((0.5, got[circuit]["p50_ms"]), (0.9, got[circuit]["p90_ms"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(r - math.ceil(share * n)) for r in ranks) <= max(1, 0.01 * n)


def test_drift_is_the_distance_from_all_earlier_deliveries(spark, odd, tmp_folder):
    tables = RacingTables(spark, odd)
    races = tables.raw("races").select("raceId", file_date_of(F.col("date")).alias("file_date"))
    raw = {name: tables.raw(name).join(races, "raceId") for name in deliveries.WATCHED}
    store = DeliveryStore(spark, tmp_folder)
    assert deliveries.delivery_drift(store).count() == 0
    for part in (F.col("file_date") < "2000-01-01", F.col("file_date") >= "2000-01-01"):
        deliveries.add_value_sketches(store, {name: rows.where(part) for name, rows in raw.items()})
    got = {(r["table_name"], r["column_name"], r["file_date"]): r for r in deliveries.delivery_drift(store).collect()}
    seen = 0
    for name, columns in deliveries.WATCHED.items():
        rows = raw[name].select("file_date", *columns).toPandas().sort_values("file_date")
        dates = rows["file_date"].to_numpy()
        for column in columns:
            values = rows[column].astype(float).fillna(-1e9).to_numpy()
            for day in sorted(set(dates))[1:]:
                new, old = np.sort(values[dates == day]), np.sort(values[dates < day])
                at = np.concatenate((new, old))
                distance = np.abs(np.searchsorted(new, at, "right") / new.size - np.searchsorted(old, at, "right") / old.size).max()
                r = got[name, column, day]
                assert abs(r["distance"] - distance) <= 0.02 and r["row_count"] == new.size
                seen += 1
    assert seen == len(got)
    alerts = deliveries.drifting_deliveries(store, 0.5).count()
    assert alerts == sum(r["distance"] > 0.5 for r in got.values()) > 0
