"""Phases of steady pace are the best of all possible cuts."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from pitwall.plans import contests
from pitwall.plans.contests import pace_phases, pace_phases_job, steady_phases

from helpers import duck


def best_cut(times):
    n, best = len(times), None
    for k in range(n // 3 + 1):
        for starts in itertools.combinations(range(3, n - 2), k):
            edges = [0, *starts, n]
            if k and min(b - a for a, b in zip(edges, edges[1:])) < 3:
                continue
            parts = [sorted(times[a:b]) for a, b in zip(edges, edges[1:])]
            cost = sum(sum(abs(t - p[(len(p) - 1) // 2]) for t in p) + 10_000 for p in parts)
            best = min(best or (cost, k, starts), (cost, k, starts))
    return [0, *best[2]]


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(4)
    for n in (1, 2, 3, 5, 6, 9, 12, 14):
        for _ in range(12):
            times = 90_000 + rng.integers(0, 3, n) * 5_000 + np.repeat(rng.integers(0, 3, n), 4)[:n] * 10_000
            phases = steady_phases(times)
            assert [p[0] for p in phases] == best_cut(times.tolist())
            assert phases[-1][1] == n and all(m == sorted(times[a:b])[(b - a - 1) // 2] for a, b, m in phases)


def test_every_timed_lap_lies_in_one_phase(spark, odd):
    rows = pace_phases_job(spark, odd).collect()
    laps = duck(odd).execute("select raceId, driverId, count(*) from (select distinct raceId, driverId, lap, milliseconds from lap_times "
                             "where milliseconds is not null) group by all").fetchall()
    held = {}
    for r in sorted(rows, key=lambda r: r["phase"]):
        phases = held.setdefault((r["race_id"], r["driver_id"]), [])
        assert r["phase"] == len(phases) + 1 and (not phases or r["first_lap"] > phases[-1]["last_lap"])
        phases.append(r)
    assert {k: sum(p["laps"] for p in v) for k, v in held.items()} == {(a, b): n for a, b, n in laps}


def test_races_cut_together_keep_their_own_phases(spark, monkeypatch):
    """Races of many lengths, broken off by small batches (made-up lap times)."""
    monkeypatch.setattr(contests, "LAPS_HELD", 40)
    lap = spark.range(1, 31).select(F.col("id").cast("int").alias("lap"))
    laps = (spark.range(24).withColumn("driver_id", F.when(F.col("id") != 5, F.col("id") % 4)).crossJoin(lap).where("lap <= 1 + id")
            .select(F.floor(F.col("id") / 4).alias("race_id"), "driver_id", "lap",
                    (90_000 + F.floor(F.col("lap") / (3 + F.col("id") % 5)) % 2 * 9_000 + F.hash("id", "lap") % 700).cast("int").alias("milliseconds")))
    races, found = {}, {}
    for r in laps.orderBy("race_id", "driver_id", "lap").collect():
        races.setdefault((r.race_id, r.driver_id), []).append(r.milliseconds)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        rows = pace_phases(laps.union(laps)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for r in sorted(rows, key=lambda r: r.phase):
        found.setdefault((r.race_id, r.driver_id), []).append((r.first_lap - 1, r.last_lap, r.median_ms))
    assert found == {k: steady_phases(np.array(v)) for k, v in races.items()} and len(found) == 24
