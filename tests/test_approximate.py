"""Approximate reports stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pitwall.plans import laps, marts
from pitwall.plans.tables import RacingTables


def test_distinct_drivers_within_five_percent(spark, sf001):
    t = RacingTables(spark, sf001)
    rr = marts.race_results(t.results(), t.races(), t.circuits(), t.drivers(), t.constructors())
    approx = {r[0]: (r[1], r[2]) for r in marts.distinct_drivers_per_season_approx(rr).collect()}
    exact = {r[0]: (r[1], r[2]) for r in rr.groupBy("race_year").agg(
        F.countDistinct("driver_name"), F.count(F.lit(1))).collect()}
    assert approx.keys() == exact.keys()
    for year, (est, starts) in approx.items():
        assert abs(est - exact[year][0]) <= 0.05 * exact[year][0]
        assert starts == exact[year][1]


def test_percentiles_within_rank_bound(spark, sf001):
    t = RacingTables(spark, sf001)
    got = {r["race_id"]: r for r in laps.lap_time_percentiles(t.lap_times()).collect()}
    times = (
        t.lap_times().dropDuplicates(["race_id", "driver_id", "lap"])
        .where(F.col("milliseconds").isNotNull())
        .groupBy("race_id").agg(F.sort_array(F.collect_list("milliseconds")).alias("ms"))
        .collect()
    )
    assert len(times) == len(got)
    for row in times:
        ms, n = row["ms"], len(row["ms"])
        out = got[row["race_id"]]
        assert out["laps"] == n
        for q, value in ((0.5, out["p50_ms"]), (0.9, out["p90_ms"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ms) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
