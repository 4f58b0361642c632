"""Lap reports are unchanged by a huge group of identical copies.

One lap row is repeated thousands of times on top of the delivered laps (the copies
are made up for the test); every report must equal its result on the laps without
the extra copies.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.plans import laps, reports
from pitwall.plans.tables import RacingTables

from helpers import bag


def _with_copies(df, times):
    copies = df.limit(1).withColumn("__n", F.explode(F.sequence(F.lit(1), F.lit(times)))).drop("__n")
    return df.unionByName(copies)


def test_lap_reports_ignore_a_hot_group_of_copies(spark, tiny):
    t = RacingTables(spark, tiny)
    clean = t.lap_times()
    hot = _with_copies(clean, 5000)
    for report in (laps.fastest_laps, laps.lap_time_percentiles, laps.lap_position_changes):
        assert bag(report(hot).collect()) == bag(report(clean).collect())
    assert bag(laps.driver_season_pace(hot, t.races()).collect()) == bag(
        laps.driver_season_pace(clean, t.races()).collect())


def test_pit_reports_ignore_a_hot_group_of_copies(spark, tiny):
    t = RacingTables(spark, tiny)
    clean = t.pit_stops()
    hot = _with_copies(clean, 5000)
    assert bag(reports.pit_stop_summary(hot).collect()) == bag(reports.pit_stop_summary(clean).collect())
    assert bag(reports.pit_crew_ranking(hot, t.results(), t.races()).collect()) == bag(
        reports.pit_crew_ranking(clean, t.results(), t.races()).collect())
