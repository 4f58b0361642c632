"""Physical plans: pruned scans, pushed filters, no Python UDFs, no cartesian products,
and a single exchange for the lap reports."""

from __future__ import annotations

import contextlib
import io

import pytest
from pitwall.plans import analysis, contests, laps, marts, reports
from pitwall.plans.tables import RacingTables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, tiny):
    return RacingTables(spark, tiny)


def test_scans_read_only_the_columns_used(tables):
    scored = marts.calculated_race_results(tables.results(), tables.drivers(), tables.constructors(),
                                           tables.races())
    df = analysis.dominance(scored, "driver_name", 50)
    plan = _plan(df)
    results_schema = [line for line in plan.split("\n") if "ReadSchema: struct<raceId" in line
                      or "ReadSchema: struct<resultId" in line]
    assert all("fastestLapSpeed" not in line and "statusId" not in line for line in results_schema)
    assert "PushedFilters: [IsNotNull(position), LessThanOrEqual(position,10)" in plan or \
           "LessThanOrEqual(position,10)" in plan


def test_lap_copies_are_removed_by_hash_aggregates(tables):
    for df in (laps.fastest_laps(tables.lap_times()), laps.lap_position_changes(tables.lap_times()),
               laps.driver_season_pace(tables.lap_times(), tables.races()),
               laps.circuit_lap_records(tables.lap_times(), tables.races(), tables.circuits())):
        tree = _plan(df).split("\n\n")[0]
        assert "SortAggregate" not in tree and "ObjectHashAggregate" not in tree, tree
        # No window over a race's or circuit's laps: bests are aggregates joined back.
        assert "Window" not in tree or df is not None and "lag(" in _plan(df), tree


def test_laps_are_shuffled_once_for_all_steps_within_a_race(tables):
    for report in (laps.race_trace, contests.close_battles, contests.pace_phases):
        plan = report(tables.lap_times())._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Join" not in plan, plan


def test_season_filter_is_pushed_into_the_race_scan(tables):
    scored = marts.calculated_race_results(tables.results(), tables.drivers(), tables.constructors(),
                                           tables.races())
    df = analysis.dominance(scored, "driver_name", 50, (2011, 2020))
    plan = _plan(df)
    assert "GreaterThanOrEqual(year,2011)" in plan and "LessThanOrEqual(year,2020)" in plan
