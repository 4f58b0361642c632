"""Season refreshes equal full rebuilds, also after a stop at any write.

The change rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.operators import changes as ch
from pitwall.plans import incremental, marts
from pitwall.plans.tables import RacingTables
from pitwall.sources.season_runs import SeasonRuns

from golden import golden_tables
from helpers import bag

CHANGES = ("result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT, "
           "position_text STRING, points FLOAT, status_id STRING, version BIGINT, changed_at TIMESTAMP_NTZ, op STRING")
DAY = dt.datetime(2012, 1, 1)


class SmallTables(RacingTables):
    """The hand-made season as processed tables."""

    def __init__(self, spark):
        super().__init__(spark, "")
        self.made = golden_tables(spark)

    def processed(self, name):
        return self.made[name]


@pytest.fixture(scope="module")
def small(spark):
    return SmallTables(spark)


@pytest.fixture(scope="module")
def feed(spark):
    def up(rid, race, position, points, version):
        return (rid, race, 1, 1, position, str(position), points, "1", version, DAY, "upsert")

    def gone(rid, version):
        return (rid, None, None, None, None, None, None, None, version, DAY, "delete")

    return spark.createDataFrame([
        up(5, 2, 1, 10.0, 1),
        up(1, 3, 2, 9.0, 2),       # moves from 2010 to 2011
        gone(9, 2), gone(9, 2),    # delivered twice, without the race it had
        up(70, 77, 1, 5.0, 2),     # a race nobody knows
        up(71, 1, 1, 8.0, 3),
    ], CHANGES)


def full_rebuild(t, state):
    details = incremental._with_race_details(state, t.results())
    wide = marts.race_results(details, t.races(), t.circuits(), t.drivers(), t.constructors())
    return {
        "race_results": wide.drop("created_date"),
        "driver_standings": marts.driver_standings(wide),
        "constructor_standings": marts.constructor_standings(wide),
        "calculated_race_results": marts.calculated_race_results(state, t.drivers(), t.constructors(), t.races()),
    }


def assert_equals_full_rebuild(refresh, state):
    assert bag(refresh.state().collect()) == bag(state.select(*incremental.STATE_COLUMNS).collect())
    for name, want in full_rebuild(refresh.tables, state).items():
        got = refresh.store.read(name).select(*want.columns)
        assert bag(got.collect()) == bag(want.collect()), name


def test_a_run_stopped_after_any_write_is_repeated_to_the_same_tables(spark, small, feed, tmp_folder, monkeypatch):
    base = incremental.weekly_base(small.results())
    refresh = incremental.SeasonRefresh(small, tmp_folder)
    refresh.start(base)
    refresh.apply(feed, 1)

    def stopping(original, left):
        def step(*args):
            if next(left, None) is None:
                raise InterruptedError
            return original(*args)
        return step

    for writes in range(6):  # five tables, then the commit
        left = iter(range(writes))
        with monkeypatch.context() as patch:
            patch.setattr(SeasonRuns, "write", stopping(SeasonRuns.write, left))
            patch.setattr(SeasonRuns, "commit", stopping(SeasonRuns.commit, left))
            with pytest.raises(InterruptedError):
                refresh.apply(feed)
        assert refresh.store.last_version() == 1
    assert_equals_full_rebuild(refresh, incremental.apply_changes(base, feed.where("version <= 1")))
    assert incremental.SeasonRefresh(small, tmp_folder).apply(feed) == 3
    assert_equals_full_rebuild(refresh, incremental.apply_changes(base, feed))


def test_an_emptied_season_disappears_and_others_keep_their_files(spark, tmp_folder):
    store = SeasonRuns(spark, tmp_folder, {"standings": "name STRING, race_year INT"})
    assert store.last_version() is None and store.read("standings").count() == 0
    rows = spark.createDataFrame([("a", 2001), ("b", 2002), ("c", 2003)], "name STRING, race_year INT")
    store.write("first", "standings", rows)
    store.commit("first", 1, [2001, 2002, 2003])
    before = store.read("standings")
    store.write("second", "standings", rows.where("race_year = 2002").selectExpr("'z' AS name", "race_year"))
    store.commit("second", 2, [2002, 2003])
    assert bag(store.read("standings").collect()) == bag([("a", 2001), ("z", 2002)])
    # Rows being read stay readable while later runs commit.
    assert bag(before.collect()) == bag(rows.collect())


def test_delivered_feed_refreshes_to_the_full_rebuild(spark, odd):
    t = RacingTables(spark, odd)
    latest = ch.snapshot_latest(t.result_changes())
    want = full_rebuild(t, latest)["race_results"]
    got = incremental.incremental_presentation_refresh_job(spark, odd)
    assert got.columns == marts.RACE_RESULTS_COLUMNS
    assert bag(got.drop("created_date").collect()) == bag(want.collect())
