"""Laws of the change-feed operators, checked on the delivered change feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators import changes as ch
from pitwall.operators.batches import week_close_of_version
from pitwall.plans import incremental
from pitwall.plans.tables import RacingTables

from helpers import bag

DATA = ch.RESULT_DATA_COLUMNS


@pytest.fixture(scope="module")
def feed(spark, odd):
    return RacingTables(spark, odd).result_changes().cache()


def _max_version(feed):
    return feed.agg(F.max("version")).first()[0]


def test_applying_rollback_rows_to_now_gives_then(spark, feed):
    now = ch.snapshot_as_of(feed, _max_version(feed)).drop("version")
    then = ch.snapshot_as_of(feed, 3131).drop("version")
    rollback = ch.rollback_changes(feed, 3131)
    deletes = rollback.where(F.col("op") == "delete").select("result_id")
    upserts = rollback.where(F.col("op") == "upsert").drop("op")
    restored = ch.upsert(ch.delete_keys(now, deletes, "result_id"), upserts, ["result_id"])
    assert bag(restored.collect()) == bag(then.select(*restored.columns).collect())


@pytest.mark.parametrize("offset", [0, 1, 40, 10_000])
def test_retention_keeps_every_later_snapshot(spark, feed, offset):
    kept = ch.history_retention(feed, 3131)
    version = 3131 + offset
    assert bag(ch.snapshot_as_of(kept, version).collect()) == bag(ch.snapshot_as_of(feed, version).collect())


def test_delete_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (1, "a")], "result_id BIGINT, v STRING")
    keys = spark.createDataFrame([(1,), (None,)], "result_id BIGINT")
    assert bag(ch.delete_keys(df, keys, "result_id").collect()) == bag([(2, "c"), (None, "b")])


def test_weekly_refresh_resumes_to_the_one_shot_result(spark, tiny, tmp_folder):
    t = RacingTables(spark, tiny)
    feed, base = t.result_changes(), incremental.weekly_base(t.results())
    versions = sorted(r[0] for r in feed.select("version").distinct().collect())
    run = incremental.SeasonRefresh(t, tmp_folder, ("driver_standings",))
    for v in versions[: len(versions) // 3: 7]:
        run.run_week(week_close_of_version(v).date(), base, feed)
    committed = run.store.last_version()
    # A rerun of the same week after the commit applies nothing.
    assert run.run_week(week_close_of_version(committed).date(), base, feed) is None
    restarted = incremental.SeasonRefresh(t, tmp_folder, ("driver_standings",))
    assert restarted.store.last_version() == committed
    restarted.run_week(week_close_of_version(versions[-1]).date(), base, feed)
    assert bag(restarted.state().collect()) == bag(incremental.apply_changes(base, feed).collect())
    # Each season holds only results of its races.
    seasons = restarted.store.read("results").join(
        t.races().select("race_id", F.col("race_year").alias("year")), "race_id")
    assert seasons.where(F.col("race_year") != F.col("year")).count() == 0
