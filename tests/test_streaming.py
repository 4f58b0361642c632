"""Streaming jobs: files taken once across restarts, late lower versions, live standings.

Input files are written by the tests from the delivered tables.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.operators import changes as ch
from pitwall.plans import marts
from pitwall.plans.tables import RacingTables
from pitwall.sources import files
from pitwall.sources.specs import RESULT_CHANGES_SCHEMA
from pitwall.streaming import change_apply, file_ingest, standings

from helpers import bag


def test_file_ingest_takes_each_file_once_across_restarts(spark, tiny, tmp_folder):
    raw = RacingTables(spark, tiny).raw("results")
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    landing, target, ck = f"{tmp_folder}/landing", f"{tmp_folder}/table", f"{tmp_folder}/ck"
    files.write_csv(halves[0].repartition(2), f"{landing}/a")
    file_ingest.ingest_new_files(spark, f"{landing}/*/*.csv", "results", target, ck, max_files_per_trigger=1)
    first = file_ingest.read_ingested(spark, target, "results").count()
    files.write_csv(halves[1].repartition(2), f"{landing}/b")
    file_ingest.ingest_new_files(spark, f"{landing}/*/*.csv", "results", target, ck)
    file_ingest.ingest_new_files(spark, f"{landing}/*/*.csv", "results", target, ck)
    got = file_ingest.read_ingested(spark, target, "results")
    want = RacingTables(spark, tiny).results()
    assert first == halves[0].count()
    assert bag(got.drop("ingestion_date").collect()) == bag(want.drop("ingestion_date").collect())


def test_change_stream_ignores_late_lower_versions(spark, tiny, tmp_folder):
    feed = spark.read.schema(RESULT_CHANGES_SCHEMA).parquet(f"{tiny}/result_changes.parquet")
    top = feed.agg(F.max("version")).first()[0]
    mid = feed.agg(F.percentile_approx("version", 0.5)).first()[0]
    source = f"{tmp_folder}/changes"
    # Newer versions arrive first, older ones afterwards.
    feed.where(F.col("version") > mid).write.parquet(f"{source}/1")
    target, ck = f"{tmp_folder}/table", f"{tmp_folder}/ck"
    change_apply.apply_change_stream(spark, f"{source}/*/*.parquet", target, ck)
    feed.where(F.col("version") <= mid).write.parquet(f"{source}/2")
    change_apply.apply_change_stream(spark, f"{source}/*/*.parquet", target, ck)
    change_apply.apply_change_stream(spark, f"{source}/*/*.parquet", target, ck)
    got = change_apply.read_applied(spark, target)
    want = ch.snapshot_as_of(RacingTables(spark, tiny).result_changes(), top)
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_standings_stream_equals_batch_standings(spark, tiny, tmp_folder):
    raw = RacingTables(spark, tiny).raw("results")
    source = f"{tmp_folder}/results"
    for i, part in enumerate(raw.randomSplit([0.3, 0.3, 0.4], seed=3)):
        part.write.parquet(f"{source}/{i}")
    t = RacingTables(spark, tiny)
    target, ck = f"{tmp_folder}/standings", f"{tmp_folder}/ck"
    standings.constructor_standings_stream(spark, f"{source}/*/*.parquet", t, target, ck,
                                           max_files_per_trigger=1)
    got = standings.read_standings(spark, target)
    rr = marts.race_results(t.results(), t.races(), t.circuits(), t.drivers(), t.constructors())
    assert bag(got.collect()) == bag(marts.constructor_standings(rr).collect())


def test_change_stream_folds_old_batches_into_later_ones(spark, tiny, tmp_folder, monkeypatch):
    monkeypatch.setattr(change_apply, "FOLD_EVERY", 2)
    feed = spark.read.schema(RESULT_CHANGES_SCHEMA).parquet(f"{tiny}/result_changes.parquet")
    source = f"{tmp_folder}/changes"
    for i, part in enumerate(feed.randomSplit([1.0] * 6, seed=11)):
        part.coalesce(1).write.parquet(f"{source}/{i}")
    target, ck = f"{tmp_folder}/table", f"{tmp_folder}/ck"
    change_apply.apply_change_stream(spark, f"{source}/*/*.parquet", target, ck, max_files_per_trigger=1)
    want = ch.snapshot_latest(RacingTables(spark, tiny).result_changes())
    got = change_apply.read_applied(spark, target)
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())
    # The fold at batch 2 holds what batches 0 and 1 brought, so they are not needed any more.
    later = spark.read.option("basePath", target).parquet(*[f"{target}/batch_id={i}" for i in range(2, 6)])
    assert later.select("result_id").distinct().count() == feed.select("resultId").distinct().count()
