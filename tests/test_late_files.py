"""Files that arrive with an old modification time are taken like any other, once."""

import glob
import os
import time

from helpers import data_dir

from pitwall.streaming import change_apply, file_ingest


def _age(folder: str, days: int) -> None:
    for path in glob.glob(f"{folder}/*"):
        os.utime(path, (time.time() - days * 86400,) * 2)


def test_old_result_files_are_ingested_once(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / n) for n in ("landing", "target", "checkpoint"))
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/results.parquet")
    for wave, days in enumerate((0, 30)):
        raw.where(f"resultId % 2 = {wave}").write.parquet(f"{landing}/{wave}")
        _age(f"{landing}/{wave}", days)
        for _ in range(2):
            file_ingest.ingest_new_files(spark, f"{landing}/*/*.parquet", "results", target, checkpoint, fmt="parquet")
    assert file_ingest.read_ingested(spark, target, "results").count() == raw.count()


def test_old_change_files_are_applied(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / n) for n in ("landing", "target", "checkpoint"))
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/result_changes.parquet")
    for wave, days in enumerate((0, 30)):
        feed.where(f"version % 2 = {wave}").write.parquet(f"{landing}/{wave}")
        _age(f"{landing}/{wave}", days)
        change_apply.apply_change_stream(spark, f"{landing}/*/*.parquet", target, checkpoint)
    last = feed.selectExpr("resultId", "struct(version, op) AS row").groupBy("resultId").agg({"row": "max"}).toDF("id", "row")
    assert change_apply.read_applied(spark, target).count() == last.where("row.op = 'upsert'").count()
