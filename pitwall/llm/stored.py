"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import scratch_path


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows as compressed Parquet in the shared work folder and read them back.

    Like a checkpoint it survives lost executors, and it takes much less disk for long
    tables of numbers.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
