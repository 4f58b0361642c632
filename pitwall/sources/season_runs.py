"""Derived tables kept by season, where every run adds files and overwrites none.

A run writes the seasons it rebuilt into a folder of its own, for all of its tables, and
then commits: it records the version it brought the tables to and the seasons it rebuilt.
Readers take each season from the last committed run that rebuilt it.  A run that stops
before its commit therefore changes nothing, however far it came, and all tables move to
the new version at once.  A season rebuilt without rows disappears.

Folders of runs that no season is taken from any more can be deleted once no reader uses them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.sources.files import cluster_for_write

SEASON = "race_year"


def new_run() -> str:
    """A name no other run has."""
    return f"r{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SeasonRuns:
    """Season tables under one folder; ``schemas`` gives each table's columns, one of them the season."""

    spark: SparkSession
    root: str
    schemas: dict[str, str]

    def write(self, run: str, name: str, rows: DataFrame) -> DataFrame:
        """Store a run's rows of one table and return them as stored; readers see them after the commit."""
        columns = StructType.fromDDL(self.schemas[name]).names
        # Seasons stay together and in order, so a reader of few seasons skips the rest by the files' statistics.
        (cluster_for_write(rows.select(*columns), (SEASON,)).sortWithinPartitions(SEASON)
         .write.parquet(f"{self.root}/{name}/run={run}"))
        return self._rows_of(name, [run]).select(*columns)

    def commit(self, run: str, version: int, seasons: list[int]) -> None:
        """Make a run's seasons current in every table, with one file."""
        record = self.spark.range(1).select(F.lit(version).cast("bigint").alias("version"), F.lit(run).alias("run"),
                                            F.explode(F.lit(seasons).cast("array<int>")).alias(SEASON))
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def last_version(self) -> int | None:
        """The version of the last commit; None before the first."""
        commits = self._commits()
        return None if commits is None else commits.agg(F.max("version")).first()[0]

    def read(self, name: str) -> DataFrame:
        """The table as of the last commit."""
        schema = self.schemas[name]
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], schema)
        # One entry per season, so the driver holds a short list however large the tables are.
        current = (commits.groupBy(SEASON).agg(F.max_by("run", "version").alias("run"))
                   .groupBy("run").agg(F.collect_list(SEASON).alias("seasons")).collect())
        is_current = reduce(or_, [(F.col("run") == r["run"]) & F.col(SEASON).isin(r["seasons"]) for r in current])
        rows = self._rows_of(name, [r["run"] for r in current])
        return rows.where(is_current).select(*StructType.fromDDL(schema).names)

    def _rows_of(self, name: str, runs: list[str]) -> DataFrame:
        base = f"{self.root}/{name}"
        return (self.spark.read.schema(f"{self.schemas[name]}, run STRING").option("basePath", base)
                .parquet(*[f"{base}/run={run}" for run in runs]))

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"version BIGINT, run STRING, {SEASON} INT").parquet(f"{self.root}/commits")
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
