"""The processed racing tables as DataFrames.

When the raw layer is already columnar, a processed table is the raw scan plus one
``select`` of renames and cleaning; composing the reports directly on that plan
lets Catalyst prune columns and push filters into the raw scan, with no copy in
between.  ``from_catalog`` reads the same tables after an ingestion run wrote them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import audit_time
from pitwall.sources.files import parquet_scan, read_raw
from pitwall.sources.specs import RESULT_CHANGES_SCHEMA, SPECS, DatasetSpec


def ingest(raw: DataFrame, spec: DatasetSpec, at: datetime | Column | None = None) -> DataFrame:
    """A raw dataset in its processed form: renamed, typed, cleaned and audit-stamped.

    Nothing is filtered or deduplicated, so rows out equal rows in.
    """
    return spec.project(raw, audit_time(at))


class RacingTables:
    """Processed tables derived from raw datasets under one root folder."""

    def __init__(self, spark: SparkSession, raw_root: str, fmt: str = "parquet",
                 at: datetime | Column | None = None):
        self.spark = spark
        self.raw_root = raw_root.rstrip("/")
        self.fmt = fmt
        self.at = at

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_root, SPECS[name], self.fmt)

    def processed(self, name: str) -> DataFrame:
        return ingest(self.raw(name), SPECS[name], self.at)

    def circuits(self) -> DataFrame:
        return self.processed("circuits")

    def races(self) -> DataFrame:
        return self.processed("races")

    def constructors(self) -> DataFrame:
        return self.processed("constructors")

    def drivers(self) -> DataFrame:
        return self.processed("drivers")

    def results(self) -> DataFrame:
        return self.processed("results")

    def pit_stops(self) -> DataFrame:
        return self.processed("pit_stops")

    def lap_times(self) -> DataFrame:
        return self.processed("lap_times")

    def qualifying(self) -> DataFrame:
        return self.processed("qualifying")

    def result_changes(self) -> DataFrame:
        """The results change feed with snake-case columns."""
        path = f"{self.raw_root}/result_changes.parquet"
        return change_feed(parquet_scan(self.spark, path, RESULT_CHANGES_SCHEMA))


class CatalogTables(RacingTables):
    """Processed tables read by name from a processed database."""

    def __init__(self, spark: SparkSession, database: str, raw_root: str | None = None):
        super().__init__(spark, raw_root or "", "parquet", None)
        self.database = database

    def processed(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


def change_feed(raw_changes: DataFrame) -> DataFrame:
    """Snake-case the change feed's columns; values are kept as delivered."""
    return raw_changes.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        F.col("position"),
        F.col("positionText").alias("position_text"),
        F.col("points"),
        F.col("statusId").alias("status_id"),
        F.col("version"),
        F.col("changed_at"),
        F.col("op"),
    )


def without_audit(df: DataFrame) -> DataFrame:
    """The processed rows without their audit column."""
    return df.drop("ingestion_date")
