"""Databases, tables and views: the raw, processed and presentation layers.

Tables are Parquet by default; the format is a parameter.  Writes are full
overwrites of a managed table, optionally with one folder per partition value.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import scratch_path, unique_name
from pitwall.sources.files import cluster_for_write

TABLE_FORMAT = "parquet"
#: Lap times take a third less room than with Spark's default, in the same time.
TABLE_COMPRESSION = "zstd"
PARTITION_OVERWRITE = "partitionOverwriteMode"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


@dataclass(frozen=True)
class Layers:
    """Names and locations of the three layer databases."""

    raw: str = "raw"
    processed: str = "processed"
    presentation: str = "presentation"
    root: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "layers") -> "Layers":
        """Layer databases no earlier run used, located in a new work folder."""
        return cls(
            raw=unique_name("raw"),
            processed=unique_name("processed"),
            presentation=unique_name("presentation"),
            root=scratch_path(spark, label),
        )

    def location(self, layer: str) -> str | None:
        return None if self.root is None else f"{self.root}/{layer}"

    def name_of(self, layer: str) -> str:
        return {"raw": self.raw, "processed": self.processed, "presentation": self.presentation}[layer]

    def create(self, spark: SparkSession) -> "Layers":
        for layer in ("raw", "processed", "presentation"):
            create_database(spark, self.name_of(layer), self.location(layer))
        return self

    def table(self, layer: str, name: str) -> str:
        return f"{self.name_of(layer)}.{name}"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if absent, at a location when given; an existing one is kept."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote(name)}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


@contextmanager
def using_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Select a database for unqualified names, restoring the current one afterwards."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)


def overwrite_table(df: DataFrame, name: str, partition_by: tuple[str, ...] | list[str] = (),
                    fmt: str = TABLE_FORMAT, clustered: bool = False, varied: tuple[str, ...] = ()) -> DataFrame:
    """Full refresh of a managed table; returns the table as stored.

    With ``partition_by`` the table gets one folder per value, and rows are first
    rebalanced by those columns so each folder receives few, evenly sized files.
    Pass ``clustered=True`` when the rows already arrive hash-partitioned by those
    columns (for example from a window over them, on rows bounded by the number of
    drivers or teams), which saves that shuffle.  ``varied`` names columns to store without a dictionary.
    """
    out = df if clustered else cluster_for_write(df, partition_by)
    writer = out.write.format(fmt).mode("overwrite").options(**{f"parquet.enable.dictionary#{c}": "false" for c in varied})
    if fmt == TABLE_FORMAT:
        writer = writer.option("compression", TABLE_COMPRESSION)
    if partition_by:
        # Stored with the table: a later insert-overwrite replaces only the partitions
        # it writes (this full refresh still replaces the whole table).
        writer = writer.partitionBy(*partition_by).option(PARTITION_OVERWRITE, "dynamic")
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def create_table_as_select(spark: SparkSession, name: str, query: str,
                           fmt: str = TABLE_FORMAT) -> DataFrame:
    """Materialise a SQL query as a table, replacing the table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} USING {fmt} AS {query}")
    return spark.table(name)


def external_table(spark: SparkSession, name: str, path: str, schema: str, source: str,
                   **options: str) -> DataFrame:
    """Drop and re-create a table over files left where they are; no data is copied."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    struct = spark.createDataFrame([], schema).schema
    text = {k: (str(v).lower() if isinstance(v, bool) else str(v)) for k, v in options.items()}
    return spark.catalog.createTable(name, path=path, source=source, schema=struct, **text)


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for this session without storing its rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def global_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish a SQL query to every session of this application, under ``global_temp``.

    The query is resolved anew at every read.
    """
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {name} AS {query}")
    db = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return spark.table(f"{db}.{name}")


def catalog_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """A persistent view in the catalog, defined by SQL over catalog tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return spark.table(name)


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a table: 1-based ordinal, name and simple type name."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal INT, col_name STRING, data_type STRING")


def describe_database(spark: SparkSession, name: str) -> DataFrame:
    """A database's properties (name, location, ...) as (info_name, info_value) rows."""
    return spark.sql(f"DESCRIBE DATABASE EXTENDED {_quote(name)}")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The table names a database holds."""
    return (
        spark.sql(f"SHOW TABLES IN {_quote(database)}")
        .where(~F.col("isTemporary"))
        .select(F.col("tableName").alias("table_name"))
    )
