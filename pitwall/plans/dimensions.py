"""The reporting model: one fact table of results and four dimensions around it.

Each dimension has an unknown member, so every result finds exactly one row in each and no
join of the model loses or repeats results.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.tables import RacingTables, without_audit
from pitwall.session import audit_time, run_started_at
from pitwall.sources.catalog import Layers, overwrite_table

#: The key of the unknown member of every dimension.
UNKNOWN = -1
DIMENSIONS = {"races": "race_id", "circuits": "circuit_id", "drivers": "driver_id", "constructors": "constructor_id"}


def dimension(rows: DataFrame, key: str) -> DataFrame:
    """All rows of a processed table and an unknown member, whose other columns are NULL."""
    unknown = rows.sparkSession.range(1).select(*[
        F.lit(UNKNOWN if c == key else None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns])
    return rows.unionByName(unknown)


def result_facts(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
                 at: datetime | Column | None = None) -> DataFrame:
    """One row per result with a key into each dimension; references that lead nowhere become unknown."""
    def known(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(key, F.col(key).alias(f"known_{key}"))

    def or_unknown(key: str) -> Column:
        return F.coalesce(f"known_{key}", F.lit(UNKNOWN).cast("bigint")).alias(key)

    placed = races.select("race_id", F.col("race_id").alias("known_race_id"), "race_year", "circuit_id").join(known(circuits, "circuit_id"), "circuit_id", "left").drop("circuit_id")
    distinct = results.select("result_id", "race_id", "driver_id", "constructor_id", "grid", "position", "points", "laps").distinct()
    return (distinct.join(placed, "race_id", "left").join(known(drivers, "driver_id"), "driver_id", "left")
            .join(known(constructors, "constructor_id"), "constructor_id", "left")
            .select("result_id", or_unknown("race_id"), or_unknown("circuit_id"), or_unknown("driver_id"), or_unknown("constructor_id"),
                    "race_year", "grid", "position", "points", "laps", audit_time(at).alias("created_date")))


def write_model(tables: RacingTables, layers: Layers) -> DataFrame:
    """Write the four dimensions and the fact table, replacing those there are; returns the facts."""
    at = run_started_at()
    for name, key in DIMENSIONS.items():
        overwrite_table(dimension(without_audit(tables.processed(name)), key), layers.table("presentation", f"dim_{name}"))
    facts = result_facts(tables.results(), tables.races(), tables.circuits(), tables.drivers(), tables.constructors(), at)
    return overwrite_table(facts, layers.table("presentation", "fact_results"))


def dimensional_model_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """The reporting model written to new layer databases; returns its fact table."""
    return write_model(RacingTables(spark, raw_root), Layers.fresh(spark, "dimensional-model").create(spark))
