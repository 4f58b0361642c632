"""Single-step reports: each applies one step of the pipeline to the processed tables.

The ingestion, reporting and analysis jobs are chains of projections, filters,
joins, aggregates, windows, sorts and scalar functions.  Each report here runs one
of those steps on its own, with the same expressions the jobs use, so a step can be
inspected and checked in isolation on real tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import (
    add_audit_column,
    display_name,
    position_score,
    race_start_timestamp,
    text_or_null,
)
from pitwall.operators.ranking import top_k_with_ties
from pitwall.plans import analysis, marts
from pitwall.plans.layers import raw_table
from pitwall.plans.tables import RacingTables, without_audit
from pitwall.session import run_started_at, scratch_path
from pitwall.sources.catalog import Layers, overwrite_table
from pitwall.sources.files import parquet_scan, write_parquet
from pitwall.sources.specs import SPECS

# Raw result columns and their processed names, statusId included.
RESULT_RENAMES = {
    "resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
    "constructorId": "constructor_id", "positionText": "position_text",
    "positionOrder": "position_order", "fastestLap": "fastest_lap",
    "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed",
    "statusId": "status_id",
}


def _tables(spark: SparkSession, raw_root: str) -> RacingTables:
    return RacingTables(spark, raw_root)


def _reporting_rows(t: RacingTables) -> DataFrame:
    return marts.race_results(t.results(), t.races(), t.circuits(), t.drivers(),
                              t.constructors()).drop("created_date")


def _scored(t: RacingTables) -> DataFrame:
    return marts.calculated_race_results(t.results(), t.drivers(), t.constructors(), t.races())


# Projections.

def select_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw circuits with only the columns ingestion keeps, in order."""
    return _tables(spark, raw_root).raw("circuits").select(
        "circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt")


def select_alias(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw races projected and renamed in one step."""
    return _tables(spark, raw_root).raw("races").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("round"),
        F.col("circuitId").alias("circuit_id"), F.col("name"))


def rename_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw results with camel-case names renamed to snake case in place."""
    return _tables(spark, raw_root).raw("results").withColumnsRenamed(RESULT_RENAMES)


def drop_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw drivers without the url column."""
    return _tables(spark, raw_root).raw("drivers").drop("url")


def derive_column(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw drivers with the display name appended."""
    raw = _tables(spark, raw_root).raw("drivers")
    return raw.withColumns({"name": display_name(text_or_null("forename"), text_or_null("surname"))})


# Filters.

def filter_equals(spark: SparkSession, raw_root: str, year: int = 2020) -> DataFrame:
    """One season of the team standings, from a SQL-string predicate."""
    standings = marts.constructor_standings(_reporting_rows(_tables(spark, raw_root)))
    return standings.where(f"race_year = {int(year)}")


def filter_conjunction(spark: SparkSession, raw_root: str, year: int = 2020,
                       race_name: str = "Lumeria Grand Prix") -> DataFrame:
    """Reporting rows of one season and one race name (case-sensitive), both together."""
    rows = _reporting_rows(_tables(spark, raw_root))
    return rows.where((F.col("race_year") == year) & (F.col("race_name") == race_name))


def filter_at_most(spark: SparkSession, raw_root: str, cutoff: int = 10) -> DataFrame:
    """Processed results placed ``cutoff`` or better; NULL positions drop out."""
    return without_audit(_tables(spark, raw_root).results()).where(F.col("position") <= cutoff)


def filter_between(spark: SparkSession, raw_root: str, first: int = 2011, last: int = 2020) -> DataFrame:
    """Scored results of the seasons ``first`` to ``last``, both included."""
    return _scored(_tables(spark, raw_root)).where(F.col("race_year").between(first, last))


# Joins.

def join_inner(spark: SparkSession, raw_root: str) -> DataFrame:
    """Races with their circuit's location; races at unknown circuits drop out."""
    t = _tables(spark, raw_root)
    return (
        t.races().select("race_id", "race_year", "circuit_id", "name")
        .join(t.circuits().select("circuit_id", "location"), "circuit_id", "inner")
        .select("race_id", "race_year", "name", "circuit_id", "location")
    )


def join_star(spark: SparkSession, raw_root: str) -> DataFrame:
    """Results joined to races, circuits, drivers and teams: the reporting rows."""
    return _reporting_rows(_tables(spark, raw_root))


def join_star_sql(spark: SparkSession, raw_root: str) -> DataFrame:
    """The scored top-ten results, with the star join stated in SQL over the processed tables."""
    t = _tables(spark, raw_root)
    return spark.sql("""
        WITH finishes AS (SELECT * FROM {results} WHERE position BETWEEN 1 AND {last}),
             cars AS (SELECT constructor_id, name AS team_name FROM {constructors}),
             people AS (SELECT driver_id, name AS driver_name FROM {drivers})
        SELECT race_year, team_name, driver_name, position, finishes.points, {last} + 1 - position AS calculated_points
        FROM finishes NATURAL JOIN cars NATURAL JOIN people JOIN {races} AS held USING (race_id)""",
                     results=without_audit(t.results()), constructors=t.constructors(), drivers=t.drivers(), races=t.races(), last=10)


def join_semi_in(spark: SparkSession, raw_root: str, k: int = 10) -> DataFrame:
    """Scored results of the drivers ranked ``k`` or better; the semi join never multiplies rows."""
    scored = _scored(_tables(spark, raw_root))
    ranked = analysis.ranked(
        analysis.dominance(scored, "driver_name", analysis.DRIVER_MINIMUM, sort=False), "driver_rank")
    leaders = top_k_with_ties(ranked, "driver_rank", k).select("driver_name")
    return scored.join(leaders, "driver_name", "left_semi").select(*scored.columns)


# Aggregates.

def agg_sum(spark: SparkSession, raw_root: str) -> DataFrame:
    """Points per season and driver name, summed as DOUBLE."""
    rows = _reporting_rows(_tables(spark, raw_root))
    return rows.groupBy("race_year", "driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"))


def agg_count_if(spark: SparkSession, raw_root: str) -> DataFrame:
    """Wins per season and team: rows with position 1, zero when none."""
    rows = _reporting_rows(_tables(spark, raw_root))
    return rows.groupBy("race_year", "team").agg(F.count_if(F.col("position") == 1).alias("wins"))


def agg_count(spark: SparkSession, raw_root: str) -> DataFrame:
    """Scored finishes per driver name."""
    return _scored(_tables(spark, raw_root)).groupBy("driver_name").agg(
        F.count(F.lit(1)).alias("total_races"))


def agg_avg(spark: SparkSession, raw_root: str) -> DataFrame:
    """Mean uniform score per driver name, as DOUBLE and unrounded."""
    return _scored(_tables(spark, raw_root)).groupBy("driver_name").agg(
        F.avg("calculated_points").alias("avg_points"))


def agg_multi_key(spark: SparkSession, raw_root: str) -> DataFrame:
    """Points and wins per season, driver name, nationality and team in one pass."""
    rows = _reporting_rows(_tables(spark, raw_root))
    return rows.groupBy(*marts.DRIVER_KEYS).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"))


def agg_having(spark: SparkSession, raw_root: str, minimum: int = analysis.TEAM_MINIMUM) -> DataFrame:
    """Teams with at least ``minimum`` scored finishes."""
    return (
        _scored(_tables(spark, raw_root)).groupBy("team_name")
        .agg(F.count(F.lit(1)).alias("total_races"))
        .where(F.col("total_races") >= minimum)
    )


# Ranking and ordering.

def top_k_with_ties_job(spark: SparkSession, raw_root: str, k: int = 10) -> DataFrame:
    """Driver names ranked ``k`` or better all-time, ties at the boundary included."""
    scored = _scored(_tables(spark, raw_root))
    ranked = analysis.ranked(
        analysis.dominance(scored, "driver_name", analysis.DRIVER_MINIMUM, sort=False), "driver_rank")
    return top_k_with_ties(ranked, "driver_rank", k).select("driver_name", "driver_rank")


def rank_partitioned(spark: SparkSession, raw_root: str) -> DataFrame:
    """Driver standings ranked within each season by points, then wins; ties share a rank."""
    return marts.driver_standings(_reporting_rows(_tables(spark, raw_root)))


def rank_over_aggregate(spark: SparkSession, raw_root: str) -> DataFrame:
    """All-time dominant teams ranked by average score after the minimum is applied."""
    scored = _scored(_tables(spark, raw_root))
    return analysis.ranked(
        analysis.dominance(scored, "team_name", analysis.TEAM_MINIMUM, sort=False), "team_rank")


# Scalar functions.

def fn_concat(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers' forename and surname joined by one space; NULL when either is missing."""
    raw = _tables(spark, raw_root).raw("drivers")
    f, s = text_or_null("forename"), text_or_null("surname")
    return raw.select(F.col("driverId").alias("driver_id"), f.alias("forename"), s.alias("surname"),
                      display_name(f, s).alias("name"))


def fn_to_timestamp(spark: SparkSession, raw_root: str) -> DataFrame:
    """Races' date and start time read together; NULL for a missing or bad clock time."""
    raw = _tables(spark, raw_root).raw("races")
    return raw.select(F.col("raceId").alias("race_id"), "date", text_or_null("time").alias("time"),
                      race_start_timestamp("date", text_or_null("time")).alias("race_timestamp"))


def fn_current_timestamp(spark: SparkSession, raw_root: str) -> DataFrame:
    """How many processed results rows there are and how many distinct audit times they carry."""
    results = _tables(spark, raw_root).results()
    return results.agg(F.count(F.lit(1)).alias("rows"),
                       F.countDistinct("ingestion_date").alias("distinct_times"))


def fn_when(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each distinct result's win flag: true for first place, NULL otherwise (no else branch)."""
    results = without_audit(_tables(spark, raw_root).results()).distinct()
    return results.select("result_id", "position", F.when(F.col("position") == 1, True).alias("is_win"))


def fn_position_score(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each distinct top-ten result's uniform score, 10 for first down to 1 for tenth."""
    results = without_audit(_tables(spark, raw_root).results()).distinct()
    return results.where(F.col("position") <= 10).select(
        "result_id", "position", position_score("position").alias("calculated_points"))


def audit_stamp(spark: SparkSession, raw_root: str) -> DataFrame:
    """Circuits in processed form, stamped by the audit function with one run time."""
    circuits = without_audit(_tables(spark, raw_root).circuits())
    return circuits.transform(add_audit_column, run_started_at())


# Table writes.

def table_overwrite(spark: SparkSession, raw_root: str) -> DataFrame:
    """The processed results table written twice with full overwrites; the second replaces the first."""
    layers = Layers.fresh(spark, "overwrite").create(spark)
    name = layers.table("processed", "results")
    results = _tables(spark, raw_root).results()
    overwrite_table(results, name)
    return without_audit(overwrite_table(results, name))


def table_overwrite_partitioned(spark: SparkSession, raw_root: str) -> DataFrame:
    """The processed races table written twice, one folder per season; the season comes last."""
    layers = Layers.fresh(spark, "overwrite-partitioned").create(spark)
    name = layers.table("processed", "races")
    races = _tables(spark, raw_root).races()
    overwrite_table(races, name, partition_by=SPECS["races"].partition_by)
    return without_audit(overwrite_table(races, name, partition_by=SPECS["races"].partition_by))


def table_scan(spark: SparkSession, raw_root: str) -> DataFrame:
    """All of the raw results table, read by name through SQL after defining it over its files."""
    layers = Layers.fresh(spark, "table-scan")
    raw_table(spark, raw_root, SPECS["results"], layers)
    return spark.sql(f"SELECT * FROM {layers.table('raw', 'results')}")


def parquet_sink(spark: SparkSession, raw_root: str) -> DataFrame:
    """Processed results (without audit time) written as an unpartitioned Parquet folder and read back."""
    path = scratch_path(spark, "results-parquet")
    write_parquet(without_audit(_tables(spark, raw_root).results()), path)
    return parquet_scan(spark, path)
