"""Reporting tables: wide race results, season standings and scored results.

Joins are written fact first with no hints.  Spark broadcasts a dimension only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at
run time by adaptive execution) and falls back to a sort-merge join otherwise, so a
dimension that grows is never forced into memory.  Circuits, drivers and teams are
small and fixed; races grow with the data and switch to a shuffle join when large.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators.dedupe import deduplicate
from pitwall.operators.ranking import rank_within
from pitwall.operators.running import running_total
from pitwall.plans.tables import RacingTables, without_audit
from pitwall.session import audit_time, unique_name
from pitwall.sources.catalog import Layers, create_table_as_select, overwrite_table, temp_view

RACE_RESULTS_COLUMNS = [
    "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position",
    "created_date",
]

DRIVER_KEYS = ["race_year", "driver_name", "driver_nationality", "team"]
TEAM_KEYS = ["race_year", "team"]


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, at: datetime | Column | None = None) -> DataFrame:
    """One wide row per result whose race, circuit, driver and team all exist.

    Inner joins drop rows with a missing or NULL reference; repeated results repeat.
    No ids are carried.  ``created_date`` is one run time on every row.
    """
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position")
    ra = races.select("race_id", "circuit_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"))
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"))
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (
        r.join(ra, "race_id")
        .join(c, "circuit_id")
        .join(d, "driver_id")
        .join(t, "constructor_id")
    )
    return joined.withColumn("created_date", audit_time(at)).select(*RACE_RESULTS_COLUMNS)


def calculated_race_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                            races: DataFrame, cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes with the awarded points and a uniform score.

    The score is ``cutoff + 1 - position`` (10 for a win down to 1 for tenth).
    Circuits take no part, so a race at an unknown circuit stays.  The position
    filter is applied to results before the joins.
    """
    r = results.where(F.col("position") <= cutoff).select(
        "race_id", "driver_id", "constructor_id", "position", "points")
    joined = (
        r.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
    )
    return joined.select(
        "race_year", "team_name", "driver_name", "position", "points",
        position_score("position", cutoff).alias("calculated_points"),
    )


def standings(race_results_df: DataFrame, keys: list[str]) -> DataFrame:
    """Season standings over ``keys`` (the first key is the season).

    ``total_points`` sums points as DOUBLE; ``wins`` counts first places; ``rank`` is
    within the season by points, then wins, both descending.  The aggregate runs
    partial-then-final, so the rank window sees one row per season and entity.
    """
    agg = race_results_df.groupBy(*keys).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return rank_within(agg, [keys[0]], [F.desc("total_points"), F.desc("wins")])


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season, driver name, nationality and team: points, wins and rank.

    A driver who changed team mid-season has one row per team; namesakes merge.
    """
    return standings(race_results_df, DRIVER_KEYS).select(
        *DRIVER_KEYS, "total_points", "wins", "rank")


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season and team name: points, wins and rank."""
    return standings(race_results_df, TEAM_KEYS).select(*TEAM_KEYS, "total_points", "wins", "rank")


def race_classification(race_results_df: DataFrame, year: int, race_name: str) -> DataFrame:
    """One race's rows (every race of that name in the season), best points first."""
    return (
        race_results_df.where((F.col("race_year") == year) & (F.col("race_name") == race_name))
        .orderBy(F.desc("points"))
    )


def season_standings(standings_df: DataFrame, year: int) -> DataFrame:
    """One season of a standings table; ranks are those computed within the season."""
    return standings_df.where(F.col("race_year") == year)


def champions(standings_df: DataFrame) -> DataFrame:
    """The rank-one rows of a standings table; a full tie gives several rows."""
    return standings_df.where(F.col("rank") == 1).drop("rank")


def standings_points_check(driver_standings_df: DataFrame, team_standings_df: DataFrame,
                           tolerance: float = 1e-6) -> DataFrame:
    """Per season, whether driver and team standings distribute the same total points."""
    d = driver_standings_df.groupBy("race_year").agg(F.sum("total_points").alias("driver_points"))
    t = team_standings_df.groupBy("race_year").agg(F.sum("total_points").alias("team_points"))
    both = d.join(t, "race_year", "full_outer")
    diff = F.abs(F.col("driver_points") - F.col("team_points"))
    scale = F.greatest(F.abs("driver_points"), F.abs("team_points"), F.lit(1e-300))
    matches = F.coalesce(
        (F.col("driver_points") == F.col("team_points")) | (diff <= F.lit(tolerance) * scale),
        F.lit(False),
    )
    return both.select("race_year", "driver_points", "team_points", matches.alias("matches"))


def driver_career_summary(race_results_df: DataFrame) -> DataFrame:
    """Career totals per driver name: seasons, starts, wins, podiums, points, first and last season."""
    pos = F.col("position")
    return race_results_df.groupBy("driver_name").agg(
        F.countDistinct("race_year").alias("seasons"),
        F.count(F.lit(1)).alias("starts"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos.between(1, 3)).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )


def distinct_drivers_per_season_approx(race_results_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per season, an estimate of the distinct driver names (HyperLogLog++) and the exact starts.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well inside 5%.
    """
    return race_results_df.groupBy("race_year").agg(
        F.approx_count_distinct("driver_name", rsd).cast("bigint").alias("drivers_approx"),
        F.count(F.lit(1)).alias("starts"),
    )


# Jobs over raw data under a root folder.

def _race_results_of(tables: RacingTables, at=None) -> DataFrame:
    return race_results(tables.results(), tables.races(), tables.circuits(), tables.drivers(),
                        tables.constructors(), at)


def _scored_of(tables: RacingTables) -> DataFrame:
    return calculated_race_results(tables.results(), tables.drivers(), tables.constructors(),
                                   tables.races())


def race_results_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build and write the presentation race_results table (full overwrite)."""
    layers = Layers.fresh(spark, "race-results").create(spark)
    df = _race_results_of(RacingTables(spark, raw_root))
    return overwrite_table(df, layers.table("presentation", "race_results"))


def driver_standings_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build and write the presentation driver_standings table (full overwrite)."""
    layers = Layers.fresh(spark, "driver-standings").create(spark)
    df = driver_standings(_race_results_of(RacingTables(spark, raw_root)))
    return overwrite_table(df, layers.table("presentation", "driver_standings"))


def constructor_standings_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build and write the presentation constructor_standings table (full overwrite)."""
    layers = Layers.fresh(spark, "constructor-standings").create(spark)
    df = constructor_standings(_race_results_of(RacingTables(spark, raw_root)))
    return overwrite_table(df, layers.table("presentation", "constructor_standings"))


def calculated_race_results_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build and write the presentation calculated_race_results table, replacing it on rerun."""
    layers = Layers.fresh(spark, "calculated-race-results").create(spark)
    df = _scored_of(RacingTables(spark, raw_root))
    return overwrite_table(df, layers.table("presentation", "calculated_race_results"))


def race_classification_job(spark: SparkSession, raw_root: str, year: int = 2020,
                            race_name: str = "Lumeria Grand Prix") -> DataFrame:
    """One race's classification from the reporting rows, best points first."""
    return race_classification(_race_results_of(RacingTables(spark, raw_root)), year, race_name)


def season_standings_job(spark: SparkSession, raw_root: str, year: int = 2020) -> DataFrame:
    """One season of the driver standings (2020 by default)."""
    rr = _race_results_of(RacingTables(spark, raw_root))
    return season_standings(driver_standings(rr), year)


def season_champions_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each season's drivers' champion rows."""
    return champions(driver_standings(_race_results_of(RacingTables(spark, raw_root))))


def constructor_champions_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each season's constructors' champion rows."""
    return champions(constructor_standings(_race_results_of(RacingTables(spark, raw_root))))


def standings_points_check_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per season, whether driver and team standings agree on total points."""
    rr = _race_results_of(RacingTables(spark, raw_root))
    return standings_points_check(driver_standings(rr), constructor_standings(rr))


def driver_career_summary_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Career totals per driver name."""
    return driver_career_summary(_race_results_of(RacingTables(spark, raw_root)))


def distinct_drivers_per_season_approx_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate distinct drivers and exact starts per season."""
    return distinct_drivers_per_season_approx(_race_results_of(RacingTables(spark, raw_root)))


def championship_progression(results: DataFrame, raw_races: DataFrame) -> DataFrame:
    """Each driver's points race by race through a season, with the running total.

    One row per season, race and driver id over distinct results whose race exists;
    races are taken in date order (race id breaks ties).  Races per season grow with
    the data and one driver enters almost all of them, so the running total is a
    distributed prefix sum (``running_total``) rather than one window per driver and
    season.
    """
    per_race = (
        deduplicate(without_audit(results), ["result_id"])
        .groupBy("race_id", "driver_id")
        .agg(F.sum(F.col("points").cast("double")).alias("points"))
        .join(raw_races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                               F.col("date").alias("race_date")), "race_id")
    )
    totals = running_total(per_race, ["race_year", "driver_id"], ["race_date", "race_id"],
                           "points", "cumulative_points")
    return totals.select("race_year", "race_id", "race_date", "driver_id", "points",
                         "cumulative_points")


def championship_progression_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Race-by-race points and running totals per driver and season."""
    t = RacingTables(spark, raw_root)
    return championship_progression(t.results(), t.raw("races"))


def scored_results_table(spark: SparkSession, tables: RacingTables, layers: Layers) -> DataFrame:
    """Materialise the scored results with SQL, from a view over the processed layer."""
    stored = {name: overwrite_table(tables.processed(name), layers.table("processed", name))
              for name in ("results", "drivers", "constructors", "races")}
    view = unique_name("scored_results")
    temp_view(calculated_race_results(**stored), view)
    return create_table_as_select(spark, layers.table("presentation", "calculated_race_results"), f"SELECT * FROM {view}")


def create_table_as_select_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """The scored results written by SQL CREATE TABLE AS over new processed tables."""
    layers = Layers.fresh(spark, "scored-sql").create(spark)
    return scored_results_table(spark, RacingTables(spark, raw_root), layers)
