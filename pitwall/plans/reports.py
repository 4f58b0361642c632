"""Result, qualifying and pit-stop reports.

Copies of a delivery are identical rows, so each report first keeps one row per
key and then aggregates; dimension lookups are inner joins without hints (see
``marts`` for how Spark chooses between broadcast and shuffle joins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_time_ms
from pitwall.operators.dedupe import deduplicate
from pitwall.operators.ranking import rank_within
from pitwall.operators.running import previous_in_order, running_total
from pitwall.plans.tables import RacingTables, without_audit
from pitwall.session import ensure_checkpoint_dir


def _distinct_results(results: DataFrame, *columns: str) -> DataFrame:
    """One row per result with the columns a report needs, so that only those are read and shuffled."""
    return deduplicate(results.select("result_id", *columns), ["result_id"])


def grid_to_finish(results: DataFrame) -> DataFrame:
    """Places gained (negative when lost) from grid to finish for classified results.

    Grid 0 is a pit-lane start and is left out.
    """
    return (
        _distinct_results(results, "race_id", "driver_id", "grid", "position")
        .where((F.col("grid") > 0) & F.col("position").isNotNull())
        .select("result_id", "race_id", "driver_id", "grid", "position",
                (F.col("grid") - F.col("position")).alias("places_gained"))
    )


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Each entry's best time over the three sessions, in milliseconds, and how many it set."""
    q = deduplicate(without_audit(qualifying), ["qualify_id"])
    times = [lap_time_ms(c) for c in ("q1", "q2", "q3")]
    sessions = sum((t.isNotNull().cast("int") for t in times[1:]), times[0].isNotNull().cast("int"))
    return q.select("qualify_id", "race_id", "driver_id", "position",
                    F.least(*times).alias("best_ms"), sessions.cast("int").alias("sessions"))


def race_winners(results: DataFrame, races: DataFrame, drivers: DataFrame,
                 constructors: DataFrame) -> DataFrame:
    """The winner of every race with its season, name, driver and team names and points."""
    winners = _distinct_results(results, "race_id", "driver_id", "constructor_id", "points", "position").where(F.col("position") == 1).select(
        "race_id", "driver_id", "constructor_id", "points")
    return (
        winners.join(races.select("race_id", "race_year", F.col("name").alias("race_name")), "race_id")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id")
        .select("race_id", "driver_id", "race_year", "race_name", "driver_name", "team", "points")
    )


def _results_with_season(results: DataFrame, races: DataFrame, *columns: str) -> DataFrame:
    return _distinct_results(results, "race_id", *columns).join(races.select("race_id", "race_year"), "race_id")


def team_switches(results: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers who raced for two or more teams within a season, with their starts."""
    return (
        _results_with_season(results, races, "driver_id", "constructor_id")
        .groupBy("race_year", "driver_id")
        .agg(F.countDistinct("constructor_id").alias("teams"),
             F.count("result_id").alias("starts"))
        .where(F.col("teams") >= 2)
    )


def retirement_rates(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season: starters, how many were classified, how many retired, and the classified share."""
    return (
        _results_with_season(results, races, "position", "position_text")
        .groupBy("race_year")
        .agg(F.count(F.lit(1)).alias("starts"),
             F.count("position").alias("classified"),
             F.count_if(F.col("position_text") == "R").alias("retired"))
        .withColumn("classified_share", F.col("classified") / F.col("starts"))
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: stops made and total, shortest and longest stop time."""
    stops = deduplicate(without_audit(pit_stops), ["race_id", "driver_id", "stop"])
    # After deduplication each stop value appears once per (race, driver), so counting
    # them is a plain partial aggregate rather than a distinct aggregate.
    return stops.groupBy("race_id", "driver_id").agg(
        F.count("stop").alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.min("milliseconds").alias("shortest_ms"),
        F.max("milliseconds").alias("longest_ms"),
    )


def pit_crew_ranking(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Teams ranked per season by mean pit-stop time (fastest first, ties share a rank).

    A stop takes the team of the result with the same race and driver; a stop that
    matches several distinct results counts once per match.
    """
    stops = (
        deduplicate(without_audit(pit_stops), ["race_id", "driver_id", "stop"])
        .where(F.col("milliseconds").isNotNull())
        .select("race_id", "driver_id", "milliseconds")
    )
    teams = (
        _distinct_results(results, "race_id", "driver_id", "constructor_id")
        .where(F.col("constructor_id").isNotNull())
        .select("race_id", "driver_id", "constructor_id")
    )
    per_team = (
        stops.join(teams, ["race_id", "driver_id"])
        .join(races.select("race_id", "race_year"), "race_id")
        .groupBy("race_year", "constructor_id")
        .agg(F.count(F.lit(1)).alias("stops"),
             F.avg("milliseconds").alias("avg_ms"),
             F.min("milliseconds").alias("best_ms"))
    )
    return rank_within(per_team, ["race_year"], [F.asc("avg_ms")])


def orphan_key_report(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results with a missing race, circuit, driver or team reference, and which are missing.

    A reference is missing when its id is NULL or matches no row; the circuit is
    checked only when the race exists.  These are the rows the reporting join drops.
    """
    r = _distinct_results(results, "race_id", "driver_id", "constructor_id")
    ra = races.select("race_id", "circuit_id", F.lit(True).alias("__race"))
    c = circuits.select("circuit_id", F.lit(True).alias("__circuit"))
    d = drivers.select("driver_id", F.lit(True).alias("__driver"))
    t = constructors.select("constructor_id", F.lit(True).alias("__team"))
    joined = (
        r.join(ra, "race_id", "left")
        .join(c, "circuit_id", "left")
        .join(d, "driver_id", "left")
        .join(t, "constructor_id", "left")
    )
    race_missing = F.col("__race").isNull()
    circuit_missing = ~race_missing & F.col("__circuit").isNull()
    missing = F.concat_ws(
        ",",
        F.when(race_missing, F.lit("race")),
        F.when(circuit_missing, F.lit("circuit")),
        F.when(F.col("__driver").isNull(), F.lit("driver")),
        F.when(F.col("__team").isNull(), F.lit("constructor")),
    )
    return (
        joined.select("result_id", "race_id", "driver_id", "constructor_id", missing.alias("missing"))
        .where(F.col("missing") != "")
    )


def qualifying_to_finish(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: classified races with a qualifying entry, and mean places gained.

    Each distinct result with a position meets the distinct qualifying entries of the
    same race and driver; ``places_gained`` is qualifying position minus finishing
    position (negative when places were lost).  A result matching several entries
    counts once per match.
    """
    q = (deduplicate(without_audit(qualifying), ["qualify_id"])
         .select("race_id", "driver_id", F.col("position").alias("qualifying_position")))
    r = (_distinct_results(results, "race_id", "driver_id", "position").where(F.col("position").isNotNull())
         .select("race_id", "driver_id", "position"))
    gained = F.col("qualifying_position") - F.col("position")
    return (
        r.join(q, ["race_id", "driver_id"])
        .join(races.select("race_id", "race_year"), "race_id")
        .groupBy("race_year", "driver_id")
        .agg(F.count(F.lit(1)).alias("races"), F.avg(gained).alias("avg_places_gained"))
    )


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team id: starts, retirements (position text 'R') and the retired share."""
    return (
        _results_with_season(results, races, "constructor_id", "position_text")
        .where(F.col("constructor_id").isNotNull())
        .groupBy("race_year", "constructor_id")
        .agg(F.count(F.lit(1)).alias("starts"),
             F.count_if(F.col("position_text") == "R").alias("retired"))
        .withColumn("retired_share", F.col("retired") / F.col("starts"))
    )


def head_to_head_teammates(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and pair of teammates, how often each finished ahead of the other.

    Teammates have a classified finish for the same team in the same race; each pair has a
    row from either side.  Pairs form only within one team's cars in one race.
    """
    # A driver's best finish does not change with copies.
    finishes = (
        results.where(F.col("constructor_id").isNotNull() & F.col("position").isNotNull())
        .groupBy("race_id", "constructor_id", "driver_id").agg(F.min("position").alias("finish"))
    )
    mates = finishes.select("race_id", "constructor_id", F.col("driver_id").alias("teammate_id"),
                            F.col("finish").alias("teammate_finish"))
    return (
        finishes.join(mates, ["race_id", "constructor_id"])
        .where(F.col("driver_id") != F.col("teammate_id"))
        .join(races.select("race_id", "race_year"), "race_id")
        .groupBy("race_year", "constructor_id", "driver_id", "teammate_id")
        .agg(F.count(F.lit(1)).alias("races"),
             F.count_if(F.col("finish") < F.col("teammate_finish")).alias("ahead"),
             F.count_if(F.col("finish") > F.col("teammate_finish")).alias("behind"))
    )


def race_data_completeness(races: DataFrame, results: DataFrame, qualifying: DataFrame, pit_stops: DataFrame,
                           lap_times: DataFrame) -> DataFrame:
    """Per race, how many rows each dataset holds and which datasets are missing.

    A dataset is missing when it has rows for another race of the same season but none for
    this one.  ``laps_driven`` (from results) and ``laps_recorded`` (lap times) agree where
    the lap data is complete.
    """
    def per_race(rows: DataFrame, name: str, *more) -> DataFrame:
        return rows.distinct().groupBy("race_id").agg(F.count(F.lit(1)).alias(name), *more)

    datasets = {"results": "entries", "qualifying": "qualified", "pit_stops": "stops", "lap_times": "laps_recorded"}
    ensure_checkpoint_dir(races.sparkSession)
    # One row per race, kept because both the seasons and the races are read from it.
    counts = (
        races.select("race_id", "race_year")
        .join(per_race(results.select("result_id", "race_id", "laps"), "entries",
                       F.sum(F.col("laps").cast("bigint")).alias("laps_driven")), "race_id", "left")
        .join(per_race(qualifying.select("qualify_id", "race_id"), "qualified"), "race_id", "left")
        .join(per_race(pit_stops.select("race_id", "driver_id", "stop"), "stops"), "race_id", "left")
        .join(per_race(lap_times.select("race_id", "driver_id", "lap"), "laps_recorded"), "race_id", "left")
        .fillna(0)
        .checkpoint()
    )
    delivered = counts.groupBy("race_year").agg(
        *[F.max(F.col(n) > 0).alias(f"season_{n}") for n in datasets.values()])
    missing = F.concat_ws(",", *[F.when((F.col(n) == 0) & F.col(f"season_{n}"), F.lit(dataset))
                                 for dataset, n in datasets.items()])
    return counts.join(delivered, "race_year").select(
        "race_id", "race_year", "entries", "qualified", "stops", "laps_driven", "laps_recorded",
        missing.alias("missing"))


def driver_team_history(results: DataFrame, raw_races: DataFrame) -> DataFrame:
    """Each unbroken spell of a driver with a team, in order of race date, race id and result id.

    Seasons off do not end a spell; a result for another team does.  One driver may hold a
    large share of all results, so results are numbered and compared in pieces
    (``running_total``, ``previous_in_order``), never one driver in one task.
    """
    entries = (
        _distinct_results(results, "race_id", "driver_id", "constructor_id")
        .where(F.col("constructor_id").isNotNull())
        .join(raw_races.select(F.col("raceId").alias("race_id"), F.col("date").alias("race_date")), "race_id")
        .withColumn("one", F.lit(1).cast("bigint"))
    )
    numbered = running_total(entries, ["driver_id"], ["race_date", "race_id", "result_id"], "one", "n")
    compared = previous_in_order(numbered, ["driver_id"], "n", "constructor_id", "previous_team").withColumn(
        "starts_spell", (~F.col("constructor_id").eqNullSafe(F.col("previous_team"))).cast("bigint"))
    return (
        running_total(compared, ["driver_id"], ["n"], "starts_spell", "spell")
        .groupBy("driver_id", F.col("spell").cast("int").alias("spell"), "constructor_id")
        .agg(F.min("race_date").alias("first_race"), F.max("race_date").alias("last_race"),
             F.countDistinct("race_id").alias("races"))
        .select("driver_id", "spell", "constructor_id", "first_race", "last_race", "races")
    )


# Jobs over raw data under a root folder.

def grid_to_finish_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Places gained or lost from grid to finish."""
    return grid_to_finish(RacingTables(spark, raw_root).results())


def qualifying_best_times_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Best qualifying time per entry."""
    return qualifying_best_times(RacingTables(spark, raw_root).qualifying())


def race_winners_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """The winner of every race."""
    t = RacingTables(spark, raw_root)
    return race_winners(t.results(), t.races(), t.drivers(), t.constructors())


def team_switches_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers with two or more teams in a season."""
    t = RacingTables(spark, raw_root)
    return team_switches(t.results(), t.races())


def retirement_rates_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Classified and retired starters per season."""
    t = RacingTables(spark, raw_root)
    return retirement_rates(t.results(), t.races())


def pit_stop_summary_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stops and stop times per race and driver."""
    return pit_stop_summary(RacingTables(spark, raw_root).pit_stops())


def pit_crew_ranking_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Teams ranked per season by mean pit-stop time."""
    t = RacingTables(spark, raw_root)
    return pit_crew_ranking(t.pit_stops(), t.results(), t.races())


def orphan_key_report_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Results with missing references."""
    t = RacingTables(spark, raw_root)
    return orphan_key_report(t.results(), t.races(), t.circuits(), t.drivers(), t.constructors())


def qualifying_to_finish_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Mean places gained from qualifying to finish per season and driver."""
    t = RacingTables(spark, raw_root)
    return qualifying_to_finish(t.qualifying(), t.results(), t.races())


def constructor_reliability_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Retirements and their share per season and team."""
    t = RacingTables(spark, raw_root)
    return constructor_reliability(t.results(), t.races())


def head_to_head_teammates_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """How often each driver finished ahead of each teammate, per season and team."""
    t = RacingTables(spark, raw_root)
    return head_to_head_teammates(t.results(), t.races())


def race_data_completeness_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows per race and dataset, and the datasets missing for a race."""
    t = RacingTables(spark, raw_root)
    return race_data_completeness(t.races(), t.results(), t.qualifying(), t.pit_stops(), t.lap_times())


def driver_team_history_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every driver's spells with teams."""
    t = RacingTables(spark, raw_root)
    return driver_team_history(t.results(), t.raw("races"))
