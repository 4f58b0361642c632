"""Lap-time reports over the largest table.

Lap rows arrive with whole (race, driver) lap sets repeated, and one driver holds
about a tenth of all laps.  The reports are built so that neither matters:

* Copies are removed by a grouping on (race, driver, lap) whose partial step runs
  before the shuffle, so a group of copies, however large, leaves each task as one
  row.
* Per-race and per-circuit bests are aggregates (partial, then final) over the raw
  laps, since copies do not change a minimum; only the winning laps are
  deduplicated, and no window runs over a race's or a circuit's laps.
* Season figures are built from per-(race, driver) partial results, never from raw
  laps.
* Windows run over one driver's laps in one race, or over the cars on one lap of a race;
  neither grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.tables import RacingTables, without_audit

LAP_KEY = ["race_id", "driver_id", "lap"]


def distinct_laps(lap_times: DataFrame, columns: list[str]) -> DataFrame:
    """Lap rows with repeats removed: one row per (race, driver, lap), with ``columns``.

    Copies are identical rows, so a ``distinct`` over the key and the needed columns
    keeps one row per key.  It runs as a hash aggregate whose partial step removes
    copies inside each task before anything is shuffled, and two reports branches
    built on the same columns share one exchange.
    """
    return without_audit(lap_times).select(*LAP_KEY, *columns).distinct()


def laps_by_race(lap_times: DataFrame) -> DataFrame:
    """Each lap's milliseconds with repeats removed, all laps of a race in one task.

    The set drops copies before the shuffle, and the laps are shuffled once for all steps that work within a race.
    """
    laps = F.collect_set(F.struct("driver_id", "lap", "milliseconds"))
    return lap_times.groupBy("race_id").agg(laps.alias("laps")).select("race_id", F.inline("laps"))


def _timed_laps(lap_times: DataFrame) -> DataFrame:
    return (without_audit(lap_times).where(F.col("milliseconds").isNotNull())
            .select(*LAP_KEY, "milliseconds", "time"))


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Each race's fastest lap or laps (ties give several rows), with the lap's text time.

    A minimum does not change with copies, so the per-race best is a partial-then-final
    aggregate over the raw laps; the laps matching it are found by a join on
    (race, time) and only those few rows are deduplicated, so copies of a fastest lap are
    never gathered in one task.  While the bests (one row per race) are small enough to
    broadcast, the lap table itself is not shuffled.
    """
    timed = _timed_laps(lap_times)
    best = timed.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return (
        timed.join(best, ["race_id", "milliseconds"])
        .select("race_id", "driver_id", "lap", "milliseconds", "time")
        .distinct()
    )


def lap_time_percentiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per race, the exact lap count and approximate median and 90th-percentile lap time.

    ``percentile_approx`` returns a lap time that occurs in the race, with a rank error
    of at most ``1/accuracy`` of the race's laps; its sketch merges across tasks.
    """
    laps = distinct_laps(lap_times, ["milliseconds"]).where(F.col("milliseconds").isNotNull())
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (
        laps.groupBy("race_id")
        .agg(F.count(F.lit(1)).alias("laps"), q.alias("__q"))
        .select("race_id", "laps", F.col("__q")[0].alias("p50_ms"), F.col("__q")[1].alias("p90_ms"))
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: first and last lap, positions on them, and laps that gained places.

    A lap gains when its position is smaller than on the driver's preceding lap; the
    first lap and laps where either position is NULL do not count.
    """
    in_order = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    return (
        distinct_laps(lap_times, ["position"])
        .withColumn("previous_position", F.lag("position").over(in_order))
        .groupBy("race_id", "driver_id")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.min_by("position", "lap").alias("start_position"),
            F.max_by("position", "lap").alias("end_position"),
            F.count_if(F.col("position") < F.col("previous_position")).alias("gains"),
        )
    )


def race_trace(lap_times: DataFrame) -> DataFrame:
    """After every lap, each driver's elapsed time and the gaps to the leader and to the car ahead.

    The elapsed time is NULL from the first lap that is missing or has no time, and on laps
    numbered below 1; such rows take no part in the gaps.  Leaders have no car ahead, and
    drivers level on time have the same gaps.  The laps are shuffled once, by race, for
    both windows.
    """
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    by_time = Window.partitionBy("race_id", "lap").orderBy("elapsed_ms")
    up_to, faster = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow), by_time.rangeBetween(Window.unboundedPreceding, -1)
    counted = F.when(F.col("lap") >= 1, F.col("milliseconds").cast("bigint"))
    complete = (F.col("lap") >= 1) & (F.count(counted).over(so_far) == F.col("lap"))
    return (
        laps_by_race(lap_times)
        .select(*LAP_KEY, F.when(complete, F.sum(counted).over(so_far)).alias("elapsed_ms"))
        .select(*LAP_KEY, "elapsed_ms",
                (F.col("elapsed_ms") - F.min("elapsed_ms").over(up_to)).alias("gap_to_leader_ms"),
                (F.col("elapsed_ms") - F.max("elapsed_ms").over(faster)).alias("gap_ahead_ms"))
    )


def pit_stop_stints(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Per race and driver, the stints between pit stops, for races with at least one stop.

    A stop ends its stint on the lap it is made.  Stops before the driver's first recorded
    lap, or on or after the last, start no new stint.
    """
    driven = (lap_times.groupBy("race_id", "driver_id")
              .agg(F.min("lap").alias("start"), F.max("lap").alias("end"))
              .join(pit_stops.select("race_id").distinct(), "race_id", "left_semi"))
    # A driver's stops in a race are few; the set drops copies before the shuffle.
    stops = pit_stops.groupBy("race_id", "driver_id").agg(F.sort_array(F.collect_set("lap")).alias("stops"))
    inner = F.filter(F.coalesce("stops", F.array().cast("array<int>")),
                     lambda lap: (lap >= F.col("start")) & (lap < F.col("end")))
    return (
        driven.join(stops, ["race_id", "driver_id"], "left")
        .withColumn("ends", F.concat(inner, F.array("end")))
        .select("race_id", "driver_id", "start", "ends", F.posexplode("ends").alias("before", "last_lap"))
        .withColumn("first_lap", F.when(F.col("before") == 0, F.col("start"))
                    .otherwise(F.get("ends", F.col("before") - 1) + 1))
        .select("race_id", "driver_id", (F.col("before") + 1).alias("stint"), "first_lap", "last_lap",
                (F.col("last_lap") - F.col("first_lap") + 1).alias("laps"))
    )


def driver_season_pace(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: distinct laps driven, mean and best lap time.

    Laps are reduced to one row per (race, driver) before meeting the races table,
    so the join and the season aggregate see about one row per 60 laps.
    """
    per_race = (
        distinct_laps(lap_times, ["milliseconds"])
        .groupBy("race_id", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.sum(F.col("milliseconds").cast("bigint")).alias("ms_sum"),
            F.count("milliseconds").alias("ms_count"),
            F.min("milliseconds").alias("best"),
        )
    )
    return (
        per_race.join(races.select("race_id", "race_year"), "race_id")
        .groupBy("race_year", "driver_id")
        .agg(
            F.sum("laps").alias("laps"),
            (F.sum("ms_sum") / F.sum("ms_count")).alias("avg_lap_ms"),
            F.min("best").alias("best_lap_ms"),
        )
    )


def fastest_laps_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each race's fastest lap or laps."""
    return fastest_laps(RacingTables(spark, raw_root).lap_times())


def lap_time_percentiles_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate median and 90th-percentile lap time per race."""
    return lap_time_percentiles(RacingTables(spark, raw_root).lap_times())


def lap_position_changes_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Start and end positions and place-gaining laps per race and driver."""
    return lap_position_changes(RacingTables(spark, raw_root).lap_times())


def race_trace_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Elapsed times and gaps of every driver after every lap."""
    return race_trace(RacingTables(spark, raw_root).lap_times())


def pit_stop_stints_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stints between pit stops per race and driver."""
    t = RacingTables(spark, raw_root)
    return pit_stop_stints(t.pit_stops(), t.lap_times())


def driver_season_pace_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Laps, mean and best lap time per season and driver."""
    t = RacingTables(spark, raw_root)
    return driver_season_pace(t.lap_times(), t.races())


def circuit_lap_records(lap_times: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each circuit's lap record over all seasons: the fastest timed lap or laps.

    Bests are aggregates: per race over the raw laps (copies do not change a
    minimum), then per circuit over the race bests.  The races holding their
    circuit's record give (race, time) pairs that select the record laps, and only
    those rows are deduplicated, so no circuit's laps are ever gathered in one task.
    """
    timed = _timed_laps(lap_times)
    race_best = (
        timed.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
        .join(races.select("race_id", "race_year", "circuit_id"), "race_id")
    )
    record = race_best.groupBy("circuit_id").agg(F.min("milliseconds").alias("milliseconds"))
    holders = race_best.join(record, ["circuit_id", "milliseconds"])
    return (
        timed.join(holders, ["race_id", "milliseconds"])
        .select("circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds", "time")
        .distinct()
        .join(circuits.select("circuit_id", F.col("name").alias("circuit_name")), "circuit_id", "left")
        .select("circuit_id", "circuit_name", "race_id", "race_year", "driver_id", "lap",
                "milliseconds", "time")
    )


def circuit_lap_records_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each circuit's fastest lap or laps over all seasons."""
    t = RacingTables(spark, raw_root)
    return circuit_lap_records(t.lap_times(), t.races(), t.circuits())
