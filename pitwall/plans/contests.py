"""How races and championships were fought: battles on track, changes of pace, and deciding races."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.running import running_total
from pitwall.plans.laps import laps_by_race, race_trace
from pitwall.plans.marts import DRIVER_KEYS, TEAM_KEYS, champions, standings
from pitwall.plans.tables import RacingTables

#: Two cars are close within this many milliseconds, and a battle lasts this many laps at least.
CLOSE_MS = 1000
BATTLE_LAPS = 3

#: What one more phase costs, in milliseconds of difference from the median, and the laps it needs.
PHASE_COST = 10_000
PHASE_LAPS = 3

#: Laps that a task gathers before it cuts their races, and races times squared laps that are cut together; both bound its memory.
LAPS_HELD = 50_000
CUT_TOGETHER = 400_000


def close_battles(lap_times: DataFrame) -> DataFrame:
    """Runs of laps on which two cars of a race stay close, with how often the lead between them changed.

    Each car looks back at those that follow it closely on its lap.  A race's laps already lie together in the trace, so
    nothing more is shuffled.
    """
    trace = race_trace(lap_times).select("race_id", "lap", "driver_id", "elapsed_ms").dropna(subset=["race_id", "elapsed_ms"])
    following = Window.partitionBy("race_id", "lap").orderBy("elapsed_ms").rangeBetween(Window.currentRow, CLOSE_MS)
    met = (trace.withColumn("near", F.collect_list(F.struct("driver_id", "elapsed_ms")).over(following)).where(F.size("near") > 1)
           .withColumn("near", F.explode("near")))
    gap, smaller = F.col("near.elapsed_ms") - F.col("elapsed_ms"), F.col("driver_id") < F.col("near.driver_id")
    # Cars that are level see each other; the one with the smaller id counts.
    close = (met.where((F.col("driver_id") != F.col("near.driver_id")) & ((gap > 0) | smaller))
             .select("race_id", F.least("driver_id", "near.driver_id").alias("driver_id"), F.greatest("driver_id", "near.driver_id").alias("rival_id"),
                     "lap", F.when(smaller, F.signum(gap)).otherwise(-1).cast("int").alias("leads")))
    pair = ["race_id", "driver_id", "rival_id"]
    runs = close.withColumn("run", F.col("lap") - F.row_number().over(Window.partitionBy(*pair).orderBy("lap")))
    before = Window.partitionBy(*pair, "run").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    led = F.last(F.nullif("leads", F.lit(0)), ignorenulls=True).over(before)
    return (runs.withColumn("changed", (F.col("leads") != 0) & (F.col("leads") != led))
            .groupBy(*pair, "run").agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                                       F.count("*").cast("int").alias("laps"), F.count_if("changed").cast("int").alias("lead_changes"))
            .where(F.col("laps") >= BATTLE_LAPS).drop("run"))


def _best_cuts(times: np.ndarray, laps: np.ndarray) -> tuple[np.ndarray, ...]:
    """The phases of many races at once: race, number from 1, start, length and median of each.

    A column of ``times`` holds one race in its last ``laps`` rows; what stands above them does not count.  Runs of laps
    grow by one lap at a time and stay sorted, so the next lap costs a run its distance from the middle.
    """
    n, races = times.shape
    cost, median = np.zeros((n + 1, n, races), np.int64), np.empty((n + 1, n, races), times.dtype)
    runs, longer = np.empty((2, n, n, races), times.dtype)
    runs[0] = median[1] = times
    for size in range(1, n):
        run, added = runs[:size, :n - size], times[size:]
        away = np.maximum(np.subtract(run[(size - 1) // 2], added, dtype=np.int64), np.subtract(added, run[size // 2], dtype=np.int64))
        cost[size + 1, :n - size] = cost[size, :n - size] + np.maximum(away, 0)
        grown = longer[:size + 1, :n - size]
        grown[0] = np.minimum(run[0], added)
        np.maximum(run[:-1], np.minimum(run[1:], added), out=grown[1:-1])
        grown[-1] = np.maximum(run[-1], added)
        median[size + 1, :n - size] = grown[size // 2]
        runs, longer = longer, runs

    # Costs and numbers of phases in one number, so that the first least one is the cut to take.
    rest, follow = np.full((n + 1, races), np.int64(1) << 60), np.empty((n, races), np.int64)
    rest[n] = 0
    for start in range(n - 1, -1, -1):
        least = min(PHASE_LAPS, n - start)
        totals = (cost[least:n - start + 1, start] + PHASE_COST) * (n + 1) + 1 + rest[start + least:]
        follow[start] = totals.argmin(axis=0) + least
        if least == PHASE_LAPS:
            rest[start] = totals.min(axis=0)

    race, at, found = np.arange(races), n - laps, []
    while race.size:
        size = follow[at, race]
        found.append((race, np.full(race.size, len(found) + 1), at - (n - laps[race]), size, median[size, at, race]))
        at = at + size
        race, at = race[at < n], at[at < n]
    return tuple(np.concatenate(part) for part in zip(*found))


def steady_phases(times: np.ndarray) -> list[tuple[int, int, int]]:
    """Cut the lap times of one race into phases of steady pace: start, end (exclusive) and median of each.

    The cut has the least sum of differences from each phase's median, plus ``PHASE_COST`` a phase;
    of equal ones, the fewest phases and then the earliest starts.
    """
    _, _, start, size, median = _best_cuts(times[:, None], np.array([times.size]))
    return list(zip(start.tolist(), (start + size).tolist(), median.tolist()))


def _race_starts(laps: pa.Table) -> np.ndarray:
    """The first row of each driver's race in sorted laps."""
    new = np.arange(laps.num_rows) == 0
    for key in (laps["race_id"], laps["driver_id"]):
        for values in (key.is_null().to_numpy(), key.fill_null(0).to_numpy()):
            new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _phases(laps: pa.Table, first: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The phases of whole races, of which ``first`` are the first rows; races of like length are cut together."""
    times, count = laps["milliseconds"].to_numpy(), np.diff(first, append=laps.num_rows)
    order = np.argsort(-count, kind="stable")
    while order.size:
        n = int(count[order[0]])
        some, order = np.split(order, [max(1, CUT_TOGETHER // n ** 2)])
        rows = first[some] + count[some] - n + np.arange(n)[:, None]
        race, phase, start, size, median = _best_cuts(times[np.maximum(rows, 0)], count[some])
        start = start + first[some][race]
        yield from pa.table({
            "race_id": laps["race_id"].take(start), "driver_id": laps["driver_id"].take(start), "phase": phase.astype(np.int32),
            "first_lap": laps["lap"].take(start), "last_lap": laps["lap"].take(start + size - 1),
            "laps": size.astype(np.int32), "median_ms": median}).combine_chunks().to_batches()


def _cut_races(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted laps into phases; a race that a batch breaks off waits for its other laps."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= LAPS_HELD:
            laps = pa.Table.from_batches(held).combine_chunks()
            first = _race_starts(laps)
            yield from _phases(laps[:first[-1]], first[:-1])
            held = laps[first[-1]:].to_batches()
    if held:
        laps = pa.Table.from_batches(held).combine_chunks()
        yield from _phases(laps, _race_starts(laps))


def pace_phases(lap_times: DataFrame) -> DataFrame:
    """Every driver's race in phases of steady pace, numbered in lap order; untimed laps are left out."""
    return (laps_by_race(lap_times.where(F.col("milliseconds").isNotNull()))
            .sortWithinPartitions("race_id", "driver_id", "lap", "milliseconds")
            .mapInArrow(_cut_races, "race_id long, driver_id long, phase int, first_lap int, last_lap int, laps int, median_ms int"))


def deciding_races(entries: DataFrame, keys: list[str]) -> DataFrame:
    """For each season's champion, the first race after which no one else could catch up.

    ``entries`` has one row per result with the season and competitor ``keys``, ``race_id``, ``race_date``, ``points`` and
    ``position``.  Totals never fall, so a champion is compared with the highest total that anyone else has reached so far.
    """
    season = keys[0]
    named = entries.withColumn("competitor", F.to_json(F.struct(*keys[1:]), {"ignoreNullFields": "false"}))
    per_race = named.groupBy(season, "competitor", "race_date", "race_id").agg(
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"))
    totals = running_total(per_race, [season, "competitor"], ["race_date", "race_id"], "points", "total")
    first = champions(standings(entries, keys)).select(*keys).withColumn(
        "champion", F.to_json(F.struct(*keys[1:]), {"ignoreNullFields": "false"}))

    race = [season, "champion", "race_date", "race_id"]
    same = F.col("competitor") == F.col("champion")
    races = totals.join(first.select(season, "champion"), season).groupBy(*race).agg(
        F.max(F.when(same, F.col("total"))).alias("own"), F.max(F.when(~same, F.col("total"))).alias("other"), F.max("points").alias("most"))
    order = Window.partitionBy(season, "champion").orderBy("race_date", "race_id")
    so_far, later = order.rowsBetween(Window.unboundedPreceding, Window.currentRow), order.rowsBetween(1, Window.unboundedFollowing)
    alone = F.max("other").over(Window.partitionBy(season, "champion")).isNull()
    lead = F.coalesce(F.max("own").over(so_far), F.lit(0.0)) - F.coalesce(F.max("other").over(so_far), F.lit(0.0))
    judged = races.select(*race, (alone | (lead > F.coalesce(F.sum("most").over(later), F.lit(0.0)))).alias("decided"),
                          F.count("*").over(later).cast("int").alias("races_left"))
    # The earliest decided race has the most races left; without one the last race counts.
    found = judged.where(F.col("decided") | (F.col("races_left") == 0)).groupBy(season, "champion").agg(
        F.max_by(F.struct("race_id", "race_date", "races_left"), "races_left").alias("at"))
    return first.join(found, [season, "champion"]).select(*keys, "at.*")


def title_deciders(entries: DataFrame) -> DataFrame:
    """The race at which each season's drivers' and constructors' championship was decided."""
    missing = F.lit(None).cast("string")
    drivers = deciding_races(entries, DRIVER_KEYS).withColumn("championship", F.lit("drivers"))
    teams = deciding_races(entries, TEAM_KEYS).withColumns({
        "championship": F.lit("constructors"), "driver_name": missing, "driver_nationality": missing})
    return drivers.unionByName(teams).select("championship", *DRIVER_KEYS, "race_id", "race_date", "races_left")


def championship_entries(tables: RacingTables) -> DataFrame:
    """One row per result that counts in the standings, with its race and competitor."""
    races = tables.raw("races").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                                       F.col("date").alias("race_date"), F.col("circuitId").alias("circuit_id"))
    drivers = tables.drivers().select("driver_id", F.col("name").alias("driver_name"), F.col("nationality").alias("driver_nationality"))
    return (tables.results().select("race_id", "driver_id", "constructor_id", "points", "position")
            .join(races, "race_id").join(tables.circuits().select("circuit_id"), "circuit_id").join(drivers, "driver_id")
            .join(tables.constructors().select("constructor_id", F.col("name").alias("team")), "constructor_id"))


def close_battles_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Two cars within a second of each other for three laps or more."""
    return close_battles(RacingTables(spark, raw_root).lap_times())


def pace_phases_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Phases of steady pace in every driver's race."""
    return pace_phases(RacingTables(spark, raw_root).lap_times())


def title_deciders_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """The race that decided each championship."""
    return title_deciders(championship_entries(RacingTables(spark, raw_root)))
