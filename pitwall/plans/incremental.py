"""Incremental jobs: partition loads, season-scoped refreshes and the weekly run.

Derived tables are kept by season.  One changed result can move every rank in its
season, so a refresh rebuilds whole seasons: those a batch touches, before and after
each change, and nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import changes as ch
from pitwall.operators.batches import version_of_file_date, week_close_of_version
from pitwall.plans import marts
from pitwall.plans.changefeed import HORIZON_VERSION, AS_OF_TIME
from pitwall.plans.tables import RacingTables
from pitwall.session import run_started_at, scratch_path
from pitwall.sources.files import cluster_for_write, parquet_scan, write_parquet
from pitwall.sources.season_runs import SEASON, SeasonRuns, new_run


def replace_partitions(batch: DataFrame, path: str, partition_by: tuple[str, ...] = (SEASON,)) -> None:
    """Overwrite only the partitions present in ``batch`` of the Parquet folder at ``path``.

    Partitions the batch has no rows for are left as they are; loading the same batch
    again gives the same table.
    """
    (cluster_for_write(batch, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _results_like(snapshot: DataFrame) -> DataFrame:
    """A change-feed snapshot shaped as processed results for the reporting join."""
    return snapshot.withColumns({
        "grid": F.lit(None).cast("int"),
        "fastest_lap": F.lit(None).cast("int"),
        "time": F.lit(None).cast("string"),
    })


def standings_from_snapshot(snapshot: DataFrame, tables: RacingTables) -> DataFrame:
    """Driver standings over a snapshot's results, joined as the reporting table is."""
    rr = marts.race_results(_results_like(snapshot), tables.races(), tables.circuits(),
                            tables.drivers(), tables.constructors())
    return marts.driver_standings(rr)


def incremental_partition_load(target: DataFrame, batch: DataFrame, path: str) -> DataFrame:
    """Write ``target`` by season to ``path``, then replace only the batch's seasons with it."""
    write_parquet(target, path, partition_by=(SEASON,))
    replace_partitions(batch, path)
    return parquet_scan(target.sparkSession, path)


def standings_revisions(changes: DataFrame, tables: RacingTables, tolerance: float = 1e-6) -> DataFrame:
    """Season standings as known when the season ended against those known now, where they differ.

    A season ends with its calendar year.  Every change row holds from its own time until the
    result's next change, so one pass over each result's few changes gives the rows that held
    at the end of their season and those that hold now.  An entry found on one side only has
    NULL on the other.
    """
    data = ["result_id", "race_id", "driver_id", "constructor_id", "points", "position", "op", "version", "changed_at"]
    later = Window.partitionBy("result_id").orderBy("changed_at", "version")
    held = (changes.select(*data).distinct()
            .withColumn("until", F.lead("changed_at").over(later))
            .where(F.col("op") == ch.UPSERT))
    season_end = F.make_timestamp_ntz(F.col(SEASON) + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    at_end = (held.join(tables.races().select("race_id", SEASON), "race_id")
              .where((F.col("changed_at") <= season_end) & (F.col("until").isNull() | (F.col("until") > season_end)))
              .drop(SEASON))

    def side(results: DataFrame, name: str) -> DataFrame:
        return standings_from_snapshot(results, tables).select(
            *marts.DRIVER_KEYS, F.col("total_points").alias(f"{name}_points"), F.col("rank").alias(f"{name}_rank"))

    # Both sides are grouped instead of joined: missing names count as equal.
    entries = side(at_end, "season_end").unionByName(
        side(held.where(F.col("until").isNull()), "current"), allowMissingColumns=True)
    values = ["season_end_points", "current_points", "season_end_rank", "current_rank"]
    then, now = F.col("season_end_points"), F.col("current_points")
    same = (F.col("season_end_rank") == F.col("current_rank")) & (
        (F.abs(then - now) <= tolerance) | (then.isNull() & now.isNull()))
    return (entries.groupBy(*marts.DRIVER_KEYS).agg(*[F.max(v).alias(v) for v in values])
            .where(~F.coalesce(same, F.lit(False))))


# Season-scoped refreshes.

STATE_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "position",
                 "position_text", "points", "last_version"]
# Results whose race is unknown are kept under this season.
UNKNOWN_SEASON = -1
# The version of a state that no batch has been applied to.
NO_VERSION = -1

SEASON_TABLES = {
    "results": "race_year INT, result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
               "position INT, position_text STRING, points FLOAT, last_version BIGINT",
    "race_results": "race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
                    "driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, grid INT, "
                    "fastest_lap INT, race_time STRING, points FLOAT, position INT, created_date TIMESTAMP",
    "driver_standings": "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, "
                        "total_points DOUBLE, wins BIGINT, rank INT",
    "constructor_standings": "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT",
    "calculated_race_results": "race_year INT, team_name STRING, driver_name STRING, position INT, points FLOAT, "
                               "calculated_points INT",
}
PRESENTATION = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")


@dataclass(frozen=True)
class SeasonRefresh:
    """Results and the presentation tables derived from them, brought forward batch by batch.

    ``start`` builds every season once.  ``apply`` takes the change batches after the last
    committed version, in version order (the latest change of each result wins; a delete
    removes it), and rebuilds the seasons they touch in all ``outputs``.  It reads only
    committed rows and writes only new files, so a run that stops at any point is simply
    repeated.
    """

    tables: RacingTables
    root: str
    outputs: tuple[str, ...] = PRESENTATION

    @property
    def store(self) -> SeasonRuns:
        return SeasonRuns(self.tables.spark, self.root, SEASON_TABLES)

    def state(self) -> DataFrame:
        """The results as of the last committed version."""
        return self.store.read("results").select(*STATE_COLUMNS)

    def start(self, results: DataFrame, version: int = NO_VERSION) -> None:
        """Build all seasons from ``results`` (one row per result), which stand at ``version``."""
        run = new_run()
        stored = self.store.write(run, "results", self._with_season(results))
        self._write_outputs(run, stored)
        # Seasons without results have no rows in any table, so the calendar can name them all.
        seasons = [r[0] for r in self.tables.races().select(SEASON).distinct().collect() if r[0] is not None]
        self.store.commit(run, version, [*seasons, UNKNOWN_SEASON])

    def apply(self, changes: DataFrame, upto: int | None = None) -> int | None:
        """Apply the batches not yet applied, up to a version; returns the new version, if any."""
        pending = changes.where(F.col("version") > F.lit(self.store.last_version()))
        if upto is not None:
            pending = pending.where(F.col("version") <= F.lit(upto))
        current = self.store.read("results")
        newest, seasons = self._touched(current, pending)
        if newest is None:
            return None
        before = current.where(F.col(SEASON).isin(seasons)).select(*STATE_COLUMNS)
        run = new_run()
        self._write_outputs(run, self.store.write(run, "results", self._with_season(apply_changes(before, pending))))
        self.store.commit(run, newest, seasons)
        return newest

    def run_week(self, file_date: date | str, base: DataFrame, changes: DataFrame) -> int | None:
        """The scheduled weekly run: apply the batches due by ``file_date``, from ``base`` on the first run.

        A week without a batch commits nothing.
        """
        if self.store.last_version() is None:
            self.start(base)
        return self.apply(changes, version_of_file_date(file_date))

    def _with_season(self, results: DataFrame) -> DataFrame:
        return (results.join(self.tables.races().select("race_id", SEASON), "race_id", "left")
                .withColumn(SEASON, F.coalesce(SEASON, F.lit(UNKNOWN_SEASON))))

    def _touched(self, current: DataFrame, pending: DataFrame) -> tuple[int | None, list[int]]:
        """The newest version of the changes, and the seasons of the changed results' races before and after."""
        after = (self._with_season(pending.groupBy("race_id").agg(F.max("version").alias("version")))
                 .groupBy(SEASON).agg(F.max("version").alias("version")))
        before = (current.join(pending.select("result_id").distinct(), "result_id", "left_semi").select(SEASON).distinct()
                  .withColumn("version", F.lit(None).cast("bigint")))
        found = after.unionByName(before).groupBy(SEASON).agg(F.max("version").alias("version")).collect()
        return max((r["version"] for r in found if r["version"] is not None), default=None), [r[SEASON] for r in found]

    def _write_outputs(self, run: str, results: DataFrame) -> None:
        t = self.tables
        results = results.drop(SEASON)
        full = "race_results" in self.outputs
        wide = marts.race_results(_with_race_details(results, t.results()) if full else _results_like(results),
                                  t.races(), t.circuits(), t.drivers(), t.constructors())
        if full:
            wide = self.store.write(run, "race_results", wide)
        if "driver_standings" in self.outputs:
            self.store.write(run, "driver_standings", marts.driver_standings(wide))
        if "constructor_standings" in self.outputs:
            self.store.write(run, "constructor_standings", marts.constructor_standings(wide))
        if "calculated_race_results" in self.outputs:
            self.store.write(run, "calculated_race_results",
                             marts.calculated_race_results(results, t.drivers(), t.constructors(), t.races()))


def _with_race_details(state: DataFrame, results: DataFrame) -> DataFrame:
    """Results from the change feed with grid, fastest lap and race time, which only the results table holds."""
    details = results.select("result_id", "grid", "fastest_lap", "time").distinct()
    return state.join(details, "result_id", "left")


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply change rows to a results state: per result the latest change wins.

    State rows rank below every change; a winning delete removes the result.  One
    aggregate per result over the union of state and changes.
    """
    data = STATE_COLUMNS[1:-1]
    s = state.select("result_id", *data, F.lit(ch.UPSERT).alias("op"),
                     F.col("last_version"), F.lit(-1).cast("bigint").alias("__prio"))
    c = changes.select("result_id", *data, "op", F.col("version").alias("last_version"),
                       F.col("version").alias("__prio"))
    packed = F.struct("__prio", "op", *data, "last_version")
    latest = s.unionByName(c).groupBy("result_id").agg(F.max(packed).alias("__row"))
    return (
        latest.where(F.col("__row.op") == ch.UPSERT)
        .select("result_id", *[F.col(f"__row.{c}").alias(c) for c in [*data, "last_version"]])
    )


# Jobs over raw data under a root folder.

def incremental_partition_load_job(spark: SparkSession, raw_root: str,
                                   seasons: tuple[int, int] = (2015, 2024)) -> DataFrame:
    """Season-partitioned reporting rows with points zeroed, then seasons 2015 to 2024 reloaded."""
    t = RacingTables(spark, raw_root)
    at = run_started_at()  # one time for the target and the batch, written by two jobs
    rr = marts.race_results(t.results(), t.races(), t.circuits(), t.drivers(), t.constructors(), at)
    target = rr.withColumn("points", F.lit(0.0).cast("float"))
    batch = rr.where(F.col(SEASON).between(*seasons))
    out = incremental_partition_load(target, batch, scratch_path(spark, "race-results-by-season"))
    return out.select(*marts.RACE_RESULTS_COLUMNS)


def incremental_standings_job(spark: SparkSession, raw_root: str,
                              since_version: int = HORIZON_VERSION) -> DataFrame:
    """Driver standings as of a version, refreshed season by season to the latest version."""
    refresh = _refreshed_since(spark, raw_root, since_version, ("driver_standings",))
    return refresh.store.read("driver_standings")


def incremental_presentation_refresh_job(spark: SparkSession, raw_root: str,
                                         since_version: int = HORIZON_VERSION) -> DataFrame:
    """All presentation tables as of a version, refreshed to the latest; returns the race results."""
    return _refreshed_since(spark, raw_root, since_version, PRESENTATION).store.read("race_results")


def _refreshed_since(spark: SparkSession, raw_root: str, version: int, outputs: tuple[str, ...]) -> SeasonRefresh:
    t = RacingTables(spark, raw_root)
    changes = t.result_changes()
    refresh = SeasonRefresh(t, scratch_path(spark, "season-refresh"), outputs)
    refresh.start(ch.snapshot_as_of(changes, version).withColumnRenamed("version", "last_version"), version)
    refresh.apply(changes)
    return refresh


def standings_as_of_time_job(spark: SparkSession, raw_root: str, at: str = AS_OF_TIME) -> DataFrame:
    """Driver standings as known at a moment, from the change feed."""
    t = RacingTables(spark, raw_root)
    return standings_from_snapshot(ch.snapshot_as_of_time(t.result_changes(), at), t)


def standings_revisions_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """What late deliveries and corrections changed in each season's driver standings."""
    t = RacingTables(spark, raw_root)
    return standings_revisions(t.result_changes(), t)


def weekly_base(results: DataFrame) -> DataFrame:
    """The results the weekly run starts from: one row per result, no batch applied."""
    return (results.select(*STATE_COLUMNS[:-1]).distinct()
            .withColumn("last_version", F.lit(None).cast("bigint")))


def weekly_refresh_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Weekly runs over the whole change feed, with a stop and restart partway.

    The first run catches up to the week of the middle version and stops; the restarted
    run resumes after the last commit and applies the rest; a run for a later week with no
    batch commits nothing.  Standings of touched seasons are refreshed on each run.
    """
    t = RacingTables(spark, raw_root)
    changes = t.result_changes()
    base = weekly_base(t.results())
    bounds = changes.agg(F.percentile_approx("version", 0.5).alias("mid"),
                         F.max("version").alias("top")).first()
    root = scratch_path(spark, "weekly-refresh")
    outputs = ("driver_standings", "constructor_standings")
    for version in (bounds["mid"], bounds["top"], bounds["top"] + 1):
        SeasonRefresh(t, root, outputs).run_week(week_close_of_version(version).date(), base, changes)
    return SeasonRefresh(t, root, outputs).state()
