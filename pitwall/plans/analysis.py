"""Dominance analysis over the scored results.

``dominance`` groups scored finishes by driver or team name (namesakes merge) and
keeps entities with at least a minimum of finishes; an era filter runs before the
grouping, so the minimum applies within the era.  ``ranked`` adds a rank by average
score, and ``trend`` follows the top-ranked entities season by season.

``total_races`` counts top-ten finishes (per car for teams), and the averages are of
the uniform 10-to-1 score, not of awarded points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank_all, top_k_with_ties
from pitwall.plans.marts import calculated_race_results
from pitwall.plans.tables import RacingTables
from pitwall.session import ensure_checkpoint_dir
from pitwall.sources.catalog import temp_view

DRIVER_MINIMUM = 50
TEAM_MINIMUM = 100


def _measures():
    return [
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    ]


def dominance(scored: DataFrame, entity: str, minimum: int,
              years: tuple[int, int] | None = None, sort: bool = True) -> DataFrame:
    """Entities with at least ``minimum`` scored finishes, with count, sum and mean of the score."""
    if years is not None:
        scored = scored.where(F.col("race_year").between(years[0], years[1]))
    out = (
        scored.groupBy(entity).agg(*_measures())
        .where(F.col("total_races") >= minimum)
    )
    return out.orderBy(F.desc("avg_points")) if sort else out


def ranked(dominant: DataFrame, rank_col: str) -> DataFrame:
    """Dominance rows with a rank by average score; ties share a rank, no rounding first."""
    return rank_all(dominant, [F.desc("avg_points")], rank_col)


def trend(scored: DataFrame, entity: str, minimum: int, k: int) -> DataFrame:
    """Per season, the measures of the entities ranked ``k`` or better all-time.

    The scored rows are aggregated once, per season and entity, and that aggregate
    (one row per season and entity) is checkpointed to the session's checkpoint
    folder; the all-time totals, the minimum, the rank and the per-season rows of the
    leaders all come from it, so the facts are read once.  The mean is total over
    count, which equals the mean of the integer scores exactly.  There is no
    per-season minimum.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    per_season = scored.groupBy("race_year", entity).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
    ).checkpoint()
    mean = (F.col("total_points") / F.col("total_races")).alias("avg_points")
    all_time = (
        per_season.groupBy(entity)
        .agg(F.sum("total_races").alias("total_races"), F.sum("total_points").alias("total_points"))
        .where(F.col("total_races") >= minimum)
        .select(entity, mean)
    )
    leaders = top_k_with_ties(ranked(all_time, "__rank"), "__rank", k).select(entity)
    return (
        per_season.join(leaders, entity, "left_semi")
        .select("race_year", entity, "total_races", "total_points", mean)
        .orderBy(F.asc("race_year"), F.desc("avg_points"))
    )


def _scored(spark: SparkSession, raw_root: str) -> DataFrame:
    t = RacingTables(spark, raw_root)
    return calculated_race_results(t.results(), t.drivers(), t.constructors(), t.races())


def dominant_drivers_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes, all seasons, by average score."""
    return dominance(_scored(spark, raw_root), "driver_name", DRIVER_MINIMUM)


def dominant_drivers_2011_2020_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Dominant drivers of 2011 to 2020."""
    return dominance(_scored(spark, raw_root), "driver_name", DRIVER_MINIMUM, (2011, 2020))


def dominant_drivers_2001_2010_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Dominant drivers of 2001 to 2010."""
    return dominance(_scored(spark, raw_root), "driver_name", DRIVER_MINIMUM, (2001, 2010))


def dominant_teams_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Teams with at least 100 scored finishes, all seasons, by average score."""
    return dominance(_scored(spark, raw_root), "team_name", TEAM_MINIMUM)


def dominant_teams_2011_2020_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Dominant teams of 2011 to 2020."""
    return dominance(_scored(spark, raw_root), "team_name", TEAM_MINIMUM, (2011, 2020))


def dominant_teams_2001_2011_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Dominant teams of the earlier era, which as published runs 2001 to 2011."""
    return dominance(_scored(spark, raw_root), "team_name", TEAM_MINIMUM, (2001, 2011))


def ranked_drivers_job(spark: SparkSession, raw_root: str, view: str = "ranked_drivers") -> DataFrame:
    """Dominant drivers with ``driver_rank``, defined as a session view and read through it."""
    df = ranked(dominance(_scored(spark, raw_root), "driver_name", DRIVER_MINIMUM, sort=False),
                "driver_rank")
    return temp_view(df, view)


def ranked_teams_job(spark: SparkSession, raw_root: str, view: str = "ranked_teams") -> DataFrame:
    """Dominant teams with ``team_rank``, defined as a session view and read through it."""
    df = ranked(dominance(_scored(spark, raw_root), "team_name", TEAM_MINIMUM, sort=False),
                "team_rank")
    return temp_view(df, view)


def top_drivers_by_season_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Season-by-season measures of the ten best all-time drivers."""
    return trend(_scored(spark, raw_root), "driver_name", DRIVER_MINIMUM, 10)


def top_teams_by_season_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Season-by-season measures of the five best all-time teams."""
    return trend(_scored(spark, raw_root), "team_name", TEAM_MINIMUM, 5)
