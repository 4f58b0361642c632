"""Ratings of drivers regardless of their cars, and of cars regardless of their drivers.

Both are regularised models over pairs: who beat whom among teammates, and who finished
where in which car.  The facts are first added up per pair, so the models see one row for each
pair of drivers, or of driver and car, however many races there are.  Spark's
own solvers fit them: tasks add up gradients over the pairs, and only the ratings, one number
per driver or car, meet on the driver.  Both problems have a single best solution.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.reports import head_to_head_teammates
from pitwall.plans.tables import RacingTables
from pitwall.session import ensure_checkpoint_dir

#: The solvers stop when a step improves the fit by less than this share.
TOLERANCE = 1e-13
MOST_STEPS = 1000


def _numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The distinct keys with a number from 0; they are few, one per driver or car."""
    return rows.select(*keys).distinct().withColumn(name, F.row_number().over(Window.orderBy(*keys)) - 1)


def _features(size: int, first: float, second: float):
    """A column with one value at each of two places and zeros elsewhere."""
    return F.udf(lambda i, j: Vectors.sparse(size, sorted([(i, first), (j, second)])), VectorUDT())


def _values(spark: SparkSession, name: str, values: np.ndarray) -> DataFrame:
    return spark.createDataFrame(pd.DataFrame({name: np.arange(values.size), "strength": np.exp(values)}))


def driver_strengths(results: DataFrame, races: DataFrame) -> DataFrame:
    """Rate drivers by who finished ahead of whom among teammates, over all seasons and teams.

    A driver twice as strong as a teammate is expected ahead in two of three races.  Ratings are
    held towards 1, where those stay whose record says nothing.  ``comparisons`` counts a
    driver's wins and losses against teammates; drivers without any are not rated.
    """
    spark = results.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = (head_to_head_teammates(results, races).where(F.col("driver_id") < F.col("teammate_id"))
             .groupBy("driver_id", "teammate_id").agg(F.sum("ahead").alias("ahead"), F.sum("behind").alias("behind"))
             .where(F.col("ahead") + F.col("behind") > 0).checkpoint())
    sides = pairs.select("driver_id", "ahead", "behind").unionAll(pairs.select("teammate_id", "behind", "ahead"))
    drivers = (_numbered(sides, ["driver_id"], "number").join(
        sides.groupBy("driver_id").agg(F.sum(F.col("ahead") + F.col("behind")).alias("comparisons")), "driver_id")).checkpoint()
    known = drivers.agg(F.count("*").alias("drivers"), (F.sum("comparisons") / 2).alias("wins")).first()
    if not known["drivers"]:
        return drivers.select("driver_id", "comparisons", F.lit(1.0).alias("strength"))

    features = _features(known["drivers"], 1.0, -1.0)
    mates = drivers.select(F.col("driver_id").alias("teammate_id"), F.col("number").alias("other"))
    outcomes = F.explode(F.array(F.struct(F.lit(1.0).alias("won"), F.col("ahead").cast("double").alias("times")),
                                 F.struct(F.lit(0.0).alias("won"), F.col("behind").cast("double").alias("times"))))
    duels = (pairs.join(drivers.select("driver_id", "number"), "driver_id").join(mates, "teammate_id")
             .withColumn("beaten", features("number", "other")).select("beaten", outcomes.alias("outcome")).select("beaten", "outcome.*")
             .where("times > 0"))
    model = LogisticRegression(featuresCol="beaten", labelCol="won", weightCol="times", fitIntercept=False, standardization=False,
                               regParam=1 / known["wins"], tol=TOLERANCE, maxIter=MOST_STEPS).fit(duels)
    return drivers.join(_values(spark, "number", model.coefficients.toArray()), "number").select("driver_id", "comparisons", "strength")


def car_strengths(results: DataFrame, races: DataFrame) -> DataFrame:
    """Rate every team's car of every season by where it finished, with the drivers' strength taken out.

    The logarithm of a finishing position is put down to the driver, over the whole career, and to the
    car.  A car twice as strong halves the position expected of the same driver.  Ratings are held
    towards 1.  Entries without a team or a finishing position say nothing.
    """
    spark = results.sparkSession
    ensure_checkpoint_dir(spark)
    car = ["race_year", "constructor_id"]
    finishes = (results.where(F.col("constructor_id").isNotNull() & (F.col("position") > 0))
                .select("result_id", "race_id", "driver_id", "constructor_id", "position").distinct()
                .join(races.select("race_id", "race_year"), "race_id"))
    height = F.ln(F.col("position").cast("double"))
    pairs = (finishes.groupBy("driver_id", *car)
             .agg(F.count("*").alias("results"), F.avg(height).alias("height"), F.sum(height * height).alias("squares")).checkpoint())
    cars = _numbered(pairs, car, "car").join(pairs.groupBy(*car).agg(F.sum("results").alias("results")), car).checkpoint()
    drivers = _numbered(pairs, ["driver_id"], "number").checkpoint()
    total, mean, spread = pairs.agg(
        F.sum("results"), F.sum(F.col("results") * F.col("height")) / F.sum("results"),
        F.sum(F.col("results") * F.col("height") * F.col("height")) / F.sum("results")).first()
    spread = (spread - mean * mean) ** 0.5 if total else 0.0
    if not spread > 0:
        return cars.select(*car, "results", F.lit(1.0).alias("strength"))

    n_drivers, n_cars = drivers.count(), cars.count()
    features = _features(n_drivers + n_cars, 1.0, 1.0)
    # The solver measures its penalty in spreads of the target, so the target gets a spread of one.
    rows = (pairs.join(drivers, "driver_id").join(cars.select(*car, "car"), car)
            .select(features("number", F.col("car") + n_drivers).alias("entry"), (F.col("height") / spread).alias("height"),
                    F.col("results").cast("double").alias("times")))
    model = LinearRegression(featuresCol="entry", labelCol="height", weightCol="times", standardization=False, solver="l-bfgs",
                             regParam=1 / total, tol=TOLERANCE, maxIter=MOST_STEPS).fit(rows)
    return cars.join(_values(spark, "car", -spread * model.coefficients.toArray()[n_drivers:]), "car").select(*car, "results", "strength")


def driver_strengths_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every driver's strength among teammates."""
    t = RacingTables(spark, raw_root)
    return driver_strengths(t.results(), t.races())


def car_strengths_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every car's strength, whoever drove it."""
    t = RacingTables(spark, raw_root)
    return car_strengths(t.results(), t.races())
