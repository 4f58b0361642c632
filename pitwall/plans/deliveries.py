"""Weekly deliveries loaded date by date, and figures kept up to date with them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import audit_time, run_started_at
from pitwall.sources.deliveries import FILE_DATE, DeliveryStore
from pitwall.sources.files import read_raw
from pitwall.sources.specs import ALL_SPECS

#: Values a quantile sketch keeps per level: ranks are off by about a thousandth at most.
SKETCH_SIZE = 4096
SKETCHES = "circuit_lap_sketches"

#: Columns whose values are watched, by dataset.
WATCHED = {"results": ("grid", "position", "points", "laps"), "qualifying": ("position",), "pit_stops": ("milliseconds",),
           "lap_times": ("position", "milliseconds")}
VALUE_SKETCHES = "value_sketches"
#: Stands for a missing value, below all others.
_MISSING = -1e300
#: Shares of the rows at whose values two deliveries are compared.
_STEPS = 200


def delivered_files(spark: SparkSession, folder: str, file_dates: Iterable[date | str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """The raw datasets found under ``folder/<file date>/``, with their date; missing ones are left out."""
    found: dict[str, list[DataFrame]] = {}
    for day in file_dates:
        for spec in ALL_SPECS:
            try:
                raw = read_raw(spark, f"{folder}/{day}", spec, fmt)
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            found.setdefault(spec.name, []).append(raw.withColumn(FILE_DATE, F.lit(str(day)).cast("date")))
    return {name: reduce(DataFrame.unionByName, parts) for name, parts in found.items()}


def ingest_deliveries(store: DeliveryStore, raw: dict[str, DataFrame], source: str, at: datetime | None = None) -> None:
    """Load raw datasets with a ``file_date`` into their processed tables.

    Every processed row also stores the source label and its file date.  A date that was loaded
    before is replaced in the tables that bring it again; datasets that a delivery lacks don't stop the others.
    """
    audit = audit_time(at or run_started_at())
    store.load({
        spec.name: spec.project(raw[spec.name], audit, F.lit(source).alias("file_source"), F.col(FILE_DATE))
        for spec in ALL_SPECS if spec.name in raw})


def delivery_counts(store: DeliveryStore) -> DataFrame:
    """Rows per processed table, source label and file date, counted from the stored rows."""
    tables = {spec.name: store.read(spec.name) for spec in ALL_SPECS}
    counts = [rows.groupBy(FILE_DATE, "file_source").agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("table_name"), FILE_DATE, "file_source", "row_count")
              for name, rows in tables.items() if rows is not None]
    if not counts:
        return store.spark.createDataFrame([], "table_name STRING, file_date DATE, file_source STRING, row_count BIGINT")
    return reduce(DataFrame.unionAll, counts)


def add_lap_sketches(store: DeliveryStore, laps: DataFrame) -> None:
    """Store each delivery's lap times as one quantile sketch per circuit.

    ``laps`` has ``file_date``, ``circuit_id`` and the lap's key and ``milliseconds``; copies count once, untimed laps
    not at all.  Only the delivered laps are read.
    """
    timed = laps.where(F.col("milliseconds").isNotNull()).select(
        FILE_DATE, "circuit_id", "race_id", "driver_id", "lap", "milliseconds").distinct()
    store.load({SKETCHES: timed.groupBy(FILE_DATE, "circuit_id").agg(
        F.count("*").alias("laps"), F.kll_sketch_agg_bigint(F.col("milliseconds").cast("bigint"), SKETCH_SIZE).alias("sketch"))})


def circuit_lap_percentiles(store: DeliveryStore) -> DataFrame:
    """Each circuit's laps, and the median and 90th percentile of their times, from the stored sketches."""
    sketches = store.read(SKETCHES)
    if sketches is None:
        return store.spark.createDataFrame([], "circuit_id BIGINT, laps BIGINT, p50_ms INT, p90_ms INT")
    merged = sketches.groupBy("circuit_id").agg(F.sum("laps").alias("laps"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))

    def at(share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int")

    return merged.select("circuit_id", "laps", at(0.5).alias("p50_ms"), at(0.9).alias("p90_ms"))


def add_value_sketches(store: DeliveryStore, raw: dict[str, DataFrame]) -> None:
    """Store the distribution of every watched column in each delivery; ``raw`` has datasets with a ``file_date``."""
    def sketch(column: str) -> Column:
        value = F.coalesce(F.col(column).cast("double"), F.lit(_MISSING))
        return F.struct(F.lit(column).alias("column_name"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))

    tables = [raw[name].groupBy(FILE_DATE).agg(F.count("*").alias("row_count"), *[sketch(c).alias(c) for c in columns])
              .select(F.lit(name).alias("dataset"), FILE_DATE, "row_count", F.inline(F.array(*columns)))
              for name, columns in WATCHED.items() if name in raw]
    if tables:
        store.load({VALUE_SKETCHES: reduce(DataFrame.unionAll, tables)})


def delivery_drift(store: DeliveryStore) -> DataFrame:
    """How far each delivery's values lie from those of all earlier ones, per watched column.

    ``distance`` is the greatest difference between their shares of values at or below any value: 0 if they
    are alike, 1 if all values lie to one side.  It is off by a hundredth at most.  Missing values count as the
    lowest.  The first delivery of a table has nothing to be compared with and no row.
    """
    sketches = store.read(VALUE_SKETCHES)
    if sketches is None:
        return store.spark.createDataFrame([], "table_name STRING, column_name STRING, file_date DATE, row_count BIGINT, distance DOUBLE")
    @F.pandas_udf("double")
    def distance(new: pd.Series, old: pd.Series) -> pd.Series:
        """The greatest difference between two distributions, each given by its values at even shares."""
        return pd.Series([np.abs(np.searchsorted(a, at := np.concatenate((a, b)), "right") - np.searchsorted(b, at, "right")).max() / (_STEPS + 1)
                          for a, b in zip(new, old)], dtype=float)

    # One small row per weekly delivery and column, whatever the size of the tables.
    earlier = Window.partitionBy("dataset", "column_name").orderBy(FILE_DATE).rowsBetween(Window.unboundedPreceding, -1)
    shares = F.array(*[F.lit(i / _STEPS) for i in range(_STEPS + 1)])
    both = (sketches.withColumns({"earlier": F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(earlier), "deliveries": F.count("*").over(earlier)})
            .where(F.col("deliveries") > 0))
    return both.select(F.col("dataset").alias("table_name"), "column_name", FILE_DATE, "row_count", distance(
        F.kll_sketch_get_quantile_double("sketch", shares), F.kll_sketch_get_quantile_double("earlier", shares)).alias("distance"))


def drifting_deliveries(store: DeliveryStore, limit: float) -> DataFrame:
    """The deliveries to look into: those whose distance exceeds the limit."""
    return delivery_drift(store).where(F.col("distance") > limit)
