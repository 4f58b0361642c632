"""Tables that arrive in dated deliveries, any of which can be loaded again.

Every load writes the rows of all its tables and dates into new files, and then commits with
one more file that says which table and date it brought.  Readers take each date of a
table from the last load that brought it.  So a repeated delivery replaces its own
dates only, a load that stops halfway changes nothing, and one load may bring one date or
many without leaving a file per date.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.season_runs import new_run

FILE_DATE = "file_date"


@dataclass(frozen=True)
class DeliveryStore:
    """Dated tables under one folder."""

    spark: SparkSession
    root: str

    def load(self, tables: dict[str, DataFrame]) -> None:
        """Store deliveries: every table has a ``file_date``, and the dates it brings replace those stored.

        Tables that are not given, and dates without rows, stay as they are.
        """
        run, brought = new_run(), []
        for name, rows in tables.items():
            path = f"{self.root}/{name}/run={run}"
            rows.write.parquet(path)
            dates = self.spark.read.schema(rows.schema).parquet(path).groupBy(FILE_DATE).agg(F.count("*").alias("rows"))
            brought.append(dates.select(F.lit(name).alias("table_name"), FILE_DATE, "rows", F.lit(run).alias("run")))
        if brought:
            commits = self._commits()
            number = 0 if commits is None else commits.agg(F.max("number")).first()[0] + 1
            # One file, so that all tables and dates of a load appear together.
            (reduce(DataFrame.unionAll, brought).select("*", F.lit(number).alias("number"))
             .coalesce(1).write.mode("append").parquet(f"{self.root}/commits"))

    def read(self, name: str) -> DataFrame | None:
        """The stored rows of a table; None if no delivery brought any."""
        current = self.current()
        loads = [] if current is None else [r[0] for r in current.where(F.col("table_name") == name).select("run").distinct().collect()]
        if not loads:
            return None
        base = f"{self.root}/{name}"
        rows = self.spark.read.option("basePath", base).option("mergeSchema", True).parquet(*[f"{base}/run={run}" for run in loads])
        return (rows.join(current.where(F.col("table_name") == name).select("run", FILE_DATE), ["run", FILE_DATE], "left_semi")
                .select(*[c for c in rows.columns if c != "run"]))

    def current(self) -> DataFrame | None:
        """For each ``table_name`` and ``file_date``, the ``run`` that brought it last and its ``rows``; None before the first load."""
        commits = self._commits()
        if commits is None:
            return None
        last = F.max_by(F.struct("run", "rows"), "number").alias("last")
        return commits.groupBy("table_name", FILE_DATE).agg(last).select("table_name", FILE_DATE, "last.run", "last.rows")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
