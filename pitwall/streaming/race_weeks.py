"""Each race week's points, published once, a week after it closes.

The change feed is read as a stream.  Changes made before their race's week is published are kept
for it; all others are late and go to a table of their own.  Publishing is a step between
runs of the stream: it takes the weeks that have come due since the last time and adds them
as new files, so what was published never changes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators import changes as ch
from pitwall.operators.batches import file_date_of
from pitwall.plans.tables import change_feed
from pitwall.sources.specs import RESULT_CHANGES_SCHEMA
from pitwall.streaming.file_ingest import BATCH_COLUMN, MAX_FILE_AGE, write_batches_idempotently

PUBLISHED = "file_date DATE, driver_id BIGINT, results BIGINT, points DOUBLE, due TIMESTAMP_NTZ, until STRING"
CHANGES = (f"file_date DATE, due TIMESTAMP_NTZ, result_id BIGINT, driver_id BIGINT, points FLOAT, version BIGINT, op STRING, "
           f"changed_at TIMESTAMP_NTZ, {BATCH_COLUMN} BIGINT")
_NEVER = datetime(1, 1, 1)


@dataclass(frozen=True)
class RaceWeeks:
    """Published race weeks under one folder; ``races`` has ``race_id`` and ``race_date``."""

    spark: SparkSession
    root: str
    races: DataFrame

    def take_changes(self, source: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Take the change files that are new under ``source`` and stop; a restart goes on after the last finished batch."""
        reader = self.spark.readStream.schema(RESULT_CHANGES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        published = self._published_until()
        file_date = file_date_of(F.col("race_date"))
        weeks = self.races.select("race_id", file_date.alias("file_date"),
                                  (F.date_add(file_date, 7).cast("timestamp_ntz") + F.expr("interval 22 hours")).alias("due"))

        def sort_batch(batch: DataFrame, batch_id: int) -> None:
            rows = batch.join(weeks, "race_id").select("file_date", "due", "result_id", "driver_id", "points", "version", "op", "changed_at")
            on_time = (F.col("changed_at") < F.col("due")) & (F.col("due") > F.lit(published))
            for name, part in (("on_time", rows.where(on_time)), ("late", rows.where(~on_time))):
                write_batches_idempotently(f"{self.root}/{name}")(part, batch_id)

        query = (change_feed(reader.parquet(source)).writeStream.foreachBatch(sort_batch)
                 .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def publish(self, until: datetime) -> None:
        """Publish the weeks that came due after the last publication, up to ``until``.

        A result counts with its last change before the week came due, unless that was a delete.
        """
        due = self._read("on_time", CHANGES).where((F.col("due") > F.lit(self._published_until())) & (F.col("due") <= F.lit(until)))
        last = due.groupBy("file_date", "due", "result_id").agg(F.max_by(F.struct("op", "driver_id", "points"), "version").alias("last"))
        (last.where(F.col("last.op") == ch.UPSERT).groupBy("file_date", F.col("last.driver_id").alias("driver_id"))
         .agg(F.count("*").alias("results"), F.coalesce(F.sum(F.col("last.points").cast("double")), F.lit(0.0)).alias("points"), F.max("due").alias("due"))
         .write.mode("overwrite").parquet(f"{self.root}/published/until={until:%Y%m%dT%H%M%S}"))

    def published(self) -> DataFrame:
        """One row per published week and driver with a result in it."""
        return self._read("published", PUBLISHED).drop("due", "until")

    def late_changes(self) -> DataFrame:
        """Changes that came too late for their week."""
        return self._read("late", CHANGES).drop(BATCH_COLUMN, "due")

    def _published_until(self) -> datetime:
        return self._read("published", PUBLISHED).agg(F.max("due")).first()[0] or _NEVER

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
