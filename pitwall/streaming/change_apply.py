"""Applying the results change feed as a stream to a keyed results table.

The table is kept merge-on-read: each micro-batch reduces its change rows to one per
result (the greatest version) and writes them to the folder of its batch id,
replacing any earlier attempt of the same batch.  Reading the table takes, per
result, the row with the greatest version over all batches, so a lower version that
arrives late never overrides a higher one, and ids whose winning row is a delete are
absent.  Most writes cost the size of a batch, not of the table; every ``FOLD_EVERY``-th
batch also takes in the rows before it, so a read never goes back further than two such
folds.  Older batch folders can be deleted once no reader uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators import changes as ch
from pitwall.plans.tables import change_feed
from pitwall.session import scratch_path
from pitwall.sources.specs import RESULT_CHANGES_SCHEMA
from pitwall.streaming.file_ingest import BATCH_COLUMN, MAX_FILE_AGE, dataset_files, write_batches_idempotently

KEY = ch.RESULT_KEY
LOG_COLUMNS = [KEY, *ch.RESULT_DATA_COLUMNS, "version", "op"]

#: How many batches apart the folds are.  It belongs to the table: changing it needs a new one.
FOLD_EVERY = 50


def _latest_rows(changes: DataFrame) -> DataFrame:
    packed = F.struct("version", "op", *ch.RESULT_DATA_COLUMNS)
    return (
        changes.groupBy(KEY).agg(F.max(packed).alias("__row"))
        .select(KEY, *[F.col(f"__row.{c}").alias(c) for c in [*ch.RESULT_DATA_COLUMNS, "version", "op"]])
    )


def _rows_up_to(spark: SparkSession, target: str, batch_id: int | None = None) -> DataFrame:
    """The table's stored rows, from the last fold but one to the given batch.

    The last fold may still be in the making; the one before it is complete.
    """
    log = spark.read.parquet(target)
    if batch_id is None:
        batch_id = log.agg(F.max(BATCH_COLUMN)).first()[0]
    first = (batch_id // FOLD_EVERY - 1) * FOLD_EVERY
    return log.where(F.col(BATCH_COLUMN).between(first, batch_id)).select(*LOG_COLUMNS)


def apply_change_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream change-feed files under ``source`` into the keyed table at ``target``, then stop."""
    reader = spark.readStream.schema(RESULT_CHANGES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = change_feed(reader.parquet(source))
    write = write_batches_idempotently(target)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LOG_COLUMNS)
        if batch_id > 0 and batch_id % FOLD_EVERY == 0:
            rows = rows.unionByName(_rows_up_to(batch.sparkSession, target, batch_id - 1))
        write(_latest_rows(rows), batch_id)

    query = (
        feed.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_applied(spark: SparkSession, target: str) -> DataFrame:
    """The keyed results table: each result's row at its greatest version, if an upsert."""
    latest = _latest_rows(_rows_up_to(spark, target))
    return latest.where(F.col("op") == ch.UPSERT).drop("op")


def streaming_change_apply_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stream the delivered change feed into a new keyed results table and read it."""
    work = scratch_path(spark, "change-apply")
    apply_change_stream(spark, dataset_files(raw_root, "result_changes"), f"{work}/table",
                        f"{work}/checkpoint")
    return read_applied(spark, f"{work}/table")
