"""Incremental file ingestion with Structured Streaming.

New raw files in a landing folder are picked up once each: the file source records
the files it has taken in the checkpoint, so a restart resumes after the last
committed micro-batch and a run with no new files changes nothing.  Each
micro-batch is written to its own folder named by batch id, replacing that folder,
so a replayed batch overwrites its own earlier attempt instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans.tables import ingest
from pitwall.sources.files import CSV_READ_OPTIONS
from pitwall.sources.specs import SPECS

BATCH_COLUMN = "batch_id"

#: How far a file's modification time may lie behind the newest one seen.  Spark's own limit is a
#: week, beyond which it skips files without an error; copied files keep old times.
MAX_FILE_AGE = "36500d"


def dataset_files(root: str, name: str) -> str:
    """A stream source path matching exactly ``<root>/<name>.parquet``, file or folder.

    The file source lists a folder or a glob; the character class makes the single
    delivered file a glob.
    """
    return f"{root}/{name}[.]parquet"


def raw_stream(spark: SparkSession, source: str, name: str, fmt: str = "csv",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one raw dataset's files arriving under ``source`` (a folder or glob)."""
    spec = SPECS[name]
    reader = spark.readStream.schema(spec.raw_schema).option("maxFileAge", MAX_FILE_AGE)
    if fmt == "csv":
        reader = (reader.options(**CSV_READ_OPTIONS)
                  .option("header", spec.header).option("multiLine", spec.multiline)
                  .option("enforceSchema", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(source)


def write_batches_idempotently(target: str):
    """A ``foreachBatch`` writer that replaces the folder of the batch id it is given."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")
    return write


def ingest_new_files(spark: SparkSession, source: str, name: str, target: str, checkpoint: str,
                     fmt: str = "csv", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest every file not taken before into the processed folder, then stop.

    Runs with ``availableNow``: all files present at the start are processed (in
    micro-batches of ``max_files_per_trigger``) and the query ends.  Each row gets
    its micro-batch's time as ``ingestion_date``.
    """
    stream = ingest(raw_stream(spark, source, name, fmt, max_files_per_trigger), SPECS[name])
    query = (
        stream.writeStream.foreachBatch(write_batches_idempotently(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The processed table the stream has written so far (empty before the first batch)."""
    columns = SPECS[name].output_columns
    try:
        return spark.read.parquet(target).select(*columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    empty = ingest(spark.createDataFrame([], SPECS[name].raw_schema), SPECS[name])
    return empty
