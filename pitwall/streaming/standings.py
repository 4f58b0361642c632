"""Constructor standings maintained from results arriving as a stream.

Raw results stream in, are shaped like the processed results and joined to the
static race, circuit, driver and team tables as the reporting table is.  A streaming
aggregate keeps one row per (season, team) in the state store, so the state is
bounded by seasons times teams, not by the data.  Each micro-batch receives the full
aggregate (complete mode), ranks it within each season and writes it to the folder
of its batch id; readers take the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.ranking import rank_within
from pitwall.plans import marts
from pitwall.plans.tables import RacingTables, ingest
from pitwall.session import scratch_path
from pitwall.sources.specs import RESULTS
from pitwall.streaming.file_ingest import (
    BATCH_COLUMN,
    dataset_files,
    raw_stream,
    write_batches_idempotently,
)


def constructor_standings_stream(spark: SparkSession, source: str, tables: RacingTables, target: str,
                                 checkpoint: str, fmt: str = "parquet",
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep constructor standings for the results files under ``source``; stops when caught up."""
    results = ingest(raw_stream(spark, source, "results", fmt, max_files_per_trigger), RESULTS)
    rows = marts.race_results(results, tables.races(), tables.circuits(), tables.drivers(),
                              tables.constructors())
    totals = rows.groupBy(*marts.TEAM_KEYS).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    write = write_batches_idempotently(target)

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_within(batch, ["race_year"], [F.desc("total_points"), F.desc("wins")])
        write(ranked.select(*marts.TEAM_KEYS, "total_points", "wins", "rank"), batch_id)

    query = (
        totals.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_standings(spark: SparkSession, target: str) -> DataFrame:
    """The standings of the newest micro-batch."""
    newest = spark.read.parquet(target).agg(F.max(BATCH_COLUMN)).first()[0]
    return (
        spark.read.parquet(f"{target}/{BATCH_COLUMN}={newest}")
        .select(*marts.TEAM_KEYS, "total_points", "wins", "rank")
    )


def streaming_standings_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Constructor standings kept by a stream over the delivered results files."""
    work = scratch_path(spark, "streaming-standings")
    constructor_standings_stream(spark, dataset_files(raw_root, "results"), RacingTables(spark, raw_root),
                                 f"{work}/standings", f"{work}/checkpoint")
    return read_standings(spark, f"{work}/standings")
