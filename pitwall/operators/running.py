"""Running totals that stay balanced when one group holds much of the data.

A window ``sum(...) over (partition by keys order by ...)`` sorts each group in a
single task.  When one group can hold a large share of all rows (one driver who
enters almost every race, in a season whose races grow with the data), that task
does most of the work.  ``running_totals`` instead computes exact prefix sums in
pieces:

1. rows are range-partitioned on (keys, order), so a large group is spread over
   many partitions, each holding a contiguous stretch of its order;
2. within each partition every group's stretch gets a local running sum;
3. each stretch's total is summed up over the earlier stretches of its group
   (a window over at most one row per partition and group);
4. that offset is added to the local sums.

The partitioned rows are checkpointed to the session's checkpoint folder, so every
step sees the same partition of every row even when tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import ensure_checkpoint_dir

SEGMENT = "__segment"


def running_totals(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, str],
                   partitions: int | None = None) -> DataFrame:
    """``df`` with running sums: ``totals`` names, for each new column, the column it adds up.

    Each sum runs over its key's rows up to this one in ``order``.  Rows must be unique on
    (keys, order), or alike in all they carry, and keys must not be null.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c) for c in [*keys, *order]]
    placed = (
        df.repartitionByRange(n, *ordered)
        .withColumn(SEGMENT, F.spark_partition_id())
        .checkpoint()
    )
    local = Window.partitionBy(SEGMENT, *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(
        Window.unboundedPreceding, -1)
    sums = placed.groupBy(SEGMENT, *keys).agg(*[F.sum(value).alias(f"__sum_{name}") for name, value in totals.items()])
    offsets = sums.select(SEGMENT, *keys, *[
        F.coalesce(F.sum(f"__sum_{name}").over(earlier), F.lit(0)).alias(f"__before_{name}") for name in totals])
    local_sums = placed.withColumns({name: F.sum(value).over(local) for name, value in totals.items()})
    return (
        local_sums.join(offsets, [SEGMENT, *keys])
        .withColumns({name: F.col(name) + F.col(f"__before_{name}") for name in totals})
        .drop(SEGMENT, *[f"__before_{name}" for name in totals])
    )


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over each key's rows up to this one in ``order``."""
    return running_totals(df, keys, order, {name: value}, partitions)


def previous_in_order(df: DataFrame, keys: list[str], order: str, value: str, name: str,
                      block: int = 1024, summary_source: DataFrame | None = None) -> DataFrame:
    """``df`` with ``name``: ``value`` on the previous row of the same key in ``order``.

    ``order`` is an integer column with distinct values per key.  Rows are cut into
    blocks of ``block`` consecutive order values, so a ``lag`` runs within groups of
    at most ``block`` rows whatever the size of a key; the first row of a block takes
    the value of the last row of the key's nearest earlier block, found from one
    summary row per block.  The first row of a key gets NULL.

    ``summary_source`` may give the same rows with identical copies left in (for
    example before deduplication): the per-block summary does not change with copies,
    and its partial aggregate then reads those rows directly, reducing them a
    thousandfold before any shuffle instead of waiting for ``df``'s own shuffle.
    """
    blocked = df.withColumn("__block", F.floor(F.col(order) / F.lit(block)))
    within = Window.partitionBy(*keys, "__block").orderBy(order)
    rows = blocked.withColumn("__prev", F.lag(value).over(within)).withColumn(
        "__first", F.row_number().over(within) == 1)
    source = blocked if summary_source is None else summary_source.withColumn(
        "__block", F.floor(F.col(order) / F.lit(block)))
    last = source.groupBy(*keys, "__block").agg(F.max_by(value, order).alias("__last"))
    carry = last.withColumn(
        "__carry", F.lag("__last").over(Window.partitionBy(*keys).orderBy("__block"))
    ).select(*keys, "__block", "__carry")
    joined = rows.join(carry, [*keys, "__block"])
    return joined.withColumn(
        name, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    ).drop("__block", "__prev", "__first", "__carry")
