"""Shuffle rows uniformly into shards whose sizes differ by at most one.

How many rows each input partition sends to each shard is drawn from the hypergeometric
distribution, the one a uniform shuffle of all rows follows, so shard sizes are exact
without any coordination.  The partitions are split in halves again and again, and a task
draws only the splits on the way to its own partition, from seeds that all tasks share.
Each partition deals its rows in random order, rows are exchanged, and each shard is
put in random order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import ensure_checkpoint_dir

#: Rows that one task puts in order; larger shards are made of several such cells.
CELL_ROWS = 1_000_000

#: Populations from which numpy can draw hypergeometric numbers.
_DRAWABLE = 1_000_000_000
#: Standard deviations around the likeliest number beyond which none is ever drawn.
_REACH = 12


def hypergeometric(good: int, bad: int, taken: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of good rows that ``taken`` rows of all can hold, with their probabilities.

    Neighbouring probabilities have a simple ratio, so populations of any size work.
    """
    mode = (taken + 1) * (good + 1) // (good + bad + 2)
    spread = taken / (good + bad) * good / (good + bad) * bad
    reach = int(_REACH * spread ** 0.5) + 3 * _REACH
    numbers = np.arange(max(0, taken - bad, mode - reach), min(good, taken, mode + reach) + 1)
    k = numbers[:-1].astype(np.float64)
    steps = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    weights = np.exp(logs - logs.max())
    return numbers, weights / weights.sum()


def split_counts(room: np.ndarray, taken: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``taken`` rows, drawn from all, go to each cell with the given room.

    Cells too large for numpy's generator are halved by draws from the same distribution.
    """
    total = int(room.sum())
    if room.size == 1 or taken in (0, total):
        return room * (taken > 0) if room.size > 1 else np.array([taken])
    if total < _DRAWABLE:
        return rng.multivariate_hypergeometric(room, taken, method="marginals")
    middle = room.size // 2
    left = int(room[:middle].sum())
    numbers, shares = hypergeometric(left, total - left, taken)
    drawn = int(numbers[min(np.searchsorted(np.cumsum(shares), rng.random()), numbers.size - 1)])
    return np.concatenate((split_counts(room[:middle], drawn, rng), split_counts(room[middle:], taken - drawn, rng)))


def partition_counts(partition: int, ends: np.ndarray, room: np.ndarray, seed: int) -> np.ndarray:
    """One row of the communication matrix: what a partition sends to each cell."""
    low, high = 0, ends.size
    while high - low > 1:
        middle = (low + high) // 2
        before = int(ends[low - 1]) if low else 0
        left = split_counts(room, int(ends[middle - 1]) - before, np.random.default_rng([seed, low, high]))
        if partition < middle:
            high, room = middle, left
        else:
            low, room = middle, room - left
    return room


def _dealer(ends: np.ndarray, room: np.ndarray, seed: int):
    hands = {}

    def hand(partition: int) -> tuple[np.ndarray, np.ndarray]:
        if partition not in hands:
            rng = np.random.default_rng([seed, partition])
            cells = np.repeat(np.arange(room.size), partition_counts(partition, ends, room, seed))
            hands.clear()
            hands[partition] = rng.permutation(cells), rng.integers(0, 1 << 62, cells.size)
        return hands[partition]

    @F.pandas_udf("struct<cell:long,key:long>")
    def deal(places: pd.Series) -> pd.DataFrame:
        if places.empty:
            return pd.DataFrame({"cell": places, "key": places})
        cells, keys = hand(int(places.iloc[0]) >> 33)
        at = places.to_numpy() & ((1 << 33) - 1)
        return pd.DataFrame({"cell": cells[at], "key": keys[at]})

    return deal


def uniform_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0) to all rows.

    Any columns pass through, with nulls and repeated rows; existing columns of those two
    names are replaced.  The rows are first written to the checkpoint folder, which fixes
    the partition each stands in.  With fewer rows than shards some shards are empty.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    fixed = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")).checkpoint()
    sizes = np.zeros(max(1, fixed.rdd.getNumPartitions()), np.int64)
    for part in fixed.groupBy(F.spark_partition_id().alias("p")).count().collect():
        sizes[part["p"]] = part["count"]
    total = int(sizes.sum())
    per_shard = max(1, -(-total // (shards * CELL_ROWS)))
    shard_rows = total // shards + (np.arange(shards) < total % shards)
    room = (shard_rows[:, None] // per_shard + (np.arange(per_shard) < shard_rows[:, None] % per_shard)).ravel()

    deal = _dealer(np.cumsum(sizes), room, seed)
    dealt = fixed.withColumn("place", F.monotonically_increasing_id()).withColumn("to", deal("place"))
    shard = F.floor(F.col("to.cell") / per_shard).cast("int")
    cell = F.col("to.cell") % per_shard
    held = F.lit(total // shards) + F.when(shard < total % shards, 1).otherwise(0)
    before = cell * F.floor(held / per_shard) + F.least(cell, held % per_shard)
    order = F.row_number().over(Window.partitionBy("to.cell").orderBy("to.key", "place"))
    return dealt.select("row.*", shard.alias("shard"), (before + order - 1).cast("long").alias("slot"))
