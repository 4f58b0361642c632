"""Mix sources to target weights: which words of which document fill which training block.

The words of each source are packed into blocks of fixed length.  How many blocks of each
source a shard takes is drawn from the multinomial distribution, given each source's total,
so that every mix meets its targets.  A source's numbered slots map to its blocks through a
pseudorandom permutation per pass, and documents join the blocks by index.  No text is moved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.expressions import WORD
from pitwall.llm.stored import stored
from pitwall.llm.uniform_shards import split_counts
from pitwall.operators.running import running_totals

BLOCK_WORDS = 512
SHARD_BLOCKS = 1024
#: How often a word may be taken at most.
MOST_REPEATS = 3

_ROUNDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each index moved by a pseudorandom permutation of ``0 .. size - 1`` that its key selects.

    A Feistel network permutes the next power of four; indices that leave the range go
    through it again until they return.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    moved, key, out = index.astype(np.uint64), key.astype(np.uint64), np.ones(index.size, bool)
    while out.any():
        at, h, m = moved[out], half[out], mask[out]
        left, right = at >> h, at & m
        for constant in _ROUNDS:
            mixed = (right + key[out] + np.uint64(1)) * np.uint64(constant)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(_ROUNDS[0]) >> np.uint64(33)) & m
        moved[out] = left << h | right
        out = moved >= size.astype(np.uint64)
    return moved.astype(np.int64)


def shard_slots(shard: int, ends: np.ndarray, slots: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first slot of each source that a shard takes, and how many.

    The shards are halved down to this one; each split is drawn from a seed that all tasks share.
    """
    low, high, first = 0, ends.size, np.zeros_like(slots)
    while high - low > 1:
        middle = (low + high) // 2
        before = int(ends[low - 1]) if low else 0
        left = split_counts(slots, int(ends[middle - 1]) - before, np.random.default_rng([seed, low, high]))
        if shard < middle:
            high, slots = middle, left
        else:
            low, first, slots = middle, first + left, slots - left
    return first, slots


def with_targets(sources: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words to take, to sources with ``size`` and ``weight``.

    Together the targets are all words there are.  None is above ``most`` times its source's
    size; what is above is shared by weight among the others until none is.
    """
    room = most * F.col("size")
    level = -1.0
    while True:
        full = room <= F.col("weight") * level
        sums = sources.agg(F.sum("size"), F.sum(F.when(full, room).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        if not sums[2] or (raised := (sums[0] - sums[1]) / sums[2]) <= level:
            return sources.withColumn("target", F.least(room.cast("double"), F.col("weight") * level))
        level = raised


def _sources(sizes: DataFrame, weight: Column, block: int) -> DataFrame:
    """One row a source: its place in the order of names, words, target, blocks, and slots to fill."""
    totals = sizes.groupBy("tree").agg(F.first("source").alias("source"), F.sum("size").alias("size"), F.lit(1).alias("one"))
    placed = running_totals(totals, [], ["tree"], {"place": "one"}).withColumn("place", F.col("place") - 1).drop("one")
    aimed = with_targets(stored(placed.withColumn("weight", weight.cast("double")), "sources"))
    wanted = F.round("target").cast("long")
    return stored(
        aimed.withColumn("blocks", F.ceil(F.col("size") / block))
        .withColumn("passes", F.when(F.col("size") > 0, F.floor(wanted / F.col("size"))).otherwise(0))
        .withColumn("rest", wanted - F.col("passes") * F.col("size"))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block)), "source-targets")


def _slots(sources: DataFrame, shard_blocks: int, block: int, seed: int) -> DataFrame:
    """Every slot of every shard: the source and block that fill it, and how many words it takes."""
    by_place = sources.select("place", "slots").orderBy("place").toPandas()["slots"].to_numpy(np.int64)
    total = int(by_place.sum())
    ends = np.minimum(np.arange(1, -(-total // shard_blocks) + 1) * shard_blocks, total)

    @F.pandas_udf("array<struct<place:long,first:long,count:long>>")
    def drawn(shards: pd.Series) -> pd.Series:
        def one(shard: int) -> list[dict]:
            first, count = shard_slots(shard, ends, by_place, seed)
            return [{"place": int(s), "first": int(first[s]), "count": int(count[s])} for s in np.flatnonzero(count)]
        return shards.map(one)

    @F.pandas_udf("long")
    def block_of(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    shards = sources.sparkSession.range(ends.size).withColumnRenamed("id", "shard")
    slots = (shards.select("shard", F.explode(drawn("shard")).alias("d"))
             .select("shard", "d.place", F.explode(F.sequence("d.first", F.col("d.first") + F.col("d.count") - 1)).alias("slot"))
             .join(sources.select("place", "tree", "blocks", "passes", "rest"), "place")
             .withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))).withColumn("index", F.col("slot") % F.col("blocks")))
    # The last block may be short, so it stays last: the cut where a target ends is then known.
    last = F.col("index") == F.col("blocks") - 1
    moved = block_of("index", F.greatest(F.col("blocks") - 1, F.col("index") + 1), F.pmod(F.xxhash64("place", "pass", F.lit(seed)), F.lit(1 << 31)))
    words = F.when(F.col("pass") == F.col("passes"), F.least(F.lit(block), F.col("rest") - F.col("index") * block)).otherwise(block)
    order = Window.partitionBy("shard").orderBy(F.xxhash64("place", "slot", F.lit(seed)), "place", "slot")
    return slots.select("shard", (F.row_number().over(order) - 1).alias("place"), "tree",
                        F.when(last, F.col("index")).otherwise(moved).alias("block"), words.alias("words"))


def mixed_sources(docs: DataFrame, weight: Column, source: str = "source", doc_id: str = "doc_id", text: str = "text",
                  block: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fill blocks of ``block`` words from all sources in proportion to their weights.

    ``weight`` is an expression over ``source`` and ``place``, the source's place in the order
    of names (null is a source of its own, in last place).  Returns three tables.  Documents: ``doc_id``,
    ``source``, ``size`` in words.  Sources: ``source``, ``size``, ``target``.  The mix: ``shard``, ``place``
    in the shard, ``at`` (the word of the block where the piece starts), ``doc_id`` and the piece's words
    ``begin`` to ``end`` (exclusive).  A null text has no words, and documents without words fill nothing.
    Repeated rows are mixed as separate documents.  What goes to all tasks is one number a source.
    The same rows and seed give the same mix.
    """
    name = F.col(f"`{source}`").cast("string")
    sizes = stored(docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), name.alias("source"),
        F.when(name.isNull(), "~").otherwise(F.concat(F.lit("="), name)).alias("tree"),
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(f"`{doc_id}`")).alias("order")), "document-sizes")
    sources = _sources(sizes, weight, block)
    slots = _slots(sources, shard_blocks, block, seed)

    placed = (running_totals(sizes.where("size > 0"), ["tree"], ["order", "doc_id", "size"], {"stop": "size"})
              .withColumn("start", F.col("stop") - F.col("size")))
    pieces = placed.select("tree", "doc_id", "start", "stop", F.explode(
        F.sequence(F.floor(F.col("start") / block), F.floor((F.col("stop") - 1) / block))).alias("block"))
    opens = F.col("block") * block
    mix = (pieces.join(slots, ["tree", "block"])
           .withColumn("from", F.greatest("start", opens)).withColumn("to", F.least("stop", opens + F.col("words")))
           .where(F.col("from") < F.col("to"))
           .select("shard", "place", (F.col("from") - opens).alias("at"), "doc_id",
                   (F.col("from") - F.col("start")).alias("begin"), (F.col("to") - F.col("start")).alias("end")))
    return sizes.select("doc_id", "source", "tree", "size"), sources, mix


def block_texts(mix: DataFrame, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The text of every block of a mix: ``shard``, ``place``, ``text``, its words joined by one space."""
    words = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.regexp_extract_all(F.col(f"`{text}`"), F.lit(WORD), F.lit(0)).alias("words"))
    pieces = mix.join(words, "doc_id").select("shard", "place", F.struct(
        "at", F.array_join(F.slice("words", (F.col("begin") + 1).cast("int"), (F.col("end") - F.col("begin")).cast("int")), " ").alias("text")).alias("piece"))
    return pieces.groupBy("shard", "place").agg(F.array_join(F.array_sort(F.collect_list("piece"))["text"], " ").alias("text"))
