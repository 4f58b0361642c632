"""The trie of conversation prefixes: which openings conversations share, and what sharing saves.

Turns become numbered positions, and every ``WIDTH`` positions one row of columns.  A SQL
ROLLUP over these columns groups the prefixes of all lengths at once; ``grouping_id`` tells
the length.  Longer conversations go on in further rows, grouped by a key of everything
before them.

Each node belongs to its least conversation, so the nodes of a conversation are the last
part of its path.  Sums over a subtree are therefore sums over the conversations that pass
its top, which a second ROLLUP takes: no walk from level to level is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.expressions import WORD
from pitwall.llm.stored import stored
from pitwall.operators.running import running_totals

#: Positions in one row of columns.
WIDTH = 8
#: Conversations whose ids are joined into one text before they are hashed, as a power of two.
_ID_BITS = 7

_TURNS = [f"t{i}" for i in range(WIDTH)]
_DIGEST = "decimal(38,0)"


def _digest(turns: list[Column]) -> Column:
    """A number of about 100 bits for one row of turns; rows add up to the key of a prefix."""
    ids = [turn["id"] for turn in turns]
    halves = [F.shiftrightunsigned(F.xxhash64(F.lit(seed), "block", *ids), 14).cast("decimal(16,0)") for seed in (1, 2)]
    whole = halves[0] * F.lit(1 << 50).cast("decimal(16,0)") + halves[1]
    return F.when(ids[0].isNull(), F.lit(0)).otherwise(whole).cast("decimal(33,0)")


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns without their texts: ``conv_id``, ``turn``, ``id`` (equal for equal role and text) and ``words``.

    A null role or text is empty, and turns without a ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.substring(content, 1, 32)).alias("id"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


def numbered_turns(marked: DataFrame) -> DataFrame:
    """Add ``position``, from 1 in each conversation, and ``so_far``, the words up to the turn's end.

    Turns are ordered by ``turn``, null first, and those with the same number by ``id``.
    """
    return stored(running_totals(marked.withColumn("one", F.lit(1)), ["conv_id"], ["turn", "id", "words"],
                                 {"position": "one", "so_far": "words"}).drop("one"), "numbered-turns")


def _rows_of_columns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation as rows of ``WIDTH`` turns, with the key of what is ``before`` and ``through`` each row."""
    turn = F.struct("position", F.struct("id", "so_far", "words").alias("turn"))
    rows = (turns.groupBy("conv_id", F.floor((F.col("position") - 1) / WIDTH).alias("block"))
            .agg(F.array_sort(F.collect_list(turn))["turn"].alias("turns")))
    rows = (conversations.join(rows, "conv_id", "left").withColumn("block", F.coalesce("block", F.lit(0)))
            .select("conv_id", "length", "total", "block", *[F.get("turns", F.lit(i)).alias(t) for i, t in enumerate(_TURNS)]))
    rows = rows.withColumn("digest", _digest([F.col(t) for t in _TURNS]))
    keyed = running_totals(rows, ["conv_id"], ["block"], {"through": "digest"})
    return keyed.withColumns({"through": F.col("through").cast(_DIGEST),
                              "before": (F.col("through") - F.col("digest")).cast(_DIGEST)}).drop("digest")


def _prefixes(rows: DataFrame, sums: str) -> DataFrame:
    """One row for every distinct prefix, with aggregates over the conversations that start with it."""
    columns = ", ".join(_TURNS)
    grouped = rows.sparkSession.sql(
        f"select block, before, {columns}, {WIDTH} - bit_count(grouping_id()) as used, {sums} "
        f"from {{rows}} group by block, before, rollup({columns})", rows=rows)
    last = F.get(F.array(*_TURNS), F.col("used") - 1)
    return (grouped.withColumn("last", last).where("last is not null or (used = 0 and block = 0)")
            .withColumn("depth", (F.col("block") * WIDTH + F.col("used")).cast("long"))
            .withColumn("above", F.coalesce(F.col("last.so_far") - F.col("last.words"), F.lit(0))))


def _owned(rows: DataFrame) -> DataFrame:
    """Where the nodes of each conversation begin, the words above them, and whether they end in a leaf."""
    nodes = _prefixes(rows, "min(conv_id) as conv_id, max(length) as longest")
    return nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.min("above").alias("own_above"),
                                        F.max((F.col("depth") == F.col("longest")).cast("int")).alias("leaf"))


def _id_list_hashes(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each key's conversation ids, ascending and joined by commas.

    Runs of ids are joined first, and a key's runs are hashed one after the other, so that a
    key with very many conversations needs no more memory than others.
    """
    runs = (ends.groupBy("key", F.shiftright("conv_id", _ID_BITS).alias("run"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            done = []
            for next_key, ids in zip(batch["key"], batch["ids"]):
                if next_key == key:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((key, digest.hexdigest()))
                    key, digest = next_key, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])

    return (runs.repartition("key").sortWithinPartitions("key", "run").select("key", "ids")
            .mapInPandas(hashed, f"key {_DIGEST}, ends_sha256 string"))


def prefix_trie(marked: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``marked`` comes from ``marked_turns``; repeated turns count again.  ``conversations`` may
    list further ``conv_id`` without turns.  No conversations give no rows.

    A node is named by ``conv_id``, the least conversation that starts with it, and ``depth``.  Also returned:
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below it),
    ``saved_tokens`` (words that need no second reading at or below it) and ``ends_sha256`` (of the ids of
    the conversations that end there).
    """
    numbered = numbered_turns(marked)
    lengths = numbered.groupBy("conv_id").agg(F.max("position").alias("length"), F.max("so_far").alias("total"))
    if conversations is not None:
        more = conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("length"), F.lit(0).alias("total"))
        lengths = lengths.unionAll(more).groupBy("conv_id").agg(F.max("length").alias("length"), F.max("total").alias("total"))
    rows = stored(_rows_of_columns(numbered, lengths), "turn-columns")

    owned = rows.join(_owned(rows), "conv_id", "left").withColumns({
        "own": F.coalesce(F.col("total") - F.col("own_above"), F.lit(0)), "leaf": F.coalesce("leaf", F.lit(0))})
    nodes = _prefixes(owned, "min(struct(conv_id, own_from, own_above)) as least, count(*) as n_convs, "
                             "sum(leaf) as n_leaves, sum(total) as total, sum(own) as own")
    parent = F.when(F.col("used") > 1, F.col("before") + _digest(
        [F.when(F.col("used") - 1 > i, F.col(t)) for i, t in enumerate(_TURNS)])).when(F.col("used") == 1, F.col("before"))
    repeated = F.col("total") - F.col("n_convs") * F.col("above")
    once = F.col("own") + F.col("least.own_above") - F.col("above")
    nodes = stored(nodes.select(
        (F.col("before") + _digest([F.col(t) for t in _TURNS])).cast(_DIGEST).alias("key"), parent.cast(_DIGEST).alias("parent"),
        F.col("least.conv_id").alias("conv_id"), "depth", (F.col("depth") > F.col("least.own_from")).alias("same"),
        "n_convs", "n_leaves", (repeated - once).alias("saved_tokens")), "trie-nodes")

    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = (nodes.where("same").withColumn("parent_conv_id", F.col("conv_id"))
              .unionByName(nodes.where("not same and depth > 0").join(above, "parent"))
              .unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    ends = rows.where(F.col("block") == F.greatest(F.floor((F.col("length") - 1) / WIDTH), F.lit(0))).select(F.col("through").alias("key"), "conv_id")
    return joined.join(children, "key", "left").join(_id_list_hashes(ends), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
