"""A Merkle manifest of a data set: one root hash, and a short proof for every row.

Rows are leaves in the order of their ids, one tree a group; the group roots form a last
tree.  No leaf is sorted over the data set.  The ids of a group are merged into bitmap words of 64
ids, without the empty words, and a directory holds how many ids come before each word.  A
leaf's place is that number plus the bits before its own.  Places then key fixed arrays of
``WIDTH`` nodes, each reduced by several levels at once, so no group meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.expressions import ordered_key
from pitwall.llm.stored import stored
from pitwall.operators.running import running_totals

FANOUT = 3
#: Levels that one array of nodes is reduced by, and the nodes it holds.
STEPS = 5
WIDTH = FANOUT ** STEPS

#: Bits of a node number that one level of the directory resolves.
_DIRECTORY_BITS = 10
#: Makes word numbers of negative ids positive.
_WORD_OFFSET = 1 << 57
_POWERS = [FANOUT ** i for i in range(40)]


def combined(*parts: Column) -> Column:
    """The lower-case SHA-256 of the parts, put together as text."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*values: Column) -> Column:
    """The hash of one row: each value as its length in bytes, a colon and its text; ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return combined(*[F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
                      for text in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, run: combined(run["before"], node, run["after"]))


def siblings(path: Column) -> Column:
    """All hashes on a path as one text, from the leaf's level up and left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")


def _word_starts(words: DataFrame) -> DataFrame:
    """Add ``start``: how many rows of the word's tree stand in earlier words."""
    spread = words.groupBy("tree").agg(F.max("word").bitwiseXOR(F.min("word")).alias("bits")).agg(F.max("bits")).first()[0]
    starts = None
    for level in reversed(range(-(-(spread or 0).bit_length() // _DIRECTORY_BITS) or 1)):
        parent = F.shiftright("node", _DIRECTORY_BITS)
        earlier = Window.partitionBy("tree", "parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
        nodes = (words.groupBy("tree", F.shiftright("word", level * _DIRECTORY_BITS).alias("node")).agg(F.sum("rows").alias("rows"))
                 .withColumn("parent", parent)
                 .withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
        if starts is not None:
            above = starts.select("tree", F.col("node").alias("parent"), F.col("start").alias("above"))
            nodes = nodes.join(above, ["tree", "parent"]).withColumn("start", F.col("start") + F.col("above"))
        starts = nodes.select("tree", "node", "start")
    return words.join(starts.withColumnRenamed("node", "word"), ["tree", "word"])


def _placed(leaves: DataFrame) -> DataFrame:
    """Add ``slot``, the place of each leaf in its tree, by rank queries on the bitmaps."""
    bit = F.col("id").bitwiseAND(63).cast("int")
    leaves = leaves.withColumn("word", F.shiftright("id", 6) + F.lit(_WORD_OFFSET))
    words = stored(leaves.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("ids"), F.count("*").alias("rows")), "id-bitmaps")
    found = leaves.join(_word_starts(words), ["tree", "word"])
    before = F.bit_count(F.col("ids").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))))
    single = F.col("rows") == F.bit_count("ids")
    in_word = F.row_number().over(Window.partitionBy("tree", "word").orderBy("id", "hash")) - 1
    return (found.where(single).withColumn("slot", F.col("start") + before)
            .unionByName(found.where(~single).withColumn("slot", F.col("start") + in_word))
            .select("tree", "slot", "hash", "row"))


def _reduced(nodes: Column, steps: Column) -> Column:
    """An array of nodes at every level, from the nodes themselves to ``steps`` levels above."""
    def above(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int"))
        return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(level, run * FANOUT + 1, FANOUT), ""), 256))

    return F.aggregate(F.array_repeat(F.lit(0), steps), F.array(nodes),
                       lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _path(levels: Column, place: Column) -> Column:
    """The siblings of a node at every level of its array, as texts before and after it."""
    def run(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FANOUT), height)).cast("int")
        first = at - at % FANOUT
        return F.struct(F.array_join(F.slice(level, first + 1, at - first), "").alias("before"),
                        F.array_join(F.slice(level, at + 2, first + FANOUT - 1 - at), "").alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), run)


def _arrays(nodes: DataFrame) -> list[DataFrame]:
    """The arrays of nodes that lead from ``tree, slot, hash, row`` to one root a tree."""
    sizes = stored(nodes.groupBy("tree").agg(F.count("*").alias("nodes")), "tree-sizes")
    largest = sizes.agg(F.max("nodes")).first()[0] or 0
    steps = F.size(F.filter(F.array(*[F.lit(p).cast("long") for p in _POWERS[:STEPS]]), lambda power: power < F.col("nodes")))
    passes, shrunk = [], 1
    while True:
        slots = F.array_sort(F.collect_list(F.struct("slot", "hash", "row")))
        arrays = nodes.groupBy("tree", F.floor(F.col("slot") / WIDTH).alias("array")).agg(slots.alias("slots"))
        left = sizes.select("tree", F.ceil(F.col("nodes") / shrunk).alias("nodes"))
        arrays = stored(arrays.join(left, "tree").withColumn("levels", _reduced(F.col("slots.hash"), steps)).drop("nodes"), "merkle-arrays")
        passes.append(arrays)
        if largest <= WIDTH * shrunk:
            return passes
        shrunk *= WIDTH
        nodes = _tops(arrays)


def _tops(arrays: DataFrame) -> DataFrame:
    return arrays.select("tree", F.col("array").alias("slot"), F.element_at(F.element_at("levels", -1), 1).alias("hash"),
                         F.lit(None).cast("string").alias("row"))


def _descended(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The rows below the roots, with ``path`` up to the top; ``above`` has what lies above each tree's root."""
    kept = [c for c in above.columns if c not in ("tree", "path")]
    found = above.withColumn("array", F.lit(0).cast("long"))
    for arrays in reversed(passes):
        down = (arrays.join(found, ["tree", "array"])
                .select("tree", *kept, F.col("path").alias("above"), "levels", F.posexplode("slots").alias("place", "node")))
        found = down.select("tree", *kept, F.col("node.slot").alias("array"), F.col("node.row").alias("row"),
                            F.concat(_path(F.col("levels"), F.col("place")), "above").alias("path"))
    return found


def merkle_manifest(rows: DataFrame, group: str = "source", row_id: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of all) and ``path`` to rows with a hash each.

    ``path`` lists, from the leaf up, the sibling hashes ``before`` and ``after`` the row's
    node; ``folded`` leads from a row's hash and its path to the root.  Groups are ordered by
    their bytes, null first, and rows in them by id.  Every row is a leaf, repeated rows too; rows that
    share an id are ordered by hash, and a null id comes first.  All other columns pass
    through; existing columns of the three names are replaced.
    """
    rows = rows.drop("subroot", "root", "path")
    leaves = stored(rows.select(
        ordered_key(F.col(f"`{group}`")).alias("tree"),
        F.coalesce(F.col(f"`{row_id}`").cast("long"), F.lit(-1 << 63)).alias("id"), F.col(f"`{leaf}`").alias("hash"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), "leaves")
    passes = _arrays(_placed(leaves))

    groups = running_totals(_tops(passes[-1]).select("tree", "hash", F.lit(1).alias("one")), [], ["tree"], {"place": "one"})
    top = _arrays(stored(groups.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("slot"), "hash",
                                       F.struct("tree", "hash").alias("row")), "subroots"))
    root = _tops(top[-1]).select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    above = _descended(top, root).select("row.tree", F.col("row.hash").alias("subroot"), "root", "path")
    return _descended(passes, above).select("row.*", "subroot", "root", "path")
