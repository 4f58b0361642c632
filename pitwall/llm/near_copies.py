"""Near-copy search: shared MinHash prefixes propose groups, exact word n-grams decide.

Every text gets one hash per tree over the first MinHash values of that tree.  How many values
count is the longest prefix that still finds a pair at the similarity limit with the
recall asked for.  Texts that share a prefix are compared by short sketches with the first of them, and
those far from it among themselves, so that prefixes shared by chance don't chain texts together.
Inside a group of chained texts all are compared exactly, block against block, so that a group of any size is spread
over tasks and no pair is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.stored import stored
from pitwall.llm.wordhash import mixed, shingles
from pitwall.operators.links import connected
from pitwall.session import ensure_checkpoint_dir

WORDS = 5
SIMILARITY = 0.8
TREES = 32
RECALL = 0.9999
FULL_DEPTH = 16

#: Share of the sketch in which a text may differ from the first of its group and need no further one.
CLOSE = 0.2
#: How often the texts far from the first of their group form groups of their own.
REGROUPINGS = 3

#: Texts and characters that one side of a block comparison holds.
BLOCK_TEXTS = 1000
BLOCK_CHARS = 4_000_000

#: Texts whose signatures are turned into keys and sketches at a time.
SIGNED_TEXTS = 200

_COLUMNS = 2048


def prefix_depth(similarity: float, trees: int, recall: float) -> int:
    """The longest prefix, shortened step by step, that finds a pair with at least this recall."""
    depth = FULL_DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


@cache
def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The factor and the mask of every hash function."""
    rng = np.random.default_rng(20240229)
    factors = rng.integers(0, 1 << 32, (n, 1), np.uint32) | np.uint32(1)
    return factors, rng.integers(0, 1 << 32, (n, 1), np.uint32)


def signature(grams: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """The least value of the n-grams under each hash function, one row per tree."""
    factors, masks = _hash_functions(trees * depth)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(trees * depth, 0xFFFFFFFF, np.uint32)
    for at in range(0, values.size, _COLUMNS):
        hashed = values[at:at + _COLUMNS] ^ masks
        hashed *= factors
        np.minimum(least, hashed.min(axis=1), out=least)
    return least.reshape(trees, depth)


def prefix_keys(least: np.ndarray) -> np.ndarray:
    """One hash per tree over its values, for one text or for many."""
    keys = np.arange(1, least.shape[-2] + 1, dtype=np.uint64)
    for column in np.moveaxis(least, -1, 0):
        keys = mixed(keys * np.uint64(0x100000001B3) + column)
    return keys.view(np.int64)


def sketch(least: np.ndarray) -> np.ndarray:
    """Two bits of every value of a text: the first bits of all, then the second bits, in words of 64."""
    values = mixed(least.astype(np.uint64))
    n = values.shape[-1]
    half = -(-n // 64) * 64
    bits = np.zeros((*values.shape[:-1], 2 * half), np.uint8)
    bits[..., :n] = values & np.uint64(1)
    bits[..., half:half + n] = values >> np.uint64(1) & np.uint64(1)
    return np.packbits(bits, axis=-1).view(np.int64)


def _apart(a: str, b: str, values: int) -> Column:
    """In how many of its values one sketch differs from another."""
    half = -(-values // 64)
    differs = [F.col(a)[i].bitwiseXOR(F.col(b)[i]) for i in range(2 * half)]
    return sum((F.bit_count(differs[i].bitwiseOR(differs[i + half])) for i in range(half)), F.lit(0))


def _signatures(words: int, trees: int, depth: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SIGNED_TEXTS):
                part = batch.iloc[at:at + SIGNED_TEXTS]
                ids, signatures = [], []
                for text_id, text in zip(part["text_id"], part["text"]):
                    grams = shingles(text, words)
                    if grams.size:
                        ids.append(text_id)
                        signatures.append(signature(grams, trees, depth))
                least = np.array(signatures, np.uint32).reshape(-1, trees, depth)
                yield pd.DataFrame({"text_id": np.array(ids, np.int64), "keys": list(prefix_keys(least)),
                                    "sketch": list(sketch(least.reshape(-1, trees * depth)))})

    return run


def chained(signatures: DataFrame, similarity: float, values: int) -> DataFrame:
    """Links that chain all texts which share a prefix and may be similar, with far fewer links than pairs.

    Of two similar texts with a common prefix, the sketches differ in ``reach`` values at most (by chance once in
    many millions).  Each text is linked to the least of its prefix unless their sketches are too far apart
    for a text similar to both.  A text close to the least one is done: all texts similar to it are linked to the same one.
    The others are grouped anew.  What is left in the end is linked without a look at the sketches.
    """
    differs = 0.75 * (1 - similarity)
    reach = values * differs + 6 * (values * differs * (1 - differs)) ** 0.5
    close = CLOSE * values
    keys = signatures.select("text_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    rows = stored(keys.join(shared, "key"), "shared-prefixes").join(signatures.select("text_id", "sketch"), "text_id")
    links = []
    for _ in range(REGROUPINGS):
        first = (rows.groupBy("key").agg(F.min(F.struct("text_id", "sketch")).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").select("key", F.col("first.text_id").alias("b"), F.col("first.sketch").alias("other")))
        met = stored(rows.join(first, "key").select("key", "text_id", "sketch", "b", _apart("sketch", "other", values).alias("apart")),
                     "met-texts")
        links.append(met.where(F.col("apart") <= close + reach).select(F.col("text_id").alias("a"), "b"))
        rows = met.where(F.col("apart") > close).select("key", "text_id", "sketch")
    rest = rows.groupBy("key").agg(F.min("text_id").alias("b"))
    return reduce(DataFrame.unionAll, links, rows.join(rest, "key").select(F.col("text_id").alias("a"), "b"))


def _linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sorted sets reach the Jaccard similarity."""
    sizes = np.array([s.size for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1
    column, row = (np.cumsum(counts > 1) - 1)[column[shared]], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if column.size else 0, _COLUMNS):
        low, high = np.searchsorted(column, [first, first + _COLUMNS])
        has = np.zeros((len(sets), int(column[high - 1]) - first + 1), np.float32)
        has[row[low:high], column[low:high] - first] = 1
        common += has @ has.T
    return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each connected group."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            front = np.array([start])
            root[start] = start
            while front.size:
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = start
    return root


def _compare(words: int, similarity: float):
    def run(cell: pa.Table) -> pa.Table:
        order = np.argsort(cell["text_id"].to_numpy())
        ids, block = cell["text_id"].to_numpy()[order], cell["block"].to_numpy()[order]
        texts = cell["text"].to_pylist()
        linked = _linked([shingles(texts[i], words) for i in order], similarity)
        np.fill_diagonal(linked, False)
        if cell["left"][0] != cell["right"][0]:
            linked &= block[:, None] != block[None, :]
        return pa.table({"text_id": ids, "links": linked.sum(axis=1), "near": ids[_roots(linked)]})

    return run


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """Put every document in a class of texts chained by near-copy links.

    Two different texts are linked if the Jaccard similarity of their word n-gram sets is at
    least ``similarity``.  Equal texts always share a class and count as one text.  A null
    text counts as empty; a text without words equals only itself, and one with fewer than
    ``words`` words is a single n-gram.  Repeated rows stay repeated.  Equal texts are told
    by a 64-bit hash.

    Returns one row per document: the id column, ``text_id`` (same for equal texts),
    ``class_id`` (same for all texts of a class; its least text_id) and ``n_links`` (the
    number of different texts linked to this one).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("text_id"), body.alias("text"))
    depth = prefix_depth(similarity, trees, recall)
    signatures = stored(texts.mapInPandas(_signatures(words, trees, depth), "text_id long, keys array<long>, sketch array<long>")
                        .dropDuplicates(["text_id"]), "signatures")
    groups = connected(chained(signatures, similarity, trees * depth)).withColumnRenamed("id", "text_id")

    # Copies of a text are reduced to one before texts meet anything else.
    candidates = texts.dropDuplicates(["text_id"]).join(groups, "text_id").checkpoint()
    sizes = candidates.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum(F.length("text")) / BLOCK_CHARS)).alias("blocks"))
    blocked = candidates.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("text_id", F.lit(1)), "blocks"))
    cells = (blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
    found = (cells.groupBy("root", "left", "right")
             .applyInArrow(_compare(words, similarity), "text_id long, links long, near long").checkpoint())
    classes = connected(found.select(F.col("text_id").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("text_id").agg(F.sum("links").alias("links"))

    members = counts.join(classes.withColumnRenamed("id", "text_id"), "text_id")
    rows = docs.select(F.col(doc_id), F.xxhash64(body).alias("text_id"))
    return rows.join(members, "text_id", "left").select(
        rows[doc_id], "text_id", F.coalesce("root", "text_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                        similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of every class, the one with the least id, with all its columns.

    Of repeated rows, and of rows without an id, one of a class is kept too.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    members = near_copies(docs, doc_id, text, words, similarity)
    # One key for text and id, so that texts are shuffled once and copies of a text spread by their ids.
    key = F.xxhash64("text_id", "id").alias("key")
    kept = (members.groupBy("class_id").agg(F.min(F.struct(F.col(doc_id).alias("id"), "text_id")).alias("kept"))
            .select("kept.*").select(key))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(body).alias("text_id"))
    return rows.select("row", key).join(kept, "key").dropDuplicates(["key"]).select("row.*")
