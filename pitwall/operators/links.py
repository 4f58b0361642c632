"""Connected groups of linked ids, found by joins and grouped minima.

Ids and links stay distributed.  Each pass hangs the larger neighbours of every id on its
smallest neighbour, then the smaller ones, which roughly squares the reach of a pass, and
writes the links to the shared checkpoint folder so that a lost executor costs one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import ensure_checkpoint_dir


def _hang(links: DataFrame) -> DataFrame:
    """Hang every (a, b) on the least id among a and its neighbours b."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def connected(links: DataFrame) -> DataFrame:
    """The least id of each connected group.

    ``links`` has two long columns, ``a`` and ``b``; rows with a null or with equal ends say
    nothing.  Returns ``id, root`` for every id that has a link, including the root itself.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = _digest(links)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        hung = _hang(links)
        links = (hung.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(hung.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint())
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionAll(roots)
