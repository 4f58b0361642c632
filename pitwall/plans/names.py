"""Find drivers and teams that were entered under several ids or spellings.

Names are compared without case, accents and extra spaces.  Two names within ``k`` edits share
at least one of ``k + 1`` parts of the shorter one, nearly in place; so each name looks only
at names that share such a part, and edits are counted for those alone.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.links import connected
from pitwall.plans.tables import RacingTables
from pitwall.session import ensure_checkpoint_dir

#: Characters of the longer name for each edit that is allowed.
LETTERS_PER_EDIT = 8


def plain_name(name: str) -> str:
    """A name without case, separable accents and extra white space."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return " ".join(unicodedata.normalize("NFC", "".join(letters)).lower().split())


def _parts(size: int, edits: int) -> list[tuple[int, int]]:
    """The starts and ends of ``edits + 1`` parts of nearly equal length."""
    cuts = [size * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(cuts, cuts[1:]))


def own_keys(name: str) -> list[str]:
    """What a name offers to longer ones, or equally long ones, that look for it."""
    size, keys = len(name), []
    longest = size
    while longest + 1 - (longest + 1) // LETTERS_PER_EDIT <= size:
        longest += 1
    for edits in range(size // LETTERS_PER_EDIT, longest // LETTERS_PER_EDIT + 1):
        keys += [f"{edits}:{size}:{i}:{name[a:b]}" for i, (a, b) in enumerate(_parts(size, edits))]
    return keys


def sought_keys(name: str) -> list[str]:
    """The keys under which names up to this long and within its edits are found."""
    edits, keys = len(name) // LETTERS_PER_EDIT, set()
    for size in range(len(name) - edits, len(name) + 1):
        for i, (a, b) in enumerate(_parts(size, edits)):
            for at in range(max(0, a - edits), min(len(name) - (b - a), a + edits) + 1):
                keys.add(f"{edits}:{size}:{i}:{name[at:at + b - a]}")
    return sorted(keys)


def similar_names(entries: DataFrame) -> DataFrame:
    """Groups of entries of one ``kind`` with alike names, from ``kind``, ``id`` and ``name``.

    Names are alike within one edit for each ``LETTERS_PER_EDIT`` characters of the longer one.  A group, named by
    its least id, holds all entries linked directly or through others; entries alone have no row.
    """
    @F.pandas_udf("struct<plain:string,own:array<string>,sought:array<string>>")
    def keyed(names: pd.Series) -> pd.DataFrame:
        plain = names.map(plain_name)
        return pd.DataFrame({"plain": plain, "own": plain.map(own_keys), "sought": plain.map(sought_keys)})

    ensure_checkpoint_dir(entries.sparkSession)
    named = entries.where(F.col("name").isNotNull()).select("kind", "id", "name", keyed("name").alias("k")).select("kind", "id", "name", "k.*")
    # Entries with equal names are linked through the least of them, and only those are compared.
    names = named.groupBy("kind", "plain").agg(F.min("id").alias("first"), F.first("own").alias("own"), F.first("sought").alias("sought")).checkpoint()
    own = names.select("kind", F.explode("own").alias("key"), F.col("first").alias("a"), F.col("plain").alias("short"))
    sought = names.select("kind", F.explode("sought").alias("key"), F.col("first").alias("b"), F.col("plain").alias("long"))
    near = (own.join(sought, ["kind", "key"]).where("a <> b").select("kind", "a", "b", "short", "long").distinct()
            .where(F.levenshtein("short", "long") <= F.floor(F.length("long") / LETTERS_PER_EDIT)))

    # Links join plain numbers, so the kinds are kept apart by the last digit.
    kinds = {row[0]: i for i, row in enumerate(entries.select("kind").distinct().orderBy("kind").collect())}
    number = F.element_at(F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair]), F.col("kind")) if kinds else F.lit(0)
    coded = {c: F.col(c) * max(len(kinds), 1) + number for c in ("a", "b")}
    equal = named.join(names.select("kind", "plain", "first"), ["kind", "plain"]).select("kind", F.col("id").alias("a"), F.col("first").alias("b"))
    links = near.select("kind", "a", "b").unionAll(equal).withColumns(coded).select("a", "b")
    groups = connected(links)
    return (named.withColumn("code", F.col("id") * max(len(kinds), 1) + number)
            .join(groups.withColumnRenamed("id", "code"), "code")
            .select("kind", "id", F.floor(F.col("root") / max(len(kinds), 1)).cast("long").alias("group_id"), "name"))


def similar_names_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers and teams entered under several ids or spellings."""
    t = RacingTables(spark, raw_root)
    drivers = t.raw("drivers").select(F.lit("driver").alias("kind"), F.col("driverId").alias("id"), F.concat_ws(" ", "forename", "surname").alias("name"))
    teams = t.raw("constructors").select(F.lit("constructor").alias("kind"), F.col("constructorId").alias("id"), "name")
    return similar_names(drivers.unionAll(teams))
