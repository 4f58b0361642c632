"""Keyed-table operators over a change feed.

A change feed holds data columns plus ``version``, ``changed_at`` and ``op``
(``upsert`` or ``delete``), with at most one distinct row per key and version.  The
operators here give a table's state at a version or a time, its history, the
changes that roll it back, the rows a retention horizon must keep, and upserts,
updates and deletes on ordinary tables.  None keeps a log or manages files: each
returns a DataFrame, and jobs write results to new locations.

Every per-key choice is an aggregate of ``max``/``min`` over a struct that starts
with the ordering columns.  Its partial step runs in every task before the shuffle
(sort-based, since the structs hold text), so each task sends one row per key and
a key with many versions or copies costs no more in the shuffle than a key with one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.dedupe import latest_per_key

UPSERT = "upsert"
DELETE = "delete"

# The data columns of the results change feed, in order.
RESULT_DATA_COLUMNS = ["race_id", "driver_id", "constructor_id", "position", "position_text",
                       "points", "status_id"]
RESULT_KEY = "result_id"


def change_history(changes: DataFrame) -> DataFrame:
    """Each version with its first and last change time and its upsert and delete counts.

    Identical repeated rows count once.
    """
    # Rows equal in key and version are identical copies, so distinct rows are distinct
    # (key, version) pairs; the partial step of the distinct drops copies before the shuffle.
    distinct = changes.select(RESULT_KEY, "version", "changed_at", "op").distinct()
    return distinct.groupBy("version").agg(
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
        F.count_if(F.col("op") == UPSERT).alias("upserts"),
        F.count_if(F.col("op") == DELETE).alias("deletes"),
    )


def _packed(order: list[str], columns: list[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"__o_{c}") for c in order], *[F.col(c) for c in columns])


def snapshot(changes: DataFrame, upto: Column, order: list[str], key: str = RESULT_KEY,
             data_columns: list[str] = RESULT_DATA_COLUMNS) -> DataFrame:
    """Each key's greatest row (under ``order``) among rows where ``upto`` holds, if an upsert."""
    keep = [*data_columns, "version", "op"]
    latest = (
        changes.where(upto)
        .groupBy(key)
        .agg(F.max(_packed(order, keep)).alias("__row"))
    )
    return (
        latest.where(F.col("__row.op") == UPSERT)
        .select(key, *[F.col(f"__row.{c}").alias(c) for c in [*data_columns, "version"]])
    )


def snapshot_as_of(changes: DataFrame, version: int, key: str = RESULT_KEY,
                   data_columns: list[str] = RESULT_DATA_COLUMNS) -> DataFrame:
    """Time travel by version: each key's row at the greatest version up to ``version``.

    Keys whose row then is a delete, or that had no row yet, are absent.
    """
    return snapshot(changes, F.col("version") <= F.lit(version), ["version"], key, data_columns)


def snapshot_latest(changes: DataFrame, key: str = RESULT_KEY,
                    data_columns: list[str] = RESULT_DATA_COLUMNS) -> DataFrame:
    """The current state: each key's row at its greatest version, unless a delete."""
    return snapshot(changes, F.lit(True), ["version"], key, data_columns)


def snapshot_as_of_time(changes: DataFrame, at: datetime | str, key: str = RESULT_KEY,
                        data_columns: list[str] = RESULT_DATA_COLUMNS) -> DataFrame:
    """Time travel by time: each key's latest change at or before ``at``.

    Ties on the change time go to the greater version.
    """
    bound = F.lit(at).cast("timestamp_ntz")
    return snapshot(changes, F.col("changed_at") <= bound, ["changed_at", "version"], key,
                    data_columns)


def rollback_changes(changes: DataFrame, version: int, key: str = RESULT_KEY,
                     data_columns: list[str] = RESULT_DATA_COLUMNS) -> DataFrame:
    """The change rows that turn the current state back into the state at ``version``.

    Both states come from one aggregate per key (no join): the latest row overall
    and the latest row up to ``version``.  A key live then and absent or different
    now gets an upsert of its old values; a key live now but not then gets a delete.
    """
    keep = [*data_columns, "op"]
    packed = _packed(["version"], keep)
    states = changes.groupBy(key).agg(
        F.max(packed).alias("now"),
        F.max(F.when(F.col("version") <= F.lit(version), packed)).alias("then"),
    )
    now_live = F.coalesce(F.col("now.op") == UPSERT, F.lit(False))
    then_live = F.coalesce(F.col("then.op") == UPSERT, F.lit(False))
    same = F.lit(True)
    for c in data_columns:
        same = same & F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}"))
    restore = then_live & (~now_live | ~same)
    remove = now_live & ~then_live
    return (
        states.where(restore | remove)
        .select(
            key,
            *[F.when(restore, F.col(f"then.{c}")).alias(c) for c in data_columns],
            F.when(restore, F.lit(UPSERT)).otherwise(F.lit(DELETE)).alias("op"),
        )
    )


def history_retention(changes: DataFrame, horizon: int, key: str = RESULT_KEY) -> DataFrame:
    """The change rows any snapshot at or after ``horizon`` needs; all others are dropped.

    Keeps every row after the horizon, and for each key its last row at or before
    the horizon when that row is an upsert.  Identical repeated rows count once.
    """
    cols = changes.columns
    later = changes.where(F.col("version") > F.lit(horizon)).distinct()
    base = (
        latest_per_key(changes.where(F.col("version") <= F.lit(horizon)), [key], ["version"])
        .where(F.col("op") == UPSERT)
    )
    return later.select(*cols).unionByName(base.select(*cols))


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Matched keys take the batch row, new keys are added, all other rows stay.

    One aggregate over the union of both sides (batch rows win), so target and batch
    are shuffled once together rather than joined.  ``batch`` must hold one row per
    key; the target's rows per key must be identical copies.
    """
    cols = target.columns
    t = target.withColumn("__from_batch", F.lit(0))
    b = batch.select(*cols).withColumn("__from_batch", F.lit(1))
    merged = latest_per_key(t.unionByName(b), keys, ["__from_batch"])
    return merged.select(*cols)


def latest_upserts(changes: DataFrame, key: str = RESULT_KEY) -> DataFrame:
    """Upsert rows reduced to one per key: the one with the greatest version."""
    return latest_per_key(changes.where(F.col("op") == UPSERT), [key], ["version"])


def update_rows(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign new values where ``predicate`` is true, computed from the old row.

    A NULL predicate leaves the row as it is.  One projection, no shuffle.
    """
    cond = F.coalesce(predicate, F.lit(False))
    out = []
    for name in df.columns:
        if name in assignments:
            dtype = df.schema[name].dataType
            out.append(F.when(cond, assignments[name].cast(dtype)).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def delete_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Remove rows whose key appears in ``keys_df``; a NULL key matches nothing and stays."""
    doomed = keys_df.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(doomed, key, "left_anti")


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def first_deliveries(changes: DataFrame, key: str = RESULT_KEY) -> DataFrame:
    """Each key's first delivery: its row with the least version."""
    cols = [c for c in changes.columns if c != key]
    first = changes.groupBy(key).agg(F.min(_packed(["version"], cols)).alias("__row"))
    return first.select(key, *[F.col(f"__row.{c}").alias(c) for c in cols])
