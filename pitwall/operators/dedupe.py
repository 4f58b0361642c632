"""Removing repeated deliveries.

Where copies are identical rows, one copy per key is kept with ``distinct``: a hash
aggregate on all columns whose map-side partial step drops copies before the
shuffle, with no sort.  Where copies may differ, ``latest_per_key`` keeps the
greatest row under a total order with a ``max`` over a struct, an aggregate with a
partial step as well (sort-based when the struct holds text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per distinct key, for data whose rows sharing a key are identical copies.

    With identical copies, one row per key is one row per distinct row, so this is a
    ``distinct``: a hash aggregate on all columns whose partial step drops copies
    inside each task before the shuffle (``dropDuplicates`` on a key subset would
    carry the other columns through ``first`` and fall back to a sort aggregate for
    text).  ``keys`` names the key for readers and must be among the columns.
    Applying it twice changes nothing.
    """
    missing = [k for k in (keys or []) if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the rows")
    return df.distinct()


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """For each key, the row greatest under ``order`` (compared left to right).

    Implemented as ``max(struct(order..., row...))`` per key: partial aggregation
    before the shuffle, no window sort.  Rows equal on ``order`` should be equal
    rows, or the choice among them follows the remaining columns.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in rest])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("__latest"))
        .select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in rest])
    )
