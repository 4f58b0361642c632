"""Ranking operators.

Ranks are computed over aggregated rows (one per season and entity, or one per
entity), never over facts, so the rows a window sorts are bounded by the number of
drivers and teams, not by the data.  Ties share a rank and the next rank skips;
no tie-breaker is ever added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within(df: DataFrame, partition: list[str], order: list[str | Column],
                name: str = "rank") -> DataFrame:
    """Standard competition rank (1, 1, 3) within each partition."""
    w = Window.partitionBy(*partition).orderBy(*_order(order))
    return df.withColumn(name, F.rank().over(w))


def rank_all(df: DataFrame, order: list[str | Column], name: str = "rank") -> DataFrame:
    """Competition rank over all rows.

    The window has no partition, so all rows meet in one task: use it only on
    aggregated rows whose count is bounded (one per driver or team).
    """
    w = Window.orderBy(*_order(order))
    return df.withColumn(name, F.rank().over(w))


def top_k_with_ties(ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked ``k`` or better, so ties at the boundary can return more than ``k``."""
    return ranked.where(F.col(rank_col) <= k)
