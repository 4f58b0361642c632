"""Column expressions shared by the operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


#: Matches placed at a time, so that many matches cost time in proportion.
_CHUNK = 1000


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places: array of ``start``, ``end`` (code points) and ``value``.

    The pattern must not match an empty string.
    """
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(state["found"], F.array(match)).alias("found"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        placed = F.aggregate(chunk, F.struct(state["end"].alias("end"), empty.alias("found")), add)
        return bind(placed, lambda p: F.struct(p["end"].alias("end"), F.concat(state["found"], p["found"]).alias("found")))

    def place(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        chunks = bind(pairs, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(_CHUNK)), lambda i: F.slice(p, i, _CHUNK)))
        return F.aggregate(chunks, F.struct(F.lit(0).alias("end"), empty.alias("found")), add_chunk, lambda state: state["found"])

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.when(F.size(values) > 0, place(values)).otherwise(empty))


#: Words as runs of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def ordered_key(value: Column) -> Column:
    """A text that is never null and sorts like the value's bytes, null first."""
    text = value.cast("string")
    return F.when(text.isNull(), "").otherwise(F.concat(F.lit("="), text))
