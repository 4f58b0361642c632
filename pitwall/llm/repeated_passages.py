"""Passages that several documents share, found through sparse suffixes and counted word windows.

A suffix is retained only where the hash of its first words is the least in its
neighbourhood, so copies of a passage retain the same suffixes wherever they stand.  Suffixes
that stand alone lead nowhere.  Around the others, every run of ``min_words`` words is hashed and
counted over the corpus: among sorted suffixes a passage's other copy need not be a neighbour,
since one that goes on further to the right may stand between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.stored import stored
from pitwall.llm.wordhash import distinct, grams, words

MIN_WORDS = 50
HEAD_WORDS = 8
#: Bounds the frequent suffix heads and runs that all tasks know.
FREQUENT = 1000
#: Parts that the rows of each frequent suffix head or run are dealt into.
SPREAD = 100
#: Runs after which a task hands over those it has.
ROWS = 20_000


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window."""
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def retained(hashes: np.ndarray, min_words: int, head: int) -> np.ndarray:
    """The head of the suffix that every run of ``min_words`` words retains."""
    return _window_least(grams(hashes, head), min_words - head + 1).view(np.int64)


def _retain(min_words: int, head: int):
    """The heads of each text, each once, so that those found twice are in several documents."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = [], []
            for text_id, text in zip(batch["text_id"], batch["text"]):
                hashes = words(text)[0]
                if hashes.size >= min_words:
                    ids.append(text_id)
                    found.append(distinct(retained(hashes, min_words, head)))
            yield pd.DataFrame({"text_id": np.array(ids, np.int64), "heads": found})

    return run


def _extend(min_words: int, head: int):
    """Every run of words around a shared suffix; ``documents`` counts the texts it stands for, once per text."""
    def runs_of(text_id: int, text: str, shared: np.ndarray, documents: int) -> tuple[np.ndarray, ...]:
        hashes, starts, ends = words(text)
        heads, shared = retained(hashes, min_words, head), np.sort(shared)
        at = np.flatnonzero(shared[np.searchsorted(shared[1:], heads, "right")] == heads)
        runs = grams(hashes, min_words)[at].view(np.int64)
        held = np.full(at.size, documents)
        order = np.argsort(runs)
        held[order[1:][runs[order[1:]] == runs[order[:-1]]]] = 0
        return np.full(at.size, text_id), runs, held, starts[at], ends[at + min_words - 1]

    def table(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("text_id", "run", "documents", "start", "end"), map(np.concatenate, zip(*found)))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, size = [], 0
            for row in zip(batch["text_id"], batch["text"], batch["heads"], batch["documents"]):
                found.append(runs_of(*row))
                size += found[-1][0].size
                if size >= ROWS:
                    yield table(found)
                    found, size = [], 0
            if found:
                yield table(found)

    return run


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join overlapping runs of each text into passages."""
    for batch in batches:
        passages = []
        for start, end in zip(batch["starts"], batch["ends"]):
            start, end = np.sort(start), np.sort(end)
            first = np.concatenate(([True], start[1:] >= end[:-1]))
            last = np.concatenate((first[1:], [True]))
            passages.append([{"start": int(s), "end": int(e)} for s, e in zip(start[first], end[last])])
        yield pd.DataFrame({"text_id": batch["text_id"], "passages": passages})


def _with_shared(rows: DataFrame, shared: DataFrame, key: str) -> DataFrame:
    """The rows whose key is shared; ``n`` in ``shared`` counts the rows of each key.

    Keys with more than one in ``FREQUENT`` of all these rows are fewer than ``FREQUENT``, so every task can know
    them; their rows are dealt into ``SPREAD`` parts by text, and no key burdens a task.
    """
    total = shared.agg(F.sum("n")).first()[0] or 0
    shared = shared.select(key, F.when(F.col("n") * FREQUENT > total, SPREAD).otherwise(1).alias("parts"))
    part = F.coalesce(F.pmod("text_id", "parts"), F.lit(0)).alias("part")
    dealt = rows.join(F.broadcast(shared.where("parts > 1")), key, "left").select(*rows.columns, part)
    parts = shared.select(key, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return dealt.join(parts, [key, "part"]).select(*rows.columns)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                      head_words: int = HEAD_WORDS) -> DataFrame:
    """List every passage of at least ``min_words`` words that more than one document holds.

    Repetition inside a single document does not count.  Case, spacing and punctuation are ignored.  Returns the document's id,
    ``start`` and ``end`` (code points, end exclusive), one row per passage; overlapping
    passages are joined.  Null, empty and shorter texts have none.  A repeated row counts as
    a copy.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("text_id"), body.alias("text"))
    suffixes = stored(texts.mapInPandas(_retain(min_words, head_words), "text_id long, heads array<long>"), "suffixes")
    suffixes = suffixes.select("text_id", F.explode("heads").alias("head"))
    equal = stored(suffixes.groupBy("head").agg(F.count("*").alias("n")).where("n > 1"), "shared-suffixes")
    marked = _with_shared(suffixes, equal, "head").groupBy("text_id").agg(F.collect_set("head").alias("heads"))

    # Copies of a text are reduced to one before texts meet anything else.
    distinct = texts.groupBy("text_id").agg(F.any_value("text").alias("text"), F.count("*").alias("documents")).join(marked, "text_id")
    runs = stored(distinct.mapInPandas(_extend(min_words, head_words),
                                       "text_id long, run long, documents long, start int, end int"), "runs")
    again = stored(runs.groupBy("run").agg(F.sum("documents").alias("held"), F.count("*").alias("n")).where("held > 1").select("run", "n"),
                   "repeated-runs")
    passages = (_with_shared(runs, again, "run").groupBy("text_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
                .mapInPandas(_joined, "text_id long, passages array<struct<start:int,end:int>>"))
    rows = docs.select(F.col(doc_id), F.xxhash64(body).alias("text_id"))
    return (rows.join(passages, "text_id").select(rows[doc_id], F.explode("passages").alias("passage"))
            .select(doc_id, "passage.*"))
