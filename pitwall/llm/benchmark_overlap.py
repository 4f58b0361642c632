"""Find benchmark passages in documents, allowing for small edits.

Benchmark items are cut into overlapping pieces that start so close together that a quote lies
within the edits of one of them, wherever it starts.  By the q-gram lemma a piece of ``m``
characters that occurs with at most ``k`` edits shares at least ``m - q + 1 - k * q`` of its
q-grams with that place, all of them within ``k`` diagonals.  Shared q-grams are counted in
overlapping diagonal bands, bands below the bound are dropped, first for long and then for
short q-grams, and what remains is verified by alignment inside the band.  Items too short for that
are looked for as they are, word by word.  Only letters, digits and marks count, in any case,
so spacing and punctuation never hide a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.wordhash import BLOCK, folded, grams, words
from pitwall.session import ensure_checkpoint_dir

GRAM = 8
SHORT_GRAM = 3
PIECE = 60
EDIT_RATE = 0.1
#: Letters between the starts of pieces; no more than the edits that a piece allows.
STRIDE = 6
#: Letters from which on an item may be quoted in part or with edits.
SHORTEST = 25
#: Words, or else letters, that a short item needs for a document to be dropped because of it.
TELLING_WORDS, TELLING_LETTERS = 3, 12

#: Characters of benchmark text searched for in one pass over the documents.
PASS_CHARS = 4_000_000

_FILTER_BITS = 21
#: Candidates aligned at a time.
_TOGETHER = 4096
#: One edit in a cost, above the bits for a diagonal, and a cost that no alignment reaches.
_EDIT = 1 << 10
_FAR = 1 << 40
_HITS = "array<struct<item_id:long,start:int,end:int,edits:int>>"


@dataclass(frozen=True)
class Pieces:
    """Pieces of benchmark items, with a sorted index of the items' q-grams.

    ``letters`` holds all items in a row and ``starts`` where each piece begins in it.  The
    q-gram at ``at`` is part of the pieces from ``low`` up to ``high``.  ``short`` has the sorted
    hashes of short items and their ids, by their number of words.
    """

    items: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    budgets: np.ndarray
    gram: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray
    present: np.ndarray
    least: int
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _compact(text: str) -> tuple[np.ndarray, np.ndarray]:
    codes, inside = folded(text)
    places = np.flatnonzero(inside)
    return codes[places].astype(np.uint64), places


def _bound(sizes: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    """The q-grams that pieces keep at least, whatever the edits within their budgets."""
    return sizes - GRAM + 1 - budgets * GRAM


def _crowded(places: np.ndarray, least: int) -> np.ndarray:
    """The places that have enough others near them for any piece to reach its bound."""
    if places.size < least:
        return places[:0]
    near = np.flatnonzero(places[least - 1:] - places[:places.size - least + 1] < PIECE * (1 + EDIT_RATE))
    edges = np.bincount(near, minlength=places.size + 1) - np.bincount(near + least, minlength=places.size + 1)[:places.size + 1]
    return places[np.cumsum(edges)[:-1] > 0]


def index_pieces(items: list[tuple[int, str]], telling: bool = False) -> Pieces:
    """Cut items into pieces and index their q-grams; items under ``SHORTEST`` letters stay whole.

    ``telling`` leaves out short items that ordinary texts hold by chance.
    """
    owners, starts, sizes, letters, found, at, done = [], [], [], [], [], [], 0
    short: dict[int, list[tuple[int, int]]] = {}
    for item, text in items:
        body = _compact(text or "")[0]
        if body.size < SHORTEST:
            held = words(text or "")[0]
            if held.size >= (TELLING_WORDS if telling else 1) or body.size >= TELLING_LETTERS:
                short.setdefault(held.size, []).append((int(grams(held, held.size)[0]), item))
            continue
        last = max(0, body.size - PIECE)
        firsts = sorted({*range(0, last, STRIDE), last})
        owners += [item] * len(firsts)
        starts += [done + first for first in firsts]
        sizes += [min(PIECE, body.size)] * len(firsts)
        letters.append(body)
        found.append(grams(body, GRAM))
        at.append(done + np.arange(found[-1].size))
        done += body.size
    starts, sizes = np.array(starts, np.int64), np.array(sizes, np.int64)
    budgets = np.minimum((sizes * EDIT_RATE).astype(np.int64), (sizes - GRAM) // GRAM)
    gram = np.concatenate(found or [np.empty(0, np.uint64)])
    order = np.argsort(gram, kind="stable")
    at = np.concatenate(at or [np.empty(0, np.int64)])[order]
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[gram >> np.uint64(64 - _FILTER_BITS)] = True
    least = int(_bound(sizes, budgets).min()) if owners else 1
    return Pieces(np.array(owners, np.int64), np.concatenate(letters or [np.empty(0, np.uint64)]), starts, sizes, budgets, gram[order], at,
                  np.searchsorted(starts + sizes, at + GRAM, "left"), np.searchsorted(starts, at, "right"), present, least,
                  {n: (np.array([h for h, _ in sorted(some)], np.uint64), np.array([i for _, i in sorted(some)])) for n, some in short.items()})


def _whole_items(text: str, index: Pieces) -> Iterator[tuple[int, int, int]]:
    """Where a text has a short item word by word: item, start, end."""
    if not index.short:
        return
    hashes, starts, ends = words(text)
    for n, (known, items) in index.short.items():
        here = grams(hashes, n)
        low, high = np.searchsorted(known, here, "left"), np.searchsorted(known, here, "right")
        for at in np.flatnonzero(high > low):
            for item in items[low[at]:high[at]]:
                yield int(item), int(starts[at]), int(ends[at + n - 1])


def _alike(body: np.ndarray, found: np.ndarray, index: Pieces) -> np.ndarray:
    """The candidates that also share enough runs of ``SHORT_GRAM`` letters inside their bands."""
    piece, first = found.T
    size, width = index.sizes[piece], 2 * (index.budgets[piece] + 1)
    longest, widest = int(size.max()), int(width.max())
    place = first[:, None] + np.arange(longest + widest - 1)
    here = np.where((place >= 0) & (place < body.size), body[np.clip(place, 0, body.size - 1)], 0)
    letters = index.letters[np.minimum(index.starts[piece][:, None] + np.arange(longest), index.letters.size - 1)]
    same = np.stack([here[:, band:band + longest] == letters for band in range(widest)])
    runs = longest - SHORT_GRAM + 1
    shared = np.logical_and.reduce([same[:, :, i:i + runs] for i in range(SHORT_GRAM)]).any(axis=0)
    shared &= np.arange(runs) <= size[:, None] - SHORT_GRAM
    return found[shared.sum(axis=1) >= size - SHORT_GRAM + 1 - index.budgets[piece] * SHORT_GRAM]


def _aligned(body: np.ndarray, found: np.ndarray, index: Pieces) -> np.ndarray:
    """Align pieces with a text inside their bands: rows of edits, start and end, one per candidate.

    Costs are kept by diagonal, for all candidates at once, with the diagonal on which an
    alignment began in the low bits.
    """
    piece, first = found.T
    size, width = index.sizes[piece], 2 * (index.budgets[piece] + 1)
    bands = np.arange(int(width.max()))
    outside = np.where(bands < width[:, None], 0, _FAR)
    costs = bands + outside
    last = costs.copy()
    for i in range(int(size.max())):
        place = first[:, None] + bands + i
        letter = index.letters[index.starts[piece] + np.minimum(i, size - 1)]
        here = np.where((place >= 0) & (place < body.size), body[np.clip(place, 0, body.size - 1)], 0)
        after = costs + (here != letter[:, None]) * _EDIT
        after[:, :-1] = np.minimum(after[:, :-1], costs[:, 1:] + _EDIT)
        costs = np.minimum.accumulate(after - bands * _EDIT, axis=1) + bands * _EDIT + outside
        ended = size == i + 1
        last[ended] = costs[ended]
    best = last.argmin(axis=1)
    cost = last[np.arange(best.size), best]
    start = np.maximum(first + cost % _EDIT, 0)
    return np.stack((cost // _EDIT, start, np.minimum(first + best + size, body.size)), axis=1)


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each first one on, as many as its size says."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _along_diagonals(diagonal: np.ndarray, index: Pieces) -> np.ndarray:
    """Which hits have enough others on diagonals near theirs for any piece to reach its bound."""
    ordered = np.sort(diagonal)
    reach = int(index.budgets.max())
    # A piece's hits lie within ``reach`` diagonals of each other, so all of them are counted for each.
    return np.searchsorted(ordered, diagonal + reach, "right") - np.searchsorted(ordered, diagonal - reach, "left") >= index.least


def _candidates(body: np.ndarray, index: Pieces) -> np.ndarray:
    """Rows (piece, first diagonal of a band) whose shared q-grams reach the bound."""
    here = grams(body, GRAM)
    places = _crowded(np.flatnonzero(index.present[here >> np.uint64(64 - _FILTER_BITS)]), index.least)
    if not places.size:
        return np.empty((0, 2), np.int64)
    low = np.searchsorted(index.gram, here[places], "left")
    times = np.searchsorted(index.gram, here[places], "right") - low
    total = int(times.sum())
    if not total:
        return np.empty((0, 2), np.int64)
    at = _ranges(low, times)
    place = np.repeat(places, times)
    near = _along_diagonals(place - index.at[at], index)
    at, place = at[near], place[near]
    times = index.high[at] - index.low[at]
    piece = _ranges(index.low[at], times)
    diagonal = np.repeat(place - index.at[at], times) + index.starts[piece] + PIECE
    step = index.budgets[piece] + 1
    band = diagonal // step
    keys = np.concatenate((piece, piece)) * (1 << 32) + np.concatenate((band, band - 1)) + 1
    keys, counts = np.unique(keys, return_counts=True)
    piece, band = keys >> 32, (keys & 0xFFFFFFFF) - 1
    enough = counts >= _bound(index.sizes[piece], index.budgets[piece])
    return np.stack((piece, band * (index.budgets[piece] + 1) - PIECE), axis=1)[enough]


def find_pieces(text: str, index: Pieces) -> list[tuple[int, int, int, int]]:
    """Each benchmark item's stretches in a text: item, start, end (code points), edits of the worst piece."""
    body, places = _compact(text)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for item, start, end in _whole_items(text, index):
        found.setdefault(item, []).append((start, end, 0))
    for base in range(0, max(body.size, 1), BLOCK):
        block = body[base:base + BLOCK + 2 * PIECE]
        candidates = _candidates(block, index)
        for at in range(0, len(candidates), _TOGETHER):
            some = _alike(block, candidates[at:at + _TOGETHER], index)
            if not some.size:
                continue
            for p, (edits, start, end) in zip(some[:, 0], _aligned(block, some, index).tolist()):
                if edits <= index.budgets[p]:
                    found.setdefault(int(index.items[p]), []).append(
                        (int(places[base + start]), int(places[base + end - 1]) + 1, edits))
    merged = []
    for item, spans in found.items():
        start, end, edits = None, None, 0
        for s, e, k in sorted(spans):
            if end is not None and s <= end:
                end, edits = max(end, e), max(edits, k)
            else:
                if end is not None:
                    merged.append((item, start, end, edits))
                start, end, edits = s, e, k
        merged.append((item, start, end, edits))
    return sorted(merged)


def _passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's distinct items in blocks of bounded size."""
    block, chars = [], 0
    rows = benchmark.select(F.col(item_id).cast("long"), text).where(F.col(text).isNotNull()).distinct()
    for item, body in rows.toLocalIterator():
        block.append((-1 if item is None else item, body))
        chars += len(body)
        if chars >= PASS_CHARS:
            yield block
            block, chars = [], 0
    yield block


def _finder(index: Pieces) -> Callable[[Column], Column]:
    @F.pandas_udf(_HITS)
    def hits(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("item_id", "start", "end", "edits"), hit)) for hit in find_pieces(text, index)]
                          for text in texts], dtype=object)

    return hits


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """List where documents repeat benchmark passages.

    Returns the document's id, ``item_id``, ``start`` and ``end`` (code points, end exclusive)
    and ``edits`` for every stretch that matches.  ``PIECE`` letters in a row from anywhere in
    an item, or a whole shorter item, are enough.  Pieces may have up to ``EDIT_RATE`` edits per
    letter, and so a stretch may reach a few letters beyond a quote.
    Items with fewer than ``SHORTEST`` letters match where all their words stand in a row.
    Null texts hold nothing, and an item without an id is reported as -1.  Repeated
    document rows are each reported.
    """
    found = None
    for block in _passes(benchmark, item_id, item_text):
        hits = _finder(index_pieces(block))
        part = (docs.select(F.col(doc_id), F.explode(hits(F.coalesce(F.col(text), F.lit(""))).alias("hits")).alias("hit"))
                .select(doc_id, "hit.*"))
        found = part if found is None else found.unionAll(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """Keep the documents that repeat no benchmark passage, with all their columns.

    Items of one or two short words, which any text may hold, drop no document.
    """
    blocks = 0
    for block in _passes(benchmark, item_id, item_text):
        if blocks:
            ensure_checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()
        hits = _finder(index_pieces(block, telling=True))
        docs = docs.where(F.size(hits(F.coalesce(F.col(text), F.lit("")))) == 0)
        blocks += 1
    return docs
