"""Vectorised word and n-gram hashing, used inside tasks on one text at a time.

A text is handled as an array of code points, so positions are always code-point
offsets into the original text.  Letters, digits and combining marks make words, case is
ignored, and everything else separates words.
"""

from __future__ import annotations

import unicodedata

import numpy as np

#: Code points hashed at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 20
#: Code points whose words are hashed at a time, with powers that are worked out once.
_STRETCH = 1 << 14

_BMP = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(int(_MIX), -1, 1 << 64))
_SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    chars = [chr(i) for i in range(_BMP)]
    in_word = np.array([unicodedata.category(c)[0] in "LNM" for c in chars])
    lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars], np.uint32)
    return in_word, lower


_IN_WORD, _LOWER = _tables()


def mixed(values: np.ndarray) -> np.ndarray:
    """Values with their bits spread over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    return values ^ (values >> np.uint64(29))


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, factor, np.uint64))


_MIXED = mixed(np.arange(1, _BMP + 1, dtype=np.uint64))
_UP, _DOWN = _powers(_MIX, _STRETCH), _powers(_UNMIX, _STRETCH) * _MIX


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased code points of a text, and which of them belong to words."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if codes.size and codes.max() >= _BMP:
        low = np.minimum(codes, _BMP - 1)
        return np.where(codes < _BMP, _LOWER[low], codes), np.where(codes < _BMP, _IN_WORD[low], True)
    return _LOWER[codes], _IN_WORD[codes]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for the few hundred of a text faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if values.size else values


def _runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.concatenate(([False], inside, [False]))
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hash, start and end of every word of a text.

    A word's hash weighs its characters by the powers of a factor.  Sums over the whole text give every word's sum as
    a difference, and dividing by the power at its start makes the hash the same wherever the word stands.
    """
    codes, inside = folded(text)
    starts, ends = _runs(inside)
    if not starts.size:
        return np.empty(0, np.uint64), starts, ends
    hashes = []
    first = 0
    while first < starts.size:
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _STRETCH, "right")))
        heads, tails = starts[first:last] - starts[first], ends[first:last] - starts[first]
        chars = codes[starts[first]:ends[last - 1]]
        up = _UP[:chars.size] if chars.size <= _STRETCH else _powers(_MIX, chars.size)
        sums = np.zeros(chars.size + 1, np.uint64)
        np.cumsum((_MIXED[chars] if chars.max() < _BMP else mixed(chars + np.uint64(1))) * up, out=sums[1:])
        hashes.append(mixed((sums[tails] - sums[heads]) * _DOWN[heads]))
        first = last
    return np.concatenate(hashes), starts, ends


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive values; empty if there are fewer."""
    size = hashes.size - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total, done, run, length = np.zeros(size, np.uint64), 0, hashes, 1
    while True:
        shift = np.uint64(pow(int(_MIX), length, 1 << 64))
        if n & length:
            total = total * shift + run[done:done + size]
            done += length
        if done == n:
            return mixed(total)
        run = run[:-length] * shift + run[length:]
        length *= 2


def shingles(text: str, n: int) -> np.ndarray:
    """The sorted distinct word n-grams of a text; a shorter text is one n-gram of all its words."""
    hashes = words(text)[0]
    return distinct(grams(hashes, min(n, hashes.size))) if hashes.size else hashes
