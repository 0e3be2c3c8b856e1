"""Texts as numpy arrays: words, character n-grams and their hashes, without a Python loop over words.

A text is held as its code points. The hash of any stretch is read from one running
polynomial sum, so n-grams of all lengths and whole words cost a few array
operations per text.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLOCK = 1 << 16


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _BLOCK + 64), _powers(_INVERSE, _BLOCK + 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all of their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def blocks(text: str) -> list[str]:
    """``text`` in stretches that one set of arrays holds, cut at spaces where there are any."""
    found, start = [], 0
    while len(text) - start > _BLOCK:
        cut = text.rfind(" ", start, start + _BLOCK)
        cut = start + _BLOCK if cut <= start else cut
        found.append(text[start:cut])
        start = cut
    return [*found, text[start:]]


class Hashed:
    """Hashes of the words and n-grams of one block of text, which must be at most 65,536 code points."""

    def __init__(self, text: str):
        self.points = code_points(text)
        n = len(self.points)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.points.astype(np.uint64) + np.uint64(1)) * _UP[:n], out=self.sums[1:])
        space = np.ones(n + 2, bool)
        space[1:-1] = (self.points <= 32) | (self.points == 160)
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``starts`` to ``ends``; equal texts have equal hashes wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * _DOWN[starts])

    def words(self) -> np.ndarray:
        return self.stretches(self.starts, self.ends)

    def ngrams(self, n: int) -> np.ndarray:
        """Hashes of all runs of ``n`` code points, spaces included."""
        last = len(self.points) - n + 1
        if last <= 0:
            return np.empty(0, np.uint64)
        return mix((self.sums[n:] - self.sums[:last]) * _DOWN[:last])
