"""Hashing runs of words.

Words are what lies between spaces, tabs, line breaks and form feeds; A to Z
count as a to z.  A run's hash is a polynomial of its bytes, so all runs of a
text come from one cumulative sum.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_DRAW = np.random.default_rng(20_011)
_VALUES = _DRAW.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_NEAR = 1 << 16


def _powers(base: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2^64."""
    factors = np.full(_NEAR, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


# a power of any place in a text is one of a near table times one of a far table
_UP, _UP_FAR = _powers(_STEP), _powers(pow(_STEP, _NEAR, 1 << 64))
_DOWN, _DOWN_FAR = _powers(pow(_STEP, -1, 1 << 64)), _powers(pow(_STEP, -_NEAR, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of a text, and hashes of their runs."""

    def __init__(self, text: str | None):
        self.data = b" ".join((text or "").encode("utf-8", "replace").lower().split())
        data = np.frombuffer(self.data, np.uint8)
        gaps = np.flatnonzero(data == 32)
        self.count = len(gaps) + 1 if len(data) else 0
        self.starts = np.append(0, gaps + 1)[:self.count]
        self.ends = np.append(gaps, len(data))[:self.count]

    @cached_property
    def _sums(self) -> np.ndarray:
        """Sum of the bytes' values before each place."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        values = sums[1:]
        values[:] = _VALUES[np.frombuffer(self.data, np.uint8)]
        for i, start in enumerate(range(0, len(values), _NEAR)):
            part = values[start:start + _NEAR]
            part *= _UP[:len(part)] * _UP_FAR[i]
        return np.cumsum(sums, out=sums)

    def runs(self, length: int) -> np.ndarray:
        """Hash of every run of ``length`` words, by the place of its first word."""
        n = self.count - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        first = self.starts[:n]
        return mix((self._sums[self.ends[length - 1:]] - self._sums[first]) * _DOWN[first % _NEAR] * _DOWN_FAR[first // _NEAR])

    def shingles(self, length: int) -> np.ndarray:
        """Distinct runs; a text with fewer words is one shingle, an empty one has none."""
        return np.unique(self.runs(min(length, self.count))) if self.count else np.zeros(0, np.uint64)
