"""Run-length index over short byte strings: where does a string repeat elsewhere?

The suffixes of all strings are sorted and the preceding bytes, taken in that
order, form the Burrows-Wheeler transform.  In repetitive text it has few runs.
Only at the ends of runs is the common length of neighbouring suffixes measured;
inside a run it follows from the position before, one byte shorter each time.
"""

from __future__ import annotations

import numpy as np

_STEP = 7  # symbols of nine bits that fit a 64-bit word


class RunLengthIndex:
    """The transform's run ends over the concatenated strings, with their text positions."""

    def __init__(self, strings: list[bytes]):
        lengths = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.size = int(lengths.sum()) + len(strings)
        text = np.zeros(self.size + _STEP, np.int64)
        inside = np.ones(self.size, bool)
        inside[self.starts + lengths] = False  # a separator follows each string
        text[:self.size][inside] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
        self._words = np.zeros(self.size, np.int64)
        for k in range(_STEP):
            self._words = self._words << 9 | text[k:k + self.size]
        self._left = np.concatenate([[0], text[:self.size - 1]])
        order = self._sorted_suffixes(int(lengths.max(initial=0)))
        before = self._left[order]
        ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
        self.run_ends, self.run_starts = order[ends], order[ends + 1]

    def _sorted_suffixes(self, depth: int) -> np.ndarray:
        """Text positions in the order of what follows them, by doubling the compared length."""
        order = np.argsort(self._words)
        keys, compared = self._words, _STEP
        while True:
            ranked = keys[order]
            rank = np.empty(self.size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
            if compared > depth or rank[order[-1]] == self.size - 1:
                return order
            later = np.zeros(self.size, np.int64)
            later[:-compared] = rank[compared:] + 1
            keys = rank * (self.size + 1) + later
            order = np.argsort(keys)
            compared *= 2

    def _common_length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from two text positions on."""
        length = np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        last = self.size - 1
        while len(active):
            x, y = a[active] + length[active], b[active] + length[active]
            equal = (x <= last) & (y <= last)
            equal &= self._words[np.minimum(x, last)] == self._words[np.minimum(y, last)]
            length[active[equal]] += _STEP
            active = active[equal]
        x, y = np.minimum(a + length, last), np.minimum(b + length, last)
        different = self._words[x] ^ self._words[y]
        for k in range(_STEP - 1):
            different_here = (different >> (9 * (_STEP - 1 - k))) != 0
            length += ~different_here
        return length

    def matching_statistics(self) -> np.ndarray:
        """For each text position, the length of the longest match that starts elsewhere."""
        found = np.zeros(self.size, np.int64)
        common = self._common_length(self.run_ends, self.run_starts)
        np.maximum.at(found, self.run_ends, common)
        np.maximum.at(found, self.run_starts, common)
        at = np.arange(self.size)
        return np.maximum(np.maximum.accumulate(found + at) - at, 0)
