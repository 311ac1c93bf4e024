"""SuperMinHash signatures of sets of 64-bit hashes.

Each element visits the slots in the order of its own permutation and offers
``rank + r`` (r uniform in [0, 1)) to the slot it visits at that rank; a slot
keeps the least offer.  As one element takes different ranks in different slots,
estimates vary less than with independent hashes.  A set is done as soon as no
slot holds more than the next rank, so large sets stop after one or two ranks.
Two sets agree in a slot with a probability equal to their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from solvency.llm.text_blocks import mix64

SLOTS = 163  # prime: every step size walks through all slots
#: Share of pairs exactly at the threshold that may share no band.
MISSED = 1e-5


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` values per set; a set without elements gets the greatest value."""
    n_sets = len(offsets) - 1
    table = np.full(n_sets * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n_sets), np.diff(offsets))
    at = (hashes % np.uint64(SLOTS)).astype(np.int64)
    step = (1 + (hashes >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for rank in range(SLOTS):
        draw = mix64(hashes + np.uint64(rank * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(16)
        np.minimum.at(table, owner * SLOTS + at, draw | np.uint64(rank << 48))
        unfinished = table.reshape(n_sets, SLOTS).max(axis=1) >= np.uint64((rank + 1) << 48)
        keep = unfinished[owner]
        if not keep.any():
            break
        hashes, owner, step = hashes[keep], owner[keep], step[keep]
        at = (at[keep] + step) % SLOTS
    return table.reshape(n_sets, SLOTS)


def rows_per_band(similarity: float) -> int:
    """The longest band by which sets of this similarity are still found, but for ``MISSED``."""
    fits = [r for r in range(1, SLOTS + 1) if (1 - similarity ** r) ** (SLOTS // r) <= MISSED]
    return max(fits, default=1)


def band_keys(table: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per set and band of ``rows`` slots; keys of different bands differ."""
    bands = SLOTS // rows
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(table), 1))
    for r in range(rows):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + table[:, r:bands * rows:rows])
    return keys
