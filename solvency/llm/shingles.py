"""Word shingle sets of whole texts, as sorted arrays of 64-bit hashes.

A word is a run of bytes other than blank and 0x09-0x0D, with A-Z lower-cased.
A text's set holds each distinct run of ``width`` consecutive words; a text with
fewer words has one shingle made of all of them, and a text without words has
none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from solvency.llm.text_blocks import PrefixHash, blocks, mix64

WIDTH = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of a block, and the number of words before each document."""
    inside = ~_SEPARATOR[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = PrefixHash(_LOWER[data]).slices(start, end)
    return hashes, np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, offsets) per block; each row's hashes are sorted and distinct."""
    for row, data, offsets in blocks(texts):
        words, before = word_hashes(data, offsets)
        n = np.diff(before)
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        # A short text's missing words count as zeros, so its length takes part in the hash.
        hashed = np.zeros(len(words), np.uint64)
        for j in range(width):
            hashed = hashed * np.uint64(0x100000001B3) + padded[j:j + len(words)]
        short = np.flatnonzero((n > 0) & (n < width))
        for d in short:
            h = np.uint64(0)
            with np.errstate(over="ignore"):
                for w in words[before[d]:before[d + 1]]:
                    h = h * np.uint64(0x100000001B3) + w
                hashed[before[d]] = h + np.uint64(n[d])
        hashed = mix64(hashed)
        count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
        sets = [np.unique(hashed[b:b + c]) for b, c in zip(before, count)]
        sizes = np.array([len(s) for s in sets], np.int64)
        yield row, np.concatenate(sets) if sets else hashed[:0], np.concatenate([[0], np.cumsum(sizes)])
