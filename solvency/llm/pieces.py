"""Texts as runs that byte-pair tokenizers treat on their own, and a cache over them.

Most words of a corpus repeat, so encoding each distinct run once is many times
faster than encoding whole texts and gives the same ids: the split patterns of
the supported tokenizers never join characters across these runs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as the tokenizers' patterns see it (Unicode White_Space).
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(f"(?<=[^{SPACES}]) (?=[^{SPACES}])")
PART_CHARS = 1 << 18
GROUP_CHARS = 1 << 22
CACHED_CHARS = 1 << 23

_BLANK = 32
# Tables over the values of a byte.  A sign ends a word, except an apostrophe, which may belong to it.
_ASCII_SPACE, _LETTER, _SIGN = (np.array([bool(re.match(kind, chr(b))) for b in range(128)] + [False] * 128)
                                for kind in (r"[\t-\r ]", "[A-Za-z]", r"[!-&(-/:-@\[-`{-~]"))
# White space of several bytes: its first byte, and the others as one number.
_WIDE_SPACES = {lead: [int.from_bytes(c.encode()[1:]) for c in map(chr, range(0x80, 0x3001))
                       if re.match(f"[{SPACES}]", c) and c.encode()[0] == lead] for lead in (0xC2, 0xE1, 0xE2, 0xE3)}


def parts(text: str) -> Iterator[str]:
    """The text in parts of bounded size, cut only before a blank between two words."""
    start = 0
    while len(text) - start > PART_CHARS and (cut := _CUT.search(text, start + PART_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _spaces(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space."""
    space = _ASCII_SPACE[data]
    for lead, rests in _WIDE_SPACES.items():
        at = np.flatnonzero(data == lead)
        rest = data[at + 1].astype(np.int64)
        if lead >= 0xE0:
            rest = rest << 8 | data[at + 2]
        at = at[np.isin(rest, rests)]
        for i in range(3 if lead >= 0xE0 else 2):
            space[at + i] = True
    return space


def run_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the runs of some texts start; ``data`` holds their UTF-8 bytes and ``ends`` where each one ends.

    A run is a word with the blank before it, or white space up to the last character
    before a word.  A word of Latin letters is parted from a sign after it; an apostrophe may belong to it.
    """
    space = _spaces(data)
    start = np.zeros(len(data) + 1, bool)
    start[0] = True
    start[ends] = True
    start[1:-1] |= space[1:] & ~space[:-1]
    last = space.copy()
    last[:-1] &= ~space[1:]
    last[ends[ends > 0] - 1] = False
    last = np.flatnonzero(last)
    start[last[data[last] != _BLANK] + 1] = True
    # The first byte of that last character.
    wide = data[last] >= 0x80
    start[last - wide - (wide & (data[last - 1] < 0xC0))] = True
    words = np.flatnonzero(start[:-1])
    words += data[words] == _BLANK
    letter = _LETTER[data]
    # Accented Latin letters take two bytes; among them are two signs.
    accented = np.flatnonzero(data == 0xC3)
    accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]
    letter[accented] = letter[accented + 1] = True
    others = np.append(np.flatnonzero(~letter), len(data))
    stop = others[np.searchsorted(others, words)]
    stop = stop[(stop > words) & (stop < len(data))]
    start[stop[_SIGN[data[stop]]]] = True
    return np.flatnonzero(start[:-1])


class RunCache:
    """Ids of texts as bytes, remembered per run of characters.

    ``encode`` turns a list of distinct runs into the bytes of their ids.  When the
    known runs have over ``CACHED_CHARS`` bytes, only those stay that the texts
    at hand use, which bounds the memory.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._known = self._ids = pa.array([], pa.binary())

    def ids(self, texts: list[str]) -> list[bytes]:
        out: list[list[bytes]] = [[] for _ in texts]
        group: list[tuple[int, str]] = []
        chars = 0
        for i, text in enumerate(texts):
            for part in parts(text):
                group.append((i, part))
                chars += len(part)
                if chars >= GROUP_CHARS:
                    self._add(group, out)
                    group, chars = [], 0
        self._add(group, out)
        return [x[0] if len(x) == 1 else b"".join(x) for x in out]

    def _add(self, group: list[tuple[int, str]], out: list[list[bytes]]) -> None:
        texts = pa.array([text for _, text in group], pa.string())
        data = texts.buffers()[2]
        ends = np.frombuffer(texts.buffers()[1], np.int32)[1:len(texts) + 1] if len(texts) else np.zeros(0, np.int32)
        if not len(ends) or not ends[-1]:
            return
        starts = run_starts(np.frombuffer(data, np.uint8)[:ends[-1]], ends)
        offsets = np.append(starts, ends[-1]).astype(np.int32)
        runs = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), data]).dictionary_encode()
        ids = self._ids_of(runs.dictionary).take(runs.indices)
        at = np.frombuffer(ids.buffers()[1], np.int32)[np.searchsorted(starts, np.append(0, ends))].tolist()
        found = memoryview(ids.buffers()[2] or b"")
        for (i, _), a, b in zip(group, at, at[1:]):
            out[i].append(found[a:b].tobytes())

    def _ids_of(self, runs: pa.Array) -> pa.Array:
        """The ids of distinct runs, of which the new ones are encoded."""
        place = pc.index_in(runs, self._known)
        if self._known.nbytes > CACHED_CHARS:
            used = place.drop_null()
            self._known, self._ids = self._known.take(used), self._ids.take(used)
            place = pc.index_in(runs, self._known)
        new = runs.filter(place.is_null())
        if len(new):
            first = len(self._known)
            self._known = pa.concat_arrays([self._known, new])
            self._ids = pa.concat_arrays([self._ids, pa.array(self._encode(new.cast(pa.string()).to_pylist()), pa.binary())])
            place = pc.replace_with_mask(place, place.is_null(), pa.array(np.arange(first, len(self._known), dtype=np.int32)))
        return self._ids.take(place)
