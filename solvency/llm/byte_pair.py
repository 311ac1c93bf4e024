"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

The leaves of the tree are the ranks of a word's adjacent symbol pairs, and each
inner node holds the least rank below it.  The root thus names the leftmost pair
of lowest rank; merging it changes three leaves and their paths to the root.
Many words are merged side by side, one array row each.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency import session
from solvency.llm.pieces import SPACES, RunCache

TREE_CELLS = 1 << 20
#: Longer words are merged one at a time.
MOST_LEAVES = 1 << 9
BATCH_ROWS = 500
_NO_PAIR = np.int64(np.iinfo(np.int64).max)
_SLOT_BITS = np.int64(32)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairModel:
    """A byte-level BPE vocabulary with a word-end suffix, read from a tokenizer's JSON."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_of = {i: t for t, i in [*vocab.items(), *self._special.items()]}
        self._special_pattern = re.compile(
            "(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        suffix = model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self._inner = np.array([vocab[s] for s in symbols], np.int64)
        self._last = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word = regex.compile(pattern.replace(r"^\s", f"^{SPACES}"))
        self._cache = RunCache(self._encode_runs)

    def _ranks(self, left: np.ndarray, right: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Rank and slot of each pair as one number, so that the least is the leftmost best."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._order[at] << _SLOT_BITS | slot, _NO_PAIR)

    def _merge_words(self, words: list[bytes], leaves: int) -> list[np.ndarray]:
        """Ids of words that have at most ``leaves`` symbols."""
        n = np.array([len(w) for w in words])
        rows = np.arange(len(words))
        slots = np.arange(leaves + 1)
        flat = np.frombuffer(b"".join(words), np.uint8)
        used = slots < n[:, None]
        symbol = np.full(used.shape, -1, np.int64)
        symbol[used] = self._inner[flat]
        symbol[rows, n - 1] = self._last[flat[np.cumsum(n) - 1]]
        after = np.minimum(np.tile(slots + 1, (len(words), 1)), n[:, None])
        before = np.tile(slots - 1, (len(words), 1))
        tree = np.full((len(words), 2 * leaves), _NO_PAIR)
        pairs = slots[:-1] + 1 < n[:, None]
        row, slot = np.nonzero(pairs)
        tree[row, leaves + slot] = self._ranks(symbol[row, slot], symbol[row, slot + 1], slot)
        level = leaves
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        while len(rows := rows[tree[rows, 1] != _NO_PAIR]):
            best = tree[rows, 1]
            here = best & ((1 << _SLOT_BITS) - 1)
            gone = after[rows, here]
            following = after[rows, gone]
            symbol[rows, here] = self._merged[best >> _SLOT_BITS]
            symbol[rows, gone] = -1
            after[rows, here] = following
            before[rows, following] = here
            previous = before[rows, here]
            tree[rows, leaves + gone] = _NO_PAIR
            tree[rows, leaves + here] = np.where(
                following < n[rows],
                self._ranks(symbol[rows, here], symbol[rows, following], here), _NO_PAIR)
            some = np.flatnonzero(previous >= 0)
            r, p = rows[some], previous[some]
            tree[r, leaves + p] = self._ranks(symbol[r, p], symbol[r, here[some]], p)
            paths = [leaves + here, leaves + gone, leaves + np.maximum(previous, 0)]
            for _ in range(leaves.bit_length() - 1):
                for k, node in enumerate(paths):
                    paths[k] = node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        left = symbol >= 0
        return np.split(symbol[left], np.cumsum(left.sum(axis=1))[:-1])

    def _merge_long_word(self, word: bytes, leaves: int) -> np.ndarray:
        """Ids of one word, by the same merges on plain integers, which are faster for a single long row."""
        ranks = dict(zip(self._keys.tolist(), self._order.tolist()))
        none, last = int(_NO_PAIR), len(word) - 1
        symbol = self._inner[np.frombuffer(word, np.uint8)].tolist()
        symbol[last] = int(self._last[word[last]])
        after, before = list(range(1, last + 2)), list(range(-1, last))
        tree = [none] * (2 * leaves)

        def rank(slot: int) -> int:
            right = after[slot]
            found = ranks.get(symbol[slot] << 32 | symbol[right]) if right <= last else None
            return none if found is None else found << 32 | slot

        def put(slot: int, value: int) -> None:
            node = leaves + slot
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        tree[leaves:leaves + last] = map(rank, range(last))
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (best := tree[1]) != none:
            here = best & 0xFFFFFFFF
            gone = after[here]
            symbol[here], symbol[gone] = int(self._merged[best >> 32]), -1
            after[here] = after[gone]
            if after[gone] <= last:
                before[after[gone]] = here
            put(gone, none)
            put(here, rank(here))
            if before[here] >= 0:
                put(before[here], rank(before[here]))
        return np.array([s for s in symbol if s >= 0], np.int64)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word, a text that the tokenizer does not split any further."""
        data = [w.encode() for w in words]
        out: list = [None] * len(words)
        by_size: dict[int, list[int]] = {}
        for i, w in enumerate(data):
            by_size.setdefault(1 << max(len(w) - 1, 1).bit_length(), []).append(i)
        for leaves in [n for n in by_size if n > MOST_LEAVES]:
            for i in by_size.pop(leaves):
                out[i] = self._merge_long_word(data[i], leaves)
        for leaves, members in by_size.items():
            step = max(1, TREE_CELLS // leaves)
            for at in range(0, len(members), step):
                some = members[at:at + step]
                for i, ids in zip(some, self._merge_words([data[i] for i in some], leaves)):
                    out[i] = ids
        return out

    def _words(self, run: str) -> Iterator[str | int]:
        """The words of a run, and the id of each special token in it."""
        for part in self._special_pattern.split(run) if self._special_pattern else [run]:
            if part in self._special:
                yield self._special[part]
            else:
                part = unicodedata.normalize("NFC", part)
                # Lower case letter by letter: the form of a sigma does not depend on its place.
                part = part.lower() if "Σ" not in part else "".join(c.lower() for c in part)
                yield from self._word.findall(part)

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        split = [list(self._words(r)) for r in runs]
        words = list({w for run in split for w in run if isinstance(w, str)})
        ids = dict(zip(words, (x.astype("<u4").tobytes() for x in self.encode_words(words))))
        return [b"".join(ids[w] if isinstance(w, str) else np.array([w], "<u4").tobytes()
                         for w in run) for run in split]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit integers; a null text is empty."""
        return self._cache.ids([t or "" for t in texts])

    def forget(self) -> None:
        """Free the memory of known runs."""
        self._cache = RunCache(self._encode_runs)

    def decode(self, ids: bytes) -> str:
        """The tokens of these ids, joined by blanks, as a tokenizer without decoder does."""
        return " ".join(map(self.token_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_models: dict[str, BytePairModel] = {}


def _model(definition: str) -> BytePairModel:
    if definition not in _models:
        _models[definition] = BytePairModel(definition)
    return _models[definition]


def _encode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                ids = pa.array(model.encode(some["text"].to_pylist()), pa.binary())
                yield pa.record_batch({"doc_id": some["doc_id"], "ids": ids})
        model.forget()

    return run


def _round_trip(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                ids = model.encode(some["text"].to_pylist())
                texts = (model.decode(x).encode() for x in ids)
                yield pa.record_batch({
                    "doc_id": some["doc_id"],
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts],
                                               pa.string())})
        model.forget()

    return run


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; ``definition`` is the tokenizer's
    JSON.  A null or empty text has no ids.  Repeated rows are encoded each.
    """
    session.ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encode(definition), "doc_id long, ids binary")


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every whole text and return digests to compare runs by.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for
    each row, under the rules of ``encode_documents``.
    """
    session.ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _round_trip(definition),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
