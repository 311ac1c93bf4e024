"""Whole texts to token ids with a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array

from tokenizers import Tokenizer

from solvency.llm.pieces import RunCache

_tokenizers: dict[str, Tokenizer] = {}


def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, kept for the life of the Python worker."""
    if definition not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        made = Tokenizer.from_str(definition)
        made.no_truncation()
        made.no_padding()
        _tokenizers[definition] = made
    return _tokenizers[definition]


class TextEncoder:
    """Encodes texts as ``encode(text, add_special_tokens=False)`` does, through a run cache.

    ``kind`` is the array type code of an id: ``I`` for 32 bits, ``H`` for 16.  A
    task makes an encoder of its own, so that the cache goes with the task.
    """

    def __init__(self, definition: str, kind: str = "I"):
        self._tokenizer = tokenizer(definition)
        self._kind = kind
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._cache = RunCache(self._encode)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self._kind, e.ids).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Ids as little-endian unsigned integers; a null text is empty."""
        texts = [t or "" for t in texts]
        # A special token splits the white space around it, so such a text is encoded whole.
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self._special)]
        kept = dict.fromkeys(whole, "")
        out = self._cache.ids([kept.get(i, t) for i, t in enumerate(texts)])
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            out[i] = ids
        return out
