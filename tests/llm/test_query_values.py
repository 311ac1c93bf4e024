"""Results of corpus jobs on a small table, against plain computations; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from solvency.llm import queries


def _text(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Near copies on both sides of the threshold, shared passages, and odd texts."""
    texts = [None, "", " \t", "two words", "Two WORDS", "a<|endoftext|> b", "x" * 500, "é" * 450]
    base = _text(1, 120).split(" ")
    for changed in range(0, 30, 2):  # words replaced at the end: 5 of 100 shingles each, or fewer
        texts.append(" ".join(base[:120 - changed] + _text(50 + changed, changed + 1).split(" ")))
    passage = _text(2, 60)
    texts += [f"{_text(s, 9)} {passage} {_text(s + 1, 9)}" for s in (200, 300, 400)]
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def _ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_str(queries.tokenizer_definition(name)).encode(text or "", add_special_tokens=False).ids


def test_token_files_hold_the_library_ids(spark, rows, folder):
    expected, start = [], 0
    for i, text in rows:
        ids = np.array([*_ids(queries.BYTE_LEVEL, text), 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = queries.document_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == expected


def test_byte_pairs_have_the_library_digests(spark, rows, folder):
    tokenizer = Tokenizer.from_str(queries.tokenizer_definition(queries.WORD_LEVEL))
    expected = []
    for i, text in rows:
        ids = _ids(queries.WORD_LEVEL, text)
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    found = queries.document_byte_pairs(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert sorted(map(tuple, found.collect())) == expected


def test_near_duplicates_share_85_percent(spark, rows, folder):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert 2 < len(links) and len(set(group.values())) > 10
    found = queries.document_near_duplicates(spark, folder).select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, found.collect())) == [(i, len(sets[i]), group[i], group[i] == i) for i in sets]


def test_passages_of_200_bytes_that_repeat_go(spark, rows, folder):
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    expected = []
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                gone[k:k + 200] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(d) else 0
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected.append((i, len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert sum(e[2] for e in expected) > 2000
    found = queries.document_repeated_passages(spark, folder)
    assert sorted(map(tuple, found.collect())) == expected
