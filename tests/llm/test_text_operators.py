"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from solvency.llm import near_duplicates as near_duplicates_module
from solvency.llm import repeated_passages, similar_vectors, superminhash, text_fingerprints
from solvency.llm.components import connected_components
from solvency.llm.near_duplicates import near_duplicates
from solvency.llm.run_length_index import RunLengthIndex
from solvency.llm.shingles import shingle_sets
from solvency.llm.superminhash import signatures

DOCUMENTS = "doc_id long, text string, id string, n int"


def _texts() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, nulls, empty, short and long ones."""
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdefgé") for _ in range(rnd.randint(1, 7)))
    base = [word() for _ in range(120)]
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", "one two", "ONE  two", "x" * 900, "y" * 199, " ".join(base)]
    for _ in range(12):
        edited = list(base)
        for _ in range(rnd.choice([0, 1, 1, 2, 6])):
            edited[rnd.randrange(len(base))] = word()
        texts.append(" ".join(edited))
    texts += [" ".join(word() for _ in range(40)) + " " + passage + " " + word() for _ in range(5)]
    texts += [" ".join(word() for _ in range(3000))]
    # `id` and `n` clash with names that the operators use themselves.
    return [(3 * i + 1, t, "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), DOCUMENTS).repartition(3)


def _components(nodes, links) -> dict:
    name = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for d, t, *_ in _texts():
        words = (t or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets[d] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = _components(sets, links)
    assert len(set(component.values())) < len(sets) - 5
    got = near_duplicates(docs).collect()
    assert {tuple(r) for r in got} == {(d, len(s), component[d], component[d] == d) for d, s in sets.items()}
    assert len(got) == len(sets)


@pytest.mark.parametrize("group_segments", [0, 2000])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, group_segments):
    monkeypatch.setattr(repeated_passages, "GROUP_SEGMENTS", group_segments)
    texts = {d: (t or "").encode() for d, t, *_ in _texts()}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs, carried=("n",)).collect()}
    for d, t in texts.items():
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert (bytes(got[d].kept), got[d].n_removed) == (kept, int(gone.sum())), d
    assert sum(r.n_removed for r in got.values()) > 1000


def test_common_keys_join_like_others(spark):
    rows = spark.range(1000).select(F.expr("if(id % 3 = 0, -1, id % 200)").alias("k"), "id")
    table = rows.groupBy("k").agg(F.count("*").alias("copies"), F.max("id").alias("last"))
    got = repeated_passages.join_common(rows, table, ["k"])
    want = rows.join(table.drop("copies"), "k")
    assert got.columns == want.columns and sorted(got.collect()) == sorted(want.collect())


def test_matching_statistics_equal_brute_force():
    rnd = random.Random(1)
    strings = [bytes(rnd.choice(b"ab\0") for _ in range(rnd.randint(1, 40))) for _ in range(12)]
    strings.append(strings[0])
    index = RunLengthIndex(strings)
    found = index.matching_statistics()
    places = [(k, i) for k, s in enumerate(strings) for i in range(len(s))]

    def common(a: bytes, b: bytes) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    for k, i in places:
        rest = strings[k][i:]
        best = max(common(rest, strings[j][m:]) for j, m in places if (j, m) != (k, i))
        assert min(found[index.starts[k] + i], len(rest)) == best


def test_signatures_estimate_similarity():
    import pyarrow as pa

    words = [str(i) for i in range(3000)]
    (_, hashes, offsets), = shingle_sets(pa.array([" ".join(words), " ".join(words[:2700])]), 1)
    a, b = signatures(hashes, offsets)
    assert abs((a == b).mean() - 0.9) < 0.09


@pytest.mark.parametrize("errors, compared", [(4.5, 1), (5.5, 0)])
def test_sketches_drop_only_pairs_far_from_the_threshold(errors, compared):
    import pyarrow as pa

    slots = near_duplicates_module.SKETCHES * superminhash.SLOTS
    a = np.zeros(slots, np.uint16)
    b = (np.arange(slots) >= slots * (0.85 - errors * (0.85 * 0.15 / slots) ** 0.5)).astype(np.uint16)
    batch = pa.record_batch({
        "key": [7, 7], "low": [0, 0], "high": [0, 0], "block": [0, 0], "id": [1, 2], "component": [1, 2],
        "n_shingles": [100, 100], "sketch": [a.tobytes(), b.tobytes()], "keys": [[7], [7]]})
    pairs = near_duplicates_module._similar_pairs(85)(iter([batch]))
    assert sum(p.num_rows for p in pairs) == compared


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 400), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(9)).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 201)} | {(500, 400)}


@pytest.mark.parametrize("block_rows", [8, 2048])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", block_rows)
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rnd.normal(size=8) * 0.17).tolist(), i % 2) for i in range(80)]
    rows += [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1), (103, [None] * 8, 1),
             (104, rows[0][1], None), (105, [1.0], 1), (106, rows[0][1], 0)]
    usable = {i: (label, np.array(v)) for i, v, label in rows[:80] + rows[-1:]}

    def linked(a: int, b: int) -> bool:
        (x, u), (y, v) = usable[a], usable[b]
        return x == y and u @ v >= 0.93 * np.linalg.norm(u) * np.linalg.norm(v)

    links = [(a, b) for a in usable for b in usable if a < b and linked(a, b)]
    component = _components([r[0] for r in rows], links)
    degree = Counter(x for link in links for x in link)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {tuple(r) for r in similar_vectors.similar_vectors(df).collect()}
    assert links and got == {(i, degree[i], component[i], component[i] == i) for i, *_ in rows}


def test_fingerprint_search_finds_all_within_radius(spark):
    rnd = random.Random(3)
    prints = {rnd.getrandbits(63) for _ in range(40)}
    for p in list(prints)[:20]:
        for n in (1, 3, 4):
            prints.add(p ^ sum(1 << b for b in rnd.sample(range(63), n)))
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {tuple(r) for r in text_fingerprints.within_distance(df, df, 3).collect()}
    assert got == {(a, b, (a ^ b).bit_count()) for a in prints for b in prints if (a ^ b).bit_count() <= 3}


def test_edited_fingerprints(docs):
    texts = sorted(((d, t or "") for d, t, *_ in _texts()), reverse=True)
    got = {r.doc_id: r for r in text_fingerprints.edited_fingerprints(docs, F.col("doc_id") > 0).collect()}
    for (d, t), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(t) // 2
        edited = t[:len(t) - half] + following[:half]
        assert got[d].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert len({got[d].fingerprint for d, t in texts if not t}) == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert near_duplicates(empty).count() == 0
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert text_fingerprints.edited_fingerprints(empty, F.col("doc_id") > 0).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_vectors.similar_vectors(vectors).count() == 0
