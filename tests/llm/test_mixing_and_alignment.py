"""Resampling towards a target, source mixing and token alignment, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from solvency.llm import source_mixing, target_resampling, token_alignment
from solvency.llm.queries import (BYTE_LEVEL, PIECES, document_mixing, document_resampling,
                                  document_token_alignment, piece_model, tokenizer_definition)

ODD = [None, "", " ", "one", "a  b\n\n c\t d ", " lead", "tail \n", "Été É ΣΑΣ", "a<|endoftext|></s> b", "x▁y",
       "x" * 700, "ab " * 3000, "1234 ²½ 中文 😀!?", "\x00\x85 　tail\t", "it's they'RE e.g.́ café!\"?",
       "one two\rthree\n four", "ﬁne   x"]


def _documents(spark, folder, rows) -> str:
    """Write made-up documents, with columns that clash with the operators' own, and a target corpus."""
    spark.createDataFrame([(*r, "clash", 1) for r in rows],
                          "doc_id long, text string, source string, score string, size int").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "alpha beta alpha Gamma."), (2, None), (3, "beta")],
                          "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    words = ["alpha", "beta", "Gamma", "delta", "É7", "x-y", "omega"]
    texts = ODD + [" ".join(rnd.choices(words, k=rnd.randrange(60))) for _ in range(150)]
    texts += texts[20:40]
    found = [(i * 3, t, [None, "a", "b", "b", "b", "ü", ""][i % 7]) for i, t in enumerate(texts)]
    return found + found[30:33]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    return _documents(spark, tmp_path_factory.mktemp("documents"), rows)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _documents(spark, tmp_path_factory.mktemp("empty"), [])


def _features(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_resampling_equals_a_plain_sort(spark, rows, folder):
    bucket = lambda w: zlib.crc32(w.encode()) % 10000
    docs = Counter(bucket(w) for _, t, _ in rows for w in _features(t))
    target = Counter(bucket(w) for t in ("alpha beta alpha Gamma.", "beta") for w in _features(t))
    s, t = docs.total(), target.total()
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (s + 10000) / ((docs[b] + 1) * (t + 10000))))
            for b in docs}
    scored = []
    for i, text, _ in rows:
        gains = [gain[bucket(w)] for w in _features(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = [(*r, k + 1) for k, r in enumerate(able[:len(able) // 10])]
    assert len(drawn) > 5
    expected = Counter(drawn + [(*r, None) for r in able[len(able) // 10:] + [r for r in scored if r[1] < 20]])
    assert Counter(map(tuple, document_resampling(spark, folder).collect())) == expected


def test_ranks_with_many_ties_and_all_rows_drawn(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, 7).otherwise(
        F.col("id") % 5).cast("long").alias("score"), (F.col("id") % 7 > 0).alias("able")).repartition(7)
    ranked = target_resampling.rank_greatest(rows, "able", 100).collect()
    able = sorted((r for r in ranked if r.able), key=lambda r: (-r.score, r.doc_id))
    assert [r["rank"] for r in able] == list(range(1, len(able) + 1))
    assert len(ranked) == 3000 and all(r["rank"] is None for r in ranked if not r.able)


def test_runs_of_words_cross_the_parts_of_a_long_text(monkeypatch):
    monkeypatch.setattr(target_resampling, "PART_BYTES", 7)
    text = b"ab cd ef. gh ij kl mn op"
    words = text.replace(b".", b"").split()
    expected = Counter(zlib.crc32(b" ".join(words[i:i + n])) % 1000 for n in (1, 2, 3)
                       for i in range(len(words) - n + 1))
    found = list(target_resampling.Features(3, 1000).of(text))
    assert len(found) > 2 and Counter(b for _, buckets in found for b in buckets.tolist()) == expected
    assert sum(n for n, _ in found) == len(words)


def _targets(sizes: dict, most: int = 3) -> dict:
    """Share by weight, stop what is above its cap, and share the excess anew, as often as needed."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    left, target = float(sum(sizes.values())), {}
    while True:
        free = [s for s in sizes if s not in target]
        level = left / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: float(most * sizes[s]) for s in over}
        left = sum(sizes.values()) - sum(target.values())


@pytest.mark.parametrize("shard_words", [1 << 18, 300])
def test_mix_comes_near_its_targets(spark, rows, folder, monkeypatch, shard_words):
    monkeypatch.setattr(source_mixing, "SHARD_WORDS", shard_words)
    found = document_mixing(spark, folder).collect()
    size = {(i, t): len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, size[i, t]) for i, t, _ in rows)
    source = {i: s for i, _, s in rows}
    sizes, taken, shown = Counter(), Counter(), {}
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        shown[source[r.doc_id]] = r.source_size, r.target
        assert 0 <= r.taken <= 3 * r.size
    for s, target in _targets(sizes).items():
        assert shown[s] == (sizes[s], pytest.approx(target))
        assert abs(taken[s] - target) <= 2 * source_mixing.BLOCK_WORDS
    again = document_mixing(spark, folder).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_seats_go_to_the_highest_quotients(spark):
    rnd = random.Random(8)
    claims = [(g, i, rnd.choice([0, 1, 5, 80, 3000]) * rnd.random()) for g in range(30) for i in range(g % 9 + 1)]
    seats = {g: g * 7 for g in range(30)}
    frame = spark.createDataFrame(claims, "g int, i int, claim double")
    won = {(r.g, r.i): r.quota for r in source_mixing.apportion(frame, "claim", F.col("g") * 7, ["g"]).collect()}
    assert len(won) == len(claims)
    for g in range(30):
        own = [(c / (2 * k + 1), i) for h, i, c in claims if h == g and c for k in range(seats[g])]
        best = Counter(i for _, i in sorted(own, reverse=True)[:seats[g]])
        assert {i: won[g, i] for h, i, _ in claims if h == g} == {i: best[i] for h, i, _ in claims if h == g}


def _token_bytes(a: Tokenizer, b: SentencePieceProcessor):
    alphabet = token_alignment.byte_alphabet()
    return (lambda i: bytes(alphabet[c] for c in a.id_to_token(i)),
            lambda i: (bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                       else b.id_to_piece(i).replace("▁", " ").encode()))


def test_alignment_equals_pairwise_comparison(spark, rows, folder, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", 900)
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", 4000)
    a = Tokenizer.from_str(tokenizer_definition(BYTE_LEVEL))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=piece_model(PIECES))
    a_bytes, b_bytes = _token_bytes(a, b)
    linked, counts = [], Counter()
    for i, text, _ in rows:
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts = [a_bytes(x) for x in ids_a], [b_bytes(x) for x in ids_b]
        if any(b"".join(p) != f" {text}".encode() for p in parts):
            ids_a, ids_b, parts = [], [], ([], [])
        spans = []
        for ids, some in zip((ids_a, ids_b), parts):
            at, side = 0, []
            for x, piece in zip(ids, some):
                side.append((x, at, at + len(piece)))
                at += len(piece)
            spans.append(side)
        # Tokens are in order, so those that overlap one of A lie together; the first are skipped for speed.
        links, first = [], 0
        for x, s, e in spans[0]:
            while spans[1][first][2] <= s:
                first += 1
            k = first
            while k < len(spans[1]) and spans[1][k][1] < e:
                links.append((x, spans[1][k][0]))
                k += 1
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ";".join("|".join(",".join(str(x) for x, _, e in side if s < e <= t) for side in spans)
                          for s, t in zip([0, *ends], ends)) if len(ends) < 500 else None
        digest = "" if not ids_a else groups and hashlib.sha256(groups.encode()).hexdigest()
        linked.append((i, len(ids_a), len(ids_b), len(ends), links, digest))
        counts.update(set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    expected = Counter((i, na, nb, ng, len(links), digest, sum(counts[p] == best[p[0]] for p in links),
                        sum(counts[p] for p in links)) for i, na, nb, ng, links, digest in linked)
    found = document_token_alignment(spark, folder).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect()
    unchecked = {r[0] for r in expected if r[5] is None}  # too long to write out pair by pair
    assert Counter((*r[:5], None if r[0] in unchecked else r[5], *r[6:]) for r in found) == expected
    assert sum(r.n_a > 0 for r in found) > 150


def test_empty_tables(spark, empty):
    for job in (document_resampling, document_mixing, document_token_alignment):
        assert job(spark, empty).collect() == []
