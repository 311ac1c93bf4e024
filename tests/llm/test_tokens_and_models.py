"""Tokenizing, packing, classifiers and fixity, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from solvency import session
from solvency.llm import byte_pair, fixity, language_id, packing, pieces, token_files, toxicity
from solvency.llm.queries import BYTE_LEVEL, WORD_LEVEL, document_packing, tokenizer_definition

ODD = [None, "", " ", "  a  b ", "\n\n x\n", "it's they'RE", "Été É ΣΑΣ İ", "a<|endoftext|>  b",
       "x" * 700, "ab " * 900, "1234 ²½ 中文 😀!?", "\x1c\x85 　tail\t", "end. (so) it's, x_y e.g.\u0301 aİ%b, café!\"?"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 2, t, "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def _expected(name: str) -> tuple[Tokenizer, dict[int, list[int]]]:
    tokenizer = Tokenizer.from_str(tokenizer_definition(name))
    return tokenizer, {i * 2: tokenizer.encode(t or "", add_special_tokens=False).ids
                       for i, t in enumerate(ODD)}


def test_packed_values_round_trip():
    rnd = random.Random(5)
    for n in (0, 1, 3, 4, 50):
        values = np.array([rnd.getrandbits(rnd.choice([3, 8, 9, 16, 17, 24, 25, 32])) for _ in range(n)], np.uint32)
        assert (token_files.unpack_values(*token_files.pack_values(values), n) == values).all()


def test_token_files_round_trip(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 500)
    path = session.scratch_path(spark, "token_files")
    token_files.write_token_files(docs, path, tokenizer_definition(BYTE_LEVEL), end_id=2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for d, ids in sorted(_expected(BYTE_LEVEL)[1].items()):
        data = np.array([*ids, 2], "<u4").tobytes()
        assert (bytes(got[d].ids), got[d].start, got[d].ids_crc32) == (data, start, zlib.crc32(data))
        start += len(ids) + 1


def test_byte_pairs_equal_the_library(docs):
    tokenizer, expected = _expected(WORD_LEVEL)
    model = byte_pair.BytePairModel(tokenizer_definition(WORD_LEVEL))
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in
           byte_pair.encode_documents(docs, tokenizer_definition(WORD_LEVEL)).collect()}
    assert got == expected
    for ids in expected.values():
        assert model.decode(np.array(ids, "<u4").tobytes()) == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_packing_keeps_every_token_within_limits(docs, limits):
    rows = packing.pack_documents(docs.withColumn("prompt", F.lit(5)), tokenizer_definition(WORD_LEVEL), 1,
                                  limits, prompt_tokens="prompt").collect()
    for d, ids in _expected(WORD_LEVEL)[1].items():
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == d)
        assert b"".join(p for _, p in pieces) == np.array([*ids, 1], "<u4").tobytes()
    for s in {r.sequence_id for r in rows}:
        members = sorted((r.offset, r.length, r.start) for r in rows if r.sequence_id == s)
        assert [o for o, _, _ in members] == [sum(n for _, n, _ in members[:i]) for i in range(len(members))]
        assert sum(n for _, n, _ in members) <= limits.tokens and len(members) <= limits.segments
        assert sum(max(0, start + n - max(start, 5)) for _, n, start in members) <= limits.loss_tokens


def test_short_documents_fill_their_sequences(spark, tmp_path):
    spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text")).coalesce(
        1).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_packing(spark, str(tmp_path)).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert sorted(r.n for r in rows)[1:] == [2048] * (len(rows) - 1) and len(rows) > 2


def test_languages_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.col("doc_id") % 4 == 0
    model = language_id.fit_language_model(docs, ~held)
    found = model.predict(docs.where(held)).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (None, "the")], "doc_id long, text string")
    assert [r.lang_pred for r in model.predict(odd).orderBy("doc_id").collect()][1:] == ["und"] * 3
    assert language_id.fit_language_model(docs.limit(0)).predict(odd).where("lang_pred != 'und'").count() == 0


def test_toxicity_on_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 0
    model = toxicity.fit_toxicity(docs, labels, ~held)
    found = model.score(docs.where(held)).join(labels, "doc_id")
    share = {r.toxic: r.p for r in found.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    assert share[1] > 0.8 and share[0] < 0.05
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?!")], "doc_id long, text string")
    assert {r.predicted for r in model.score(odd).collect()} == {0}
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(odd).count() == 3


def test_damage_is_located(spark):
    pages = spark.range(2500).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"),
                                     F.repeat(F.lit("z"), F.col("id").cast("int") % 9).alias("html"))
    records = fixity.warc_records(pages, "2025-01-01T00:00:00Z")
    original = fixity.record_leaves(records)
    # Corrupted on purpose: one record changed in place, and the last of an archive lost.
    damaged = records.where("page_id != 1999").withColumn(
        "record", F.when(F.col("page_id") == 1234, F.reverse(F.col("record").cast("string")).cast("binary"))
        .otherwise(F.col("record")))
    found = fixity.damaged_records(original, fixity.record_leaves(damaged))
    assert {(r.archive, r.node, r.fault) for r in found.collect()} == {(1, 234, "changed"), (1, 999, "missing")}
    assert fixity.damaged_records(original, original).count() == 0


def test_moved_records_are_told_from_changed_ones(spark):
    pages = spark.range(40).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"),
                                   F.repeat(F.lit("z"), F.col("id").cast("int") % 9).alias("html"))
    records = fixity.warc_records(pages, "2025-01-01T00:00:00Z")
    # Corrupted on purpose: a record lost, one shortened and one added.
    damaged = records.where("page_id != 20").withColumn(
        "record", F.when(F.col("page_id") == 30, F.expr("substring(record, 1, 50)")).otherwise(F.col("record"))
    ).union(records.where("page_id = 39").select(F.lit(50).cast("long"), "record"))
    found = fixity.damaged_records(fixity.record_leaves(records), fixity.record_leaves(damaged)).collect()
    faults = {i: "moved" for i in range(21, 40)} | {20: "missing", 30: "changed"}
    assert {(r.node, r.fault) for r in found} == {*faults.items(), (39, "extra")} and len(found) == 21
    assert all((r.first_byte is None) == (r.fault == "extra") for r in found)


def test_one_long_word_equals_the_library():
    rnd = random.Random(2)
    word = "".join(rnd.choice("abcdeéilnorst") for _ in range(30_000))
    expected = Tokenizer.from_str(tokenizer_definition(WORD_LEVEL)).encode(word, add_special_tokens=False).ids
    model = byte_pair.BytePairModel(tokenizer_definition(WORD_LEVEL))
    assert np.frombuffer(model.encode([word])[0], "<u4").tolist() == expected


def test_known_runs_stay_bounded(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_CHARS", 50)
    monkeypatch.setattr(pieces, "GROUP_CHARS", 20)
    cache = pieces.RunCache(lambda runs: [r.encode() for r in runs])
    texts = [" ".join(f"w{i % 7}x{i}" for i in range(n, n + 9)) for n in range(40)]
    assert cache.ids(texts) == [t.encode() for t in texts]
    assert len(cache._known) < 40


def test_each_distinct_run_is_encoded_once():
    encoded = []
    cache = pieces.RunCache(lambda runs: encoded.extend(runs) or [r.encode() for r in runs])
    texts = [" ".join(f"w{i}" for i in range(n, n + 50_000)) for n in range(0, 400_000, 50_000)] * 2
    assert cache.ids(texts[:8]) + cache.ids(texts[8:]) == [t.encode() for t in texts]
    assert len(encoded) == len(set(encoded))


def test_runs_part_only_where_tokenizers_do():
    # Made-up texts of white space of one or several bytes, words and signs.
    seen = []
    cache = pieces.RunCache(lambda runs: seen.extend(runs) or [r.encode() for r in runs])
    wide = chr(0x3000)
    assert cache.ids(["a, b  ", f"c {wide} d\n\ne", "", "don't"]) == [
        t.encode() for t in ("a, b  ", f"c {wide} d\n\ne", "", "don't")]
    assert sorted(seen) == sorted(["a", ",", " b", "  ", "c", f" {wide}", " d", "\n", "e", "don't"])


def test_numbers_without_letters_have_no_language(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog sat on that mat", "en"), ("le chat et le chien sont dans la maison", "fr")] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(["²½", "①", "Ⅷ", "12 _ !", "a²", None])],
                                "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.fit_language_model(docs).predict(odd).collect()}
    assert [found[i] for i in (0, 1, 2, 3, 5)] == [language_id.UNKNOWN] * 5 and found[4] in ("en", "fr")
