"""Stages of the corpus pipeline on repeated rows and rows without doc_id; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from solvency import session

DOCUMENTS = "doc_id long, text string, lang string, n_chars long"


def _text(seed: int, n: int = 60) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 8))) for _ in range(n))


def _frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(d, t, lang, len(t or "")) for d, t, lang in rows], DOCUMENTS).repartition(3)


def _pairs(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_one_of_equal_rows_keeps_its_text(spark):
    a, b, c, d = map(_text, range(4))
    near = a.rsplit(" ", 1)[0] + " other"
    docs = _frame(spark, [(t[0], t[1], "en") for t in [
        (5, a), (5, a), (8, near), (None, a), (None, b), (None, b), (7, c), (7, d), (9, ""), (9, "")]])
    kept = session.materialize(corpus_pipeline.drop_near_duplicates(spark, docs, ""), "kept")
    found = _pairs(kept)
    assert kept.columns == docs.columns
    assert sum(n for (_, t), n in found.items() if t in (a, near)) == 1
    assert {k: n for k, n in found.items() if k[1] not in (a, near)} == {
        (None, b): 1, (7, c): 1, (7, d): 1, (9, ""): 1}
    assert _pairs(corpus_pipeline.cut_repeated_passages(spark, kept, "")) == found


def test_least_id_of_a_group_stays(spark):
    docs = _frame(spark, [(i, _text(i % 4), "en") for i in range(20)])
    clashing = docs.selectExpr("*", "'kept' as row", "1 as document")
    assert corpus_pipeline.drop_near_duplicates(spark, clashing, "").where("row = 'kept'").count() == 4
    assert {k[0] for k in _pairs(corpus_pipeline.drop_near_duplicates(spark, docs, ""))} == {0, 1, 2, 3}


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Made-up documents, of which every odd one holds an invented insult, and the folder of their labels."""
    folder = str(tmp_path_factory.mktemp("labels"))
    rows = [(i, _text(i, 20) + (" you zonkwit " + _text(i + 900, 3)) * (i % 2), "en") for i in range(200)]
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return rows, folder


def test_toxic_rows_without_id_go(spark, labelled):
    rows, folder = labelled
    docs = _frame(spark, rows + [(None, rows[1][1], "en"), (None, rows[2][1], "en"), (4, rows[4][1], "en")])
    found = _pairs(corpus_pipeline.drop_toxic(spark, docs, folder))
    assert found == Counter([(i, t) for i, t, _ in rows[::2]] + [(None, rows[2][1]), (4, rows[4][1])])


def test_rows_without_letters_go_whatever_their_id(spark):
    rows = [(i, _text(i), "en") for i in range(20)]
    docs = _frame(spark, rows + [(None, "12 !", "en"), (None, rows[3][1], None), (3, "", None)])
    found = _pairs(corpus_pipeline.drop_unknown_language(spark, docs, ""))
    assert found == Counter([(i, t) for i, t, _ in rows] + [(None, rows[3][1])])


def test_texts_with_letters_stay_where_no_language_is_named(spark):
    docs = _frame(spark, [(1, _text(1), None), (None, "où", None), (2, "12 !", None), (3, None, None)])
    found = _pairs(corpus_pipeline.drop_unknown_language(spark, docs, ""))
    assert found == Counter([(1, _text(1)), (None, "où")])
