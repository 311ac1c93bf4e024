"""Toxicity scores from boosted trees over a few dense features, with isotonic calibration.

A lexicon is learned first: words, and beginnings of words, that are far commoner
in toxic than in other labelled texts.  The trees see how densely a text uses it,
whether somebody is addressed nearby, and how it uses capitals, punctuation and
disguised spellings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from solvency import session

#: Labelled texts of each class that a model is fitted on, at most.
SAMPLE_ROWS = 3000
LEXICON_TERMS = 5000
LEAST_LOG_ODDS = 2.5
#: Log-likelihood ratio (G test) from which a term is no chance find among very many words.
LEAST_EVIDENCE = 14
THRESHOLD = 0.7
STEMS = (4, 5, 6)
NEAR_WORDS = 5
#: Second-person words of English, German, French and Spanish.
ADDRESS = {"you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr",
           "euch", "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "tú", "ti", "tus", "usted",
           "ustedes", "vosotros"}
#: Signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
_WORD = re.compile(r"\w(?:[\w@$!*'-]*\w)?")
_CAPITAL = re.compile(r"[A-Z\u00c0-\u00d6\u00d8-\u00de]")
_FEATURES = 11
CACHED_WORDS = 500_000


def _forms(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = set(_WORD.findall((text or "").lower()))
            counts.update((f, toxic) for f in {f for w in words for f in _forms(w)})
    yield pa.record_batch({"term": pa.array([t for t, _ in counts], pa.string()),
                           "toxic": pa.array([y for _, y in counts], pa.int32()),
                           "n": pa.array(counts.values(), pa.int64())})


class _Weights(dict):
    """Lexicon weight of a word: the greatest of its forms', remembered."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        weight = max(self.lexicon.get(f, 0.0) for f in _forms(word))
        self[word] = weight
        return weight


def text_features(text: str, weights: _Weights) -> list[float]:
    """The dense features of one whole text; all are 0 for a text without words."""
    lower = text.lower()
    words = _WORD.findall(lower)
    if not words:
        return [0.0] * _FEATURES
    n = len(words)
    found = [weights[w] for w in words]
    disguised = 0
    for i, w in enumerate(words):
        if not w.isalpha():
            plain = w.translate(DISGUISE)
            if plain != w and plain.isalpha():
                disguised += 1
                found[i] = max(found[i], weights[plain])
    hits = [i for i, w in enumerate(found) if w]
    near = sum(not ADDRESS.isdisjoint(words[max(i - NEAR_WORDS, 0):i + NEAR_WORDS + 1]) for i in hits)
    signs = len(text) - sum(map(len, words)) - text.count(" ") - text.count("\n")
    capitals = len(_CAPITAL.findall(text))
    total = sum(found)
    return [total / n, len(hits) / n, math.log1p(len(hits)), max(found), math.log1p(total),
            near / n, near / max(len(hits), 1), capitals / len(text),
            signs / len(text), (text.count("!") + text.count("?")) / n, disguised / n]


def _featured(lexicon: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(lexicon)
        for batch in batches:
            features = [text_features(t.as_py() or "", weights) for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "carried": batch["carried"],
                                   "features": pa.array(features, pa.list_(pa.float64()))})

    return run


class ToxicityModel:
    """A fitted lexicon, boosted trees and calibration; ``score`` applies them to whole texts."""

    def __init__(self, lexicon: dict[str, float], trees=None, calibration=None):
        self.lexicon, self._trees, self._calibration = lexicon, trees, calibration

    def score(self, docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
        """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) per row.

        Only ``text`` takes part.  Null and empty texts are scored as texts
        without words.  A model fitted without examples of both classes gives 0.
        The columns named in ``carried`` come along as one struct of that name.
        """
        session.ship_package(docs.sparkSession)
        rows = docs.select(F.col("doc_id").cast("long"), "text", session.carried_columns(carried))
        kept = ["doc_id", "carried"] if carried else ["doc_id"]
        if self._trees is None:
            return rows.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
        scored = self._raw(_feature_rows(rows, self.lexicon))
        if self._calibration is None:
            score = F.col("raw")
        else:
            scored = self._calibration.transform(scored)
            # A trace of the uncalibrated score keeps the order within calibrated steps.
            score = 0.99 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")) + 0.01 * F.col("raw")
        return scored.select(*kept, score.alias("score")).withColumn(
            "predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def _raw(self, features: DataFrame) -> DataFrame:
        kept = [c for c in features.columns if c != "features"]
        return self._trees.transform(features).select(
            *kept, vector_to_array("probability")[1].alias("raw"))


def _feature_rows(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    schema = rows.select("doc_id", "carried").schema.add("features", ArrayType(DoubleType()))
    return rows.select("doc_id", "text", "carried").mapInArrow(_featured(lexicon), schema).withColumn(
        "features", array_to_vector("features"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    ``usable`` is a condition on ``doc_id`` that training rows must meet.  At
    most ``SAMPLE_ROWS`` labelled texts of each class are used, chosen by a hash
    of their id; a fifth of them calibrates the scores.  Null and repeated labels
    are left out.
    """
    session.ship_package(docs.sparkSession)
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where(
        "doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
    if usable is not None:
        labels = labels.where(usable)
    chosen = None
    for toxic in (0, 1):
        some = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS)
        chosen = some if chosen is None else chosen.union(some)
    chosen = session.materialize(chosen, "toxicity_labels")
    sample = session.materialize(
        docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
        .join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]), "toxicity_sample")
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return ToxicityModel({})
    odds = (F.log((F.col("in_toxic") + 0.5) / (size[1] + 1))
            - F.log((F.col("in_other") + 0.5) / (size[0] + 1)))
    total = F.col("in_toxic") + F.col("in_other")

    def surplus(count: str, texts: int) -> Column:
        expected = total * texts / (size[0] + size[1])
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    terms = (sample.select("text", "toxic").mapInArrow(_term_counts, "term string, toxic int, n long")
             .groupBy("term").agg(F.sum(F.col("n") * F.col("toxic")).alias("in_toxic"),
                                  F.sum(F.col("n") * (1 - F.col("toxic"))).alias("in_other"))
             .withColumn("weight", odds).where(F.col("weight") >= LEAST_LOG_ODDS)
             .where(F.col("in_toxic") >= size[1] / 100)
             .where(2 * (surplus("in_toxic", size[1]) + surplus("in_other", size[0])) >= LEAST_EVIDENCE)
             .orderBy(F.desc("weight"), "term").limit(LEXICON_TERMS))
    lexicon = {r.term: r.weight for r in terms.collect()}
    features = (_feature_rows(sample.withColumn("carried", session.carried_columns(())), lexicon)
                .drop("carried").join(F.broadcast(chosen), "doc_id"))
    features = session.materialize(features, "toxicity_features").coalesce(1)  # a bounded sample
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=10, stepSize=0.3, seed=7).fit(
        features.where(~calibrates))
    model = ToxicityModel(lexicon, trees)
    held = model._raw(features.where(calibrates))
    if held.select("toxic").distinct().count() == 2:
        model._calibration = IsotonicRegression(
            featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(
            held.withColumn("toxic", F.col("toxic").cast("double")))
    return model
