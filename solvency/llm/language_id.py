"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three letters.  Weights are
learned online with follow-the-regularised-leader and elastic-net penalties, which
leave most of them at zero, and a temperature fitted on held-back texts turns the
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvency import session

BUCKETS = 1 << 16
ORDERS = 3
#: Texts of each language that a model is fitted on, about.
SAMPLE_ROWS = 500
#: Characters that are scored at once; texts are never cut.
BLOCK_CHARS = 1 << 19
EPOCHS = 3
SCALE = 20.0
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_NO_LETTERS = regex.compile(r"\P{L}+")


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams (a row per character and order), and where each text starts.

    Runs of anything but letters count as one blank, and each text is framed by blanks.
    """
    plain = [" " + _NO_LETTERS.sub(" ", t.lower()) + "  " for t in texts]
    code = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0] + [len(p) for p in plain])
    out = np.zeros((len(code), ORDERS), np.uint32)
    hashed = np.zeros(len(code), np.uint32)
    for k in range(ORDERS):
        hashed[:len(code) - k] = hashed[:len(code) - k] * np.uint32(0x01000193) ^ code[k:]
        mixed = hashed * np.uint32(0x9E3779B1)
        out[:, k] = mixed >> np.uint32(16)
    return out, starts


@dataclass
class LanguageModel:
    """Languages, one weight per bucket and language (IDF included), biases and temperature."""

    languages: list[str] = field(default_factory=list)
    weights: np.ndarray | None = None
    bias: np.ndarray | None = None
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        buckets, starts = gram_buckets(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for k in range(ORDERS):
            sums += np.add.reduceat(self.weights[buckets[:, k]], starts[:-1], axis=0, dtype=np.float64)
        return sums * SCALE / np.diff(starts)[:, None] + self.bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)

    def predict(self, docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
        """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each row, from its whole text.

        A null text, or one without letters, is ``und`` with score 0, as is
        every text if the model has seen no language.  The columns named in
        ``carried`` come along as one struct of that name.
        """
        session.ship_package(docs.sparkSession)
        rows = docs.select(F.col("doc_id").cast("long"), "text", session.carried_columns(carried))
        schema = rows.select("doc_id", "carried").schema.add("lang_pred", "string").add("score", "double")
        found = rows.mapInArrow(_predicted(self), schema)
        return found if carried else found.drop("carried")


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _predicted(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = [UNKNOWN] * batch.num_rows
            scores = np.zeros(batch.num_rows)
            rows: list[int] = []
            texts: list[str] = []
            size = 0
            for i, text in enumerate(batch["text"]):
                text = text.as_py()
                if text and model.languages and _LETTER.search(text):
                    rows.append(i)
                    texts.append(text)
                    size += len(text)
                if texts and (size > BLOCK_CHARS or i == batch.num_rows - 1):
                    p = model.probabilities(texts)
                    best = p.argmax(axis=1)
                    scores[rows] = p[np.arange(len(rows)), best]
                    for r, b in zip(rows, best):
                        languages[r] = model.languages[b]
                    rows, texts, size = [], [], 0
            yield pa.record_batch({"doc_id": batch["doc_id"], "carried": batch["carried"],
                                   "lang_pred": pa.array(languages, pa.string()),
                                   "score": pa.array(scores)})

    return run


def fit_weights(texts: list[str], languages: list[str], alpha: float = 0.3, beta: float = 1.0,
                l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """Train on these texts in the given order; every fifth one only sets the temperature."""
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages])
    vectors = []
    seen = np.zeros(BUCKETS)
    for text in texts:
        buckets, _ = gram_buckets([text])
        index, count = np.unique(buckets, return_counts=True)
        seen[index] += 1
        vectors.append((index, count / len(buckets)))
    idf = np.log((1 + len(texts)) / (1 + seen)) + 1
    z, n = np.zeros((2, BUCKETS + 1, len(names)))  # the last row is the bias

    def weights(rows: np.ndarray) -> np.ndarray:
        zr = z[rows]
        shrunk = np.sign(zr) * np.maximum(np.abs(zr) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[rows])) / alpha + l2)

    train = [i for i in range(len(texts)) if i % 5 or len(texts) < 10]
    for _ in range(EPOCHS):
        for i in train:
            index, share = vectors[i]
            rows = np.append(index, BUCKETS)
            x = np.append(share * idf[index] * SCALE, 1.0)
            w = weights(rows)
            error = softmax(x @ w)
            error[target[i]] -= 1
            g = x[:, None] * error
            z[rows] += g - (np.sqrt(n[rows] + g * g) - np.sqrt(n[rows])) / alpha * w
            n[rows] += g * g
    w = weights(np.arange(BUCKETS + 1))
    model = LanguageModel(names, (w[:-1] * idf[:, None]).astype(np.float32), w[-1])
    held = [i for i in range(len(texts)) if i not in set(train)] or train
    logits = np.concatenate([model.logits([texts[i]]) for i in held])

    def loss(t: float) -> float:
        return -np.log(softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    return model


def fit_language_model(docs: DataFrame, usable: Column | None = None) -> LanguageModel:
    """Learn the languages in ``lang`` from ``text``.

    ``usable`` is a condition on the rows to learn from.  About ``SAMPLE_ROWS``
    texts of each language are used, chosen by a hash of their id, so the sample
    does not grow with the corpus.  Rows without language or letters are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"))
    rows = rows.where(usable) if usable is not None else rows
    # One row per language.
    counts = {r.lang: r["count"] for r in rows.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, SAMPLE_ROWS / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = (rows.where("lang is not null").where(draw < share[F.col("lang")])
              .where(F.col("text").rlike(r"\p{L}")).collect())
    sample.sort(key=lambda r: (hash((r.doc_id or 0) * 2654435761 % (1 << 32)), r.lang))
    if not sample:
        return LanguageModel()
    return fit_weights([r.text for r in sample], [r.lang for r in sample])
