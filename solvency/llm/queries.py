"""Corpus jobs: each applies one operator to a whole table and returns one row per item.

``data_dir`` holds ``documents.parquet``, ``embeddings.parquet`` and
``labels.parquet``.  Tokenizer definitions are read from the folder that the
environment variable ``TOKENIZER_DIR`` names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency import session
from solvency.llm import byte_pair, language_id, packing, repeated_passages, similar_vectors
from solvency.llm import source_mixing, target_resampling, text_fingerprints, token_alignment
from solvency.llm import token_files, toxicity
from solvency.llm.near_duplicates import near_duplicates

BYTE_LEVEL, WORD_LEVEL, PIECES = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON definition of a tokenizer."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def piece_model(name: str, folder: str | None = None) -> bytes:
    """A sentence-piece model."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(n: int) -> Column:
    """A stable fold number from 0 to ``n - 1`` of each document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside fold 1 of 3."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(3) == 1
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"), ~held_out)
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and return a digest of what the files hold."""
    path = session.scratch_path(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path,
                                  tokenizer_definition(BYTE_LEVEL), end_id=2)
    return token_files.read_token_files(spark, path).drop("ids")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document beside that of an edited copy and of the next document."""
    return text_fingerprints.edited_fingerprints(_table(spark, data_dir, "documents"),
                                                 searched=F.col("doc_id") % 50 == 0)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal label and a cosine of 0.93 or more."""
    return similar_vectors.similar_vectors(_table(spark, data_dir, "embeddings"), threshold=0.93)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    return language_id.fit_language_model(docs, ~held_out).predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    return byte_pair.token_digests(_table(spark, data_dir, "documents"), tokenizer_definition(WORD_LEVEL))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens.

    Only tokens are limited, so that short documents fill their sequences too.
    """
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_definition(WORD_LEVEL),
                                  end_id=1, limits=packing.Limits(tokens=2048, segments=2048), with_ids=False)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages of 200 bytes that repeat."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"), width=200)
    return cleaned.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a tenth is drawn to resemble ``benchmark``."""
    return target_resampling.resample(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def document_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2, 1 takes."""
    return source_mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", source_mixing.taken_words().alias("taken"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    return token_alignment.align_tokenizers(_table(spark, data_dir, "documents"),
                                            tokenizer_definition(BYTE_LEVEL), piece_model(PIECES)).documents
