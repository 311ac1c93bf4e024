"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency import session
from solvency.llm import language_id, packing, repeated_passages, toxicity
from solvency.llm.near_duplicates import near_duplicates
from solvency.llm.queries import WORD_LEVEL, tokenizer_definition

#: A text whose likeliest language is less likely than this has no recognisable language.
LEAST_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model fitted on ``labels`` calls toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs, carried=tuple(docs.columns)).where("predicted = 0").select("carried.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without letters or without a recognisable language.

    Where no row names its language, none can be recognised, and all texts with letters stay.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = model.predict(docs, carried=tuple(docs.columns))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN)
                       & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("carried.*")


def _identified(docs: DataFrame) -> DataFrame:
    """The distinct documents as structs named ``document``, each with a ``row`` id of its own.

    The id is the doc_id where only one row has it, else a hash of doc_id and text.
    Rows are equal if doc_id and text are.
    """
    shared = session.materialize(docs.where("doc_id is not null").groupBy("doc_id").count()
                                 .where("count > 1").select("doc_id"), "shared_ids")
    document = F.struct(*docs.columns).alias("document")
    unclear = session.materialize(
        docs.join(shared, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))
        .dropDuplicates(["doc_id", "text"]).select(F.xxhash64("doc_id", "text").alias("row"), document),
        "unclear_ids")
    return (docs.where("doc_id is not null").join(shared, "doc_id", "left_anti")
            .select(F.col("doc_id").cast("long").alias("row"), document).unionByName(unclear))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of equal rows."""
    rows = _identified(docs)
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    rejected = found.where("not kept").select(F.col("doc_id").alias("row"))
    return rows.join(rejected, "row", "left_anti").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that repeat out of the texts; characters cut in two go as a whole."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cleaned = repeated_passages.remove_repeated_passages(docs, carried=others)
    text = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") == 0, text).otherwise(
        F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit("")))
    return (cleaned.select("doc_id", text.alias("text"), *[F.col("carried")[c].alias(c) for c in others])
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, tokenizer_definition(WORD_LEVEL), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = session.materialize(stage(spark, docs, data_dir), name)
    return docs
