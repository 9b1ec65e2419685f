"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and its result is written and read again before
the next begins, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordercast.llm import byte_bpe, language, line_alignment, packing, passages, simhash
from ordercast.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters or with contradicting evidence go."""
    judged = language.identify_language(docs, language.fit_text_model(docs), declared=F.col("lang"), host=F.col("source"))
    rejected = judged.where(~F.col("accepted")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line blocks of earlier ones; those with no word left go."""
    return _with_text(line_alignment.drop_copied_lines(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, max_distance=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those with no word left go."""
    return _with_text(passages.drop_repeated_passages(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of at most 1,024 tokens with their places in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, byte_bpe.model_from_tokenizer(byte_bpe.read_text(path)))


def _with_text(docs: DataFrame) -> DataFrame:
    left = docs.where(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


STAGES = [
    ("language", known_language),
    ("line dedup", without_copied_lines),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
