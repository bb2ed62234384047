"""From raw documents to packed training sequences, in stages that each write their result.

Run with ``run(spark, folder)``, where the folder holds ``documents.parquet``
and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm import language, line_dedup, packing, quality, simhash
from shelfscan.llm.queries import QUALITY_LIMIT, vocabulary
from shelfscan.session import fresh_dir


def _keep(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected doc_ids; rows without doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from the labels, rejects."""
    machine = quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _keep(docs, quality.score_quality(docs, machine).where(F.col("score") < QUALITY_LIMIT))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: those without a letter or far from all languages learnt."""
    return _keep(docs, language.in_no_language(docs, language.learn_prototypes(docs)))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that stand in an earlier document, and count the characters anew."""
    kind = docs.schema["n_chars"].dataType
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast(kind))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=4, radius=4).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json").decode())


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("line_dedup", without_repeats),
    ("near_copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
