"""The corpus operators with production parameters, each over a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm import (embedding_dedup, html_text, language, license_scan, line_dedup, packing, quality,
                           sentence_bpe, simhash, url_filter)

#: Quality scores from here on count as good.
QUALITY_LIMIT = 0.3
#: Whole parts of the web that are blocked or allowed before the classifier is asked.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text, modulo ``folds``, is ``fold``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = html_text.extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json").decode())


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more."""
    return embedding_dedup.embedding_groups(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from four fifths of the labels."""
    docs, held_out = _table(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    machine = quality.learn_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scores = quality.score_quality(docs, machine)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that stand earlier in the corpus, and how much went."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.char_length("text").cast("long").alias("n_chars"))
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "removed_chars", F.col("n_chars") - F.char_length("text"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url, judged by the rules and a classifier."""
    classifier = url_filter.fit_urls(*url_filter.labelled_urls())
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES, classifier)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash of four-word shingles, up to four bits apart."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"), shingle=4, radius=4)
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    decoded = sentence_bpe.decode_ids(sentence_bpe.encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs, held_out = _table(spark, folder, "documents"), in_fold("doc_id", 4, 2)
    prototypes = language.learn_prototypes(docs.where(~held_out))
    found = language.identify_languages(docs, prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licences: those named by a phrase that always counts, and those of the signature rules."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"))
    named, starts = F.array_distinct("phrases.label"), F.col("phrases.start")
    both = F.array_union(named, F.col("licenses.label"))
    certainty = F.array_max(F.concat(F.transform("phrases", lambda _: F.lit(min(license_scan.CERTAINTY.values()))),
                                     F.col("licenses.certainty")))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        F.array_join(F.array_sort(named), ",").alias("base_labels"),
                        F.array_join(F.array_sort(both), ",").alias("labels"), F.coalesce(certainty, F.lit(0.0)).alias("score"))
