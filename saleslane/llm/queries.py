"""Corpus jobs by name: each takes a session and a folder of tables and applies one operator to a whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslane.llm import (
    licences, lines, nearcopies, packing, quality, resampling, search, surrogates, vectorcodes, webtext, wordbpe,
)
from saleslane.llm.staging import staged


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The key of all surrogates: SURROGATE_KEY keeps them equal from run to run, else each run draws its own."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, how many were dropped as shared, and a SHA-256 of what stays."""
    docs = lines.drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per document, whether it fails on its own, and whether it stays once its host is judged."""
    judged = quality.judge_documents(_table(spark, folder, "documents"))
    measures = [f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *measures, "base_failed", "kept", "source", "host_rate")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document (four-word shingles, 80% of the union shared) and which one stays."""
    return nearcopies.near_copies(_table(spark, folder, "documents"), nearcopies.NearCopyRules(shingle_words=4))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without menus, adverts and markup."""
    return webtext.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and SHA-256 of every document's word-BPE ids, and SHA-256 of the text they decode to."""
    coded = wordbpe.encode_and_decode(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with invented data in place of personal data, and how many entities were replaced."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key())


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return licences.find_licences(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best BM25 matches in the whole corpus for every twentieth document."""
    return search.search_documents(_table(spark, folder, "documents"), F.col("doc_id") % 20 == 0)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts and its rank among the quarter drawn by it."""
    ranked = resampling.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of eight parts, its error, and the error of all vectors with its label."""
    codes, codebooks = vectorcodes.compress_vectors(_table(spark, folder, "embeddings"))
    codes = staged(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(vectorcodes.codebook_digest(codebooks)).alias("codebooks_sha256")
    )
