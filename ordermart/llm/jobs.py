"""The corpus operators applied to whole tables.

Every function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import alignment, clustering, language_model, license_scan, main_text, mixing, near_duplicates, packing, quality_rules, secret_scan, top_products
from ordermart.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), words=4)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector, among all vectors."""
    return top_products.top_products(read(spark, data_dir, "embeddings"), "id % 100 = 0", k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"))


def document_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cross-entropy difference to the documents labelled as good and not toxic."""
    good = read(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return language_model.cross_entropy_difference(read(spark, data_dir, "documents"), good)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2048."""
    added = packing.added_tokens(vocabulary("byte_bpe_50k.json"))
    return packing.pack(read(spark, data_dir, "documents"), vocabulary(), added=added)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    mix = mixing.mix_sources(read(spark, data_dir, "documents"), keep=["doc_id"])
    return mix.documents.select("row.doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and the verdict of learned rules for every document."""
    judged = quality_rules.judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector with its cluster among 40, after five rounds."""
    found, centroids = clustering.cluster(read(spark, data_dir, "embeddings"), k=40, rounds=5)
    clustered = clustering.with_inertia(found, centroids)
    return clustered.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    docs = read(spark, data_dir, "documents")
    found = alignment.align_tokenizers(docs, vocabulary(), vocabulary("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and licences in every document; the score is that of the surest."""
    found = license_scan.find_licences(read(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "licences.label")).alias("labels"),
        F.coalesce(F.array_max("licences.sureness"), F.lit(0.0)).alias("score"),
    )
