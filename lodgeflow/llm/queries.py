"""The training-data operators applied to whole tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import (
    byte_repeats, decontamination, embeddings, katz, language, lexical_search, mixing, page_text, quality, shared_passages, simhash,
    token_alignment, token_files,
)
from lodgeflow.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: fingerprint and smallest linked document."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the byte passages that occurred before."""
    found = byte_repeats.remove_repeated_bytes(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and group of every vector."""
    return embeddings.embedding_groups(table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the training mix takes of every document."""
    plan = mixing.mix_plan(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", F.get("due", F.lit(0)).alias("first_due"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.document_languages(table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage."""
    found = decontamination.find_benchmark_text(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        decontamination.items_digest().alias("items_sha256"), "contaminated")


def shared_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the word passages that occur anywhere else."""
    found = shared_passages.remove_shared_passages(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a backoff model of the corpus."""
    return katz.document_scores(table(spark, data_dir, "documents"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as read back from the token-id files written from them."""
    path = new_work_dir(spark, "token-ids")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, default_tokenizer())
    return token_files.document_checksums(spark, path)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers correspond in every document."""
    aligned = token_alignment.align_tokenizers(table(spark, data_dir, "documents"), default_tokenizer(), default_tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from the labelled ones."""
    return quality.document_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
