"""From raw documents to token-id files: five stages, each working on all the stage before it kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import decontamination, language, mixing, simhash, token_files
from lodgeflow.llm.components import saved
from lodgeflow.llm.queries import default_tokenizer, table
from lodgeflow.session import new_work_dir


def with_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own each, in the order of ids, in a column that is named as none of theirs.

    Unique ids serve as numbers. Where an id is null or repeats, the rows are sorted,
    numbered and written once, so that each of them can be told from its namesakes.
    """
    row, taken = "row", {c.lower() for c in docs.columns}
    while row in taken:
        row += "_"
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count():
        return docs.withColumn(row, F.col("doc_id")), row
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str, languages: list[str] | None = None) -> DataFrame:
    """Keep documents in the given languages, by default in any; texts that are null or without a letter have none.

    Documents without a language of their own get the predicted one. Each row is judged by
    itself, whatever its id. An empty table stays empty.
    """
    rows, row = with_rows(docs)
    found = language.document_languages(rows.select(F.col(row).alias("doc_id"), "text", "lang"))
    wanted = F.col("lang_pred").isin(languages) if languages else F.col("lang_pred") != language.UNKNOWN
    found = found.where(wanted).select(F.struct(F.col("doc_id").alias("row"), "lang_pred").alias("found_language"))
    kept = rows.select(F.struct(*rows.columns).alias("doc")).join(found, F.col(f"doc.{row}") == F.col("found_language.row"))
    return kept.select(*[F.coalesce("doc.lang", "found_language.lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Texts without words, null ones too, are copies of each other. Where ids are null or
    repeat, null ids come first and each group keeps one row. An empty table stays empty.
    """
    rows, row = with_rows(docs)
    groups = simhash.simhash_groups(rows.select(row, "text"), row)
    return rows.join(groups.where(F.col(row) == F.col("component_id")).select(row), row, "left_semi").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Null texts hold none. Each row is judged by itself, whatever its id. An empty table stays empty.
    """
    rows, row = with_rows(docs)
    found = decontamination.find_benchmark_text(rows.select(row, "text"), table(spark, data_dir, "benchmark"), row)
    return rows.join(found.where("contaminated").select(row), row, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often, and in the order, that the training mix asks for, which column ``due_time`` tells.

    Null texts have no words. Rows with one id are taken alike often. An empty table stays empty.
    """
    return mixing.mixed_documents(docs, due_column="due_time")


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token-id files in training order and return each document's place in them.

    Null and empty texts are written as an end id alone, and an empty table as no files' worth of ids.
    """
    path = new_work_dir(spark, "token-ids")
    token_files.write_token_files(docs, path, default_tokenizer(), order_column="due_time")
    return token_files.document_checksums(spark, path)


STAGES = [
    ("language identification", drop_unknown_languages),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token-id files", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the result is the last stage's."""
    docs = table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if k < len(STAGES) - 1:
            path = new_work_dir(spark, "stage")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
