"""Held-out accuracy of language identification, and texts without letters."""

import os

from pyspark.sql import functions as F

from lodgeflow.llm.language import document_languages


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = document_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.95 * total


def test_odd_texts(spark):
    rows = [(i, f"the house and the garden {i}", "en") for i in range(9)] + [(i, f"das Haus und der Garten {i}", "de") for i in range(10, 19)]
    rows += [(20, None, "en"), (21, "", None), (22, "12 !?", "de"), (23, "DER GARTEN UND DAS HAUS", None), (23, "DER GARTEN UND DAS HAUS", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("lang_pred", F.lit("clash"))
    found = [(r.doc_id, r.lang_pred, r.score) for r in document_languages(docs).collect()]
    assert len(found) == len(rows) and all(0 <= s <= 1 for _, _, s in found)
    assert {(i, p) for i, p, _ in found if i >= 20} == {(20, "und"), (21, "und"), (22, "und"), (23, "de")}
    assert document_languages(docs.limit(0)).collect() == []
    assert {r.lang_pred for r in document_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
