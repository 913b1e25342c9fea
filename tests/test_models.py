"""Learned jobs measured on held-out data."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from booking_data import data_dir
from lodgeflow import jobs
from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.sources.tables import read_reservations


def test_cancellation_scores_rank_held_out_year(spark):
    folder = data_dir("sf0.1")
    scored = jobs.cancellation_classifier(spark, folder)
    labels = latest_per_key(read_reservations(spark, folder), "Booking_ID", "landed_at").select(
        "Booking_ID", F.coalesce(F.col("booking_status") == "Canceled", F.lit(False)).cast("double").alias("label"),
        F.col("arrival_year").cast("int").alias("year"))
    joined = scored.join(labels, "Booking_ID")
    assert joined.filter(F.col("year") != 2024).count() == 0
    assert scored.count() == labels.filter("year = 2024").count() >= 2000
    probs = scored.agg(F.min("cancel_probability"), F.max("cancel_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(joined)
    assert auc >= 0.62
