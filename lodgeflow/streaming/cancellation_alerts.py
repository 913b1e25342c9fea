"""Alerts for reservations that are canceled soon after they were still open.

The last version of each reservation is kept beside the stream's checkpoint until it is too old
to matter, so what is kept follows the reservations that landed within the alert period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from lodgeflow.operators.tables import union_by_name
from lodgeflow.plans.feeds import normalize_reservations
from lodgeflow.plans.reports import MONTH, YEAR, is_canceled
from lodgeflow.sources.paths import complete_children
from lodgeflow.streaming.landing import SNAPSHOT, Trigger, publish_snapshot, run_once

DAY_MICROS = 86_400_000_000
STAY = [YEAR, MONTH, "price"]


def follow_versions(versions: DataFrame, known: DataFrame | None, period: int) -> DataFrame:
    """The versions that are the last of their reservation or cancel one open within ``period`` microseconds.

    ``known`` holds the last versions from before, which only later ones follow. Copies of a version count
    once. Column ``before`` is the open version that a cancellation ends, or null if it raises no alert.
    """
    rows = versions.withColumn("known", F.lit(False))
    if known is not None:
        rows = union_by_name([rows, known.select(*versions.columns, F.lit(True).alias("known"))])
    reservation = Window.partitionBy("Booking_ID")
    by_time = reservation.orderBy("at")
    before = F.lag(F.struct("at", "canceled", *STAY)).over(by_time)
    alert = ~F.col("known") & F.col("canceled") & ~F.col("before.canceled") & (F.col("at") - F.col("before.at") <= period)
    return (rows.withColumn("known_at", F.max(F.when(F.col("known"), F.col("at"))).over(reservation))
            .where("known or known_at is null or at > known_at")
            .withColumn("copy", F.row_number().over(Window.partitionBy("Booking_ID", "at").orderBy("canceled", *STAY))).where("copy = 1")
            .withColumn("before", before).withColumn("last", F.lead("at").over(by_time).isNull())
            .withColumn("before", F.when(alert, F.col("before")))
            .where("last or before is not null").select(*versions.columns, "before", "last"))


def start_cancellation_alerts(reservations: DataFrame, table: str, checkpoint: str, days: int = 60,
                              trigger: Trigger | None = None) -> StreamingQuery:
    """Add a row to ``table`` for each reservation canceled within ``days`` of its last open version.

    The stream must land in order of ``landed_at``; rows more than a day behind the newest are not
    looked at. An alert tells the stay and price of the open version, whose rooms are free again.
    Alerts are written per batch under ``batch_id=N`` folders, and so are the last versions, under the
    checkpoint. A retried batch starts from the batch before it and rewrites its own folders.
    """
    period, followed = days * DAY_MICROS, f"{checkpoint}/followed_versions"
    versions = normalize_reservations(reservations, keep=["Booking_ID", "landed_at"]).select(
        "Booking_ID", F.unix_micros("landed_at").alias("at"), F.coalesce(is_canceled(), F.lit(False)).alias("canceled"), *STAY)

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = [int(n.split("=", 1)[1]) for n in complete_children(spark, followed, f"{SNAPSHOT}=")]
        earlier = max((n for n in done if n < batch_id), default=None)
        known, batch = None, batch.where("at is not null")
        if earlier is not None:
            known = spark.read.parquet(f"{followed}/{SNAPSHOT}={earlier}").where("last")
            newest = known.agg(F.max("at")).first()[0]
            if newest is not None:
                batch = batch.where(F.col("at") > newest - DAY_MICROS)
                known = known.where(F.col("at") >= newest - DAY_MICROS - period)
        publish_snapshot(follow_versions(batch, known, period), followed, batch_id)
        alerts = spark.read.parquet(f"{followed}/{SNAPSHOT}={batch_id}").where("before is not null")
        publish_snapshot(alerts.select("Booking_ID", F.timestamp_micros("at").alias("canceled_at"), F.timestamp_micros("before.at").alias("open_since"),
                                       *[F.col(f"before.{c}").alias(c) for c in STAY]), table, batch_id)

    return (versions.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or run_once())).start())
