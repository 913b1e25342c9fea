"""Streaming jobs over feed rows and delivered files as they land.

Sources are landing folders that receive Parquet files of feed rows (or of
delivery-log rows); each trigger takes the files that arrived since the last
one. Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off:

* appends go to Spark's file sink, whose commit log makes each batch appear
  exactly once however often it is retried;
* running totals are streaming aggregations whose state lives in the
  checkpoint; after each batch the full, current result is published as a new
  snapshot folder, and readers take the newest complete snapshot;
* the reservation upsert and the file-drop ingest write per batch with
  idempotent steps (newest-wins merges, per-batch output folders that a
  retried batch overwrites).

No watermark is set: rows that land late or out of order are never dropped,
and state is bounded by the number of keys (months, segments, landing days).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgeflow.operators.dedup import upsert_latest
from lodgeflow.operators.tables import union_by_name
from lodgeflow.plans.drop_merge import drop_bookings, quarantine_rows
from lodgeflow.plans.feeds import negative_nights, normalize_hotel_bookings, normalize_reservations
from lodgeflow.plans.reports import (
    MONTH,
    SEGMENT,
    YEAR,
    has_segment,
    is_not_canceled,
    rank_revenue,
    revenue_by,
)
from lodgeflow.functions.columns import utc_date
from lodgeflow.schema import (
    BOOKINGS_COLUMNS,
    DROPS_SCHEMA,
    HOTEL_TABLE_SCHEMA,
    RESERVATION_TABLE_SCHEMA,
)
from lodgeflow.session import ensure_checkpoint_dir, write_work_table
from lodgeflow.sources.drops import checked_records
from lodgeflow.sources.paths import complete_children, path_exists

Trigger = dict


def run_once() -> Trigger:
    """Process everything that has landed, in as many batches as the source limit gives, then stop."""
    return {"availableNow": True}


# ---------------------------------------------------------------- sources

def landed_rows(spark: SparkSession, landing_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing_dir``, oldest first.

    A batch takes all that has landed, or at most ``files_per_batch`` files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def hotel_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return landed_rows(spark, landing_dir, HOTEL_TABLE_SCHEMA, files_per_batch)


def reservation_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return landed_rows(spark, landing_dir, RESERVATION_TABLE_SCHEMA, files_per_batch)


def drop_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return landed_rows(spark, landing_dir, DROPS_SCHEMA, files_per_batch)


def streaming_bookings(hotel: DataFrame, reservations: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Both feed streams normalized as in the batch merge, in one stream."""
    return union_by_name([normalize_hotel_bookings(hotel, keep), normalize_reservations(reservations, keep)])


# ---------------------------------------------------------------- snapshots

SNAPSHOT = "batch_id"


def publish_snapshot(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one batch's full result as ``base/batch_id=N``; a retried batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(f"{base}/{SNAPSHOT}={batch_id}")


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The newest completely written snapshot under ``base``."""
    done = [int(n.split("=", 1)[1]) for n in complete_children(spark, base, f"{SNAPSHOT}=")]
    if not done:
        raise FileNotFoundError(f"no complete snapshot under {base}")
    return spark.read.parquet(f"{base}/{SNAPSHOT}={max(done)}")


def _snapshot_query(totals: DataFrame, base: str, checkpoint: str, trigger: Trigger,
                    finish: Callable[[DataFrame], DataFrame] = lambda d: d) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(finish(batch), base, batch_id)

    return (totals.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def append_query(rows: DataFrame, table: str, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    """Append each batch's rows to a table exactly once."""
    return (rows.writeStream.format("parquet").outputMode("append").option("path", table)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


# ---------------------------------------------------------------- appends

def start_bookings_append(hotel: DataFrame, reservations: DataFrame, table: str, checkpoint: str,
                          trigger: Trigger | None = None) -> StreamingQuery:
    """Append every landed feed row, normalized, to the bookings table exactly once."""
    rows = streaming_bookings(hotel, reservations).select(*BOOKINGS_COLUMNS)
    return append_query(rows, table, checkpoint, trigger or run_once())


def start_negative_nights_alerts(hotel: DataFrame, reservations: DataFrame, table: str, checkpoint: str,
                                 trigger: Trigger | None = None) -> StreamingQuery:
    """Append each landed booking with a negative night count, with its landing time, to an alert table."""
    rows = negative_nights(streaming_bookings(hotel, reservations, keep=["landed_at"]))
    return append_query(rows.select(*BOOKINGS_COLUMNS, "landed_at"), table, checkpoint, trigger or run_once())


def start_quarantine(drops: DataFrame, table: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Append the unreadable records of each landed file, with their reason, to the quarantine table."""
    return append_query(quarantine_rows(checked_records(drops)), table, checkpoint, trigger or run_once())


# ---------------------------------------------------------------- running totals

def start_revenue_report(hotel: DataFrame, reservations: DataFrame, report: str, checkpoint: str,
                         trigger: Trigger | None = None) -> StreamingQuery:
    """Keep revenue per year-month as state; publish the ranked revenue report after each batch."""
    totals = revenue_by(streaming_bookings(hotel, reservations), YEAR, MONTH).select(YEAR, MONTH, "revenue")
    return _snapshot_query(totals, report, checkpoint, trigger or run_once(), finish=rank_revenue)


def start_segment_counts(hotel: DataFrame, reservations: DataFrame, report: str, checkpoint: str,
                         trigger: Trigger | None = None) -> StreamingQuery:
    """Keep non-canceled counts per calendar month and exact segment; publish them after each batch."""
    counts = (streaming_bookings(hotel, reservations).filter(is_not_canceled() & has_segment())
              .groupBy(MONTH, SEGMENT).agg(F.count(F.lit(1)).alias("bookings")))
    return _snapshot_query(counts, report, checkpoint, trigger or run_once())


def start_landing_counts(hotel: DataFrame, reservations: DataFrame, report: str, checkpoint: str,
                         trigger: Trigger | None = None) -> StreamingQuery:
    """Count landed rows per feed and UTC landing date; publish the counts after each batch."""
    rows = union_by_name([hotel.select(F.lit("hotel").alias("feed"), "landed_at"),
                          reservations.select(F.lit("reservations").alias("feed"), "landed_at")])
    counts = rows.groupBy("feed", utc_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"))
    return _snapshot_query(counts, report, checkpoint, trigger or run_once())


def start_revenue_by_landing_day(hotel: DataFrame, reservations: DataFrame, report: str, checkpoint: str,
                                 trigger: Trigger | None = None) -> StreamingQuery:
    """Revenue and priced bookings per UTC landing date; publish after each batch."""
    rows = streaming_bookings(hotel, reservations, keep=["landed_at"])
    totals = revenue_by(rows, utc_date("landed_at").alias("landing_date"))
    return _snapshot_query(totals, report, checkpoint, trigger or run_once())


def start_delivery_bursts(drops: DataFrame, report: str, checkpoint: str, quiet_hours: int = 24,
                          trigger: Trigger | None = None) -> StreamingQuery:
    """Group delivered files into bursts, per feed, that ``quiet_hours`` without a file separate; publish all bursts after each batch.

    A file read late joins the burst it falls into, and may join two bursts into one. State is one row per burst.
    """
    # Spark joins sessions that just touch, so the gap ends a microsecond early.
    gap = f"{quiet_hours * 3_600_000_000 - 1} microseconds"
    bursts = (drops.select("feed", "landed_at").groupBy("feed", F.session_window("landed_at", gap))
              .agg(F.min("landed_at").alias("burst_start"), F.max("landed_at").alias("burst_end"), F.count("*").alias("files")))
    return _snapshot_query(bursts.select("feed", "burst_start", "burst_end", "files"), report, checkpoint, trigger or run_once())


# ---------------------------------------------------------------- keyed merges

def start_reservation_upsert(reservations: DataFrame, target: str, checkpoint: str,
                             trigger: Trigger | None = None, buckets: int = 64) -> StreamingQuery:
    """Merge each batch into the table keyed by Booking_ID; a stored row yields only to a newer one."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, batch, target, key="Booking_ID", order_col="landed_at", buckets=buckets)

    return (reservations.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or run_once())).start())


def new_files(batch: DataFrame, handled: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The files of a batch that are no re-deliveries, and their drop_id, file_name, digest and length.

    ``handled`` lists the files of earlier batches. Only such narrow lists are shuffled. The
    re-deliveries, few beside all files, are written and left out by their ids,
    so that file bodies stay where they are.
    """
    file = ["file_name", "digest", "length"]
    keyed = batch.select("drop_id", "file_name", F.sha2(F.col("body"), 256).alias("digest"), F.length("body").alias("length"))
    firsts = keyed.groupBy(*file).agg(F.min("drop_id").alias("drop_id"))
    if handled is not None:
        firsts = firsts.join(handled.select(*file), file, "left_anti")
    firsts = write_work_table(firsts, "new-files")
    again = write_work_table(keyed.select("drop_id").join(firsts.select("drop_id"), "drop_id", "left_anti"), "redeliveries")
    return batch.join(again, "drop_id", "left_anti"), firsts


def start_drop_ingest(drops: DataFrame, out_dir: str, checkpoint: str,
                      trigger: Trigger | None = None) -> StreamingQuery:
    """Turn each landed file into bookings and quarantine rows once; skip files handled before.

    A file is identified by its name and a digest of its text. The handled
    files, the bookings and the quarantine are written per batch under
    ``batch_id=N`` folders; a retried batch rewrites exactly its own folders
    and only consults files handled by earlier batches, so a restart neither
    loses nor repeats a file.
    """
    handled_dir, bookings_dir, quarantine_dir = (f"{out_dir}/handled_files", f"{out_dir}/bookings",
                                                 f"{out_dir}/quarantine")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        handled = spark.read.parquet(handled_dir).filter(F.col(SNAPSHOT) < batch_id) if path_exists(spark, handled_dir) else None
        fresh, firsts = new_files(batch, handled)
        checked = checked_records(fresh).checkpoint(eager=True)
        drop_bookings(checked).write.mode("overwrite").parquet(f"{bookings_dir}/{SNAPSHOT}={batch_id}")
        quarantine_rows(checked).write.mode("overwrite").parquet(f"{quarantine_dir}/{SNAPSHOT}={batch_id}")
        firsts.write.mode("overwrite").parquet(f"{handled_dir}/{SNAPSHOT}={batch_id}")

    return (drops.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or run_once())).start())


def read_batched_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written in ``batch_id=N`` folders, without the batch column."""
    return spark.read.parquet(path).drop(SNAPSHOT)

