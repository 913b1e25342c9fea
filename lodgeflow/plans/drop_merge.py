"""Bookings built from delivered CSV files, with a quarantine for bad records.

Re-delivered files are skipped, every record is checked, the valid ones are
normalized exactly like the feed tables, and the rest are set aside with the
first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.tables import union_by_name
from lodgeflow.plans.feeds import normalize_hotel_bookings, normalize_reservations
from lodgeflow.schema import BOOKINGS_COLUMNS, HOTEL_FEED_COLUMNS, RESERVATION_FEED_COLUMNS
from lodgeflow.sources.drops import cell, checked_records, first_deliveries

RECORD_KEY = ["drop_id", "record_no"]


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Records that cannot become bookings, with the first reason they fail."""
    return checked.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason")


def drop_bookings(checked: DataFrame) -> DataFrame:
    """Valid records normalized by their file's feed into bookings rows keyed by drop and record."""
    valid = checked.filter(F.col("reason").isNull())
    hotel = valid.filter(F.col("feed") == "hotel").select(
        *RECORD_KEY, *[cell(c).alias(c) for c in HOTEL_FEED_COLUMNS])
    reservations = valid.filter(F.col("feed") == "reservations").select(
        *RECORD_KEY, *[cell(c).alias(c) for c in RESERVATION_FEED_COLUMNS])
    merged = union_by_name([normalize_hotel_bookings(hotel, keep=RECORD_KEY),
                            normalize_reservations(reservations, keep=RECORD_KEY)])
    return merged.select(*RECORD_KEY, *BOOKINGS_COLUMNS)


def merge_drop_files(spark: SparkSession, drops: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the bookings and quarantine tables built from ``drops`` under ``out_dir``.

    Records are parsed and checked once into a staging table, which both
    outputs read, so each file body is parsed a single time. Returns the two
    written tables as read back.
    """
    staged = f"{out_dir}/checked_records"
    checked_records(first_deliveries(drops)).write.mode("overwrite").parquet(staged)
    checked = spark.read.parquet(staged)
    quarantine_rows(checked).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    drop_bookings(checked).write.mode("overwrite").parquet(f"{out_dir}/bookings")
    return spark.read.parquet(f"{out_dir}/bookings"), spark.read.parquet(f"{out_dir}/quarantine")
