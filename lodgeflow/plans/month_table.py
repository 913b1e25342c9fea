"""The bookings table stored by arrival month, brought up to date with newly landed rows.

Every stored booking keeps the key of the feed row it came from and when that row landed, so a new
batch can be compared with what is there: exact repeats are known, and a corrected
reservation is found in the month where its older version lies. Only months that gain or lose a
booking are read whole and written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.operators.parts import new_manifest, newest_manifest, publish, stored_rows, write_parts
from lodgeflow.operators.tables import union_by_name
from lodgeflow.plans.feeds import normalize_hotel_bookings, normalize_reservations
from lodgeflow.plans.reports import MONTH, YEAR, has_positive_price, is_not_canceled
from lodgeflow.schema import BOOKINGS_COLUMNS, MONEY_SUM
from lodgeflow.session import write_work_table

KEY, LANDED, PART = "row_key", "landed_at", "arrival"


def keyed_bookings(hotel: DataFrame, reservations: DataFrame, text_keys: bool = False) -> DataFrame:
    """The merged bookings with a key that repeats and corrections of a row share, and its landing time.

    A reservation's key is its id; a hotel row's is a digest of all its cells, as it has no id. Keys are
    bytes, since a digest as text takes twice the room in every shuffle and file; ``text_keys`` gives text.
    """
    cells = F.struct(*[F.unix_micros(c).alias(c) if c == LANDED else F.col(c) for c in hotel.columns])
    hotel_key = F.sha2(F.to_json(cells, {"ignoreNullFields": "false"}), 256)
    reservation_key = F.concat(F.lit("id "), F.coalesce("Booking_ID", F.lit("")))
    if not text_keys:
        hotel_key, reservation_key = F.unhex(hotel_key), reservation_key.cast("binary")
    return union_by_name([normalize_hotel_bookings(hotel.withColumn(KEY, hotel_key), keep=[KEY, LANDED]),
                          normalize_reservations(reservations.withColumn(KEY, reservation_key), keep=[KEY, LANDED])])


def month_part() -> F.Column:
    """The name of a booking's part, such as 2024-07."""
    return F.format_string("%04d-%02d", YEAR, MONTH)


def refresh_months(spark: SparkSession, target_path: str, hotel: DataFrame, reservations: DataFrame) -> set[str]:
    """Bring the table at ``target_path`` up to date with newly landed rows; the first call makes the table.

    Afterwards it holds each exact hotel row once and the latest version of each reservation, of all
    rows ever given. Returns the months that were written again. Rows that are there already, and
    versions older than a stored one, change nothing.
    """
    manifest = newest_manifest(spark, target_path)
    # Tables made with text keys keep them.
    text_keys = manifest is not None and StructType.fromJson(manifest["schema"])[KEY].dataType == StringType()
    incoming = write_work_table(latest_per_key(keyed_bookings(hotel, reservations, text_keys), KEY, LANDED), "landed")
    manifest = manifest or new_manifest(incoming.schema, PART)
    keys = incoming.select(F.col(KEY).alias("new_key"), F.col(LANDED).alias("new_landed"))
    # Only keys and dates of the stored months are read here; few of their rows meet the batch.
    met = write_work_table(stored_rows(spark, target_path, manifest).select(KEY, LANDED, month_part().alias(PART))
                           .join(keys, F.col(KEY) == F.col("new_key")).select(KEY, PART, (F.col(LANDED) < F.col("new_landed")).alias("outdated")), "met")
    added = incoming.join(met.where("not outdated"), KEY, "left_anti").withColumn(PART, month_part())
    outdated = met.where("outdated")
    # At most one name for each month that bookings arrive in.
    touched = {r[0] for r in added.select(PART).union(outdated.select(PART)).distinct().collect()}
    if touched:
        kept = stored_rows(spark, target_path, manifest, touched).join(outdated, KEY, "left_anti").withColumn(PART, month_part())
        publish(spark, target_path, write_parts(kept.unionByName(added), target_path, manifest, touched))
    return touched


def stored_months(spark: SparkSession, target_path: str) -> set[str]:
    """The months of which the table holds bookings."""
    manifest = newest_manifest(spark, target_path)
    return set(manifest["folders"]) if manifest else set()


def read_month_table(spark: SparkSession, target_path: str) -> DataFrame:
    """The bookings of a table written by ``refresh_months``."""
    manifest = newest_manifest(spark, target_path)
    if manifest is None:
        raise FileNotFoundError(f"no bookings table at {target_path}")
    return stored_rows(spark, target_path, manifest).select(*BOOKINGS_COLUMNS)


def refresh_report(spark: SparkSession, target_path: str, months: set[str], refreshed: set[str]) -> DataFrame:
    """Bookings and revenue of the given months as stored now, and whether each was refreshed."""
    rows = [(*map(int, m.rsplit("-", 1)), m in refreshed) for m in sorted(months)]
    listed = spark.createDataFrame(rows, f"{YEAR} int, {MONTH} int, refreshed boolean")
    earned = F.when(is_not_canceled() & has_positive_price(), F.col("price"))
    totals = read_month_table(spark, target_path).groupBy(YEAR, MONTH).agg(F.count("*").alias("n"), F.sum(earned).alias("earned"))
    return listed.join(totals, [YEAR, MONTH], "left").select(
        YEAR, MONTH, F.coalesce("n", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("earned", F.lit(0)).cast(MONEY_SUM).alias("revenue"), "refreshed")


def refresh_since(spark: SparkSession, target_path: str, hotel: DataFrame, reservations: DataFrame, since: dt.datetime) -> DataFrame:
    """Make the table from the rows landed before ``since``, then refresh it with the rest, and report all months."""
    landed = F.col(LANDED) < F.lit(since)
    refresh_months(spark, target_path, hotel.where(landed), reservations.where(landed))
    before = stored_months(spark, target_path)
    refreshed = refresh_months(spark, target_path, hotel.where(~landed), reservations.where(~landed))
    return refresh_report(spark, target_path, before | refreshed, refreshed)
