"""Revenue with every subtotal, and revenue as month-end closings booked it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.columns import utc_date
from lodgeflow.operators.dedup import drop_exact_repeats
from lodgeflow.operators.tables import union_by_name
from lodgeflow.plans.feeds import bookings_with_feed, normalize_hotel_bookings, normalize_reservations
from lodgeflow.plans.reports import MONTH, SEGMENT, YEAR, has_positive_price, is_not_canceled, revenue_by
from lodgeflow.plans.stay_reports import month_index
from lodgeflow.schema import MONEY_SUM

DIMENSIONS = ["feed", YEAR, MONTH, SEGMENT, "country"]


def revenue_cube(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """Revenue and priced bookings for every subset of feed, year, month, segment and country.

    ``grouped_by`` names a row's dimensions, so a null segment or country differs from a subtotal. Bookings are first added up
    by all dimensions, so only those sums, not the bookings, are repeated for each subset.
    """
    finest = revenue_by(bookings_with_feed(hotel, reservations), *DIMENSIONS)
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]).alias("grouped_by")
    return (finest.cube(*DIMENSIONS).agg(named, F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("bookings").alias("bookings"))
            .select("grouped_by", *DIMENSIONS, "revenue", "bookings"))


def revenue_closing_ledger(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """What each month-end closing adds to, or takes from, the revenue of every arrival month that has ended.

    A booking is posted at the first closing after it landed and its month ended, and taken back at the
    first one after a later version of it landed. Versions replaced before they were posted leave no
    trace. What lands after a closing thus never changes it. Exact repeats count once.
    """
    month = lambda c: month_index(F.year(utc_date(c)), F.month(utc_date(c)))
    last = max((r[0] for r in hotel.agg(F.max(month("landed_at"))).union(reservations.agg(F.max(month("landed_at")))).collect() if r[0] is not None), default=0) + 1
    following = F.lead("landed_at").over(Window.partitionBy("Booking_ID").orderBy("landed_at"))
    used = [c for c in reservations.columns if c not in ("source_file", "lead_time", "arrival_date")]
    versions = reservations.select(*used).dropDuplicates(["Booking_ID", "landed_at"]).withColumn("replaced_at", following)
    known = union_by_name([
        normalize_hotel_bookings(drop_exact_repeats(hotel), keep=["landed_at"]).withColumn("replaced_at", F.lit(None).cast("timestamp")),
        normalize_reservations(versions, keep=["landed_at", "replaced_at"])])

    first = F.greatest(month("landed_at"), month_index(F.col(YEAR), F.col(MONTH))) + 1
    price = F.col("price")
    entry = lambda closing, sign: F.struct(closing.alias("closing"), (price * sign).cast(MONEY_SUM).alias("revenue"), F.lit(sign).cast("bigint").alias("n"))
    spans = known.where(is_not_canceled() & has_positive_price()).select(YEAR, MONTH, "price", first.alias("posted"), (month("replaced_at") + 1).alias("taken_back"))
    spans = spans.where("taken_back is null or taken_back > posted")
    entries = spans.select(YEAR, MONTH, F.explode(F.array(entry(F.col("posted"), 1), entry(F.col("taken_back"), -1))).alias("e")).where(F.col("e.closing") <= last)
    closing_date: Column = F.make_date(F.floor(F.col("closing") / 12).cast("int"), (F.col("closing") % 12 + 1).cast("int"), F.lit(1))
    return (entries.groupBy(F.col("e.closing").alias("closing"), YEAR, MONTH)
            .agg(F.sum("e.revenue").cast(MONEY_SUM).alias("revenue_posted"), F.sum("e.n").alias("bookings_posted"))
            .where("revenue_posted <> 0 or bookings_posted <> 0")
            .select(closing_date.alias("closing_date"), YEAR, MONTH, "revenue_posted", "bookings_posted"))
