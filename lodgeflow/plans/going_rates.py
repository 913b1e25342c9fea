"""What reservations cost when a hotel booking was made: an as-of join of the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.columns import month_number, parse_double, parse_int
from lodgeflow.plans.reports import MONTH, SEGMENT, YEAR

# The hotel feed's names of segments that the reservation feed calls otherwise.
SEGMENT_NAMES = {"Online TA": "Online", "Offline TA/TO": "Offline"}
SLICE_SECONDS = 86_400


def going_rate_at_booking(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """Each hotel row with the latest earlier landed reservation rate of its segment and arrival month.

    Both feeds are sorted together by landing time. Each segment and month is cut into slices of a
    day, so that no task sorts a whole segment; a slice starts with the last rate of all
    slices before it, which are one row each.
    """
    landed = F.unix_micros("landed_at")
    rates = reservations.select(
        F.col(SEGMENT).alias("segment"), parse_int(YEAR, YEAR).alias(YEAR), parse_int(MONTH, MONTH).alias(MONTH), landed.alias("at"),
        F.struct(landed.alias("at"), F.col("Booking_ID").alias("id"), parse_double("avg_price_per_room", "avg_price_per_room").alias("rate")).alias("going")
    ).where("going.rate > 0")
    segment = F.col(SEGMENT)
    for own, other in SEGMENT_NAMES.items():
        segment = F.when(F.col(SEGMENT) == own, other).otherwise(segment)
    bookings = hotel.select(
        segment.alias("segment"), parse_int(YEAR, YEAR).alias(YEAR), month_number(MONTH).alias(MONTH), landed.alias("at"),
        F.struct("hotel", SEGMENT, "landed_at", parse_double("avg_price_per_room", "avg_price_per_room").alias("rate")).alias("booking"))

    key = ["segment", YEAR, MONTH]
    slice_ = F.floor(F.col("at") / (SLICE_SECONDS * 1_000_000)).alias("slice")
    rates, bookings = rates.select("*", slice_), bookings.select("*", slice_)
    lasts = (rates.groupBy(*key, "slice").agg(F.max("going").alias("going"))
             .unionByName(bookings.select(*key, "slice").distinct(), allowMissingColumns=True)
             .groupBy(*key, "slice").agg(F.max("going").alias("going")))
    before = Window.partitionBy(*key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*key, "slice", F.last("going", ignorenulls=True).over(before).alias("going")).where("going is not null")

    rows = (bookings.unionByName(rates, allowMissingColumns=True)
            .unionByName(carried.withColumn("at", F.col("going.at")), allowMissingColumns=True))
    # A booking comes before the rates that landed at the same instant, so it does not see them.
    order = Window.partitionBy(*key, "slice").orderBy("at", F.col("booking").isNull(), "going.id").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("known", F.last("going", ignorenulls=True).over(order)).where("booking is not null")
            .select("booking.hotel", f"booking.{SEGMENT}", YEAR, MONTH, "booking.landed_at", "booking.rate",
                    F.col("known.rate").alias("going_rate"), F.timestamp_micros("known.at").alias("going_rate_landed_at")))
