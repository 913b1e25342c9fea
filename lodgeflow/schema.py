"""Names, column lists and types shared by every job.

The merged ``bookings`` table is the hand-off between the feed normalization and
all reports. It is addressed by name everywhere except in the positional CSV
reader, which relies on the column order given here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# English month names, January first; a month number is its position plus one.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# The thirteen columns of a delivered hotel feed file, in delivery order.
HOTEL_FEED_COLUMNS = [
    "hotel", "booking_status", "lead_time", "arrival_year", "arrival_month",
    "arrival_date_week_number", "arrival_date_day_of_month",
    "stays_in_weekend_nights", "stays_in_week_nights", "market_segment_type",
    "country", "avg_price_per_room", "email",
]

# The ten columns of a delivered reservation feed file.
RESERVATION_FEED_COLUMNS = [
    "Booking_ID", "stays_in_weekend_nights", "stays_in_week_nights", "lead_time",
    "arrival_year", "arrival_month", "arrival_date", "market_segment_type",
    "avg_price_per_room", "booking_status",
]

# Columns the landing system appends to each feed table row.
LANDING_COLUMNS = ["source_file", "landed_at"]

# Columns removed from each feed after pricing.
HOTEL_DROPPED = [
    "hotel", "arrival_date_week_number", "email", "avg_price_per_room",
    "lead_time", "arrival_date_day_of_month",
]
RESERVATION_DROPPED = ["Booking_ID", "avg_price_per_room", "lead_time", "arrival_date"]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

BOOKINGS_SCHEMA = T.StructType([
    T.StructField("booking_status", T.StringType()),
    T.StructField("arrival_year", T.IntegerType()),
    T.StructField("arrival_month", T.IntegerType()),
    T.StructField("stays_in_weekend_nights", T.DoubleType()),
    T.StructField("stays_in_week_nights", T.DoubleType()),
    T.StructField("market_segment_type", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("price", MONEY),
])
BOOKINGS_COLUMNS = BOOKINGS_SCHEMA.fieldNames()

# Status text of a booking that was not canceled, after normalization.
NOT_CANCELED = "0"
CANCELED = "1"

FEED_NAMES = {"hotel": "hotel_booking", "reservations": "customer_reservations"}


def _feed_table_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns + ["source_file"]]
                        + [T.StructField("landed_at", T.TimestampType())])


# The landed feed tables: every delivered cell as text, then the landing columns.
HOTEL_TABLE_SCHEMA = _feed_table_schema(HOTEL_FEED_COLUMNS)
RESERVATION_TABLE_SCHEMA = _feed_table_schema(RESERVATION_FEED_COLUMNS)
# The delivery log: one row per delivered file with its whole text.
DROPS_SCHEMA = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
