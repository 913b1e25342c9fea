"""Feed normalization and the merged ``bookings`` table.

Each feed is normalized on its own (the two feeds spell status and month
differently), priced, cast to the bookings types, and then appended by column
name, hotel feed first. The plan is scan -> project -> union: no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodgeflow.functions.columns import (
    cancel_flag,
    month_number,
    parse_double,
    parse_int,
    stay_price,
)
from lodgeflow.operators.tables import mutate_table, union_by_name
from lodgeflow.schema import (
    BOOKINGS_COLUMNS,
    BOOKINGS_SCHEMA,
    HOTEL_DROPPED,
    LANDING_COLUMNS,
    RESERVATION_DROPPED,
)


log = logging.getLogger(__name__)


def stay_price_from_row(row) -> F.Column:
    """The stay price of a feed row given as a mapping of column name to ``Column``."""
    return stay_price(
        parse_double(row["stays_in_weekend_nights"], "stays_in_weekend_nights"),
        parse_double(row["stays_in_week_nights"], "stays_in_week_nights"),
        parse_double(row["avg_price_per_room"], "avg_price_per_room"),
    )


def to_bookings_types(df: DataFrame, month_is_text: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Cast the kept feed columns to the bookings types, in bookings order.

    Columns the feed does not have (``country`` for reservations) are left out,
    so the union can fill them with nulls. Columns named in ``keep`` follow
    unchanged.
    """
    exprs = {
        "booking_status": F.col("booking_status").cast("string"),
        "arrival_year": parse_int(F.col("arrival_year"), "arrival_year"),
        "arrival_month": (parse_int(F.col("arrival_month"), "arrival_month") if month_is_text
                          else F.col("arrival_month").cast("int")),
        "stays_in_weekend_nights": parse_double(F.col("stays_in_weekend_nights"), "stays_in_weekend_nights"),
        "stays_in_week_nights": parse_double(F.col("stays_in_week_nights"), "stays_in_week_nights"),
        "market_segment_type": F.col("market_segment_type").cast("string"),
        "country": F.col("country").cast("string"),
        "price": F.col("price").cast(BOOKINGS_SCHEMA["price"].dataType),
    }
    keep = [c for c in (keep or []) if c in df.columns and c not in exprs]
    return df.select(*[exprs[c].alias(c) for c in BOOKINGS_COLUMNS if c in df.columns], *keep)


def normalize_hotel_bookings(hotel: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Hotel feed to bookings rows: month name to number, price added, unused columns dropped.

    ``keep`` names raw columns to carry along after the bookings columns
    (for reports keyed by hotel, guest or landing time).
    """
    keep = list(keep or [])
    return mutate_table(
        hotel,
        changes={"arrival_month": lambda c: month_number(c, "arrival_month")},
        merges={"price": stay_price_from_row},
        prune=[c for c in HOTEL_DROPPED + LANDING_COLUMNS if c not in keep],
    ).transform(to_bookings_types, month_is_text=False, keep=keep)


def normalize_reservations(reservations: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Reservation feed to bookings rows: status to a 0/1 flag, price added, unused columns dropped."""
    keep = list(keep or [])
    return mutate_table(
        reservations,
        changes={"booking_status": cancel_flag},
        merges={"price": stay_price_from_row},
        prune=[c for c in RESERVATION_DROPPED + LANDING_COLUMNS if c not in keep],
    ).transform(to_bookings_types, month_is_text=True, keep=keep)


def merge_bookings(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """Both feeds normalized and appended by name, hotel feed first: the bookings table."""
    merged = union_by_name([normalize_hotel_bookings(hotel), normalize_reservations(reservations)])
    return merged.select(*BOOKINGS_COLUMNS)


def bookings_with_feed(hotel: DataFrame, reservations: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The merged bookings with a ``feed`` column ('hotel' or 'reservations') and raw ``keep`` columns."""
    return union_by_name([
        normalize_hotel_bookings(hotel, keep).withColumn("feed", F.lit("hotel")),
        normalize_reservations(reservations, keep).withColumn("feed", F.lit("reservations")),
    ])


def has_negative_nights() -> F.Column:
    return (F.col("stays_in_weekend_nights") < 0) | (F.col("stays_in_week_nights") < 0)


def negative_nights(bookings: DataFrame) -> DataFrame:
    """Bookings with a negative weekend or week night count (all priced -1)."""
    return bookings.filter(has_negative_nights())


def write_merged(bookings: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write merged bookings and warn of those with negative nights, counted while they are written."""
    seen = Observation()
    write(bookings.observe(seen, F.count_if(has_negative_nights()).alias("rows")))
    count = seen.get["rows"]
    if count:
        log.warning("%d merged bookings have negative night counts and are priced -1", count)
    return count
