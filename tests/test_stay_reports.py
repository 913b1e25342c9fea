"""Guest, night and version reports on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lodgeflow.plans import stay_reports as S

HOTEL = ("hotel string, booking_status string, arrival_year string, arrival_month string, arrival_date_day_of_month string, "
         "stays_in_weekend_nights string, stays_in_week_nights string, avg_price_per_room string, email string")
RESERVATIONS = ("Booking_ID string, stays_in_weekend_nights string, stays_in_week_nights string, lead_time string, arrival_year string, "
                "arrival_month string, arrival_date string, market_segment_type string, avg_price_per_room string, booking_status string, "
                "source_file string, landed_at timestamp")


def at(month, day, hour=12):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def test_returning_guests(spark):
    # made-up guests: a books twice on her first day, then again next year
    rows = [("h", "1", "2023", "May", "2", "0", "1", "9", "a"), ("h", "0", "2023", "May", "2", "0", "1", "9", "a"),
            ("h", "1", "2024", "May", "1", "0", "1", "9", "a"), ("h", "0", "2024", "June", "1", "0", "1", "9", "b"),
            ("h", "1", "2024", "June", "1", "0", "1", "9", None)]
    found = sorted(tuple(r) for r in S.returning_guest_cancellation_rate(spark.createDataFrame(rows, HOTEL)).collect())
    assert found == [(2023, 2, 1, 0.5, 0, 0, None), (2024, 1, 0, 0.0, 1, 1, 1.0)]


def test_occupancy_spreads_stays_over_nights(spark):
    rows = [("h", "0", "2023", "December", "31", "1", "1.0", "50", "a"), ("h", "0", "2024", "January", "1", "0", "1", "-1", "a"),
            ("h", "1", "2024", "January", "1", "0", "1", "9", "a"), ("h", "0", "2024", "January", "1", "0", "0", "9", "a"),
            (None, "0", "2024", "February", "29", "0", "1", "7", "a"), ("h", "0", "2024", "January", "1", "-1", "5", "9", "a")]
    found = {(r.hotel, r.night): (r.rooms, r.arrivals, r.room_revenue) for r in S.nightly_occupancy(spark.createDataFrame(rows, HOTEL)).collect()}
    assert found == {("h", dt.date(2023, 12, 31)): (1, 1, 50.0), ("h", dt.date(2024, 1, 1)): (2, 1, 50.0), (None, dt.date(2024, 2, 29)): (1, 1, 7.0)}


def versions(spark):
    # made-up reservation: booked, given a new rate, canceled; one exact copy
    base = ("A", "0", "2", "9", "2024", "5", "3", "Online")
    rows = [(*base, "10", "Not_Canceled", "f1", at(1, 9)), (*base, "10", "Not_Canceled", "f1", at(1, 9)),
            (*base, "20", "Not_Canceled", "f2", at(3, 1, 0)), (*base, "20", "Canceled", "f3", at(4, 2)),
            ("B", "0", "1", None, "2024", "04", "3", "Online", "-1", None, "f1", at(3, 5))]
    return spark.createDataFrame(rows, RESERVATIONS)


def test_books_as_known_at_each_month_end(spark):
    found = sorted(tuple(r) for r in S.on_the_books_by_month_end(versions(spark)).collect())
    assert found == [(dt.date(2024, 2, 1), 2024, 5, 1, Decimal("20.00")), (dt.date(2024, 3, 1), 2024, 5, 1, Decimal("20.00")),
                     (dt.date(2024, 4, 1), 2024, 4, 1, Decimal("0.00")), (dt.date(2024, 4, 1), 2024, 5, 1, Decimal("40.00"))]


def test_version_history(spark):
    found = {(r.Booking_ID, r.version_no): (r.changed_columns, r.valid_to is None) for r in S.reservation_version_history(versions(spark)).collect()}
    assert found == {("A", 1): (None, False), ("A", 2): ("avg_price_per_room", False), ("A", 3): ("booking_status", True), ("B", 1): (None, True)}


def test_revenue_at_risk(spark):
    scores = spark.createDataFrame([("A", 0.5), ("B", 0.25)], "Booking_ID string, cancel_probability double")
    found = sorted(tuple(r) for r in S.revenue_at_risk_by_month(versions(spark).filter("landed_at < '2024-04-01'"), scores, 2024).collect())
    assert found == [(4, 1, 0.25, 0, Decimal("0.00"), 0.0), (5, 1, 0.5, 1, Decimal("40.00"), 20.0)]
