"""Plain-Python statements of what the file-drop jobs return, for small inputs.

They use the standard ``csv`` module and straightforward loops, sharing no code
with the Spark plans.
"""

from __future__ import annotations

import csv
import io
import math
import re
from decimal import Decimal

MONTHS = ["January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December"]
HOTEL = ["hotel", "booking_status", "lead_time", "arrival_year", "arrival_month",
         "arrival_date_week_number", "arrival_date_day_of_month", "stays_in_weekend_nights",
         "stays_in_week_nights", "market_segment_type", "country", "avg_price_per_room", "email"]
RESERVATIONS = ["Booking_ID", "stays_in_weekend_nights", "stays_in_week_nights", "lead_time",
                "arrival_year", "arrival_month", "arrival_date", "market_segment_type",
                "avg_price_per_room", "booking_status"]
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def records(body: str) -> tuple[list[str], list[list[str]]]:
    recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r != []]
    return recs[0], recs[1:]


def is_int(s) -> bool:
    return s is not None and _INT.fullmatch(s) is not None and -2**31 <= int(s) < 2**31


def is_num(s) -> bool:
    return s is not None and _NUM.fullmatch(s) is not None and math.isfinite(float(s))


def reason(feed: str, header: list[str], cells: list[str]) -> str | None:
    if len(cells) != len(header):
        return "cell_count"
    row = dict(zip(header, cells))
    if not is_int(row.get("arrival_year")):
        return "year"
    m = row.get("arrival_month")
    month_ok = (m in MONTHS) if feed == "hotel" else (is_int(m) and 1 <= int(m) <= 12)
    if not month_ok:
        return "month"
    if not (is_num(row.get("stays_in_weekend_nights")) and is_num(row.get("stays_in_week_nights"))):
        return "nights"
    if not is_num(row.get("avg_price_per_room")):
        return "rate"
    return None


def price(weekend: float, week: float, rate: float) -> Decimal:
    raw = rate * (week + weekend) if weekend >= 0 and week >= 0 else -1.0
    return Decimal("%.2f" % raw)


def booking(feed: str, row: dict) -> tuple:
    we, wk = float(row["stays_in_weekend_nights"]), float(row["stays_in_week_nights"])
    if feed == "hotel":
        status, month, country = row["booking_status"], MONTHS.index(row["arrival_month"]) + 1, row["country"]
    else:
        status = "1" if row["booking_status"] == "Canceled" else "0"
        month, country = int(row["arrival_month"]), None
    return (status, int(row["arrival_year"]), month, we, wk, row["market_segment_type"], country,
            price(we, wk, float(row["avg_price_per_room"])))


def quarantine_and_bookings(drops: list) -> tuple[dict, dict]:
    """Reasons of failing records over all drops, and bookings from first deliveries."""
    reasons, bookings = {}, {}
    first = {}
    for d in sorted(drops, key=lambda d: d["drop_id"]):
        first.setdefault((d["file_name"], d["body"]), d["drop_id"])
    for d in drops:
        header, rows = records(d["body"])
        for i, cells in enumerate(rows, 1):
            r = reason(d["feed"], header, cells)
            if r is not None:
                reasons[(d["drop_id"], i)] = r
            elif first[(d["file_name"], d["body"])] == d["drop_id"]:
                bookings[(d["drop_id"], i)] = booking(d["feed"], dict(zip(header, cells)))
    return reasons, bookings
