"""Reports stay exact when one key holds a large share of all rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from brute_force import MONTHS
from lodgeflow.plans.feed_reports import guest_rebooking_gap, top_guests_by_bookings

HOTEL_COLUMNS = ["hotel", "booking_status", "lead_time", "arrival_year", "arrival_month",
                 "arrival_date_week_number", "arrival_date_day_of_month", "stays_in_weekend_nights",
                 "stays_in_week_nights", "market_segment_type", "country", "avg_price_per_room", "email",
                 "source_file", "landed_at"]


def _hotel_rows(n: int = 3000, seed: int = 11) -> list[tuple]:
    """Made-up hotel rows for the test: one shared agency address holds a third of them.

    Some rows carry no address, an impossible date (30 February) or a month
    that is not a month name.
    """
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            email = "bookings@agency.example"
        elif i % 17 == 0:
            email = None
        else:
            email = f"guest{rnd.randrange(300)}@mail.example"
        year, month, day = str(rnd.choice([2021, 2022, 2023])), rnd.choice(MONTHS), str(rnd.randint(1, 28))
        if i % 101 == 0:
            month, day = "February", "30"
        if i % 211 == 0:
            month = "Smarch"
        rows.append(("H", "0", "5", year, month, "1", day, "1", "2", "Online", "PRT", "80", email,
                     "f.csv", dt.datetime(2024, 1, 1)))
    return rows


def _brute_gaps(rows):
    by_guest: dict[str, list[dt.date]] = {}
    for r in rows:
        email, year, month, day = r[12], int(r[3]), r[4], int(r[6])
        if email is None or month not in MONTHS:
            continue
        try:
            d = dt.date(year, MONTHS.index(month) + 1, day)
        except ValueError:
            continue
        by_guest.setdefault(email, []).append(d)
    per_year: dict[int, list[tuple[str, int]]] = {}
    for email, dates in by_guest.items():
        dates.sort()
        for prev, cur in zip(dates, dates[1:]):
            per_year.setdefault(cur.year, []).append((email, (cur - prev).days))
    out = {}
    for year, items in per_year.items():
        gaps = sorted(g for _, g in items)
        out[year] = (len(gaps), len({e for e, _ in items}), sum(1 for g in gaps if g == 0),
                     round(statistics.fmean(gaps), 9), gaps[(len(gaps) + 1) // 2 - 1])
    return out


def test_rebooking_gap_with_a_hot_address(spark):
    rows = _hotel_rows()
    hotel = spark.createDataFrame(rows, HOTEL_COLUMNS).repartition(4)
    got = {r.arrival_year: (r.rebookings, r.guests, r.same_day_rebookings, round(r.mean_gap_days, 9),
                            r.median_gap_days)
           for r in guest_rebooking_gap(hotel).collect()}
    assert got == _brute_gaps(rows)


def test_top_guests_with_a_hot_address(spark):
    rows = _hotel_rows()
    hotel = spark.createDataFrame(rows, HOTEL_COLUMNS).repartition(4)
    top = top_guests_by_bookings(hotel).collect()
    assert top[0].email == "bookings@agency.example"
    assert top[0].bookings == sum(1 for r in rows if r[12] == "bookings@agency.example")
