"""Guests that hotels share: estimates from stored summaries against exact counts."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from lodgeflow.plans.shared_guests import shared_guests, write_guest_summaries
from lodgeflow.schema import MONTHS
from lodgeflow.session import new_work_dir


def test_estimates_for_any_range(spark):
    # Made-up bookings: guests of four hotels overlap; one hotel name and some addresses are null.
    rows = [(h, f"g{g}" if g % 50 else None, "2023", MONTHS[g % 12], str(g % 28 + 1)) for k, h in enumerate(["a", "b", "ç", "d", None]) for g in range(k * 3000, 20_000 + k * 3000)]
    rows += [("only in March", "g1", "2023", "March", "1"), *rows[:50]]
    hotel = spark.createDataFrame(rows, "hotel string, email string, arrival_year string, arrival_month string, arrival_date_day_of_month string")
    path = new_work_dir(spark, "test-summaries")
    write_guest_summaries(hotel, path)
    for first, last in ((dt.date(2023, 1, 1), dt.date(2023, 12, 31)), (dt.date(2023, 6, 10), dt.date(2023, 8, 3))):
        guests = {}
        for h, g, year, month, d in rows:
            if h and g and first <= dt.date(int(year), MONTHS.index(month) + 1, int(d)) <= last:
                guests.setdefault(h, set()).add(g)
        found = {(r.hotel_a, r.hotel_b): (r.guests_either, r.guests_both) for r in shared_guests(spark, path, first, last).collect()}
        assert set(found) == set(combinations(sorted(guests), 2))
        for (a, b), (either, both) in found.items():
            n = len(guests[a] | guests[b])
            assert abs(either - n) <= 0.05 * n and abs(both - len(guests[a] & guests[b])) <= 0.05 * n
