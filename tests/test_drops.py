"""Delivered CSV files: parsing, header checks, quarantine and the merge."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_force as BF
from booking_data import data_dir
from lodgeflow.plans.drop_merge import drop_bookings, merge_drop_files, quarantine_rows
from lodgeflow.schema import BOOKINGS_COLUMNS
from lodgeflow.session import new_work_dir
from lodgeflow.sources import drops as D
from lodgeflow.sources.tables import read_drops
from lodgeflow.streaming.landing import new_files


def _drops(spark, name="odd"):
    return read_drops(spark, data_dir(name))


def test_scan_matches_python_csv(spark):
    drops = _drops(spark)
    got = {(r.drop_id, r.record_no): tuple(r[c] for c in D.DROP_COLUMNS)
           for r in D.feed_drop_csv_scan(drops).collect()}
    expected = {}
    for d in drops.collect():
        header, rows = BF.records(d.body)
        for i, cells in enumerate(rows, 1):
            if len(cells) == len(header):
                row = dict(zip(header, cells))
                expected[(d.drop_id, i)] = tuple(row.get(c) for c in D.DROP_COLUMNS)
    assert got == expected


def test_quarantine_and_merge_match_brute_force(spark):
    drops = _drops(spark)
    reasons, bookings = BF.quarantine_and_bookings([r.asDict() for r in drops.collect()])
    out = new_work_dir(spark, "test-drops")
    got_bookings, got_quarantine = merge_drop_files(spark, drops, out)
    assert {(r.drop_id, r.record_no): r.reason for r in got_quarantine.collect()} == reasons
    got = {(r.drop_id, r.record_no): tuple(r[c] for c in BOOKINGS_COLUMNS) for r in got_bookings.collect()}
    assert got == bookings
    assert set(reasons.values()) >= {"cell_count", "month", "rate"}


def test_redelivered_file_adds_nothing(spark):
    drops = _drops(spark)
    first = drops.orderBy("drop_id").limit(1)
    # a copy of the first file landing again later under a new delivery id
    again = first.withColumn("drop_id", F.col("drop_id") + 1_000_000)
    checked = D.checked_records(D.first_deliveries(first.unionByName(again)))
    ids = {r.drop_id for r in drop_bookings(checked).select("drop_id").distinct().collect()}
    assert ids == {first.first().drop_id}


def test_header_check(spark):
    # made-up delivery log rows for the test
    rows = [
        (1, "hotel", "a.csv", ",".join(BF.HOTEL) + "\r\nx\r\n"),
        (2, "hotel", "b.csv", ",".join(BF.HOTEL[:-1] + ["notes"]) + "\n"),
        (3, "reservations", "c.csv", ",".join(reversed(BF.RESERVATIONS)) + "\n"),
        (4, "reservations", "d.csv", ",".join(BF.RESERVATIONS).replace("Booking_ID", "booking_id")),
    ]
    df = spark.createDataFrame(rows, "drop_id long, feed string, file_name string, body string")
    got = {r.drop_id: (r.header_ok, r.missing_columns, r.extra_columns)
           for r in D.feed_header_check(df).collect()}
    assert got == {1: (True, [], []), 2: (False, ["email"], ["notes"]), 3: (True, [], []),
                   4: (False, ["Booking_ID"], ["booking_id"])}


_cell = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té')), max_size=6)


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.lists(_cell, min_size=3, max_size=3), min_size=1, max_size=6),
       crlf=st.booleans(), blank_after=st.integers(min_value=0, max_value=6))
def test_parser_round_trips_python_csv(spark, rows, crlf, blank_after):
    # made-up file bodies: cells with commas, quotes, line breaks and edge spaces
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n" if crlf else "\n", quoting=csv.QUOTE_MINIMAL)
    w.writerow(["c1", "c2", "c3"])
    for i, r in enumerate(rows):
        w.writerow(r)
        if i == blank_after:
            buf.write("\r\n" if crlf else "\n")
    body = buf.getvalue()
    header, expected = BF.records(body)
    df = spark.createDataFrame([(1, "hotel", body)], "drop_id long, feed string, body string")
    got = [(r.record_no, r.cells) for r in D.drop_records(df).orderBy("record_no").collect()]
    assert [c for _, c in got] == expected
    assert [n for n, _ in got] == list(range(1, len(expected) + 1))


def _python_lag(d) -> tuple:
    """Latest arrival date of one delivered file and its lag, by Python's csv and datetime."""
    import datetime as dt
    recs = [r for r in csv.reader(io.StringIO(d["body"], newline="")) if r != []]
    header, rows = (recs[0], recs[1:]) if recs else ([], [])
    day_col = "arrival_date_day_of_month" if d["feed"] == "hotel" else "arrival_date"
    dates = []
    for cells in rows:
        if len(cells) != len(header):
            continue
        row = dict(zip(header, cells))
        y, m, day = row.get("arrival_year"), row.get("arrival_month"), row.get(day_col)
        month = (BF.MONTHS.index(m) + 1 if m in BF.MONTHS else None) if d["feed"] == "hotel" \
            else (int(m) if BF.is_int(m) else None)
        if not (BF.is_int(y) and BF.is_int(day) and month is not None):
            continue
        try:
            dates.append(dt.date(int(y), month, int(day)))
        except ValueError:
            continue
    latest = max(dates) if dates else None
    lag = (d["landed_at"].date() - latest).days if latest else None
    return len(dates), latest, lag


def test_delivery_lag_matches_python(spark):
    for name in ("odd", "sf0.001"):
        drops = _drops(spark, name)
        got = {r.drop_id: (r.dated_records, r.latest_arrival, r.lag_days)
               for r in D.drop_delivery_lag(drops).collect()}
        expected = {d.drop_id: _python_lag(d.asDict()) for d in drops.collect()}
        assert got == expected
        assert any(v[0] > 0 for v in got.values())


def test_delivery_lag_on_invalid_dates(spark):
    import datetime as dt
    head = "arrival_year,arrival_month,arrival_date_day_of_month,x\n"
    # made-up delivery log rows for the test: impossible dates, short rows, a header alone
    rows = [
        (1, "hotel", "a.csv", head + "2023,February,29,a\n2024,February,29,b\n2024,March,0,c\n"),
        (2, "hotel", "b.csv", head + "2024,Mars,3,a\n2024,March,3\n\n2022,December,31,\"q,\"\n"),
        (3, "reservations", "c.csv", "arrival_month,arrival_date,arrival_year\r\n13,1,2024\r\n2,30,2024\r\n"),
        (4, "reservations", "d.csv", "arrival_year,arrival_month\n2024,5\n"),
        (5, "hotel", "e.csv", head),
        (6, "hotel", "f.csv", ""),
    ]
    landed = dt.datetime(2024, 3, 10, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([r + (landed,) for r in rows],
                               "drop_id long, feed string, file_name string, body string, landed_at timestamp")
    got = {r.drop_id: (r.dated_records, r.latest_arrival, r.lag_days)
           for r in D.drop_delivery_lag(df).collect()}
    assert got == {1: (1, dt.date(2024, 2, 29), 10), 2: (1, dt.date(2022, 12, 31), 435),
                   3: (0, None, None), 4: (0, None, None), 5: (0, None, None), 6: (0, None, None)}


def test_redelivered_files_are_left_out_without_moving_bodies(spark, capsys):
    drops = _drops(spark)
    # a copy of every file landing again later under new delivery ids
    again = drops.withColumn("drop_id", F.col("drop_id") + 1_000_000)
    kept = D.first_deliveries(drops.unionByName(again))
    assert {r.drop_id for r in kept.select("drop_id").collect()} == {r.drop_id for r in drops.select("drop_id").collect()}
    capsys.readouterr()
    kept.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_file_bodies_stay_in_place_when_redeliveries_are_skipped(spark):
    # Made-up deliveries: 2 repeats 1 within the batch, 4 repeats a file of an earlier one.
    drops = spark.createDataFrame([(1, "f", "a,b"), (2, "f", "a,b"), (3, "f", "c"), (4, "g", "old"), (5, "h", "old")], "drop_id long, file_name string, body string")
    fresh, firsts = new_files(drops, None)
    assert {r.drop_id for r in fresh.collect()} == {1, 3, 4, 5} == {r.drop_id for r in firsts.collect()}
    handled = firsts.where("drop_id = 4")
    fresh, firsts = new_files(drops, handled)
    assert {r.drop_id for r in fresh.collect()} == {1, 3, 5} == {r.drop_id for r in firsts.collect()}
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_records_carry_no_header_text(spark):
    assert dict(D.drop_records(read_drops(spark, data_dir("odd"))).dtypes) == {
        "drop_id": "bigint", "feed": "string", "record_no": "int", "width": "int", "places": "array<int>", "cells": "array<string>"}
