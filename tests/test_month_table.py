"""Refreshes of the bookings table by month, on small hand-worked feeds."""

from __future__ import annotations

import datetime as dt

from lodgeflow.operators.parts import new_manifest, newest_manifest, publish, stored_rows, write_parts
from lodgeflow.plans.month_table import keyed_bookings, month_part, read_month_table, refresh_months, stored_months
from lodgeflow.schema import HOTEL_TABLE_SCHEMA, RESERVATION_TABLE_SCHEMA
from lodgeflow.session import new_work_dir


def at(day):
    return dt.datetime(2023, 1, day, tzinfo=dt.timezone.utc)


def hotel(spark, *rows):
    # made-up bookings: month, guest, landing day
    cells = [("H", "0", "9", "2023", month, "1", "1", "0", "1", "Direct", None, "50", guest, "f", at(day)) for month, guest, day in rows]
    return spark.createDataFrame(cells, HOTEL_TABLE_SCHEMA)


def reservations(spark, *rows):
    # made-up reservations: id, month, status, landing day
    cells = [(i, "0", "2", "9", "2023", month, "1", "Online", "10", status, "f", at(day)) for i, month, status, day in rows]
    return spark.createDataFrame(cells, RESERVATION_TABLE_SCHEMA)


def counts(spark, target):
    return {f"{r.arrival_month}": r["count"] for r in read_month_table(spark, target).groupBy("arrival_month").count().collect()}


def test_only_changed_months_are_written(spark):
    target = new_work_dir(spark, "test-months")
    first = hotel(spark, ("May", "a", 1), ("May", "a", 1), ("June", "b", 1)), reservations(spark, ("A", "7", "Open", 1), ("B", "8", "Open", 2), ("C", "9", "Open", 2))
    assert refresh_months(spark, target, *first) == {"2023-05", "2023-06", "2023-07", "2023-08", "2023-09"}
    assert counts(spark, target) == {"5": 1, "6": 1, "7": 1, "8": 1, "9": 1}
    folders = newest_manifest(spark, target)["folders"]
    # A moves from July to October by way of a third version, B is corrected within its month, C gets an older version.
    batch = (hotel(spark, ("June", "c", 5), ("June", "b", 1)),
             reservations(spark, ("A", "11", "Open", 4), ("A", "10", "Canceled", 6), ("B", "8", "Open", 5), ("C", "12", "Open", 1)))
    assert refresh_months(spark, target, *batch) == {"2023-06", "2023-07", "2023-08", "2023-10"}
    assert counts(spark, target) == {"5": 1, "6": 2, "8": 1, "9": 1, "10": 1}
    after = newest_manifest(spark, target)["folders"]
    assert [m for m in folders if after.get(m) == folders[m]] == ["2023-05", "2023-09"] and "2023-07" not in stored_months(spark, target)
    assert refresh_months(spark, target, *batch) == set() and newest_manifest(spark, target)["folders"] == after


def test_empty_feeds(spark):
    target = new_work_dir(spark, "test-months")
    assert refresh_months(spark, target, hotel(spark), reservations(spark)) == set() == stored_months(spark, target)


def test_keys_are_stored_as_bytes_and_tables_with_text_keys_keep_them(spark):
    feeds = hotel(spark, ("May", "a", 1)), reservations(spark, ("A", "7", "Open", 1))
    target = new_work_dir(spark, "test-months")
    refresh_months(spark, target, *feeds)
    stored = stored_rows(spark, target, newest_manifest(spark, target))
    assert sorted(len(r.row_key) for r in stored.collect()) == [4, 32] and dict(stored.dtypes)["row_key"] == "binary"
    older = new_work_dir(spark, "test-months")
    rows = keyed_bookings(*feeds, text_keys=True).withColumn("arrival", month_part())
    empty = new_manifest(rows.drop("arrival").schema, "arrival")
    publish(spark, older, write_parts(rows, older, empty, {"2023-05", "2023-07"}))
    assert refresh_months(spark, older, *feeds) == set()
    assert refresh_months(spark, older, hotel(spark, ("May", "b", 2)), reservations(spark, ("A", "8", "Open", 3))) == {"2023-05", "2023-07", "2023-08"}
    assert counts(spark, older) == {"5": 2, "8": 1}
