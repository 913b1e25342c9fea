"""Cancellation alerts and delivery bursts over streams that stop and restart, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from lodgeflow.schema import DROPS_SCHEMA, RESERVATION_TABLE_SCHEMA
from lodgeflow.session import new_work_dir
from lodgeflow.streaming.cancellation_alerts import start_cancellation_alerts
from lodgeflow.streaming.landing import drop_stream, latest_snapshot, reservation_stream, start_delivery_bursts

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def day(n):
    return START + dt.timedelta(days=n)


def land(spark, folder, schema, waves, start):
    for rows in waves:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        start().awaitTermination()


def test_cancellation_alerts(spark):
    # Made-up reservations: (id, status, rate, day of landing).
    version = lambda i, status, rate, n: (i, "0", "2", "9", "2024", "5", "3", "Online", rate, status, "f", day(n))
    waves = [
        [version("A", "Not_Canceled", "10", 0), version("B", None, "10", 0), version("C", "Canceled", "10", 0), version("D", "", "10", 0), version("E", "open", "10", 1),
         version("E", "Canceled", "99", 2), version("E", "open", "30", 3)],
        [version("A", "Canceled", "50", 60), version("A", "Canceled", "50", 60), version("B", "Canceled", "10", 60.1), version("E", "Canceled", "30", 61)],
        [version("A", "Canceled", "50", 60), version("A", "Canceled", "50", 70), version("D", "Canceled", "10", 200)],
    ]
    work = new_work_dir(spark, "test-alerts")
    land(spark, f"{work}/in", RESERVATION_TABLE_SCHEMA, waves,
         lambda: start_cancellation_alerts(reservation_stream(spark, f"{work}/in"), f"{work}/alerts", f"{work}/checkpoint"))
    found = sorted((r.Booking_ID, r.canceled_at.timestamp(), r.open_since.timestamp(), r.arrival_year, r.arrival_month, float(r.price)) for r in spark.read.parquet(f"{work}/alerts").collect())
    expected = [("A", 60, 0, 20.0), ("E", 2, 1, 20.0), ("E", 61, 3, 60.0)]
    assert found == [(i, day(a).timestamp(), day(b).timestamp(), 2024, 5, price) for i, a, b, price in expected]


def test_a_copy_of_an_earlier_version_raises_no_alert(spark):
    # Made-up reservation whose open version is delivered again after it was canceled.
    version = lambda status, n: ("A", "0", "2", "9", "2024", "5", "3", "Online", "10", status, "f", day(n))
    work = new_work_dir(spark, "test-alert-copies")
    land(spark, f"{work}/in", RESERVATION_TABLE_SCHEMA, [[version("open", 0), version("Canceled", 0.5)], [version("open", 0), version("Canceled", 0.7)]],
         lambda: start_cancellation_alerts(reservation_stream(spark, f"{work}/in"), f"{work}/alerts", f"{work}/checkpoint"))
    assert [r.canceled_at.timestamp() for r in spark.read.parquet(f"{work}/alerts").collect()] == [day(0.5).timestamp()]


def test_delivery_bursts_join_when_a_late_file_falls_between(spark):
    drop = lambda i, feed, n: (i, feed, "f", day(n), "made up")
    waves = [[drop(1, "hotel", 0), drop(2, "hotel", 1.5), drop(3, "reservations", 0), drop(4, "reservations", 1)], [drop(5, "hotel", 0.75), drop(5, "hotel", 0.75)]]
    work = new_work_dir(spark, "test-bursts")
    land(spark, f"{work}/in", DROPS_SCHEMA, waves, lambda: start_delivery_bursts(drop_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/checkpoint"))
    found = sorted((r.feed, r.burst_start.timestamp(), r.burst_end.timestamp(), r.files) for r in latest_snapshot(spark, f"{work}/out").collect())
    assert found == [("hotel", day(0).timestamp(), day(1.5).timestamp(), 4), ("reservations", day(0).timestamp(), day(0).timestamp(), 1),
                     ("reservations", day(1).timestamp(), day(1).timestamp(), 1)]
