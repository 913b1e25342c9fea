"""Streaming jobs over landing folders, restarted between two waves of files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from booking_data import data_dir
from lodgeflow.operators.dedup import latest_per_key, read_keyed_table
from lodgeflow.plans.feeds import merge_bookings
from lodgeflow.plans.reports import revenue_report, segment_counts
from lodgeflow.session import new_work_dir
from lodgeflow.sources.tables import read_hotel, read_reservations
from lodgeflow.streaming import landing as S


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _land(df, folder, late_first: bool):
    """Write the rows in two waves split at the median landing time; yields after each wave."""
    cut = df.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    early, late = df.filter(F.unix_micros("landed_at") < cut), df.filter(F.unix_micros("landed_at") >= cut)
    for wave in ((late, early) if late_first else (early, late)):
        wave.repartitionByRange(2, "landed_at").write.mode("append").parquet(folder)
        yield


@pytest.fixture()
def feeds(spark):
    folder = data_dir("sf0.001")
    return read_hotel(spark, folder), read_reservations(spark, folder)


def _run(spark, feeds, start, late_first=False):
    hotel, res = feeds
    work = new_work_dir(spark, "test-stream")
    h_dir, r_dir = f"{work}/landing/hotel", f"{work}/landing/reservations"
    for _ in zip(_land(hotel, h_dir, late_first), _land(res, r_dir, late_first)):
        q = start(S.hotel_stream(spark, h_dir), S.reservation_stream(spark, r_dir), work)
        q.awaitTermination()
    return work


def test_revenue_report_stream_ends_at_batch_report(spark, feeds):
    # the later half lands first: late rows must still count
    work = _run(spark, feeds, lambda h, r, w: S.start_revenue_report(h, r, f"{w}/report", f"{w}/ckpt"),
                late_first=True)
    assert _rows(S.latest_snapshot(spark, f"{work}/report")) == _rows(revenue_report(merge_bookings(*feeds)))


def test_segment_counts_stream_ends_at_batch_counts(spark, feeds):
    work = _run(spark, feeds, lambda h, r, w: S.start_segment_counts(h, r, f"{w}/counts", f"{w}/ckpt"))
    assert _rows(S.latest_snapshot(spark, f"{work}/counts")) == _rows(segment_counts(merge_bookings(*feeds)))


def test_append_stream_keeps_every_row_once(spark, feeds):
    work = _run(spark, feeds, lambda h, r, w: S.start_bookings_append(h, r, f"{w}/bookings", f"{w}/ckpt"))
    assert _rows(spark.read.parquet(f"{work}/bookings")) == _rows(merge_bookings(*feeds))


def test_upsert_stream_keeps_newest_version(spark, feeds):
    _, res = feeds
    work = new_work_dir(spark, "test-stream-upsert")
    folder = f"{work}/landing"
    # newer versions land first, so older corrections must not overwrite them
    for _ in _land(res, folder, late_first=True):
        S.start_reservation_upsert(S.reservation_stream(spark, folder), f"{work}/table", f"{work}/ckpt",
                                   buckets=4).awaitTermination()
    assert _rows(read_keyed_table(spark, f"{work}/table")) == _rows(latest_per_key(res, "Booking_ID", "landed_at"))
