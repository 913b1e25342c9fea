"""Newest-version-wins upserts and exact de-duplication."""

from __future__ import annotations

import datetime as dt

import pytest

from lodgeflow.operators.dedup import drop_exact_repeats, latest_per_key, read_keyed_table, upsert_latest
from lodgeflow.session import new_work_dir

SCHEMA = "Booking_ID string, booking_status string, avg_price_per_room string, landed_at timestamp"


def _t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12, 0, 0)


# made-up reservation versions: A is corrected twice, B is repeated exactly,
# C arrives once with a null rate
ROWS = [
    ("A", "Not_Canceled", "100", _t(1)),
    ("A", "Canceled", "100", _t(5)),
    ("A", "Not_Canceled", "90", _t(3)),
    ("B", "Not_Canceled", "50", _t(2)),
    ("B", "Not_Canceled", "50", _t(2)),
    ("C", None, None, _t(4)),
]
EXPECTED = {("A", "Canceled", "100", _t(5)), ("B", "Not_Canceled", "50", _t(2)), ("C", None, None, _t(4))}


def _rows(df):
    return {tuple(r) for r in df.select("Booking_ID", "booking_status", "avg_price_per_room", "landed_at").collect()}


def test_latest_per_key(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _rows(latest_per_key(df, "Booking_ID", "landed_at")) == EXPECTED


def test_upsert_is_order_independent_and_idempotent(spark):
    newer = spark.createDataFrame([r for r in ROWS if r[3] >= _t(4)], SCHEMA)
    older = spark.createDataFrame([r for r in ROWS if r[3] < _t(4)], SCHEMA)
    target = new_work_dir(spark, "test-upsert")
    upsert_latest(spark, newer, target, "Booking_ID", "landed_at", buckets=4)
    upsert_latest(spark, older, target, "Booking_ID", "landed_at", buckets=4)
    assert _rows(read_keyed_table(spark, target)) == EXPECTED
    upsert_latest(spark, spark.createDataFrame(ROWS, SCHEMA), target, "Booking_ID", "landed_at", buckets=4)
    table = read_keyed_table(spark, target)
    assert _rows(table) == EXPECTED and table.count() == 3


def test_drop_exact_repeats_keeps_null_rows_once(spark):
    df = spark.createDataFrame([("x", None), ("x", None), ("x", ""), (None, None)], "a string, b string")
    assert sorted(drop_exact_repeats(df).collect(), key=str) == sorted(
        [("x", None), ("x", ""), (None, None)], key=str)


def test_one_bucket_is_written_by_several_tasks_and_buckets_grow(spark):
    target, settings = new_work_dir(spark, "test-upsert"), {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.files.maxPartitionBytes": "64k"}
    before = {name: spark.conf.get(name) for name in settings}
    table = spark.range(0, 40_000, numPartitions=4).selectExpr("sha2(cast(id as string), 256) as Booking_ID", "'0' as booking_status", "'1' as avg_price_per_room", "timestamp_seconds(id) as landed_at")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        upsert_latest(spark, table, target, "Booking_ID", "landed_at", buckets=1)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    folders = lambda: {f.split("/")[-2]: 0 for f in read_keyed_table(spark, target).inputFiles()}
    assert len(read_keyed_table(spark, target).inputFiles()) > 1 and list(folders()) == ["_key_bucket=0"]
    newer = table.limit(10).selectExpr("Booking_ID", "'1' as booking_status", "avg_price_per_room", "landed_at + interval 1 day as landed_at")
    upsert_latest(spark, newer, target, "Booking_ID", "landed_at", buckets=8)
    found = read_keyed_table(spark, target)
    assert len(folders()) == 8 and found.count() == 40_000 and found.where("booking_status = '1'").count() == 10


def test_upsert_takes_an_empty_first_batch(spark):
    table, target = spark.createDataFrame(ROWS, SCHEMA), new_work_dir(spark, "test-upsert")
    upsert_latest(spark, table.limit(0), target, "Booking_ID", "landed_at", buckets=4)
    assert read_keyed_table(spark, target).count() == 0
    upsert_latest(spark, table, target, "Booking_ID", "landed_at", buckets=4)
    upsert_latest(spark, table, target, "Booking_ID", "landed_at", buckets=64)
    found = read_keyed_table(spark, target)
    assert _rows(found) == EXPECTED and found.count() == 3


def test_merge_stopped_before_publishing_changes_nothing(spark, monkeypatch):
    target = new_work_dir(spark, "test-upsert")
    older = spark.createDataFrame([r for r in ROWS if r[3] < _t(4)], SCHEMA)
    upsert_latest(spark, older, target, "Booking_ID", "landed_at")
    before = _rows(read_keyed_table(spark, target))

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr("lodgeflow.operators.dedup.publish", stop)
    with pytest.raises(RuntimeError):
        upsert_latest(spark, spark.createDataFrame(ROWS, SCHEMA), target, "Booking_ID", "landed_at")
    monkeypatch.undo()
    assert _rows(read_keyed_table(spark, target)) == before
    upsert_latest(spark, spark.createDataFrame(ROWS, SCHEMA), target, "Booking_ID", "landed_at")
    assert _rows(read_keyed_table(spark, target)) == EXPECTED
