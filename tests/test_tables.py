"""Recode, derive, prune and union by exact column name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators.tables import derive_columns, mutate_table, prune_columns, recode_columns, union_by_name


@pytest.fixture()
def df(spark):
    return spark.createDataFrame([("1", "x", "a")], "n string, s string, drop_me string")


def test_mutate_recode_then_derive_then_prune(df):
    out = mutate_table(df, changes={"n": lambda c: c.cast("int") + 1, "absent": lambda c: c},
                       merges={"twice": lambda row: row["n"] * 2, "seen": lambda row: row["drop_me"]},
                       prune=["drop_me", "absent"])
    assert out.columns == ["n", "s", "twice", "seen"]
    assert tuple(out.first()) == (2, "x", 4, "a")


def test_python_callback_through_pandas_udf(df):
    @F.pandas_udf("string")
    def shout(s):
        return s.str.upper() + "!"

    assert recode_columns(df, {"s": shout}).first().s == "X!"


def test_name_clashes_and_case_only_differences_are_rejected(df):
    with pytest.raises(ValueError):
        derive_columns(df, {"s": lambda row: row["n"]})
    with pytest.raises(ValueError):
        derive_columns(df, {"S": lambda row: row["n"]})
    with pytest.raises(ValueError):
        prune_columns(df, ["N"])


def test_union_by_name_first_seen_order_and_nulls(spark):
    a = spark.createDataFrame([("1", "2")], "x string, y string")
    b = spark.createDataFrame([("3", "4"), ("3", "4")], "z string, x string")
    u = union_by_name([a, b])
    assert u.columns == ["x", "y", "z"]
    assert sorted(tuple(r) for r in u.collect()) == sorted([("1", "2", None), ("4", None, "3"), ("4", None, "3")])
    with pytest.raises(ValueError):
        union_by_name([a, spark.createDataFrame([("5",)], "X string")])


def test_mutate_table_job_on_both_feeds(spark):
    from booking_data import data_dir
    from lodgeflow import jobs
    from lodgeflow.sources.tables import read_hotel, read_reservations

    folder = data_dir("odd")
    out = jobs.mutate_table(spark, folder)
    assert "email" not in out.columns and out.columns[-4:] == ["price", "guest_domain", "Booking_ID", "arrival_date"]
    raw = read_hotel(spark, folder).select("email").collect()
    expected = [e.email.rpartition("@")[2].lower() if e.email and "@" in e.email else None for e in raw]
    got = sorted((d is None, d or "") for d in (r.guest_domain for r in out.filter("Booking_ID is null").select("guest_domain").collect()))
    assert out.filter("Booking_ID is not null").count() == read_reservations(spark, folder).count()
    assert got == sorted((d is None, d or "") for d in expected)
