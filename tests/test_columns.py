"""Column functions: parsing, recoding, cent rounding and labels."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lodgeflow.functions import columns as C


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first().r


def test_month_number_is_exact_and_case_sensitive(spark):
    assert _one(spark, C.month_number, "July") == 7
    for bad in ["july", "Jul", "", None]:
        with pytest.raises(PySparkException):
            _one(spark, C.month_number, bad)


def test_month_name_rejects_out_of_range(spark):
    assert _one(spark, C.month_name, 12, "int") == "December"
    for bad in [0, 13, None]:
        with pytest.raises(PySparkException):
            _one(spark, C.month_name, bad, "int")


def test_cancel_flag_only_exact_canceled(spark):
    df = spark.createDataFrame([(v,) for v in ["Canceled", "canceled", "CANCELED", "", None, "Not_Canceled"]],
                               "v string")
    assert [r.f for r in df.select(C.cancel_flag("v").alias("f")).collect()] == ["1", "0", "0", "0", "0", "0"]


def test_number_texts(spark):
    ok = ["2", "2.0", "-1", "-1.00", ".5", "1e3", "007"]
    bad = ["abc", "nan", "NaN", "inf", "Infinity", "", " 2", "1e999", "1.5d", "0x10"]
    df = spark.createDataFrame([(v,) for v in ok + bad], "v string")
    got = [r.f for r in df.select(C.is_finite_number_text("v").alias("f")).collect()]
    assert got == [True] * len(ok) + [False] * len(bad)
    with pytest.raises(PySparkException):
        _one(spark, lambda c: C.parse_double(c, "rate"), "inf")
    assert _one(spark, lambda c: C.parse_int(c, "month"), "07") == 7
    with pytest.raises(PySparkException):
        _one(spark, lambda c: C.parse_int(c, "year"), "20l9")


def test_stay_price_negative_nights_give_minus_one(spark):
    df = spark.createDataFrame([(-1.0, 3.0, 50.0), (0.0, 0.0, 90.0), (0.0, 1.0, 2.675), (2.0, 3.0, -1.0)],
                               "we double, wk double, rate double")
    got = [r.p for r in df.select(C.stay_price("we", "wk", "rate").alias("p")).collect()]
    assert got == [Decimal("-1.00"), Decimal("0.00"), Decimal("2.67"), Decimal("-5.00")]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-10_000_000, max_value=10_000_000), min_size=1, max_size=50),
       st.integers(min_value=1, max_value=30))
def test_round_cents_equals_python_round(spark, thousandths, nights):
    # rates with three decimals times whole nights: where scaled rounding goes wrong
    values = [t / 1000 * nights for t in thousandths]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.c for r in df.select(C.round_cents("v").alias("c")).collect()]
    assert got == [Decimal("%.2f" % round(v, 2)) for v in values]


def test_period_label_and_fold(spark):
    df = spark.createDataFrame([(2016, 7, "  Online TA "), (2017, 10, " GROUPS")], "y int, m int, s string")
    rows = df.select(C.period_label("y", "m").alias("p"), C.fold_text("s").alias("f")).collect()
    assert [(r.p, r.f) for r in rows] == [("2016-July", "online ta"), ("2017-October", "groups")]
