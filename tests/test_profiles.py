"""Column profiles of tables the feed tables do not cover: no rows, and one dominant value."""

from __future__ import annotations

from lodgeflow.plans.feed_reports import column_profile


def _profile(df) -> dict:
    return {(r.table_name, r.column_name): (r.rows, r.null_cells, r.empty_cells, r.distinct_values)
            for r in column_profile({"t": df}).collect()}


def test_profile_of_an_empty_table_lists_every_column(spark):
    df = spark.createDataFrame([], "a string, b bigint")
    assert _profile(df) == {("t", "a"): (0, 0, 0, 0), ("t", "b"): (0, 0, 0, 0)}


def test_profile_with_a_dominant_value_nulls_and_empty_texts(spark):
    # made-up rows for the test: 'x' fills two thirds of column a
    rows = [("x", 1)] * 200 + [("", 2), (None, None), ("y", 2)] * 33 + [(" ", 3)]
    df = spark.createDataFrame(rows, "a string, b bigint").repartition(5)
    assert _profile(df) == {("t", "a"): (300, 33, 33, 4), ("t", "b"): (300, 33, 0, 3)}
