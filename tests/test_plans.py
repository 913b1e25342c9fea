"""Plan shape and properties of the merge and the two reports.

The merge is scan -> project -> union with no shuffle, whether it reads the
Parquet tables or CSV files; no Python function runs in the merge or the
reports; filters and column pruning reach the scan. Results do not depend on
row order or partitioning, the union keeps every row, and the revenue report
adds up to the kept prices.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from booking_data import data_dir
from lodgeflow import jobs
from lodgeflow.plans import reports as R
from lodgeflow.plans.feeds import merge_bookings
from lodgeflow.schema import HOTEL_FEED_COLUMNS, RESERVATION_FEED_COLUMNS
from lodgeflow.session import new_work_dir
from lodgeflow.sources import csv_files
from lodgeflow.sources.tables import read_hotel, read_reservations

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_merge_has_no_shuffle_or_python(spark, capsys):
    plan = _plan(jobs.load_bookings(spark, data_dir("sf0.001")), capsys)
    assert "Exchange" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_merge_from_csv_has_no_shuffle(spark, capsys):
    folder = new_work_dir(spark, "test-plan-csv")
    csv_files.write_csv(read_hotel(spark, data_dir("odd")).select(*HOTEL_FEED_COLUMNS), f"{folder}/hotel")
    csv_files.write_csv(read_reservations(spark, data_dir("odd")).select(*RESERVATION_FEED_COLUMNS),
                        f"{folder}/reservations")
    merged = merge_bookings(csv_files.read_feed_csv(spark, f"{folder}/hotel"),
                            csv_files.read_feed_csv(spark, f"{folder}/reservations"))
    assert "Exchange" not in _plan(merged, capsys)
    assert merged.count() == (read_hotel(spark, data_dir("odd")).count()
                              + read_reservations(spark, data_dir("odd")).count())


def test_reports_prune_columns_push_filters_and_stay_in_the_jvm(spark, capsys):
    bookings = jobs.load_bookings(spark, data_dir("sf0.001"))
    for report in (R.revenue_report(bookings), R.segment_report(bookings)):
        report.collect()  # the final adaptive plan shows the code-generated stages
        plan = _plan(report, capsys)
        assert not any(n in plan for n in PYTHON_NODES)
        schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
        assert schemas and all("email" not in s and "hotel:" not in s and "lead_time" not in s for s in schemas)
        assert "EqualTo(booking_status,0)" in plan
        assert "[codegen id" in plan


def _shuffled(df, n: int, seed: int):
    return df.orderBy(F.rand(seed)).repartition(n)


def test_results_do_not_depend_on_order_or_partitioning(spark):
    hotel, reservations = read_hotel(spark, data_dir("odd")), read_reservations(spark, data_dir("odd"))
    base = merge_bookings(hotel, reservations)
    expected_revenue = R.revenue_report(base).collect()
    expected_segments = R.segment_report(base).orderBy(R.MONTH).collect()
    for n, seed in ((1, 3), (7, 5)):
        other = merge_bookings(_shuffled(hotel, n, seed), _shuffled(reservations, n, seed + 1))
        assert R.revenue_report(other).orderBy("revenue_rank").collect() == expected_revenue
        assert R.segment_report(other).orderBy(R.MONTH).collect() == expected_segments


def test_union_counts_add_up_and_revenue_sums_to_kept_prices(spark):
    for name in ("odd", "sf0.001"):
        hotel, reservations = read_hotel(spark, data_dir(name)), read_reservations(spark, data_dir(name))
        bookings = merge_bookings(hotel, reservations)
        assert bookings.count() == hotel.count() + reservations.count()
        kept = R.revenue_rows(bookings).agg(F.sum("price")).first()[0] or Decimal(0)
        reported = R.revenue_report(bookings).agg(F.sum("revenue")).first()[0] or Decimal(0)
        assert kept == reported


def test_revenue_groups_without_priced_rows_are_left_out(spark):
    # made-up bookings for the test: May has only free, -1 priced or canceled rows
    rows = [("0", 2024, 4, 1.0, 2.0, "Online", None, Decimal("300.00")),
            ("0", 2024, 4, 1.0, 1.0, "Online", None, Decimal("0.00")),
            ("0", 2024, 5, 0.0, 2.0, "Direct", None, Decimal("0.00")),
            ("0", 2024, 5, -1.0, 2.0, "Direct", None, Decimal("-1.00")),
            ("1", 2024, 5, 1.0, 2.0, "Direct", None, Decimal("120.00")),
            ("0", 2024, 6, 1.0, 0.0, None, None, Decimal("0.01"))]
    bookings = spark.createDataFrame(rows, "booking_status string, arrival_year int, arrival_month int, "
                                           "stays_in_weekend_nights double, stays_in_week_nights double, "
                                           "market_segment_type string, country string, price decimal(18,2)")
    got = {(r.arrival_month, r.revenue, r.bookings) for r in R.monthly_revenue(bookings).collect()}
    assert got == {(4, Decimal("300.00"), 1), (6, Decimal("0.01"), 1)}
    by_filter = {(r.arrival_month, r.revenue, r.bookings) for r in
                 R.revenue_rows(bookings).groupBy(R.MONTH).agg(F.sum("price").alias("revenue"),
                                                               F.count(F.lit(1)).alias("bookings")).collect()}
    assert got == by_filter


def test_revenue_report_prices_each_row_once(spark, capsys):
    """Cent rounding appears once per feed: no price filter copied below the pricing projection."""
    plan = _plan(R.revenue_report(jobs.load_bookings(spark, data_dir("sf0.001"))), capsys)
    assert plan.count("format_number(") == 2
