"""The whole batch run: raw feeds in, merged bookings and both reports out.

The merged table is written once as CSV. Both reports are then computed from
one scan of it: a single aggregation by year, month and segment keeps what
either report needs (revenue and priced rows, and non-canceled counts), and
only that small table is cached. Nothing proportional to the bookings is ever
held in memory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.tables import union_by_name
from lodgeflow.plans.feeds import merge_bookings, write_merged
from lodgeflow.plans.reports import (
    MONTH,
    SEGMENT,
    YEAR,
    has_positive_price,
    has_segment,
    is_not_canceled,
    rank_revenue,
    top_segments,
)
from lodgeflow.schema import MONEY_SUM
from lodgeflow.sources.csv_files import read_bookings_csv, read_bookings_positional, read_report, write_csv, write_report
from lodgeflow.sources.paths import path_exists

log = logging.getLogger(__name__)

PRICE_REPORT = "Price"
SEGMENT_REPORT = "MarketSegment"


def report_inputs(bookings: DataFrame) -> DataFrame:
    """Per year, month and segment: revenue of priced non-canceled rows and non-canceled counts.

    Rows neither report uses are dropped before the aggregation.
    """
    priced = is_not_canceled() & has_positive_price()
    counted = is_not_canceled() & has_segment()
    return (bookings.filter(priced | counted)
            .groupBy(YEAR, MONTH, SEGMENT)
            .agg(F.sum(F.when(priced, F.col("price"))).cast(MONEY_SUM).alias("revenue"),
                 F.count_if(priced).alias("priced_rows"),
                 F.count_if(counted).alias("segment_rows")))


def reports_from_inputs(inputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The revenue report and the segment report from ``report_inputs``."""
    monthly = (inputs.filter(F.col("priced_rows") > 0).groupBy(YEAR, MONTH)
               .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    counts = (inputs.filter(F.col("segment_rows") > 0).groupBy(MONTH, SEGMENT)
              .agg(F.sum("segment_rows").alias("bookings")))
    return rank_revenue(monthly), top_segments(counts)


def run_merge_and_reports(spark: SparkSession, hotel: DataFrame, reservations: DataFrame,
                          output_prefix: str, merged_path: str) -> DataFrame:
    """Merge the feeds, write the merged CSV, write both reports; return the report lines.

    Report files go to ``output_prefix + 'Price'`` and
    ``output_prefix + 'MarketSegment'`` (the prefix is extended as text, so a
    trailing slash makes them folders inside it). The run stops before writing
    anything if either report already exists.
    """
    check_outputs(spark, output_prefix)
    bookings = merge_bookings(hotel, reservations)
    log.info("merged bookings columns: %s", ", ".join(bookings.columns))
    write_merged(bookings, lambda df: write_csv(df, merged_path))
    return write_reports(spark, read_bookings_csv(spark, merged_path), output_prefix)


def report_merged_files(spark: SparkSession, merged_path: str, output_prefix: str) -> DataFrame:
    """Write both reports from a merged CSV file, or a folder of them; return the report lines.

    Cells are read by position, whatever the headers say.
    """
    check_outputs(spark, output_prefix)
    return write_reports(spark, read_bookings_positional(spark, merged_path), output_prefix)


def check_outputs(spark: SparkSession, output_prefix: str) -> None:
    for path in (output_prefix + PRICE_REPORT, output_prefix + SEGMENT_REPORT):
        if path_exists(spark, path):
            raise FileExistsError(f"report output already exists: {path}")


def write_reports(spark: SparkSession, bookings: DataFrame, output_prefix: str) -> DataFrame:
    """Write the revenue and the segment report of ``bookings``; return their lines."""
    price_path, segment_path = output_prefix + PRICE_REPORT, output_prefix + SEGMENT_REPORT
    inputs = report_inputs(bookings).cache()
    revenue, segments = reports_from_inputs(inputs)
    write_report(revenue, price_path, order=["revenue_rank"], fields=["period", "revenue"])
    write_report(segments, segment_path, order=[MONTH], fields=["month_name", SEGMENT])
    inputs.unpersist()

    return union_by_name([
        read_report(spark, price_path).select(F.lit(PRICE_REPORT).alias("report"), "*"),
        read_report(spark, segment_path).select(F.lit(SEGMENT_REPORT).alias("report"), "*"),
    ])
