"""Runnable jobs: each takes a Spark session and the folder holding the feed
tables, and returns the job's result as a lazy DataFrame.

The heavy lifting lives in ``lodgeflow.plans``; a job only loads its tables and
wires the plan functions together, so the same plans can be applied to any
DataFrame with the feed columns (a test fixture, a stream micro-batch, a CSV
read).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import dedup
from lodgeflow.operators.tables import derive_columns as derive
from lodgeflow.operators.tables import prune_columns as prune
from lodgeflow.operators.tables import recode_columns as recode
from lodgeflow.operators.tables import union_by_name
from lodgeflow.plans import feed_reports as FR
from lodgeflow.plans import reports as R
from lodgeflow.plans.feeds import merge_bookings as merge_feeds
from lodgeflow.plans.feeds import negative_nights, normalize_hotel_bookings as normalize_hotel
from lodgeflow.plans.feeds import normalize_reservations as normalize_reservation_feed
from lodgeflow.plans import (cancellations, drop_merge, estimates, full_run, going_rates, guest_privacy, models, month_table,
                             revenue_totals, shared_guests, stay_reports)
from lodgeflow.sources import csv_files
from lodgeflow.functions.columns import (cancel_flag, month_name, month_number, parse_double, parse_int,
                                         period_label, round_cents)
from lodgeflow.plans.feeds import stay_price_from_row, write_merged
from lodgeflow.schema import HOTEL_DROPPED, LANDING_COLUMNS, MONEY_SUM
from lodgeflow.session import ensure_checkpoint_dir, new_work_dir, write_work_table
from lodgeflow.sources.paths import path_exists
from lodgeflow.sources import drops as drops_src
from lodgeflow.sources.tables import HOTEL, RESERVATIONS, read_drops, read_hotel, read_reservations

log = logging.getLogger(__name__)


def load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bookings table built from the two feed tables in ``data_dir``."""
    return merge_feeds(read_hotel(spark, data_dir), read_reservations(spark, data_dir))


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_hotel(spark, data_dir), read_reservations(spark, data_dir)


# ---------------------------------------------------------------- normalize and merge

def merge_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds normalized, priced, and appended by name into the bookings table, which is written."""
    path = new_work_dir(spark, "bookings")
    write_merged(load_bookings(spark, data_dir), lambda df: df.write.parquet(path))
    return spark.read.parquet(path)


def normalize_hotel_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel feed as bookings rows, written as a table."""
    return write_work_table(normalize_hotel(read_hotel(spark, data_dir)), "hotel-bookings")


def normalize_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reservation feed as bookings rows, written as a table."""
    return write_work_table(normalize_reservation_feed(read_reservations(spark, data_dir)), "reservation-bookings")


def raw_feeds_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw feeds appended by exact column name, every column and row kept."""
    return union_by_name(_feeds(spark, data_dir))


def negative_nights_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with a negative night count; the merge itself warns of their number."""
    return negative_nights(load_bookings(spark, data_dir))


# ---------------------------------------------------------------- bookings reports

def revenue_report(spark: SparkSession, data_dir: str, output_prefix: str | None = None) -> DataFrame:
    """Year-months ranked by revenue, written to ``output_prefix + 'Price'`` and read back.

    The report file is headerless, tab-separated and in rank order; the job
    fails if it exists. Without a prefix, a fresh work folder is used.
    """
    prefix = output_prefix if output_prefix is not None else new_work_dir(spark, "reports") + "/"
    path = prefix + full_run.PRICE_REPORT
    if path_exists(spark, path):
        raise FileExistsError(f"report output already exists: {path}")
    csv_files.write_report(R.revenue_report(load_bookings(spark, data_dir)), path,
                           order=["revenue_rank"], fields=["period", "revenue"])
    return csv_files.read_report(spark, path).select(
        F.col("line_no").alias("revenue_rank"), F.col("key").alias("period"),
        F.col("value").cast(MONEY_SUM).alias("revenue"))


def segment_report(spark: SparkSession, data_dir: str, output_prefix: str | None = None) -> DataFrame:
    """Each calendar month's top segment, written to ``output_prefix + 'MarketSegment'`` and read back."""
    prefix = output_prefix if output_prefix is not None else new_work_dir(spark, "reports") + "/"
    path = prefix + full_run.SEGMENT_REPORT
    if path_exists(spark, path):
        raise FileExistsError(f"report output already exists: {path}")
    csv_files.write_report(R.segment_report(load_bookings(spark, data_dir)), path,
                           order=["arrival_month"], fields=["month_name", "market_segment_type"])
    return csv_files.read_report(spark, path).select(
        month_number("key").alias("arrival_month"), F.col("key").alias("month_name"),
        F.col("value").alias("market_segment_type"))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_counts(load_bookings(spark, data_dir))


def segment_ranking_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_ranking_per_month(load_bookings(spark, data_dir))


def top_segment_per_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_segment_per_year_month(load_bookings(spark, data_dir))


def folded_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.folded_segment_report(load_bookings(spark, data_dir))


def top_segment_by_revenue_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_segment_by_revenue_per_month(load_bookings(spark, data_dir))


def months_without_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.months_without_revenue(load_bookings(spark, data_dir))


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_by_year(load_bookings(spark, data_dir))


def revenue_rank_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_rank_within_year(load_bookings(spark, data_dir))


def revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_month_over_month(load_bookings(spark, data_dir))


def cumulative_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cumulative_revenue_by_year(load_bookings(spark, data_dir))


def revenue_by_month_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_by_month_and_segment(load_bookings(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_by_country(load_bookings(spark, data_dir))


def segment_revenue_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_revenue_share_by_year(load_bookings(spark, data_dir))


def average_nightly_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.average_nightly_rate_by_month(load_bookings(spark, data_dir))


def weekend_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekend_share_by_month(load_bookings(spark, data_dir))


def price_class_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_class_counts_by_month(load_bookings(spark, data_dir))


def cancellation_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cancellation_rate_by_month(load_bookings(spark, data_dir))


def cancellation_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cancellation_rate_by_segment(load_bookings(spark, data_dir))


def stay_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stay_length_distribution(load_bookings(spark, data_dir))


# ---------------------------------------------------------------- raw feed reports

def top_countries_by_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.top_countries_by_bookings(read_hotel(spark, data_dir))


def top_guests_by_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.top_guests_by_bookings(read_hotel(spark, data_dir))


def repeat_guest_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.repeat_guest_share(read_hotel(spark, data_dir))


def revenue_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.revenue_by_hotel(read_hotel(spark, data_dir))


def weekly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.weekly_arrivals(read_hotel(spark, data_dir))


def cancellation_by_lead_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.cancellation_by_lead_time_band(*_feeds(spark, data_dir))


def revenue_by_lead_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """What bookings made early or late are worth: revenue per lead time band."""
    return FR.revenue_by_lead_time_band(*_feeds(spark, data_dir))


def cancellation_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which guest countries cancel most: hotel bookings and cancellations per country."""
    return FR.cancellation_rate_by_country(read_hotel(spark, data_dir))


def guest_rebooking_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival year, returning hotel guests' rebookings and the days since their previous arrival."""
    return FR.guest_rebooking_gap(read_hotel(spark, data_dir))


def revenue_by_landing_delay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per feed by how many days after the arrival month ended the rows landed."""
    return FR.revenue_by_landing_delay_band(*_feeds(spark, data_dir))


def segment_mix_by_lead_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each folded segment within each lead time band, both feeds, every status."""
    return FR.segment_mix_by_lead_band(*_feeds(spark, data_dir))


def correction_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reservation revenue with every delivered version against the latest version only."""
    return FR.correction_impact_report(read_reservations(spark, data_dir))


def bookings_by_feed_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.bookings_by_feed_and_month(*_feeds(spark, data_dir))


def segment_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.segment_name_variants(*_feeds(spark, data_dir))


def late_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.late_landing_audit(*_feeds(spark, data_dir))


def merge_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.merge_row_reconciliation(*_feeds(spark, data_dir))


def rate_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.rate_outlier_rows(*_feeds(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    hotel, reservations = _feeds(spark, data_dir)
    return FR.column_profile({HOTEL: hotel, RESERVATIONS: reservations})


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    hotel, reservations = _feeds(spark, data_dir)
    return FR.duplicate_row_report({HOTEL: hotel, RESERVATIONS: reservations})


# ---------------------------------------------------------------- delivered files

def feed_drop_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file parsed by its own header into text rows."""
    return drops_src.feed_drop_csv_scan(read_drops(spark, data_dir))


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return drops_src.feed_header_check(read_drops(spark, data_dir))


def drop_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, days from the latest arrival date it lists to its landing day."""
    return drops_src.drop_delivery_lag(read_drops(spark, data_dir))


def feed_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record that cannot become a booking, with its first failing check.

    The rejected records are written to a quarantine table in a fresh work
    folder and returned as read back.
    """
    out = new_work_dir(spark, "quarantine")
    drop_merge.quarantine_rows(drops_src.checked_records(read_drops(spark, data_dir))) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def drop_files_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings from the delivered files, re-deliveries skipped, bad records quarantined."""
    bookings, _ = drop_merge.merge_drop_files(spark, read_drops(spark, data_dir), new_work_dir(spark, "drops"))
    return bookings


# ---------------------------------------------------------------- files in and out

def bookings_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bookings written as CSV with a header and read back by name."""
    path = new_work_dir(spark, "bookings-csv")
    csv_files.write_csv(load_bookings(spark, data_dir), path)
    return csv_files.read_bookings_csv(spark, path)


def bookings_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bookings CSV read back by column position, ignoring its header names."""
    path = new_work_dir(spark, "bookings-csv")
    csv_files.write_csv(load_bookings(spark, data_dir), path)
    return csv_files.read_bookings_positional(spark, path)


def report_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue report written as one ordered tab-separated file, read back line by line."""
    path = new_work_dir(spark, "report") + "/Price"
    csv_files.write_report(R.revenue_report(load_bookings(spark, data_dir)), path,
                           order=["revenue_rank"], fields=["period", "revenue"])
    lines = csv_files.read_report(spark, path)
    return lines.select("line_no", F.col("key").alias("period"), F.col("value").alias("revenue_text"))


def merge_and_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run into a fresh output folder; returns both report files' lines."""
    out = new_work_dir(spark, "run")
    hotel, reservations = _feeds(spark, data_dir)
    return full_run.run_merge_and_reports(spark, hotel, reservations, out + "/", out + "/merged")


# ---------------------------------------------------------------- repeats and corrections

def reservation_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of every reservation, merged into a table keyed by Booking_ID."""
    target = new_work_dir(spark, "reservations-latest")
    dedup.upsert_latest(spark, read_reservations(spark, data_dir), target, key="Booking_ID", order_col="landed_at")
    return dedup.read_keyed_table(spark, target)


def duplicate_free_bookings(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """Bookings from the hotel feed without exact repeats and the latest version of each reservation."""
    # the latest-version pick shuffles whole rows, so only what the merge reads goes in
    used = ["Booking_ID", "landed_at", "booking_status", "arrival_year", "arrival_month",
            "stays_in_weekend_nights", "stays_in_week_nights", "market_segment_type", "avg_price_per_room"]
    return merge_feeds(dedup.drop_exact_repeats(hotel),
                       dedup.latest_per_key(reservations.select(*used), "Booking_ID", "landed_at"))


def bookings_deduplicated_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bookings after dropping exact repeats and superseded reservation versions."""
    path = new_work_dir(spark, "bookings-dedup")
    duplicate_free_bookings(*_feeds(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bookings_month_refresh(spark: SparkSession, data_dir: str,
                           since: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """A bookings table stored by arrival month, refreshed with the rows landed from ``since`` on; one row per month."""
    return month_table.refresh_since(spark, new_work_dir(spark, "bookings-by-month"), *_feeds(spark, data_dir), since)


# ---------------------------------------------------------------- rates, cancellations, subtotals and closings

def going_rate_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return going_rates.going_rate_at_booking(*_feeds(spark, data_dir))


def time_to_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.time_to_cancellation(read_reservations(spark, data_dir))


def cancellation_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.cancellation_traits(read_hotel(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue with all subtotals, written as a table."""
    return write_work_table(revenue_totals.revenue_cube(*_feeds(spark, data_dir)), "revenue-cube")


def revenue_closing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postings of all month-end closings, written as a table."""
    return write_work_table(revenue_totals.revenue_closing_ledger(*_feeds(spark, data_dir)), "ledger")


# ---------------------------------------------------------------- guests

def shared_guests_by_date_range(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2023, 6, 1),
                                last: dt.date = dt.date(2023, 8, 31)) -> DataFrame:
    """Guests that hotels share among arrivals from ``first`` to ``last``, estimated from summaries stored per hotel and date."""
    path = new_work_dir(spark, "guest-summaries")
    shared_guests.write_guest_summaries(read_hotel(spark, data_dir), path)
    return shared_guests.shared_guests(spark, path, first, last)


def hotel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_guests.hotel_recommendations(read_hotel(spark, data_dir))


def guest_address_retention(spark: SparkSession, data_dir: str,
                            limit: dt.datetime = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Write the delivered files and the hotel feed without guest addresses older than ``limit``; return the files."""
    write_work_table(guest_privacy.clean_hotel_rows(read_hotel(spark, data_dir), limit), "hotel-cleaned")
    return write_work_table(guest_privacy.clean_drops(read_drops(spark, data_dir), limit), "drops-cleaned")


# ---------------------------------------------------------------- estimates and models

def approx_distinct_guests_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_guests_by_month(read_hotel(spark, data_dir))


def approx_rate_quantiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_rate_quantiles_by_segment(*_feeds(spark, data_dir))


def approx_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_countries(read_hotel(spark, data_dir))


def sampled_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.sampled_monthly_revenue(load_bookings(spark, data_dir))


def stay_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay profiles found by k-means over both feeds."""
    return models.stay_profile_clusters(*_feeds(spark, data_dir))


def monthly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's non-canceled bookings per month from all past arrivals."""
    return models.monthly_demand_forecast(load_bookings(spark, data_dir))


def cancellation_classifier(spark: SparkSession, data_dir: str, train_through: int = 2023,
                            score_year: int = 2024) -> DataFrame:
    """Cancellation probability for each reservation arriving in ``score_year``.

    The model learns from the latest version of each reservation arriving in
    ``train_through`` or earlier, is saved to a fresh work folder, and is
    loaded back from there to score; labels of scored rows are never read.
    """
    ensure_checkpoint_dir(spark)
    # fitting passes over the rows several times (indexing, then each optimizer
    # step) and scoring once more; the de-duplicated features are written once
    # to the shared checkpoint folder instead of re-running the shuffle each time
    rows = models.reservation_features(
        dedup.latest_per_key(read_reservations(spark, data_dir), "Booking_ID", "landed_at")).checkpoint(eager=True)
    model_path = new_work_dir(spark, "cancel-model")
    models.fit_cancellation_model(rows.filter(F.col("arrival_year") <= train_through)).write().save(model_path)
    scored = rows.filter(F.col("arrival_year") == score_year).drop("label")
    return models.score_cancellations(PipelineModel.load(model_path), scored)


# ---------------------------------------------------------------- caller-defined reshaping

def mutate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reshaping step applied to both feeds with functions a caller might pass, and the results appended by name.

    The hotel feed gets month numbers, trimmed segments, the stay price and the guest's mail
    domain; the reservation feed gets a status flag, trimmed segments and the price. Columns
    that the caller does not want are pruned.
    """
    from lodgeflow.operators.tables import mutate_table as mutate

    hotel, reservations = _feeds(spark, data_dir)
    return union_by_name([
        mutate(hotel, changes={"arrival_month": month_number, "market_segment_type": F.trim},
               merges={"price": stay_price_from_row, "guest_domain": lambda row: mail_domain(row["email"])},
               prune=["hotel", "email", "avg_price_per_room", "arrival_date_week_number", "source_file"]),
        mutate(reservations, changes={"arrival_month": lambda c: parse_int(c, "arrival_month"), "market_segment_type": F.trim, "booking_status": cancel_flag},
               merges={"price": stay_price_from_row}, prune=["avg_price_per_room", "source_file"]),
    ])


def mail_domain(email: F.Column) -> F.Column:
    """The part of an address after its last '@', lower-cased; null when there is none."""
    return F.when(email.contains("@"), F.lower(F.substring_index(email, "@", -1)))


# ---------------------------------------------------------------- guests, nights and versions over time

def returning_guest_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_reports.returning_guest_cancellation_rate(read_hotel(spark, data_dir))


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_reports.nightly_occupancy(read_hotel(spark, data_dir))


def on_the_books_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_reports.on_the_books_by_month_end(read_reservations(spark, data_dir))


def reservation_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all reservation versions, written as a table."""
    return write_work_table(stay_reports.reservation_version_history(read_reservations(spark, data_dir)), "history")


def revenue_at_risk_by_month(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Open revenue of ``year`` weighted by cancellation scores learned from the years before."""
    scores = cancellation_classifier(spark, data_dir, train_through=year - 1, score_year=year)
    return stay_reports.revenue_at_risk_by_month(read_reservations(spark, data_dir), scores, year)


# ---------------------------------------------------------------- single operators over whole tables
#
# Each building block of the merge and the two reports, run on its own over the
# whole feed tables or the whole merged table, so every step can be checked and
# timed apart from the jobs it is part of.

def recode_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel feed with its month names recoded to numbers in place; every other column unchanged."""
    return recode(read_hotel(spark, data_dir), {"arrival_month": month_number})


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel feed with the stay price appended, computed from the row's own text cells."""
    return derive(read_hotel(spark, data_dir), {"price": stay_price_from_row})


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel feed without the columns the merge drops; the rest keep their order."""
    return prune(read_hotel(spark, data_dir), HOTEL_DROPPED + LANDING_COLUMNS)


def filter_not_canceled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bookings whose status is exactly '0'."""
    return R.filter_not_canceled(load_bookings(spark, data_dir))


def filter_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bookings priced above zero (free, -1 and other negative prices left out)."""
    return R.filter_positive_price(load_bookings(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and priced non-canceled bookings per arrival year and month, unranked."""
    return R.monthly_revenue(load_bookings(spark, data_dir))


def top_segment_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar month's most booked segment with its count, years pooled; ties to the smaller name."""
    counts = R.segment_counts(load_bookings(spark, data_dir))
    return R.top_one(counts, [R.MONTH], [F.desc("bookings"), F.col(R.SEGMENT)])


def revenue_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every year-month ranked by revenue, as a table rather than a report file."""
    return R.revenue_report(load_bookings(spark, data_dir)).orderBy("revenue_rank")


def calendar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's top segment in calendar order, January first, as a table rather than a report file."""
    return R.segment_report(load_bookings(spark, data_dir)).orderBy(R.MONTH)


def month_number_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel feed row's month name beside its number."""
    return read_hotel(spark, data_dir).select(
        "arrival_month", month_number(F.col("arrival_month")).alias("month_number"))


def month_name_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking's month number beside its English name."""
    return load_bookings(spark, data_dir).select(R.MONTH, month_name(F.col(R.MONTH)).alias("month_name"))


def cancel_flag_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reservation's status text beside the bookings flag it becomes."""
    return read_reservations(spark, data_dir).select(
        "Booking_ID", "booking_status", cancel_flag(F.col("booking_status")).alias("cancel_flag"))


def parse_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number cells the merge reads, parsed strictly, for every row of both feeds.

    Year as a whole number; night counts and rate as finite doubles. Text that
    is not such a number stops the job with a message naming the column.
    """
    def parsed(df: DataFrame, feed: str) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"),
            parse_int(F.col("arrival_year"), "arrival_year").alias("arrival_year"),
            *[parse_double(F.col(c), c).alias(c)
              for c in ("stays_in_weekend_nights", "stays_in_week_nights", "avg_price_per_room")])
    hotel, reservations = _feeds(spark, data_dir)
    return parsed(hotel, "hotel").unionByName(parsed(reservations, "reservations"))


NIGHTS_AND_RATE = ["stays_in_weekend_nights", "stays_in_week_nights", "avg_price_per_room"]


def _stay_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = union_by_name([
        read_hotel(spark, data_dir).select(F.lit("hotel").alias("feed"), *NIGHTS_AND_RATE),
        read_reservations(spark, data_dir).select(F.lit("reservations").alias("feed"), *NIGHTS_AND_RATE),
    ])
    row = {c: F.col(c) for c in NIGHTS_AND_RATE}
    return rows.select("feed", *NIGHTS_AND_RATE, stay_price_from_row(row).alias("price"),
                       (parse_double(F.col("avg_price_per_room"), "avg_price_per_room")
                        * (parse_double(F.col("stays_in_week_nights"), "stays_in_week_nights")
                           + parse_double(F.col("stays_in_weekend_nights"), "stays_in_weekend_nights")))
                       .alias("amount"))


def round_cents_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate times nights for every feed row, unrounded and rounded to cents half-even."""
    amounts = _stay_amounts(spark, data_dir)
    return amounts.select("feed", "amount", round_cents(F.col("amount")).alias("cents"))


def stay_price_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row's night counts and rate text beside its stay price (-1 for negative nights)."""
    return _stay_amounts(spark, data_dir).drop("amount")


def period_label_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking's year and month beside its period label, such as '2016-July'."""
    return load_bookings(spark, data_dir).select(
        R.YEAR, R.MONTH, period_label(F.col(R.YEAR), F.col(R.MONTH)).alias("period"))
