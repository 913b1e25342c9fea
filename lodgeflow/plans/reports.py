"""Reports over the merged bookings table.

All reports are declarative aggregations: a filter, a partially aggregated
``groupBy`` (so a hot month or segment is collapsed map-side before the
shuffle), and, where a ranking is needed, a window over the already aggregated
rows. Windows without a partition key only ever see one row per year-month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.columns import fold_text, month_name, period_label, text_period_key
from lodgeflow.schema import CANCELED, MONEY_SUM, NOT_CANCELED

YEAR, MONTH, SEGMENT = "arrival_year", "arrival_month", "market_segment_type"


# ---------------------------------------------------------------- predicates

def is_not_canceled() -> Column:
    """Status is exactly the text '0' ('00' or '0.0' are not)."""
    return F.col("booking_status") == F.lit(NOT_CANCELED)


def is_canceled() -> Column:
    return F.col("booking_status") == F.lit(CANCELED)


def has_positive_price() -> Column:
    return F.col("price") > 0


def has_segment() -> Column:
    return F.col(SEGMENT).isNotNull() & (F.col(SEGMENT) != "")


def filter_not_canceled(bookings: DataFrame) -> DataFrame:
    return bookings.filter(is_not_canceled())


def filter_positive_price(bookings: DataFrame) -> DataFrame:
    return bookings.filter(has_positive_price())


def revenue_rows(bookings: DataFrame) -> DataFrame:
    """Rows that earn revenue: not canceled and priced above zero."""
    return bookings.filter(is_not_canceled() & has_positive_price())


def revenue_by(bookings: DataFrame, *keys: str | Column) -> DataFrame:
    """Revenue and priced bookings per ``keys`` over non-canceled rows priced above zero.

    The same as grouping ``revenue_rows``, but the positive-price test sits in
    the aggregate instead of a filter: a filter on ``price`` is pushed below
    the projection that computes the price and so prices every row twice,
    while the status filter alone is cheap and reaches the scan. Groups
    without a priced row are dropped, exactly as if the rows had been filtered.
    """
    priced = has_positive_price()
    return (bookings.filter(is_not_canceled()).groupBy(*keys)
            .agg(F.sum(F.when(priced, F.col("price"))).cast(MONEY_SUM).alias("revenue"),
                 F.count_if(priced).alias("bookings"))
            .filter(F.col("bookings") > 0))


def _rate(num: str, den: str) -> Column:
    return (F.col(num).cast("double") / F.col(den).cast("double")).alias("cancel_rate")


# ---------------------------------------------------------------- revenue

def monthly_revenue(bookings: DataFrame) -> DataFrame:
    """Revenue and priced bookings per arrival year and month."""
    return revenue_by(bookings, YEAR, MONTH)


def revenue_report(bookings: DataFrame) -> DataFrame:
    """Year-months ranked by revenue, highest first.

    Equal revenues keep the text order of 'year-month number', so '2017-10'
    ranks before '2017-2'.
    """
    return rank_revenue(monthly_revenue(bookings))


def rank_revenue(monthly: DataFrame) -> DataFrame:
    """Rank per-month revenue rows (year, month, revenue) into the revenue report."""
    w = Window.orderBy(F.desc("revenue"), text_period_key(YEAR, MONTH))
    return monthly.select(F.row_number().over(w).cast("int").alias("revenue_rank"),
                          period_label(YEAR, MONTH).alias("period"),
                          "revenue")


def revenue_by_year(bookings: DataFrame) -> DataFrame:
    return revenue_by(bookings, YEAR)


def revenue_rank_within_year(bookings: DataFrame) -> DataFrame:
    """Months of each year ranked by revenue; ties go to the smaller month."""
    w = Window.partitionBy(YEAR).orderBy(F.desc("revenue"), MONTH)
    return (monthly_revenue(bookings)
            .select(YEAR, MONTH, "revenue", F.row_number().over(w).cast("int").alias("rank_in_year")))


def revenue_month_over_month(bookings: DataFrame) -> DataFrame:
    """Each month's revenue beside the previous calendar month's, and the change."""
    idx = F.col(YEAR) * 12 + F.col(MONTH) - 1
    w = Window.orderBy("month_index")
    m = monthly_revenue(bookings).withColumn("month_index", idx)
    prev = F.when(F.lag("month_index").over(w) == F.col("month_index") - 1, F.lag("revenue").over(w))
    return (m.select(YEAR, MONTH, "revenue", prev.alias("prev_revenue"))
            .withColumn("change", F.col("revenue") - F.col("prev_revenue")))


def cumulative_revenue_by_year(bookings: DataFrame) -> DataFrame:
    """Year-to-date revenue at each month of each year."""
    w = Window.partitionBy(YEAR).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly_revenue(bookings)
            .select(YEAR, MONTH, "revenue", F.sum("revenue").over(w).cast(MONEY_SUM).alias("ytd_revenue")))


def months_without_revenue(bookings: DataFrame) -> DataFrame:
    """Year-months with non-canceled bookings, none of them priced above zero."""
    return (filter_not_canceled(bookings)
            .groupBy(YEAR, MONTH)
            .agg(F.count(F.lit(1)).alias("bookings"), F.max(has_positive_price().cast("int")).alias("_priced"))
            .filter(F.col("_priced") == 0)
            .select(YEAR, MONTH, period_label(YEAR, MONTH).alias("period"), "bookings"))


def revenue_by_month_and_segment(bookings: DataFrame) -> DataFrame:
    return revenue_by(bookings, YEAR, MONTH, SEGMENT)


def revenue_by_country(bookings: DataFrame) -> DataFrame:
    return revenue_by(bookings, "country")


def segment_revenue_share_by_year(bookings: DataFrame) -> DataFrame:
    """Each segment's share of its year's revenue."""
    w = Window.partitionBy(YEAR)
    return (revenue_by(bookings, YEAR, SEGMENT).select(YEAR, SEGMENT, "revenue")
            .withColumn("share", F.col("revenue").cast("double") / F.sum("revenue").over(w).cast("double")))


def top_segment_by_revenue_per_month(bookings: DataFrame) -> DataFrame:
    """Segment with the most revenue per calendar month, years pooled; ties to the smaller name."""
    agg = revenue_by(bookings.filter(has_segment()), MONTH, SEGMENT).select(MONTH, SEGMENT, "revenue")
    return top_one(agg, [MONTH], [F.desc("revenue"), F.col(SEGMENT)]).select(MONTH, SEGMENT, "revenue")


def average_nightly_rate_by_month(bookings: DataFrame) -> DataFrame:
    """Revenue per occupied night for each year-month."""
    nights = F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")
    priced = has_positive_price()
    return (bookings.filter(is_not_canceled()).groupBy(YEAR, MONTH)
            .agg(F.sum(F.when(priced, F.col("price"))).cast(MONEY_SUM).alias("revenue"),
                 F.sum(F.when(priced, nights)).alias("nights"), F.count_if(priced).alias("_priced"))
            .filter(F.col("_priced") > 0).drop("_priced")
            .withColumn("adr", F.col("revenue").cast("double") / F.col("nights")))


def weekend_share_by_month(bookings: DataFrame) -> DataFrame:
    """Share of occupied nights that are weekend nights, per year-month."""
    we, wk = F.col("stays_in_weekend_nights"), F.col("stays_in_week_nights")
    kept = bookings.filter(is_not_canceled() & (we >= 0) & (wk >= 0) & ((we + wk) > 0))
    return (kept.groupBy(YEAR, MONTH)
            .agg(F.sum(we).alias("weekend_nights"), F.sum(we + wk).alias("total_nights"))
            .withColumn("weekend_share", F.col("weekend_nights") / F.col("total_nights")))


def price_class_counts_by_month(bookings: DataFrame) -> DataFrame:
    """Bookings per year-month split into positive, zero, -1 and other negative prices."""
    p = F.col("price")
    return (bookings.groupBy(YEAR, MONTH)
            .agg(F.count_if(p > 0).alias("positive"),
                 F.count_if(p == 0).alias("zero"),
                 F.count_if(p == -1).alias("minus_one"),
                 F.count_if((p < 0) & (p != -1)).alias("other_negative")))


# ---------------------------------------------------------------- cancellations and stays

def cancellation_rate_by_month(bookings: DataFrame) -> DataFrame:
    return (bookings.groupBy(YEAR, MONTH)
            .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(is_canceled()).alias("canceled"))
            .select(YEAR, MONTH, "bookings", "canceled", _rate("canceled", "bookings")))


def cancellation_rate_by_segment(bookings: DataFrame) -> DataFrame:
    return (bookings.groupBy(SEGMENT)
            .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(is_canceled()).alias("canceled"))
            .select(SEGMENT, "bookings", "canceled", _rate("canceled", "bookings")))


def stay_length_distribution(bookings: DataFrame) -> DataFrame:
    """Bookings per total stay length, over rows with no negative night count."""
    we, wk = F.col("stays_in_weekend_nights"), F.col("stays_in_week_nights")
    return (bookings.filter((we >= 0) & (wk >= 0))
            .groupBy((we + wk).cast("bigint").alias("total_nights"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(is_not_canceled()).alias("not_canceled")))


# ---------------------------------------------------------------- segments

def top_one(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """First row of each group by ``order``; planned as a window group limit."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def segment_counts(bookings: DataFrame) -> DataFrame:
    """Non-canceled bookings per calendar month (years pooled) and exact segment text."""
    return (bookings.filter(is_not_canceled() & has_segment())
            .groupBy(MONTH, SEGMENT).agg(F.count(F.lit(1)).alias("bookings")))


def segment_ranking_per_month(bookings: DataFrame) -> DataFrame:
    """Every segment ranked within its month: most bookings first, ties by byte order of the name."""
    w = Window.partitionBy(MONTH).orderBy(F.desc("bookings"), F.col(SEGMENT))
    return segment_counts(bookings).withColumn("segment_rank", F.row_number().over(w).cast("int"))


def segment_report(bookings: DataFrame) -> DataFrame:
    """The most booked segment of each calendar month, January first."""
    return top_segments(segment_counts(bookings))


def top_segments(counts: DataFrame) -> DataFrame:
    """From (month, segment, bookings) counts, each month's leader; ties to the smaller name."""
    top = top_one(counts, [MONTH], [F.desc("bookings"), F.col(SEGMENT)])
    return top.select(MONTH, month_name(MONTH).alias("month_name"), SEGMENT)


def top_segment_per_year_month(bookings: DataFrame) -> DataFrame:
    """The most booked segment of each arrival year and month, years kept apart."""
    counts = (bookings.filter(is_not_canceled() & has_segment())
              .groupBy(YEAR, MONTH, SEGMENT).agg(F.count(F.lit(1)).alias("bookings")))
    return top_one(counts, [YEAR, MONTH], [F.desc("bookings"), F.col(SEGMENT)])


def folded_segment_report(bookings: DataFrame) -> DataFrame:
    """Segment report after folding case and edge spaces of segment names."""
    folded = fold_text(SEGMENT)
    counts = (bookings.filter(is_not_canceled())
              .select(MONTH, folded.alias("segment_folded"))
              .filter(F.col("segment_folded").isNotNull() & (F.col("segment_folded") != ""))
              .groupBy(MONTH, "segment_folded").agg(F.count(F.lit(1)).alias("bookings")))
    top = top_one(counts, [MONTH], [F.desc("bookings"), F.col("segment_folded")])
    return top.select(MONTH, month_name(MONTH).alias("month_name"), "segment_folded", "bookings")
