"""Reports over the raw feed tables, before or beside the merge.

These read the feeds as delivered (every cell text) and either profile them or
count them by keys the merged table no longer carries: hotel name, guest
address, lead time, week number and landing time. Every count is a partially
aggregated ``groupBy``; hot keys (the shared agency address, the dominant
segment) are collapsed map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.columns import INTEGER_TEXT, arrival_date, fold_text, parse_double, parse_int
from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.operators.tables import union_by_name
from lodgeflow.plans.feeds import bookings_with_feed, normalize_hotel_bookings, normalize_reservations
from lodgeflow.plans.reports import MONTH, SEGMENT, YEAR, is_not_canceled, revenue_by
from lodgeflow.schema import MONEY_SUM
from lodgeflow.session import write_work_table

HOTEL_FEED, RESERVATION_FEED = "hotel", "reservations"


def _count() -> Column:
    return F.count(F.lit(1))


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str) -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank.

    Planned as a per-partition top-k merged on one task (TakeOrderedAndProject),
    so only ``k`` rows per partition ever move.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- guests and countries

def top_countries_by_bookings(hotel: DataFrame, k: int = 10) -> DataFrame:
    counts = (hotel.filter((F.col("booking_status") == "0") & F.col("country").isNotNull())
              .groupBy("country").agg(_count().alias("bookings")))
    return top_k(counts, k, [F.desc("bookings"), F.col("country")], "country_rank").select(
        "country_rank", "country", "bookings")


def top_guests_by_bookings(hotel: DataFrame, k: int = 20) -> DataFrame:
    counts = hotel.filter(F.col("email").isNotNull()).groupBy("email").agg(_count().alias("bookings"))
    return top_k(counts, k, [F.desc("bookings"), F.col("email")], "guest_rank").select(
        "guest_rank", "email", "bookings")


def repeat_guest_share(hotel: DataFrame) -> DataFrame:
    """Per arrival year: guests, repeat guests, and the share of bookings made by repeat guests."""
    per_guest = (hotel.filter(F.col("email").isNotNull())
                 .groupBy(parse_int("arrival_year", "arrival_year").alias(YEAR), "email")
                 .agg(_count().alias("n")))
    repeat = F.col("n") >= 2
    return (per_guest.groupBy(YEAR)
            .agg(_count().alias("guests"),
                 F.count_if(repeat).alias("repeat_guests"),
                 F.sum("n").alias("bookings"),
                 F.coalesce(F.sum(F.when(repeat, F.col("n"))), F.lit(0)).cast("bigint").alias("repeat_bookings"))
            .withColumn("repeat_share", F.col("repeat_bookings") / F.col("bookings")))


# ---------------------------------------------------------------- hotel feed only

def revenue_by_hotel(hotel: DataFrame) -> DataFrame:
    """Revenue and priced non-canceled bookings per hotel name (exact text)."""
    return revenue_by(normalize_hotel_bookings(hotel, keep=["hotel"]), "hotel")


def weekly_arrivals(hotel: DataFrame) -> DataFrame:
    """Hotel bookings per arrival year and delivered week number."""
    return (hotel.groupBy(parse_int("arrival_year", "arrival_year").alias(YEAR),
                          parse_int("arrival_date_week_number", "arrival_date_week_number").alias("week_number"))
            .agg(_count().alias("bookings"), F.count_if(F.col("booking_status") == "0").alias("not_canceled")))


# ---------------------------------------------------------------- both feeds

LEAD_BANDS = [(0, 7, "0-7"), (8, 30, "8-30"), (31, 90, "31-90"), (91, 180, "91-180"), (181, 365, "181-365")]


def lead_band(lead_time: Column) -> Column:
    """Lead time text to its band; null or non-integer text is 'unknown'."""
    days = lead_time.try_cast("decimal(38,0)")
    whole = F.coalesce(lead_time.rlike(INTEGER_TEXT), F.lit(False))
    band = F.when(~whole | lead_time.startswith("-") & ~(days == 0), F.lit("unknown"))
    for lo, hi, label in LEAD_BANDS:
        band = band.when(days <= hi, F.lit(label))
    return band.otherwise(F.lit("366+"))


def cancellation_by_lead_time_band(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    rows = union_by_name([
        hotel.select(F.col("lead_time"), (F.col("booking_status") == "1").alias("canceled")),
        reservations.select(F.col("lead_time"), (F.col("booking_status") == "Canceled").alias("canceled")),
    ])
    return (rows.groupBy(lead_band(F.col("lead_time")).alias("lead_band"))
            .agg(_count().alias("bookings"), F.count_if(F.coalesce("canceled", F.lit(False))).alias("canceled"))
            .withColumn("cancel_rate", F.col("canceled") / F.col("bookings")))


def bookings_by_feed_and_month(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    return (bookings_with_feed(hotel, reservations).groupBy("feed", YEAR, MONTH)
            .agg(_count().alias("bookings"), F.count_if(is_not_canceled()).alias("not_canceled")))


def segment_name_variants(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """Segment spellings that fold (trim, lower-case) to the same name as another spelling."""
    seg = union_by_name([hotel.select(SEGMENT), reservations.select(SEGMENT)])
    per_variant = (seg.withColumn("folded", fold_text(SEGMENT))
                   .filter(F.col("folded").isNotNull() & (F.col("folded") != ""))
                   .groupBy("folded", F.col(SEGMENT).alias("variant")).agg(_count().alias("rows")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return per_variant.withColumn("_n", spellings).filter(F.col("_n") > 1).drop("_n")


def days_landed_late() -> Column:
    """Whole days between the first instant (UTC) after the arrival month and ``landed_at``.

    0 for a row landing on the first day after its arrival month; null for a
    row that landed before its arrival month ended.
    """
    next_month = F.make_timestamp(
        F.when(F.col(MONTH) == 12, F.col(YEAR) + 1).otherwise(F.col(YEAR)),
        F.when(F.col(MONTH) == 12, F.lit(1)).otherwise(F.col(MONTH) + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late_us = F.unix_micros("landed_at") - F.unix_micros(next_month)
    return F.when(late_us >= 0, F.floor(late_us / F.lit(86_400_000_000)).cast("int"))


# Landing delay bands: (last day late included, label); earlier landings are 'on_time'.
DELAY_BANDS = [(6, "0-6"), (29, "7-29"), (89, "30-89")]


def late_landing_audit(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """Rows that landed at or after the first instant (UTC) of the month after their arrival month."""
    rows = bookings_with_feed(hotel, reservations, keep=["landed_at"])
    days_late = days_landed_late()
    return (rows.groupBy("feed", YEAR, MONTH)
            .agg(_count().alias("rows"), F.count(days_late).alias("late_rows"),
                 F.max(days_late).alias("max_days_late")))


def merge_row_reconciliation(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """Row counts of each feed beside the merged rows it produced; unequal counts fail the job."""
    inputs = union_by_name([
        hotel.select(F.lit(HOTEL_FEED).alias("feed")),
        reservations.select(F.lit(RESERVATION_FEED).alias("feed")),
    ]).groupBy("feed").agg(_count().alias("input_rows"))
    merged = bookings_with_feed(hotel, reservations)
    negative = (F.col("stays_in_weekend_nights") < 0) | (F.col("stays_in_week_nights") < 0)
    outputs = merged.groupBy("feed").agg(
        _count().alias("output_rows"),
        F.count_if(is_not_canceled()).alias("not_canceled_rows"),
        F.count_if(is_not_canceled() & (F.col("price") > 0)).alias("priced_rows"),
        F.count_if(negative).alias("negative_night_rows"))
    feeds = hotel.sparkSession.createDataFrame([(HOTEL_FEED,), (RESERVATION_FEED,)], "feed string")
    joined = feeds.join(inputs, "feed", "left").join(outputs, "feed", "left").na.fill(0)
    # the check sits inside a returned column so that it is always evaluated
    checked_input = F.when(
        F.col("input_rows") != F.col("output_rows"),
        F.raise_error(F.concat(F.lit("merge lost or added rows for feed "), F.col("feed"))),
    ).otherwise(F.col("input_rows"))
    return joined.select("feed", checked_input.alias("input_rows"),
                         "output_rows", "not_canceled_rows", "priced_rows", "negative_night_rows")


def rate_outlier_rows(hotel: DataFrame, reservations: DataFrame, factor: float = 10.0) -> DataFrame:
    """Bookings whose nightly rate exceeds ``factor`` times the lower median of their feed and segment.

    The exact lower median is found without collecting any group: rates are
    first counted per distinct value (map-side combined), and a running count
    over the distinct values of each group picks the value at position
    ceil(n/2). The medians, one row per group, are written first, so
    the planner knows their size and broadcasts them before any booking moves.
    """
    rates = union_by_name([
        hotel.select(F.lit(HOTEL_FEED).alias("feed"), SEGMENT, "avg_price_per_room", "source_file"),
        reservations.select(F.lit(RESERVATION_FEED).alias("feed"), SEGMENT, "avg_price_per_room", "source_file"),
    ]).select("feed", SEGMENT, parse_double("avg_price_per_room", "avg_price_per_room").alias("rate"), "source_file")
    medians = write_work_table(group_lower_median(rates.filter(F.col("rate") > 0), ["feed", SEGMENT], "rate"), "medians")
    m = medians.withColumnRenamed("feed", "_m_feed").withColumnRenamed(SEGMENT, "_m_segment")
    cond = (rates["feed"] == m["_m_feed"]) & rates[SEGMENT].eqNullSafe(m["_m_segment"])
    return (rates.join(m, cond, "inner")
            .filter(F.col("rate") > F.lit(factor) * F.col("group_median"))
            .select("feed", SEGMENT, "rate", "group_median", "source_file"))


def group_lower_median(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Exact lower median (position ceil(n/2) ascending) of ``value`` per group.

    With ``weight``, each row stands for that many occurrences of its value.
    """
    counts = df.groupBy(*keys, value).agg((F.sum(weight) if weight else _count()).alias("_c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = (counts.withColumn("_cum", F.sum("_c").over(running))
              .withColumn("_n", F.sum("_c").over(whole)))
    return (ranked.filter(F.col("_cum") >= F.ceil(F.col("_n") / 2))
            .groupBy(*keys).agg(F.min(value).alias("group_median")))


# ---------------------------------------------------------------- table profiles

def exact_text(name: str, kind: str) -> Column:
    """A column's values as text that differs wherever the values do; instants as microseconds, free of time zones."""
    value = F.col(f"`{name}`")
    return (F.unix_micros(value) if kind == "timestamp" else value).cast("string")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, null cells, empty texts and distinct non-null values.

    One scan per table: every row is unpivoted to (column, value) pairs, the
    pairs are counted (combined map-side, so a value repeated in a third of
    the rows is one pair per task), and each column's figures are sums over
    its pairs. No column's values are ever gathered in one place.
    """
    parts = []
    for table_name, df in tables.items():
        long = df.select(F.posexplode(F.array(*[exact_text(c, kind) for c, kind in df.dtypes])))
        long = long.select(F.element_at(F.array(*[F.lit(c) for c in df.columns]), F.col("pos") + 1)
                           .alias("column_name"), F.col("col").alias("value"))
        pairs = long.groupBy("column_name", "value").agg(_count().alias("_n"))
        value = F.col("value")
        per_column = pairs.groupBy("column_name").agg(
            F.sum("_n").alias("rows"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("_n"))), F.lit(0)).alias("null_cells"),
            F.coalesce(F.sum(F.when(value == "", F.col("_n"))), F.lit(0)).alias("empty_cells"),
            F.count_if(value.isNotNull()).alias("distinct_values"))
        # a table without rows still lists its columns, with zero counts
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        profile = names.join(per_column, "column_name", "left").na.fill(
            0, ["rows", "null_cells", "empty_cells", "distinct_values"])
        parts.append(profile.select(F.lit(table_name).alias("table_name"), "column_name", "rows",
                                    "null_cells", "empty_cells", "distinct_values"))
    return union_by_name(parts)


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: all rows, distinct rows (nulls equal, text exact) and the surplus of repeats."""
    parts = []
    for table_name, df in tables.items():
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(_count().alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                                _count().alias("distinct_rows"))
                     .select(F.lit(table_name).alias("table_name"), "row_count", "distinct_rows",
                             (F.col("row_count") - F.col("distinct_rows")).alias("surplus_rows")))
    return union_by_name(parts)


def revenue_by_lead_time_band(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """Revenue and priced non-canceled bookings per lead time band, both feeds together."""
    rows = bookings_with_feed(hotel, reservations, keep=["lead_time"])
    return (revenue_by(rows, lead_band(F.col("lead_time")).alias("lead_band"))
            .withColumn("revenue_per_booking", F.col("revenue").cast("double") / F.col("bookings")))


def cancellation_rate_by_country(hotel: DataFrame) -> DataFrame:
    """Hotel bookings, cancellations ('1') and the cancellation rate per guest country (exact text)."""
    return (hotel.groupBy("country")
            .agg(_count().alias("bookings"), F.count_if(F.col("booking_status") == "1").alias("canceled"))
            .withColumn("cancel_rate", F.col("canceled") / F.col("bookings")))


def segment_mix_by_lead_band(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """Share of each folded market segment among the bookings of each lead time band.

    Both feeds, every status. Segments are folded (edge white space trimmed,
    lower-cased) so spellings of one channel count together; a missing segment
    is its own null group. The band totals are taken over the aggregated rows,
    at most a few segments per band.
    """
    rows = union_by_name([hotel.select("lead_time", SEGMENT), reservations.select("lead_time", SEGMENT)])
    counts = (rows.groupBy(lead_band(F.col("lead_time")).alias("lead_band"), fold_text(SEGMENT).alias("segment"))
              .agg(_count().alias("bookings")))
    band_total = F.sum("bookings").over(Window.partitionBy("lead_band"))
    return (counts.withColumn("band_bookings", band_total)
            .withColumn("share", F.col("bookings") / F.col("band_bookings")))


def correction_impact_report(reservations: DataFrame) -> DataFrame:
    """Per arrival year-month: reservation revenue as delivered against the latest versions only.

    ``delivered_*`` counts every delivered reservation row, which is what a
    plain merge adds up; ``latest_*`` keeps only the newest version of each
    Booking_ID (greatest ``landed_at``), each version under its own arrival
    month. Revenue is from non-canceled, positively priced rows. The newest
    versions come from a partially aggregated ``max_by``, so a Booking_ID
    delivered very many times is collapsed map-side; the two monthly
    aggregates are small and meet in a full outer join.
    """
    def monthly(rows: DataFrame, prefix: str) -> DataFrame:
        return (revenue_by(normalize_reservations(rows), YEAR, MONTH)
                .withColumnsRenamed({"revenue": f"{prefix}_revenue", "bookings": f"{prefix}_bookings"}))

    # only what pricing and the month need travels through the shuffle
    used = ["Booking_ID", "landed_at", "booking_status", YEAR, MONTH,
            "stays_in_weekend_nights", "stays_in_week_nights", "avg_price_per_room"]
    delivered = monthly(reservations, "delivered")
    latest = monthly(latest_per_key(reservations.select(*used), "Booking_ID", "landed_at"), "latest")
    zero = F.lit(0).cast(MONEY_SUM)
    d_rev, l_rev = F.coalesce("delivered_revenue", zero), F.coalesce("latest_revenue", zero)
    return delivered.join(latest, [YEAR, MONTH], "full").select(
        YEAR, MONTH,
        d_rev.alias("delivered_revenue"), l_rev.alias("latest_revenue"),
        (l_rev - d_rev).cast(MONEY_SUM).alias("revenue_change"),
        F.coalesce("delivered_bookings", F.lit(0)).alias("delivered_bookings"),
        F.coalesce("latest_bookings", F.lit(0)).alias("latest_bookings"))


def guest_rebooking_gap(hotel: DataFrame) -> DataFrame:
    """Per arrival year: rebookings of returning hotel guests and the days since their previous arrival.

    A rebooking is every booking of a guest address after its first, in
    arrival date order; its gap is the days since the guest's previous arrival
    (0 for another booking on the same day), and it counts in its own arrival
    year. Rows without an address or a real arrival date are left out.
    ``guests`` counts the addresses with a rebooking that year and
    ``median_gap_days`` is the exact lower median gap.

    A guest's bookings are first counted per distinct arrival date (map-side
    combined), so even an address holding a large share of all rows becomes at
    most one row per calendar day before the window that finds each previous
    arrival; the median comes from counts per distinct gap the same way.
    """
    dated = hotel.select("email", arrival_date(F.lit("hotel"), F.col("arrival_year"), F.col("arrival_month"),
                                               F.col("arrival_date_day_of_month")).alias("_date"))
    per_day = (dated.filter(F.col("email").isNotNull() & F.col("_date").isNotNull())
               .groupBy("email", "_date").agg(_count().alias("_n")))
    gap = F.datediff("_date", F.lag("_date").over(Window.partitionBy("email").orderBy("_date")))
    days = per_day.select("email", "_date", "_n", gap.alias("_gap"))
    # the first booking of a day waits ``_gap`` days (none on the guest's first
    # day); each further booking of that day waits 0 days
    entries = F.filter(F.array(F.struct(F.col("_gap").alias("gap_days"), F.lit(1).cast("bigint").alias("w")),
                               F.struct(F.lit(0).alias("gap_days"), (F.col("_n") - 1).alias("w"))),
                       lambda e: e["gap_days"].isNotNull() & (e["w"] > 0))
    gaps = (days.select(F.year("_date").alias(YEAR), "email", F.explode(entries).alias("_e"))
            .select(YEAR, "email", "_e.gap_days", "_e.w"))
    summary = gaps.groupBy(YEAR).agg(
        F.sum("w").alias("rebookings"),
        F.count_distinct("email").alias("guests"),
        F.sum(F.when(F.col("gap_days") == 0, F.col("w")).otherwise(F.lit(0))).alias("same_day_rebookings"),
        (F.sum(F.col("gap_days") * F.col("w")) / F.sum("w")).alias("mean_gap_days"))
    medians = group_lower_median(gaps, [YEAR], "gap_days", weight="w").withColumnRenamed(
        "group_median", "median_gap_days")
    return summary.join(medians, YEAR)


def revenue_by_landing_delay_band(hotel: DataFrame, reservations: DataFrame) -> DataFrame:
    """Revenue of non-canceled, positively priced bookings by how late after their arrival month they landed.

    Per feed and band: 'on_time' rows landed before their arrival month ended;
    the others by whole days since the month ended ('0-6', '7-29', '30-89',
    '90+'). Late revenue is what a report run at month end has not yet seen.
    """
    late = days_landed_late()
    band = F.when(late.isNull(), F.lit("on_time"))
    for last, label in DELAY_BANDS:
        band = band.when(late <= last, F.lit(label))
    band = band.otherwise(F.lit("90+"))
    return revenue_by(bookings_with_feed(hotel, reservations, keep=["landed_at"]), "feed", band.alias("delay_band"))
