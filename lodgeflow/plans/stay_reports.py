"""Reports that follow guests, nights and reservation versions over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.columns import arrival_date, parse_double, utc_date
from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.plans.feeds import normalize_reservations
from lodgeflow.plans.reports import MONTH, YEAR
from lodgeflow.schema import MONEY_SUM


def hotel_arrival() -> Column:
    return arrival_date(F.lit("hotel"), F.col("arrival_year"), F.col("arrival_month"), F.col("arrival_date_day_of_month"))


def returning_guest_cancellation_rate(hotel: DataFrame) -> DataFrame:
    """Per arrival year, cancellations among guests' first bookings and among later ones.

    A booking is returning if its address has an earlier arrival date. Bookings are
    counted per address and day first, so a shared address is a row a day in the window.
    """
    days = (hotel.filter("email is not null")
            .groupBy("email", F.col("arrival_year").cast("int").alias(YEAR), hotel_arrival().alias("day"))
            .agg(F.count("*").alias("n"), F.count_if(F.col("booking_status") == "1").alias("canceled")))
    returning = F.col("day") > F.min("day").over(Window.partitionBy("email"))
    kinds = days.withColumn("returning", F.coalesce(returning, F.lit(False)))

    def total(column: str, kind: Column) -> Column:
        return F.coalesce(F.sum(F.when(kind, F.col(column))), F.lit(0)).cast("bigint")

    sums = kinds.groupBy(YEAR).agg(
        total("n", ~F.col("returning")).alias("first_bookings"), total("canceled", ~F.col("returning")).alias("first_canceled"),
        total("n", F.col("returning")).alias("returning_bookings"), total("canceled", F.col("returning")).alias("returning_canceled"))
    rate = lambda kind: F.try_divide(f"{kind}_canceled", f"{kind}_bookings").cast("double").alias(f"{kind}_cancel_rate")
    return sums.select(YEAR, "first_bookings", "first_canceled", rate("first"), "returning_bookings", "returning_canceled", rate("returning"))


def nightly_occupancy(hotel: DataFrame) -> DataFrame:
    """Rooms, arrivals and room revenue per hotel and night, each stay spread over its nights.

    Stays alike in hotel, arrival and length are added up before they are spread.
    """
    nights = lambda c: parse_double(c, c)
    stays = (hotel.filter(F.col("booking_status") == "0")
             .select("hotel", hotel_arrival().alias("first"), nights("stays_in_weekend_nights").alias("weekend"),
                     nights("stays_in_week_nights").alias("week"), parse_double("avg_price_per_room", "avg_price_per_room").alias("rate"))
             .filter("weekend >= 0 and week >= 0 and weekend + week >= 1")
             .groupBy("hotel", "first", (F.col("weekend") + F.col("week")).cast("int").alias("nights"))
             .agg(F.count("*").alias("rooms"), F.sum(F.greatest("rate", F.lit(0.0))).alias("revenue")))
    spread = stays.select("*", F.posexplode(F.sequence("first", F.date_add("first", F.col("nights") - 1))).alias("place", "night"))
    return (spread.groupBy("hotel", "night")
            .agg(F.sum("rooms").alias("rooms"), F.coalesce(F.sum(F.when(F.col("place") == 0, F.col("rooms"))), F.lit(0)).alias("arrivals"),
                 F.sum("revenue").alias("room_revenue")))


def month_index(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def on_the_books_by_month_end(reservations: DataFrame) -> DataFrame:
    """Reservations and revenue still to arrive, as each month's first instant (UTC) knew them.

    A version counts from the month start after it landed to the last one before or at
    its successor's landing, and not beyond the month of its arrival.
    """
    landed = lambda c: month_index(F.year(utc_date(c)), F.month(utc_date(c)))
    last = reservations.agg(F.max(landed("landed_at"))).first()[0]
    versions = reservations.dropDuplicates(["Booking_ID", "landed_at"])
    following = F.lead("landed_at").over(Window.partitionBy("Booking_ID").orderBy("landed_at"))
    priced = normalize_reservations(versions.withColumn("replaced_at", following), keep=["landed_at", "replaced_at"])
    spans = priced.filter("booking_status = '0'").select(
        YEAR, MONTH, "price", (landed("landed_at") + 1).alias("low"),
        F.least(F.coalesce(landed("replaced_at"), F.lit(last) + 1), month_index(F.col(YEAR), F.col(MONTH))).alias("high"))
    # Versions of one month that count over the same span are added up before they are repeated for each month end.
    alike = (spans.filter("low <= high").groupBy(YEAR, MONTH, "low", "high")
             .agg(F.count("*").alias("n"), F.sum(F.when(F.col("price") > 0, F.col("price"))).alias("earned")))
    snapshots = alike.withColumn("snapshot", F.explode(F.sequence("low", "high")))
    return (snapshots.groupBy("snapshot", YEAR, MONTH)
            .agg(F.sum("n").alias("reservations"), F.coalesce(F.sum("earned"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
            .select(F.make_date(F.floor(F.col("snapshot") / 12).cast("int"), (F.col("snapshot") % 12 + 1).cast("int"), F.lit(1)).alias("snapshot_date"),
                    YEAR, MONTH, "reservations", "revenue"))


def reservation_version_history(reservations: DataFrame) -> DataFrame:
    """Every delivered version of each reservation, when it held, and which columns it changed."""
    cells = [c for c in reservations.columns if c not in ("source_file", "landed_at")]
    order = Window.partitionBy("Booking_ID").orderBy("landed_at")
    changed = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in cells]
    return (reservations.dropDuplicates(["Booking_ID", "landed_at"])
            .select(*cells, "source_file", F.row_number().over(order).alias("version_no"), F.col("landed_at").alias("valid_from"),
                    F.lead("landed_at").over(order).alias("valid_to"), F.concat_ws(",", *changed).alias("changes"))
            .select(*cells, "source_file", "version_no", "valid_from", "valid_to",
                    F.when(F.col("version_no") > 1, F.col("changes")).alias("changed_columns")))


def revenue_at_risk_by_month(reservations: DataFrame, scores: DataFrame, year: int) -> DataFrame:
    """Open revenue per arrival month, weighted by each reservation's probability of cancellation."""
    latest = latest_per_key(reservations, "Booking_ID", "landed_at").filter(F.col("arrival_year").try_cast("int") == year)
    rows = normalize_reservations(latest, keep=["Booking_ID"]).join(scores, "Booking_ID")
    opened, price = (F.col("booking_status") == "0") & (F.col("price") > 0), F.col("price")
    return rows.groupBy(MONTH).agg(
        F.count("*").alias("reservations"), F.sum("cancel_probability").alias("expected_cancellations"),
        F.count_if(opened).alias("open_reservations"), F.coalesce(F.sum(F.when(opened, price)), F.lit(0)).cast(MONEY_SUM).alias("open_revenue"),
        F.coalesce(F.sum(F.when(opened, price.cast("double") * F.col("cancel_probability"))), F.lit(0.0)).alias("revenue_at_risk"))
