"""When reservations are canceled, and which traits of bookings go with cancellation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.columns import parse_double
from lodgeflow.plans.feed_reports import lead_band
from lodgeflow.plans.reports import SEGMENT
from lodgeflow.session import write_work_table

DAY_MICROS = 86_400_000_000


def time_to_cancellation(reservations: DataFrame) -> DataFrame:
    """Share of reservations still standing by days since they first landed, per market segment.

    A reservation that is not canceled counts as standing for as long as it was observed, which
    is until the latest landing of the table, and as unknown after that. The share
    multiplies, day by day, what part of those under observation was not canceled.
    """
    canceled = F.col("booking_status") == "Canceled"
    landed = F.unix_micros("landed_at")
    last = reservations.agg(F.max(landed)).first()[0]
    if last is None:
        last = 0
    spells = reservations.groupBy("Booking_ID").agg(F.min(landed).alias("start"), F.min(F.when(canceled, landed)).alias("end"), F.min_by(SEGMENT, landed).alias(SEGMENT))
    days = F.floor((F.coalesce("end", F.lit(last)) - F.col("start")) / DAY_MICROS).cast("int")
    # From here on there is at most one row per segment and day.
    counts = spells.groupBy(SEGMENT, days.alias("day")).agg(F.count("*").alias("n"), F.count("end").alias("canceled"))
    later = Window.partitionBy(SEGMENT).orderBy(F.desc("day"))
    standing = Window.partitionBy(SEGMENT).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("at_risk", F.sum("n").over(later)).where("canceled > 0")
            .select(SEGMENT, "day", "at_risk", "canceled", F.product(1 - F.col("canceled") / F.col("at_risk")).over(standing).alias("standing_share")))


TRAITS = [SEGMENT, "country", "lead_band", "nights"]


def cancellation_traits(hotel: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Combinations of traits whose bookings are canceled more often than those of any part of the combination.

    Rows are counted once per full set of traits and then added up for all smaller sets. Only
    combinations that hold ``least_share`` of all rows are compared, which are at most 1 / ``least_share``
    for each choice of traits; their parts hold at least as many rows, so none is missing.
    """
    band, weekend, week = lead_band(F.col("lead_time")), *(parse_double(c, c) for c in ("stays_in_weekend_nights", "stays_in_week_nights"))
    full = (hotel.select(SEGMENT, "country", F.when(band != "unknown", band).alias("lead_band"), F.when((weekend >= 0) & (week >= 0), weekend + week).alias("nights"),
                         (F.col("booking_status") == "1").alias("gone"))
            .groupBy(*TRAITS).agg(F.count("*").alias("n"), F.count_if("gone").alias("c")))
    kinds = F.grouping_id().alias("kinds")
    sums = full.cube(*TRAITS).agg(kinds, F.sum("n").alias("bookings"), F.sum("c").alias("canceled"))
    # A null that is no subtotal stands for rows without that trait, which form no combination.
    bit = {t: 1 << (len(TRAITS) - 1 - k) for k, t in enumerate(TRAITS)}
    complete = F.lit(True)
    for t in TRAITS:
        complete = complete & (F.col(t).isNotNull() | (F.col("kinds").bitwiseAND(bit[t]) > 0))
    everything = F.max(F.when(F.col("kinds") == (1 << len(TRAITS)) - 1, F.col("bookings"))).over(Window.partitionBy())
    rated = write_work_table(sums.where(complete).withColumn("all", everything).where(F.col("bookings") >= least_share * F.col("all"))
                             .withColumn("rate", F.col("canceled") / F.col("bookings")), "trait-sets")

    # Leaving out traits sets more bits of ``kinds``, up to the whole table, where all are set.
    parts = rated.withColumn("part", F.explode(F.sequence(F.lit(1), F.lit((1 << len(TRAITS)) - 1)))).where(
        (F.col("part").bitwiseAND(F.col("kinds")) == F.col("kinds")) & (F.col("part") > F.col("kinds")))
    left = [F.when(F.col("part").bitwiseAND(bit[t]) == 0, F.col(t)).alias(f"p_{t}") for t in TRAITS]
    other = rated.select(F.col("kinds").alias("p_kinds"), *[F.col(t).alias(f"o_{t}") for t in TRAITS], F.col("rate").alias("part_rate"))
    same = F.col("part") == F.col("p_kinds")
    for t in TRAITS:
        same = same & F.col(f"p_{t}").eqNullSafe(F.col(f"o_{t}"))
    found = (parts.select("*", *left).join(other, same).groupBy(*TRAITS, "kinds", "bookings", "canceled", "rate")
             .agg(F.max("part_rate").alias("highest"), F.max(F.when(F.col("part") == (1 << len(TRAITS)) - 1, F.col("part_rate"))).alias("overall")))
    return found.where("rate > highest").select(*TRAITS, "bookings", "canceled", F.col("rate").alias("cancel_rate"), (F.col("rate") / F.col("overall")).alias("lift"))
