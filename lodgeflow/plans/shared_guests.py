"""Hotels and the guests they have in common: stored summaries for any dates, and recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.plans.stay_reports import hotel_arrival
from lodgeflow.session import write_work_table

# A summary keeps 2**14 guests at most, which estimates within about 0.8 % (one standard error).
SUMMARY_BITS = 14
BLOCKS = 8


def write_guest_summaries(hotel: DataFrame, path: str) -> None:
    """Store one theta sketch of guest addresses per hotel and arrival date, ordered by date so that ranges read few files."""
    (hotel.where("hotel is not null and email is not null").groupBy("hotel", hotel_arrival().alias("arrival_date"))
     .agg(F.theta_sketch_agg("email", SUMMARY_BITS).alias("guests"))
     .repartitionByRange("arrival_date").sortWithinPartitions("arrival_date").write.parquet(path))


def shared_guests(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Guests of either and of both, for every two hotels with arrivals from ``first`` to ``last``, from stored summaries alone.

    The result has a row for each pair of hotels. Pairs meet by blocks of hotels, so the work is spread over tasks.
    """
    days = spark.read.parquet(path).where(F.col("arrival_date").between(first, last))
    hotels = write_work_table(days.groupBy("hotel").agg(F.theta_union_agg("guests", SUMMARY_BITS).alias("guests")), "hotel-guests")
    own, others = F.pmod(F.xxhash64("hotel"), F.lit(BLOCKS)), F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    left = hotels.select(F.col("hotel").alias("hotel_a"), F.col("guests").alias("a"), own.cast("int").alias("row"), others.alias("column"))
    right = hotels.select(F.col("hotel").alias("hotel_b"), F.col("guests").alias("b"), own.cast("int").alias("column"), others.alias("row"))
    pairs = left.join(right, ["row", "column"]).where("hotel_a < hotel_b")
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select("hotel_a", "hotel_b", estimate(F.theta_union("a", "b", SUMMARY_BITS)).alias("guests_either"),
                        estimate(F.theta_intersection("a", "b")).alias("guests_both"))


def hotel_recommendations(hotel: DataFrame) -> DataFrame:
    """For each guest the hotel they have not booked that shares most guests with one they have.

    Hotels are alike by the guests who booked both among those who booked either. Guests with the same
    hotels are counted, and advised, together: pairs of hotels are formed once per different set of hotels. The set of
    an agency's address, with very many hotels, is spread by the join when it is large.
    """
    guests = write_work_table(hotel.where("hotel is not null and email is not null").groupBy("email")
                              .agg(F.array_sort(F.collect_set("hotel")).alias("hotels")), "guest-hotels")
    sets = write_work_table(guests.groupBy("hotels").agg(F.count("*").alias("guests")).withColumn("set", F.monotonically_increasing_id()), "hotel-sets")
    members = sets.select("set", "guests", F.explode("hotels").alias("hotel"))
    sizes = members.groupBy("hotel").agg(F.sum("guests").alias("size"))
    both = (members.select("set", "guests", F.col("hotel").alias("because_of")).join(members.select("set", "hotel"), "set").where("hotel <> because_of")
            .groupBy("because_of", "hotel").agg(F.sum("guests").alias("both")))
    alike = write_work_table(
        both.join(sizes, "hotel").join(sizes.select(F.col("hotel").alias("because_of"), F.col("size").alias("other_size")), "because_of")
        .select("because_of", "hotel", (F.col("both") / (F.col("size") + F.col("other_size") - F.col("both"))).alias("score")), "alike-hotels")
    unbooked = (members.select("set", F.col("hotel").alias("because_of")).join(alike, "because_of")
                .join(members.select("set", "hotel"), ["set", "hotel"], "left_anti"))
    # The least of these is the highest score, then the smallest names.
    advice = unbooked.groupBy("set").agg(F.min(F.struct((-F.col("score")).alias("low"), "hotel", "because_of")).alias("best"))
    return (guests.join(sets.select("hotels", "set"), "hotels").join(advice, "set")
            .select("email", "best.hotel", "best.because_of", (-F.col("best.low")).alias("score")))
