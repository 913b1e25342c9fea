"""Mixing sources to target weights along a curriculum that changes over training.

Each source has a target number of words and a demand that changes linearly over
training time. Its documents are laid one behind another in a fixed
pseudo-random order, as often as the target needs. The demand is integrated over
time and the integral inverted, which turns a document's place in its source
into the moment of training at which it is due. Sorting by that moment interleaves all
sources at their scheduled rates. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
# Weights are dealt to the sources in order of their names, over and over.
WEIGHTS = (3, 1, 2)
# Demand at the start and the end of training, relative to its mean, dealt in the same way.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
# A source's documents are summed in this many slices, so no task handles a whole source.
# The slices' own running sums are one task per source, which this number bounds.
SLICES = 1 << 12


def dealt(values: tuple, place: Column) -> Column:
    """The value for a place counted from 1, starting again after the last value."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(place - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sized: DataFrame, budget: float, most_repeats: int, weights: tuple = WEIGHTS) -> DataFrame:
    """Per source its size, target and place; one row per source, so the windows stay small.

    The budget (a multiple of all words) is shared by weight. A source is full at
    ``most_repeats`` times its size; sources fill up in order of room per weight, so
    running sums in that order tell which are full and what the others share.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    by_room = Window.orderBy("room_per_weight", "place")
    share = ((F.col("wanted") - F.col("room_before")) / F.col("weight_left"))
    return (totals
            .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
            .withColumn("weight", dealt(weights, F.col("place")).cast("double"))
            .withColumn("room", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("room_per_weight", F.col("room") / F.col("weight"))
            .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(budget)))
            .withColumn("room_before", F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("weight_left", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("full", F.col("room_per_weight") <= share)
            # That share falls from source to source after the first one that is not full, so the largest is what all of them get.
            .withColumn("per_weight", F.max(F.when(~F.col("full"), share)).over(everything))
            .withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(F.col("per_weight") * F.col("weight")))
            .select("source", "source_size", "place", "target"))


def due_time(part: Column, start: Column, end: Column) -> Column:
    """When a share ``part`` of all demand is reached if demand runs linearly from ``start`` to ``end``.

    The integral of the demand up to time t is start*t + (end - start)*t*t/2; this is its inverse.
    """
    whole = (start + end) / 2
    return 2 * whole * part / (start + F.sqrt(start * start + 2 * (end - start) * whole * part))


def mix_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             budget: float = 1.5, most_repeats: int = 2, weights: tuple = WEIGHTS, ramps: tuple = RAMPS) -> DataFrame:
    """How often the mix takes each document, and when.

    Returns one row per row of ``docs``: the id column, ``source``, ``size`` in words,
    ``source_size``, ``target`` of the source in words, ``copies`` taken (0 to
    ``most_repeats``), ``taken`` words and ``due``, the moments (0 to 1) of the copies.
    Documents are taken whole: a copy is in the mix if its middle lies before the
    target, so a source misses its target by at most half a document. Null texts
    have size 0 and null sources form a source of their own; repeated rows each
    count. The order within a source depends only on ids and sizes, so reruns agree.
    """
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    targets = source_targets(sized, budget, most_repeats, weights)
    placed = sized.withColumn("order", F.xxhash64("id", "size")).withColumn("slice", F.pmod("order", F.lit(SLICES)))
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    up_to = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("s"), F.col("slice").alias("l"),
                           F.coalesce(F.sum("slice_size").over(up_to), F.lit(0)).alias("slice_start"))
    within = (Window.partitionBy("source", "slice").orderBy("order", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    middle = F.col("slice_start") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    targets = targets.withColumnsRenamed({"source": "t"})
    start, end = dealt(tuple(float(a) for a, _ in ramps), F.col("place")), dealt(tuple(float(b) for _, b in ramps), F.col("place"))
    return (placed.join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("l")))
            .withColumn("middle", middle)
            .join(targets, F.col("source").eqNullSafe(F.col("t")))
            .withColumn("reached", F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)),
                                               lambda k: F.col("middle") + k * F.col("source_size")))
            .withColumn("reached", F.filter("reached", lambda m: m < F.col("target")))
            .withColumn("due", F.transform("reached", lambda m: due_time(m / F.col("target"), start, end)))
            .select(F.col("id").alias(id_column), "source", "size", "source_size", "target",
                    F.size("due").alias("copies"), (F.size("due") * F.col("size")).alias("taken"), "due"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", due_column: str | None = None, **settings) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with the columns of ``docs``.

    ``due_column`` names a further column for the moment at which each copy is due, for later steps to sort by;
    it takes the place of a column of that name.

    Ids are expected once per table; where an id repeats, its rows share the plan of
    the first row by order, so no row is multiplied by its namesakes.
    """
    plan = (mix_plan(docs, id_column, **settings).groupBy(F.col(id_column).alias("plan_id"))
            .agg(F.min_by("due", F.size("due")).alias("due_times")))
    # Documents travel as one value, so none of their columns can clash with those of the plan.
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_column).alias("own_id"))
    taken = whole.join(plan, F.col("own_id").eqNullSafe(F.col("plan_id"))).select("doc", F.explode("due_times").alias("due"))
    kept = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != due_column]
    return (taken.repartitionByRange("due").sortWithinPartitions("due")
            .select(*kept, *([F.col("due").alias(due_column)] if due_column else [])))
