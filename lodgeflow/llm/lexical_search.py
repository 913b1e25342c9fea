"""Ranked lexical search: the best documents of a whole table for each of a set of queries.

The index is partitioned by term. Terms of like rarity have one owner, and documents are
dealt into blocks. A query visits the owners one after another, the rarest terms'
first, with a bundle for each block: its terms and a sparse list of the
documents that score so far. Each owner adds its terms' integer contributions and
passes the bundle on, so no step needs the postings of all terms.

An owner leaves out documents that can no longer come among the best of their block,
even with all that later owners might add. That changes no result, and it
keeps bundles small before the frequent terms, which most documents hold, are reached.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.components import saved
from lodgeflow.llm.repeats import numbered
from lodgeflow.llm.text import LOWER, byte_class, byte_hashes, list_column, pieces, word_spans
from lodgeflow.session import new_work_dir

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERMS = byte_class(outside=[(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
# An owner's terms weigh at least this much and less than those of the owner before it.
OWNER_WEIGHTS = (6000, 3500, 1500, 1)
# A term adds less than its weight times this, however often a document holds it.
MOST = 1_000_000
BLOCK_DOCUMENTS = 2048
# Size in bits of the filter that tells terms which no query holds; it is 2 MB for any number of queries.
FILTER_BITS = 1 << 24
BUNDLE = "block int, query bigint, terms array<bigint>, weights array<bigint>, rows array<bigint>, sums array<bigint>"


def term_filter(terms: DataFrame) -> np.ndarray:
    """A bit for each hashed place that some term of column ``term`` falls on."""
    place = F.pmod("term", F.lit(FILTER_BITS)) + 1
    buckets = (terms.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for r in buckets:
        bits[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def term_counts(rows: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Columns row, term, tf and n: each text's terms with their numbers, and its number of terms.

    With a filter, other terms are left out, and each text with terms has one
    further row with ``tf`` 0, which tells its length.
    """
    held = rows.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = held.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, data, offsets in pieces(batch.column(1)):
                data = LOWER[data]
                starts, ends, bounds = word_spans(data, offsets, TERMS)
                lengths = np.diff(bounds)
                of, terms = np.repeat(np.arange(end - first), lengths), byte_hashes(data, starts, ends)
                if keep is not None:
                    place = (terms % np.uint64(FILTER_BITS)).astype(np.int64)
                    inside = (keep[place >> 3] >> (place & 7) & 1).astype(bool)
                    of, terms = of[inside], terms[inside]
                order = np.lexsort((terms, of))
                of, terms = of[order], terms[order]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(of) != 0) | (terms[1:] != terms[:-1])])[:len(of)])
                tf = np.diff(np.append(new, len(of)))
                of, terms = of[new], terms[new].view(np.int64)
                if keep is not None:
                    whole = np.flatnonzero(lengths)
                    of, terms, tf = (np.concatenate([a, b]) for a, b in ((whole, of), (np.zeros_like(whole), terms), (np.zeros_like(whole), tf)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[first + of]), pa.array(terms), pa.array(tf.astype(np.int64)), pa.array(lengths[of].astype(np.int64))],
                                                 names=["row", "term", "tf", "n"])

    return rows.select("row", "text").mapInArrow(run, "row bigint, term bigint, tf bigint, n bigint")


def contribution(texts: int, terms: int) -> Column:
    """What a term adds to a document's score, from columns tf, n and weight, for so many texts with so many terms in all."""
    # Only the product for extremely long texts in extremely large tables needs more than 64 bits.
    scaled = F.when(F.col("n") <= (1 << 62) // (25 * max(texts, 1)), F.expr(f"25L * n * {texts}L div {max(terms, 1)}L")).otherwise(
        F.expr(f"cast(25 * n as decimal(20, 0)) * {texts}L div {max(terms, 1)}L"))
    return F.col("weight") * F.call_function("div", F.col("tf") * 1_000_000_000, F.col("tf") * 1000 + 12 * (75 + scaled))


def visit(postings: pa.Table, bundles: pa.Table, lowest: int, best: int) -> pa.Table:
    """Add one owner's postings of a block (row, term, value) to the block's bundles.

    The bundles' terms that weigh less than ``lowest`` are those of later owners.
    """
    row, term, value = (postings.column(c).to_numpy() for c in ("row", "term", "value"))
    order = np.argsort(term, kind="stable")
    term, value = term[order], value[order]
    held = bundles.column("rows").combine_chunks().flatten().to_numpy()
    known, local = np.unique(np.concatenate([row[order], held]), return_inverse=True)
    held_bounds = np.concatenate([[0], np.cumsum(bundles.column("rows").combine_chunks().value_lengths().to_numpy())])
    sums = bundles.column("sums").combine_chunks().flatten().to_numpy()
    term_bounds = np.concatenate([[0], np.cumsum(bundles.column("terms").combine_chunks().value_lengths().to_numpy())])
    terms, weights = (bundles.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "weights"))
    begins, ends = np.searchsorted(term, terms, "left"), np.searchsorted(term, terms, "right")
    places, held_places = local[:len(row)], local[len(row):]
    kept_rows, kept_sums = [], []
    for k in range(bundles.num_rows):
        total = np.zeros(len(known), np.int64)
        own = slice(held_bounds[k], held_bounds[k + 1])
        total[held_places[own]] = sums[own]
        inside = slice(term_bounds[k], term_bounds[k + 1])
        # A term that a query holds twice is listed twice. A document occurs once among a term's postings.
        for a, b in zip(begins[inside].tolist(), ends[inside].tolist()):
            if b > a:
                total[places[a:b]] += value[a:b]
        later = weights[inside]
        rest = int(later[later < lowest].sum()) * MOST
        found = np.flatnonzero(total)
        if len(found) > best:
            score = total[found]
            if rest:
                found = found[score + rest >= np.partition(score, -best)[-best]]
            else:
                # Rows are numbered in the order of ids, which settles equal scores.
                found = found[np.lexsort((found, -score))[:best]]
        kept_rows.append(known[found])
        kept_sums.append(total[found])
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in kept_rows])])
    return bundles.select(["block", "query", "terms", "weights"]).append_column(
        "rows", list_column(np.concatenate(kept_rows), bounds, pa.int64())).append_column("sums", list_column(np.concatenate(kept_sums), bounds, pa.int64()))


def owner_step(lowest: int, best: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with its postings of a block and the block's bundles."""
    return lambda postings, bundles: visit(postings, bundles, lowest, best)


def search(docs: DataFrame, queries: DataFrame, best: int = 20, id_column: str = "doc_id", text_column: str = "text",
           query_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``best`` highest-scoring documents for each query, by rarity and frequency of the shared terms and by length.

    Returns the query's id, ``rank`` from 1, the document's id and ``score``. Only documents with a
    score above 0 are listed, equal scores by ascending id. Null and empty texts match
    nothing. Rows with null or repeated ids count each: such documents are ranked one by one, and such
    queries are answered one by one.
    """
    spark = docs.sparkSession
    documents, asked = numbered(docs, id_column, text_column), numbered(queries, query_column, query_text_column)
    query_terms = saved(term_counts(asked), "query-terms")
    counts = saved(term_counts(documents, term_filter(query_terms)), "term-counts")
    texts, terms = counts.where("tf = 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found_in = counts.where("tf > 0").groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.ln((2.0 * texts + 2) / (2.0 * F.col("df") + 1))).cast("bigint")
    weighted = saved(query_terms.select("term").distinct().join(found_in, "term").select("term", weight.alias("weight")).where("weight > 0"), "term-weights")

    blocks = max(1, -(-texts // BLOCK_DOCUMENTS))
    owner = sum(((F.col("weight") < w).cast("int") for w in OWNER_WEIGHTS[:-1]), F.lit(0))
    index = new_work_dir(spark, "postings")
    (counts.where("tf > 0").join(weighted, "term")
     .select(owner.alias("owner"), F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), "row", "term", contribution(texts, terms).alias("value"))
     .write.partitionBy("owner").parquet(index))
    postings = spark.read.schema("block int, row bigint, term bigint, value bigint, owner int").parquet(index)

    parts = min(blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    nothing = F.array().cast("array<bigint>")
    bundles = (query_terms.join(weighted, "term").select(F.col("row").alias("query"), F.explode(F.array_repeat(F.struct("term", "weight"), F.col("tf").cast("int"))).alias("t"))
               .groupBy("query").agg(F.collect_list("t").alias("t"))
               .select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "query", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"),
                       nothing.alias("rows"), nothing.alias("sums")))
    for k, lowest in enumerate(OWNER_WEIGHTS):
        bundles = (postings.where(F.col("owner") == k).drop("owner").repartition(parts, "block").groupBy("block")
                   .cogroup(bundles.repartition(parts, "block").groupBy("block")).applyInArrow(owner_step(lowest, best), BUNDLE))
    scores = bundles.select("query", F.explode(F.arrays_zip("rows", "sums")).alias("d")).select("query", F.col("d.rows").alias("row"), F.col("d.sums").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "row"))
    ranked = scores.withColumn("rank", rank).where(F.col("rank") <= best)
    return (ranked.join(asked.select(F.col("row").alias("query"), F.col("id").alias("of")), "query")
            .join(documents.select("row", "id"), "row")
            .select(F.col("of").alias(query_column), "rank", F.col("id").alias(id_column), "score"))
