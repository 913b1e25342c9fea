"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors are projected on many random lines and sorted along each. Two
vectors collide on a line if the second lies in a window around the first. A pair
at the similarity threshold collides with a known probability, so the number of
collisions that such pairs reach with the wanted recall follows from the binomial
distribution; only pairs that reach it are verified by their cosine.

To keep this from comparing everything with everything, vectors are first routed
into cells by the signs of a few more projections, several times over, so
that near pairs share a cell at least once with the wanted recall. Large cells are cut
into blocks that are compared pair by pair of blocks. A pair is judged only in
the first cell it shares, and tasks return sums and spanning links, never all pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components, local_labels, saved

CELL = 512
BLOCK = 2048
QUERIES = 256


@dataclass(frozen=True)
class Plan:
    """Numbers that follow from the threshold, the wanted recall and the number of vectors."""

    threshold: float
    signs: int
    routes: int
    lines: int
    half_window: float
    least: int


def plan_for(n: int, threshold: float, recall: float = 0.995, lines: int = 32, collide: float = 0.9) -> Plan:
    """Cells of about ``CELL`` vectors, enough routes, and the collision count that near pairs reach."""
    signs = max(0, math.ceil(math.log2(max(n, 1) / CELL)))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    routes = 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))
    # On a random line, a pair's distance is normal with the pair's distance as its deviation.
    half_window = 1.6448536269514722 * math.sqrt(2 - 2 * threshold)
    missed, least = 0.0, 0
    while least < lines:
        missed += math.comb(lines, least) * collide ** least * (1 - collide) ** (lines - least)
        if missed > 1 - recall:
            break
        least += 1
    return Plan(threshold, signs, routes, lines, half_window, least)


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` doubles from a binary column, scaled to length one."""
    x = np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)
    # Scale by the largest component first, so that squares neither overflow nor vanish.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def random_lines(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, count))


def route_codes(x: np.ndarray, plan: Plan) -> np.ndarray:
    """The cell of each vector on each route."""
    signs = (x @ random_lines(x.shape[1], plan.signs * plan.routes, 1) > 0).reshape(len(x), plan.routes, plan.signs)
    return (signs << np.arange(plan.signs)).sum(2, dtype=np.int64)


def near_pairs(x: np.ndarray, first: np.ndarray, second: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs between two sets of rows of ``x`` whose collisions and then cosine reach their bounds."""
    values = x @ random_lines(x.shape[1], plan.lines, 0)
    lines = []
    for k in range(plan.lines):
        order = np.argsort(values[second, k])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        lines.append((values[second, k][order], rank))
    a, b = [], []
    for at in range(0, len(first), QUERIES):
        own = first[at:at + QUERIES]
        each, collisions = np.arange(len(own)), np.zeros((len(own), len(second)), np.int8)
        for k, (line, rank) in enumerate(lines):
            edges = np.zeros((len(own), len(second) + 1), np.int8)
            edges[each, np.searchsorted(line, values[own, k] - plan.half_window)] += 1
            edges[each, np.searchsorted(line, values[own, k] + plan.half_window, side="right")] -= 1
            collisions += np.cumsum(edges, axis=1, dtype=np.int8)[:, :-1][:, rank]
        i, j = np.nonzero(collisions >= plan.least)
        i, j = own[i], second[j]
        for part in range(0, len(i), 1 << 16):
            p, q = i[part:part + (1 << 16)], j[part:part + (1 << 16)]
            near = np.einsum("ij,ij->i", x[p], x[q]) >= plan.threshold
            a.append(p[near])
            b.append(q[near])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def compare_blocks(table: pa.Table, plan: Plan) -> pa.Table:
    """Links between the two blocks of one group: for each vector its linked copies and one spanning link."""
    route, one, two, size = (table.column(c)[0].as_py() for c in ("route", "one", "two", "size"))
    node, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
    x = unit_vectors(table.column("vector"), size)
    a, b = near_pairs(x, np.flatnonzero(block == one), np.flatnonzero(block == two), plan)
    apart = a < b if one == two else np.ones(len(a), dtype=bool)
    a, b = a[apart], b[apart]
    if route:
        codes = route_codes(x, plan)[:, :route]
        fresh = np.concatenate([np.zeros(0, bool), *[(codes[a[k:k + (1 << 18)]] != codes[b[k:k + (1 << 18)]]).all(1) for k in range(0, len(a), 1 << 18)]])
        a, b = a[fresh], b[fresh]
    links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
    label, linked = local_labels(a, b, len(x)), links > 0
    return pa.table({"a": node[linked], "b": node[label][linked], "links": links[linked].astype(np.int64)})


def embedding_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Link vectors by cosine and group them.

    Returns one row per row of ``vectors``: the id column, ``n_links`` (other vectors
    with a cosine of at least ``threshold``), ``component_id`` (the smallest id reachable
    over links) and ``kept``, whether the row is its group's first. Vectors that are
    null, empty, zero or hold a null or non-finite component link with nothing, nor do
    vectors of different lengths. Exact copies are compared once and counted as often as they occur.
    """
    value = F.col("value")
    usable = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))) & F.exists(value, lambda v: v != 0)
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("value"))
    # -0.0 equals 0.0; adding zero gives both the same bytes.
    rows = rows.withColumn("value", F.when(usable, F.transform(value, lambda v: v + F.lit(0.0))))
    nodes = saved(rows.where("value is not null").groupBy("value").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    plan = plan_for(nodes.count(), threshold)

    def prepare(batches):
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            flat, ends = batch.column(0).flatten().to_numpy().astype("<f8"), np.concatenate([[0], np.cumsum(lengths)])
            packed = pa.array([flat[s:e].tobytes() for s, e in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())
            codes: list = [None] * len(lengths)
            for size in np.unique(lengths):
                same = np.flatnonzero(lengths == size)
                for i, code in zip(same.tolist(), route_codes(unit_vectors(packed.take(pa.array(same)), int(size)), plan).tolist()):
                    codes[i] = code
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(lengths, pa.int32()), packed, pa.array(codes, pa.list_(pa.int64()))],
                                             names=["node", "copies", "size", "vector", "codes"])

    routed = (nodes.select("value", "node", "copies").mapInArrow(prepare, "node bigint, copies bigint, size int, vector binary, codes array<bigint>")
              .select("node", "copies", "size", "vector", F.posexplode("codes").alias("route", "cell")))
    cells = routed.groupBy("size", "route", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = (routed.join(cells, ["size", "route", "cell"])
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")))
    found = saved(blocks.groupBy("size", "route", "cell", "one", "two")
                  .applyInArrow(lambda t: compare_blocks(t, plan), "a bigint, b bigint, links bigint"), "links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = saved(connected_components(found.select("a", "b")), "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("first"))
    grouped = roots.join(smallest, "root").select("node", "first")
    facts = (nodes.join(counts, "node", "left").join(grouped, "node", "left")
             .select(F.col("value").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("first", "node").alias("first")))
    component = F.coalesce("first", "id")
    return (rows.join(facts, F.col("value") == F.col("of"), "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))
