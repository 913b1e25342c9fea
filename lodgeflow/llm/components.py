"""Connected components of a graph too large for one machine, by random contraction.

Each pass gives every node a fresh pseudo-random rank, sends it to the
lowest-ranked of itself and its neighbours, and replaces edges by edges between
those. A constant share of the nodes disappears in every pass, whatever the
graph's shape, so the number of passes is logarithmic and the edges never grow.
All passes are partial aggregations and equality joins that adaptive execution
can split where one node has very many neighbours.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step's rows under the shared work folder and read them back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the links (a, b), within one task."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (further := label[label] != label).any():
            label[further] = label[label[further]]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def connected_components(links: DataFrame, node_type: str = "bigint") -> DataFrame:
    """Rows (node, root) for every node of ``links`` (columns a, b), equal roots within a component.

    Links may repeat, run both ways or join a node to itself; null ends are left
    out. The root is some node of the component, not the smallest. No links give no rows.
    """
    spark: SparkSession = links.sparkSession
    edges = saved(links.select(F.col("a").cast(node_type), F.col("b").cast(node_type))
                  .where("a is not null and b is not null").distinct(), "links")
    steps: list[DataFrame] = []
    while edges.where("a <> b").limit(1).count():
        seed = len(steps) + 1
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(seed)).alias("rank"), F.col(c).alias("node"))
        both = edges.select("a", "b").where("a <> b").union(edges.select("b", "a").where("a <> b"))
        step = saved(both.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min(rank("b")), F.min(rank("a")))["node"].alias("root")), "step")
        steps.append(step)
        edges = saved(edges.where("a <> b")
                      .join(step.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
                      .join(step.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
                      .select(F.col("ra").alias("a"), F.col("rb").alias("b")).where("a <> b").distinct(), "links")
    if not steps:
        return spark.createDataFrame([], f"node {node_type}, root {node_type}")
    # Every node of a pass but the first is a root of the pass before, so the steps chain.
    found = steps[-1]
    for step in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = step.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
