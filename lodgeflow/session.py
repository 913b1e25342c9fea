"""Spark session settings and the shared work folder.

Jobs that write intermediate or published files (CSV round trips, report
files, streaming checkpoints, saved models) put them under a fresh folder inside
the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``. The
library never picks a machine-local folder itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the jobs in this library. Adaptive execution
# coalesces small shuffle partitions, turns a join whose runtime side is small
# into a broadcast join, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are merged up to this size after each map stage, so
    # the many small aggregations run as a few tasks while the wide shuffles
    # (repeat checks, latest-version picks) keep reduce tasks near 128 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # The parse-and-price expressions make large generated methods. The JVM
    # does not JIT-compile a method above 8000 bytes of bytecode, so such a
    # whole-stage method would run interpreted; at this limit Spark compiles
    # those stages per operator instead (measured: the monthly revenue
    # aggregation over the merged feeds runs about twice as fast).
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running totals) lives in RocksDB on local disk, not on
    # the JVM heap, and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "lodgeflow", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster an unset folder is an error. A local session (one machine, so
    nothing to share) without one gets a fresh scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` write under the configured shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name not used before, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lodgeflow-{purpose}-{uuid.uuid4().hex[:12]}"


def write_work_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh work folder and return the table as read back."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
