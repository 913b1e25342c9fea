"""Exact de-duplication and newest-version-wins upserts.

``latest_per_key`` keeps one row per key with a partially aggregated
``max_by``, so each map task already drops superseded versions it sees before
the shuffle. ``upsert_latest`` merges such rows into a keyed table, split into
hash buckets of the key, and rewrites only the buckets that hold updated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.parts import new_manifest, newest_manifest, publish, stored_rows, write_parts

BUCKET = "_key_bucket"


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One copy of each set of identical rows (all columns compared, nulls equal)."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows sharing key and ``order_col`` must be identical, which makes the pick
    unique.
    """
    cols = df.columns
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col(order_col)).alias("_row"))
            .select(*[F.col(f"_row.`{c}`").alias(c) for c in cols]))


def key_bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_latest(spark: SparkSession, updates: DataFrame, target_path: str, key: str,
                  order_col: str, buckets: int = 64) -> None:
    """Merge ``updates`` into the table at ``target_path``: per key, the newest row wins.

    A stored row is replaced only by a strictly newer one, so applying the same
    updates again, or older ones, changes nothing. ``buckets`` sets how finely the
    table is split. A merge that asks for more buckets than an existing table has
    splits all of it anew, so tables can grow; one that asks for fewer keeps the number.
    """
    manifest = newest_manifest(spark, target_path) or new_manifest(updates.schema, BUCKET, buckets=buckets)
    grown = buckets > manifest["buckets"]
    manifest = {**manifest, "buckets": max(buckets, manifest["buckets"])}
    bucket = key_bucket(key, manifest["buckets"])
    # At most as many numbers as the table has buckets.
    touched = {str(b) for b in range(buckets)} if grown else {str(r[0]) for r in updates.select(bucket).distinct().collect()}
    latest = latest_per_key(updates, key, order_col)
    if manifest["folders"]:
        stored = stored_rows(spark, target_path, manifest, None if grown else touched)
        latest = latest_per_key(stored.unionByName(latest), key, order_col)
    publish(spark, target_path, write_parts(latest.withColumn(BUCKET, bucket), target_path, manifest, touched))


def read_keyed_table(spark: SparkSession, target_path: str) -> DataFrame:
    """The rows of a table written by ``upsert_latest``."""
    manifest = newest_manifest(spark, target_path)
    if manifest is None:
        raise FileNotFoundError(f"no keyed table at {target_path}")
    return stored_rows(spark, target_path, manifest)
