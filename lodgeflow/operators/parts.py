"""Tables stored in parts that are replaced one by one, while readers always see a complete state.

A part holds the rows with one value of a part column, such as a hash bucket or a month. A
change writes new files for the parts it touches, and then publishes a small
manifest that says which folder holds each part. Readers follow the newest complete
manifest, so a change that stops half-way changes nothing, and a repeated one
starts afresh. Superseded files stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeflow.sources.paths import child_names, complete_children

VERSION = "version="


def newest_manifest(spark: SparkSession, target_path: str) -> dict | None:
    """The newest completely written manifest, or None before the first change."""
    names = complete_children(spark, f"{target_path}/manifest", VERSION)
    if not names:
        return None
    newest = max(names, key=lambda n: int(n.removeprefix(VERSION).split("-")[0]))
    return json.loads(spark.read.text(f"{target_path}/manifest/{newest}").first()[0])


def new_manifest(schema: StructType, part_column: str, **settings) -> dict:
    """The manifest of a table without any part."""
    return {"version": 0, "part_column": part_column, "folders": {}, "schema": schema.jsonValue(), **settings}


def stored_rows(spark: SparkSession, target_path: str, manifest: dict, parts: set[str] | None = None) -> DataFrame:
    """The rows of the given parts, or of all."""
    schema = StructType.fromJson(manifest["schema"])
    paths = [f"{target_path}/data/{folder}/{manifest['part_column']}={part}" for part, folder in manifest["folders"].items()
             if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, target_path: str, manifest: dict, touched: set[str]) -> dict:
    """Write ``rows``, all that the touched parts hold from now on, and return the next manifest.

    Rows carry the part column. Each part is gathered into few files, but a large one is split among
    several tasks at run time. A touched part without rows is gone.
    """
    part, folder = manifest["part_column"], uuid.uuid4().hex
    path = f"{target_path}/data/{folder}"
    if touched:
        rows.hint("rebalance", F.col(part)).write.partitionBy(part).parquet(path)
    written = {name.removeprefix(f"{part}=") for name in child_names(rows.sparkSession, path, f"{part}=")}
    kept = {p: f for p, f in manifest["folders"].items() if p not in touched}
    return {**manifest, "version": manifest["version"] + 1, "folders": kept | {p: folder for p in sorted(written)}}


def publish(spark: SparkSession, target_path: str, manifest: dict) -> None:
    """Write a manifest; readers see the change once it is complete."""
    (spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1)
     .write.text(f"{target_path}/manifest/{VERSION}{manifest['version']}-{uuid.uuid4().hex}"))
