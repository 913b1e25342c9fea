"""Removal of guest addresses from feed data that is older than a retention limit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.sources.drops import CELL_PATTERN, RECORD_PATTERN

ADDRESS = "@"


def without_addresses(record: Column) -> Column:
    """A record with its line end, with each cell that holds an address made bare and empty, and how many there were."""
    text = F.regexp_replace(record, r"\r?\n?\z", "")
    cells = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CELL_PATTERN), 1)
    kept = F.array_join(F.transform(cells, lambda c: F.when(c.contains(ADDRESS), "").otherwise(c)), ",")
    found = F.size(F.filter(cells, lambda c: c.contains(ADDRESS)))
    return F.struct(F.concat(kept, F.substr(record, F.length(text) + 1)).alias("text"), found.alias("n"))


def clean_drops(drops: DataFrame, limit: dt.datetime) -> DataFrame:
    """Delivered files without the addresses in those landed before ``limit``; all other text stays as it was.

    A file is split into records and cells as when it is parsed, inside its own row, and put together
    again. Its header line is left alone.
    """
    records = F.regexp_extract_all("body", F.lit(RECORD_PATTERN), 0)
    blank = F.transform(records, lambda r: r.rlike(r"^\r?\n?\z"))
    split = drops.select("*", records.alias("_records"), F.array_position(blank, F.lit(False)).alias("_header"))
    plain = lambda r: F.struct(r.alias("text"), F.lit(0).alias("n"))
    cleaned = F.transform("_records", lambda r, i: F.when((i + 1 > F.col("_header")) & r.contains(ADDRESS), without_addresses(r)).otherwise(plain(r)))
    old = F.col("landed_at") < F.lit(limit)
    parts = split.withColumn("_parts", F.when(old & F.col("body").contains(ADDRESS), cleaned))
    return parts.select(*[F.coalesce(F.array_join(F.col("_parts.text"), ""), "body").alias("body") if c == "body" else F.col(c) for c in drops.columns],
                        F.coalesce(F.aggregate("_parts.n", F.lit(0), lambda a, n: a + n), F.lit(0)).alias("addresses_removed"))


def clean_hotel_rows(hotel: DataFrame, limit: dt.datetime) -> DataFrame:
    """The hotel feed without the addresses of rows landed before ``limit``."""
    return hotel.withColumn("email", F.when(F.col("landed_at") >= F.lit(limit), F.col("email")))
