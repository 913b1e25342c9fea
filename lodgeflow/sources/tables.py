"""Reading the landed feed tables.

The feed tables are stored as Parquet, one dataset per table under a data
folder. Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOTEL = "hotel_booking"
RESERVATIONS = "customer_reservations"
DROPS = "feed_drops"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOTEL)


def read_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESERVATIONS)


def read_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DROPS)
