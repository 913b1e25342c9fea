"""CSV feeds in, CSV tables and tab-separated report files out.

Spark's CSV defaults differ from what booking feeds need: it escapes quotes
with a backslash, trims white space on write, and reads a quoted empty cell as
null. The options here keep cells exactly: quotes are doubled, spaces are kept,
null is written as a bare empty cell and empty text as a quoted empty cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.operators.tables import union_by_name
from lodgeflow.schema import BOOKINGS_SCHEMA

# On read, bare empty cells must map to null and quoted empty cells to empty
# text. Spark compares every cell with ``nullValue`` after unquoting, so the
# read side uses a marker no cell holds (the NUL character); the reader reports
# bare empty cells as that marker.
_NULL_MARKER = "\u0000"

WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}


def read_feed_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A delivered feed file (or folder) with a header; every cell is text.

    Files are read whole by default, so quoted cells holding line breaks stay
    one cell; parallelism then comes from the number of files (``write_csv``
    bounds each file's size). ``multi_line=False`` splits large files across
    tasks, but only for files known to hold no line breaks inside cells: a line
    reader would cut such a record into several rows without any error.
    """
    return spark.read.csv(path, header=True, inferSchema=False, enforceSchema=False,
                          multiLine=multi_line, **READ_OPTIONS)


def read_feeds_csv(spark: SparkSession, hotel_path: str, reservation_path: str,
                   multi_line: bool = True) -> DataFrame:
    """Both delivered feeds read from CSV and appended by column name, hotel feed first; every cell text."""
    return union_by_name([read_feed_csv(spark, hotel_path, multi_line),
                          read_feed_csv(spark, reservation_path, multi_line)])


def csv_cell(value: Column) -> Column:
    """A value as CSV text: null is bare and empty, empty text and text that a reader could misread is quoted."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'^\z|[,"\r\n]|^\s|\s\z'), quoted).otherwise(text), F.lit(""))


def write_csv(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write a table of text and numbers as CSV files with a header each, replacing earlier output.

    Spark's own CSV writer leaves cells bare whose only special feature is a space at
    an edge, which many readers trim, so lines are put together here. A task's rows are
    numbered in the order in which they are written, which tells where each file starts.
    A table without rows gives an empty file.
    """
    # Numbers never need quotes, so only text is searched for what does.
    line = F.concat_ws(",", *[csv_cell(df[c]) if kind == "string" else F.coalesce(df[c].cast("string"), F.lit("")) for c, kind in df.dtypes])
    header = F.concat_ws(",", *[csv_cell(F.lit(c)) for c in df.columns])
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    lines = df.select(F.when(place % max_records_per_file == 0, F.concat_ws("\n", header, line)).otherwise(line).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).text(path)


def read_bookings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bookings CSV files written by ``write_csv``, matched to the bookings columns by header name.

    Files are read whole (``multiLine``) so quoted line breaks survive; the
    writer bounds each file's size, so parallelism comes from the file count.
    """
    return spark.read.csv(path, schema=BOOKINGS_SCHEMA, header=True, enforceSchema=False,
                          multiLine=True, **READ_OPTIONS)


def read_bookings_positional(spark: SparkSession, path: str, has_header: bool = True) -> DataFrame:
    """A bookings CSV read by column position, whatever its header says.

    Position 0 is the status, 1 the year, 2 the month, 3 and 4 the night
    counts, 5 the segment, 6 the country and 7 the price. The header line is
    skipped, and a line with a cell count other than eight or an unreadable
    number fails the read.
    """
    return spark.read.csv(path, schema=BOOKINGS_SCHEMA, header=has_header, enforceSchema=True,
                          multiLine=True, **READ_OPTIONS)


def write_report(df: DataFrame, path: str, order: list[str], fields: list[str]) -> None:
    """Write a small report as one headerless, tab-separated text file in ``order``.

    A name holding a tab, a quote or a line break is quoted. Fails if ``path`` exists. A report has at most a few rows per month of
    data, so gathering it into one partition is bounded.
    """
    (df.repartition(1).sortWithinPartitions(*order).select(*[F.col(f).cast("string") for f in fields])
     .write.mode("errorifexists").csv(path, **{**WRITE_OPTIONS, "header": False, "sep": "\t"}))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A report file's lines: ``line_no`` from 1 in file order, then its two tab-separated fields."""
    lines = spark.read.csv(path, schema="key string, value string", sep="\t", multiLine=True, **READ_OPTIONS)
    lines = lines.withColumn("_id", F.monotonically_increasing_id())
    return lines.select(F.row_number().over(Window.orderBy("_id")).cast(T.IntegerType()).alias("line_no"), "key", "value")
