"""Delivered CSV files held as text: parse, check headers, validate records.

Each row of the delivery log (``feed_drops``) carries one whole CSV file in
``body``. The file is parsed inside the row with built-in regular expression
functions, so parsing runs in the JVM, in parallel over files, with no shuffle:

1. ``regexp_extract_all`` splits the body into records: a record is a run of
   comma-separated fields ended by LF or CRLF, where a field is either quoted
   (and may then hold commas, line breaks and doubled quotes) or plain text.
2. The first non-blank record is the header; blank lines are not records.
3. Each record is split into cells the same way and quoted cells are unquoted.

Cells are then addressed by the file's own header names, so files with
different column orders, a missing or an extra column line up by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.columns import arrival_date, is_finite_number_text, is_integer_text, month_number_or_null, utc_date
from lodgeflow.schema import HOTEL_FEED_COLUMNS, RESERVATION_FEED_COLUMNS
from lodgeflow.session import write_work_table

# A quoted field (doubled quotes inside) or a plain field.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^,\n]*+)'
# One record with its line end; group 1 is the record text without the LF.
RECORD_PATTERN = rf'({_FIELD}(?:,{_FIELD})*)\r?(?:\n|\z)'
# One cell of a record that has been given a leading comma, so that every match
# starts with a comma and none is empty; group 1 is the raw cell text. A quoted
# cell must be followed by a comma or the end, otherwise it is read as plain text.
CELL_PATTERN = rf',({_QUOTED}(?=,|\z)|[^,]*+)'

# Every column a delivered file may carry, in output order.
DROP_COLUMNS = HOTEL_FEED_COLUMNS + ["notes"] + [
    c for c in RESERVATION_FEED_COLUMNS if c not in HOTEL_FEED_COLUMNS
]
EXPECTED_COLUMNS = {"hotel": HOTEL_FEED_COLUMNS, "reservations": RESERVATION_FEED_COLUMNS}


def split_records(body: Column) -> Column:
    """CSV text to its non-blank records (line ends removed), in file order."""
    recs = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1)
    recs = F.transform(recs, lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.filter(recs, lambda r: r != "")


def unquote(cell: Column) -> Column:
    """A quoted cell loses its enclosing quotes and doubled quotes become one."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.regexp_replace(F.substring(cell, 2, F.length(cell) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(cell)


def split_cells(record: Column) -> Column:
    """One CSV record to its unquoted cells."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1), unquote)


def header_cells(body: Column) -> Column:
    """The header names of a file: the first line split on commas outside quotes."""
    first_line = F.regexp_extract(body, r"^([^\n]*)", 1)
    return split_cells(F.regexp_replace(first_line, r"\r\z", ""))


def drop_records(drops: DataFrame) -> DataFrame:
    """One row per record of every delivered file: its number, its cells and where its file has which column.

    ``record_no`` counts non-blank records after the header from 1. The header is searched once per
    file; its records carry only its ``width`` and the ``places`` of ``DROP_COLUMNS``, 0 where one is missing.
    """
    parsed = drops.select("drop_id", "feed", split_records(F.col("body")).alias("_recs"))
    parsed = parsed.select("drop_id", "feed",
                           split_cells(F.get(F.col("_recs"), 0)).alias("_header"),
                           F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))).alias("_rows"))
    found = parsed.select("drop_id", "feed", "_rows", F.size("_header").alias("width"),
                          F.array(*[F.array_position("_header", F.lit(c)).cast("int") for c in DROP_COLUMNS]).alias("places"))
    exploded = found.select("drop_id", "feed", "width", "places", F.posexplode("_rows").alias("_pos", "_rec"))
    return exploded.select("drop_id", "feed", (F.col("_pos") + 1).cast("int").alias("record_no"),
                           "width", "places", split_cells(F.col("_rec")).alias("cells"))


def cell(name: str) -> Column:
    """The cell under header ``name``; null when the file has no such column."""
    return F.get(F.col("cells"), F.get("places", F.lit(DROP_COLUMNS.index(name))) - 1)


def has_header_width() -> Column:
    return F.size("cells") == F.col("width")


def feed_drop_csv_scan(drops: DataFrame) -> DataFrame:
    """Every record whose cell count matches its header, as text columns named by the header."""
    recs = drop_records(drops).filter(has_header_width())
    return recs.select("drop_id", "feed", "record_no", *[cell(c).alias(c) for c in DROP_COLUMNS])


def feed_header_check(drops: DataFrame) -> DataFrame:
    """Each file's header against its feed's expected columns (exact names, any order)."""
    expected = F.when(F.col("feed") == "hotel", F.array(*[F.lit(c) for c in HOTEL_FEED_COLUMNS])) \
        .when(F.col("feed") == "reservations", F.array(*[F.lit(c) for c in RESERVATION_FEED_COLUMNS])) \
        .otherwise(F.array().cast("array<string>"))
    got = header_cells(F.col("body"))
    missing = F.array_sort(F.array_distinct(F.array_except(expected, got)))
    extra = F.array_sort(F.array_distinct(F.array_except(got, expected)))
    return (drops.select("drop_id", "feed", missing.alias("missing_columns"), extra.alias("extra_columns"))
            .select("drop_id", "feed",
                    ((F.size("missing_columns") == 0) & (F.size("extra_columns") == 0)).alias("header_ok"),
                    "missing_columns", "extra_columns"))


def _month_ok() -> Column:
    m = cell("arrival_month")
    hotel_ok = month_number_or_null(m).isNotNull()
    res_ok = is_integer_text(m) & m.try_cast("int").between(1, 12)
    return F.coalesce(F.when(F.col("feed") == "hotel", hotel_ok).otherwise(res_ok), F.lit(False))


def rejection_reason() -> Column:
    """The first check a record fails, or null when it can become a booking."""
    return (F.when(~has_header_width(), F.lit("cell_count"))
            .when(~is_integer_text(cell("arrival_year")), F.lit("year"))
            .when(~_month_ok(), F.lit("month"))
            .when(~is_finite_number_text(cell("stays_in_weekend_nights"))
                  | ~is_finite_number_text(cell("stays_in_week_nights")), F.lit("nights"))
            .when(~is_finite_number_text(cell("avg_price_per_room")), F.lit("rate")))


def checked_records(drops: DataFrame) -> DataFrame:
    """All records with their rejection reason (null for valid records)."""
    return drop_records(drops).withColumn("reason", rejection_reason())


def first_deliveries(drops: DataFrame) -> DataFrame:
    """Drops that are not re-deliveries of an earlier file (same file name and body, smaller drop_id).

    Bodies are compared through a SHA-256 digest plus their length, so only a
    narrow (name, digest, length, id) table is shuffled. The ids of the
    re-deliveries, few beside all files, are written to the shared work folder
    and read back for the anti join, so the planner knows their size and
    broadcasts them while they are small; the file bodies then stay in place.
    """
    file = ["file_name", "_digest", "_len"]
    keyed = drops.select("drop_id", "file_name", F.sha2(F.col("body"), 256).alias("_digest"),
                         F.length("body").alias("_len"))
    repeated = keyed.groupBy(*file).agg(F.min("drop_id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    again = write_work_table(keyed.join(repeated, file).filter("drop_id > _first").select("drop_id"), "redeliveries")
    return drops.join(again, "drop_id", "left_anti")


def drop_delivery_lag(drops: DataFrame) -> DataFrame:
    """Per delivered file: the latest arrival date among its records and the days until it landed.

    Every delivery counts, re-deliveries included. A record gives a date when
    its cell count matches the header and its year, month and day cells form a
    real date (``arrival_date_day_of_month`` in hotel files, ``arrival_date``
    in reservation files); ``dated_records`` counts those. ``lag_days`` is the
    landing day minus the latest arrival date, so a file delivered after every
    stay it lists began has a positive lag. A file is one row of the log, so
    the whole computation runs inside the row with array functions: no
    explode and no shuffle.
    """
    recs = drops.select("drop_id", "feed", "file_name", "landed_at", split_records(F.col("body")).alias("_recs"))
    split = recs.select(
        "drop_id", "feed", "file_name", "landed_at",
        split_cells(F.get(F.col("_recs"), 0)).alias("_header"),
        F.transform(F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))), split_cells).alias("_rows"))
    day_name = F.when(F.col("feed") == "hotel", F.lit("arrival_date_day_of_month")).otherwise(F.lit("arrival_date"))
    header = F.coalesce(F.col("_header"), F.array().cast("array<string>"))
    positions = split.select(
        "drop_id", "feed", "file_name", "landed_at", "_rows", F.size(header).alias("_width"),
        F.array_position(header, F.lit("arrival_year")).cast("int").alias("_y"),
        F.array_position(header, F.lit("arrival_month")).cast("int").alias("_m"),
        F.array_position(header, day_name).cast("int").alias("_d"))

    def record_date(cells: Column) -> Column:
        def at(pos: str) -> Column:
            return F.get(cells, F.col(pos) - 1)
        return F.when(F.size(cells) == F.col("_width"), arrival_date(F.col("feed"), at("_y"), at("_m"), at("_d")))

    dated = positions.select("drop_id", "feed", "file_name", "landed_at",
                             F.filter(F.transform("_rows", record_date), lambda x: x.isNotNull()).alias("_dates"))
    latest = F.array_max("_dates")
    return dated.select("drop_id", "feed", "file_name", "landed_at",
                        F.size("_dates").alias("dated_records"),
                        latest.alias("latest_arrival"),
                        F.datediff(utc_date("landed_at"), latest).alias("lag_days"))
