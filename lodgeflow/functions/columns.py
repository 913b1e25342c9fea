"""Column-level functions: parsing, recoding, pricing and labels.

Every function maps ``Column`` to ``Column`` using built-in Spark expressions, so
the work stays inside whole-stage code generation. Values that must not be
silently turned into nulls (a month name that is not a month, a night count that
is not a number) stop the job with ``raise_error`` and name the column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.schema import CANCELED, MONEY, MONTHS, NOT_CANCELED

# A whole number written in plain digits, optionally signed ("7", "07", "-1").
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number in plain or exponent notation ("2", "2.0", "-1.00", ".5", "1e3").
# Words such as "nan" or "inf" are not numbers here.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_array() -> Column:
    """The twelve English month names as a literal array column."""
    return F.array(*[F.lit(m) for m in MONTHS])


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value.cast("string"), F.lit("NULL"))))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a whole number that fits an int."""
    c = _col(c)
    return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def is_finite_number_text(c: Column | str) -> Column:
    """True when the text is a decimal number whose double value is finite."""
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL_TEXT) & (F.abs(c.try_cast("double")) < F.lit(float("inf"))), F.lit(False))


def parse_int(c: Column | str, name: str) -> Column:
    """Text to int; anything but a whole number fails the job."""
    c = _col(c)
    return F.when(is_integer_text(c), c.cast("int")).otherwise(_fail(f"{name} is not a whole number: ", c))


def parse_double(c: Column | str, name: str) -> Column:
    """Text to double; empty, null, non-numeric or non-finite text fails the job."""
    c = _col(c)
    return F.when(is_finite_number_text(c), c.cast("double")).otherwise(_fail(f"{name} is not a finite number: ", c))


def month_number_or_null(c: Column | str) -> Column:
    """Exact, case-sensitive English month name to 1-12; null for anything else."""
    pos = F.array_position(months_array(), _col(c)).cast("int")
    return F.when(pos > 0, pos)


def month_number(c: Column | str, name: str = "arrival_month") -> Column:
    """Exact, case-sensitive English month name to 1-12; any other text fails the job."""
    c = _col(c)
    n = month_number_or_null(c)
    return F.coalesce(n, _fail(f"{name} is not an English month name: ", c))


def month_name(m: Column | str) -> Column:
    """Month number 1-12 to its English name; any other number fails the job."""
    m = _col(m)
    return F.coalesce(F.get(months_array(), m - 1), _fail("month number out of range: ", m))


def cancel_flag(c: Column | str) -> Column:
    """Reservation status to the bookings flag: exactly 'Canceled' is '1', all else '0'."""
    return F.when(_col(c).eqNullSafe("Canceled"), F.lit(CANCELED)).otherwise(F.lit(NOT_CANCELED))


def round_cents(x: Column | str) -> Column:
    """Round a double to cents from its exact binary value, ties to even.

    ``format_number`` rounds the exact binary expansion half-even, which is what
    Python's ``round(x, 2)`` does; ``round`` and ``bround`` first scale the double
    and so disagree on values such as 2.675.
    """
    return F.replace(F.format_number(_col(x), 2), F.lit(","), F.lit("")).cast(MONEY)


def stay_price(weekend: Column | str, week: Column | str, rate: Column | str) -> Column:
    """Rate times nights, rounded to cents; -1 when either night count is negative.

    The rate comes first in the product, so a rate that fails to parse stops the
    job even where the nights are negative.
    """
    weekend, week, rate = _col(weekend), _col(week), _col(rate)
    nights = F.when((weekend >= 0) & (week >= 0), week + weekend)
    return round_cents(F.coalesce(rate * nights, F.lit(-1.0)))


def period_label(year: Column | str, month: Column | str) -> Column:
    """Year and month number to a label such as '2016-July'."""
    return F.concat_ws("-", _col(year).cast("string"), month_name(month))


def text_period_key(year: Column | str, month: Column | str) -> Column:
    """Year, '-', unpadded month number, as text: the revenue tie-break order."""
    return F.concat_ws("-", _col(year).cast("string"), _col(month).cast("string"))


def fold_text(c: Column | str) -> Column:
    """Trim edge white space (Unicode rules), then lower-case."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz")))


def arrival_date(feed: Column, year: Column, month: Column, day: Column) -> Column:
    """A record's arrival date from its text cells; null unless the parts form a real date.

    Hotel rows and files spell the month as an English name, other feeds as a number.
    """
    y = F.when(is_integer_text(year), year.try_cast("int"))
    m = F.when(feed == "hotel", month_number_or_null(month)) \
        .otherwise(F.when(is_integer_text(month), month.try_cast("int")))
    d = F.when(is_integer_text(day), day.try_cast("int"))
    month_days = F.when(y.between(1, 9999) & m.between(1, 12),
                        F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    return F.when(d.between(F.lit(1), month_days), F.make_date(y, m, d))
