"""Independent SQL statements of what the report jobs return, for DuckDB.

Each ``<name>.sql`` file beside this module states one job's result over the
feed tables (registered as views named ``hotel_booking``,
``customer_reservations``, ``feed_drops``). Statements that read the merged
``bookings`` table get ``bookings.sql`` put in front as a common table
expression. They share no code with the Spark plans and serve as test oracles.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_USES_BOOKINGS = re.compile(r"\b(FROM|JOIN)\s+bookings\b", re.IGNORECASE)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "bookings")


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text().strip().rstrip(";")
    if name != "bookings" and _USES_BOOKINGS.search(text):
        bookings = _strip_comments((HERE / "bookings.sql").read_text()).strip().rstrip(";")
        text = f"WITH bookings AS (\n{bookings}\n)\nSELECT * FROM (\n{text}\n)"
    return text


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
