"""Table-level reshaping: recode, derive, prune, and union by column name.

Column names are matched exactly, case included, although Spark itself resolves
names without regard to case by default. Names that differ only by case are
rejected instead of being silently merged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Recode = Callable[[Column], Column]
Derive = Callable[[Mapping[str, Column]], Column]


def _check_exact(df: DataFrame, names: Iterable[str]) -> None:
    exact = set(df.columns)
    folded: dict[str, str] = {}
    for c in df.columns:
        folded.setdefault(c.lower(), c)
    for n in names:
        if n not in exact and n.lower() in folded:
            raise ValueError(f"column {n!r} differs only by case from {folded[n.lower()]!r}")


def recode_columns(df: DataFrame, changes: Mapping[str, Recode]) -> DataFrame:
    """Replace each named column in place with a function of its own value.

    Names the table does not have are skipped; column order is kept.
    """
    _check_exact(df, changes)
    present = {name: fn(F.col(f"`{name}`")) for name, fn in changes.items() if name in df.columns}
    if not present:
        return df
    return df.select(*[present[c].alias(c) if c in present else F.col(f"`{c}`") for c in df.columns])


def derive_columns(df: DataFrame, merges: Mapping[str, Derive]) -> DataFrame:
    """Append columns computed from the row, in the order given.

    Each function receives a mapping from column name to ``Column`` over the
    incoming row, so derived columns see recoded values and columns about to be
    pruned, but not each other. A derived name that already exists is an error.
    """
    clash = [n for n in merges if n in df.columns or n.lower() in {c.lower() for c in df.columns}]
    if clash:
        raise ValueError(f"derived column names already exist: {clash}")
    row = {c: F.col(f"`{c}`") for c in df.columns}
    return df.select("*", *[fn(row).alias(name) for name, fn in merges.items()])


def prune_columns(df: DataFrame, names: Iterable[str] | None) -> DataFrame:
    """Drop the named columns, keeping the order of the rest; absent names are skipped."""
    if not names:
        return df
    names = list(names)
    _check_exact(df, names)
    drop = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def mutate_table(
    df: DataFrame,
    changes: Mapping[str, Recode] | None = None,
    merges: Mapping[str, Derive] | None = None,
    prune: Iterable[str] | None = None,
) -> DataFrame:
    """Recode, then derive, then prune: the one reshaping step every feed goes through.

    The functions are ordinary Spark column expressions; arbitrary Python can be
    plugged in by wrapping it in ``F.pandas_udf`` (pass ``F.struct(*row.values())``
    for a whole-row function).
    """
    return (
        df.transform(recode_columns, changes or {})
        .transform(derive_columns, merges or {})
        .transform(prune_columns, prune)
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of any number of tables matched by exact column name.

    Columns come in first-seen order, a column a table lacks is null, and repeated
    rows stay. The merged column list is logged.
    """
    tables = list(tables)
    if not tables:
        raise ValueError("union_by_name needs at least one table")
    seen: dict[str, str] = {}
    for t in tables:
        for c in t.columns:
            other = seen.setdefault(c.lower(), c)
            if other != c:
                raise ValueError(f"columns {other!r} and {c!r} differ only by case")
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    log.info("merged columns: %s", ", ".join(merged.columns))
    return merged
