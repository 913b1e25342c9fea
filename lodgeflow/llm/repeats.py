"""Passages that repeat across or within documents: shared search for words and for bytes.

A window is a fixed number of neighbouring symbols (words or bytes). Every window
is anchored at the seed in it, a shorter run of symbols, with the lowest hash.
Equal windows have equal anchors, so neighbouring windows with one anchor
travel as one run, and runs are compared only with runs of the same anchor:

1. Runs alike as a whole repeat in every window. Copies within a batch are settled
   before the shuffle, so a passage that a third of all documents share sends one row a batch.
2. Runs that share an anchor but differ, at the edges of copied passages and around
   edits, are read again from the text and compared window by window.

A seed may recur in very many different surroundings. Such common seeds are found first, on a sample
of the documents. Their runs travel by content instead, so no task holds all runs of one seed. The sample
only decides how runs travel: results are the same whichever seeds it finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import saved
from lodgeflow.llm.text import pieces, sliding, span_hashes

RUNS = "anchor bigint, content bigint, row bigint, start int, n int, copies int, settled boolean, loops boolean"
FOUND = "row bigint, start int, n int, anchor bigint, open boolean"
WINDOWS = "content bigint, row bigint, start int"

# One in so many documents is sampled. A seed is common if it anchors this many runs there, so about
# 130,000 in all: more than one task should hold and sort in memory. The list of common seeds is bounded.
SAMPLED = 32
COMMON_RUNS = 1 << 12
MOST_COMMON = 1 << 16
# Stands for the anchor of open runs whose seed is common.
COMMON = 0

# Turns a piece of text into 64-bit symbols and the documents' bounds among them.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Search:
    """What counts as a repeat: windows of ``window`` symbols, compared where seeds of ``seed`` symbols agree.

    With ``keep_first`` the first occurrence in document order does not count.
    """

    symbols: Symbols
    window: int
    seed: int
    keep_first: bool


def runs_of(values: np.ndarray, bounds: np.ndarray, search: Search) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, anchor, content hash and loop mark of each run.

    A run loops if its anchor occurs in it more than once; only then can it repeat within itself.
    """
    window, seed, width = search.window, search.seed, search.window - search.seed + 1
    none = np.zeros(0, np.int64)
    if len(values) < window:
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    at = np.arange(len(values) - seed + 1)
    seeds = span_hashes(values, at, at + seed)
    lowest = sliding(np.minimum, seeds, width)
    inside = np.zeros(len(values) + 1, np.int64)
    ends = bounds[1:]
    last = np.maximum(bounds[:-1], ends - window + 1)
    np.add.at(inside, bounds[:-1], 1)
    np.add.at(inside, last, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:len(lowest)] > 0)
    if not len(starts):
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    anchor = lowest[starts]
    new = np.concatenate([[True], (np.diff(starts) != 1) | (anchor[1:] != anchor[:-1])])
    doc = np.searchsorted(bounds, starts, side="right") - 1
    new[1:] |= doc[1:] != doc[:-1]
    first = np.flatnonzero(new)
    # Long runs, as in a text of one letter, are cut so that runs stay short.
    place = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
    first = np.flatnonzero(place % width == 0)
    n = np.diff(np.append(first, len(starts)))
    begin, anchor, doc = starts[first], anchor[first], doc[first]
    content = span_hashes(values, begin, begin + n + window - 1)
    near = np.arange(width)
    in_first = seeds[begin[:, None] + near] == anchor[:, None]
    in_last = seeds[(begin + n - 1)[:, None] + near] == anchor[:, None]
    loops = begin + in_first.argmax(1) != begin + n - 1 + width - 1 - in_last[:, ::-1].argmax(1)
    return doc, begin - bounds[doc], n, anchor, content, loops


def run_rows(batches: Iterator[pa.RecordBatch], search: Search, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The runs of each batch of (row, text); a batch's copies of a run are settled here.

    Runs of the ``common`` seeds have their content as anchor.
    """
    for batch in batches:
        rows, parts = batch.column(0).to_numpy(), []
        for first, _, data, offsets in pieces(batch.column(1)):
            doc, *rest = runs_of(*search.symbols(data, offsets), search)
            parts.append((rows[first + doc], *rest))
        if not parts:
            continue
        row, start, n, anchor, content, loops = map(np.concatenate, zip(*parts))
        order = np.lexsort((start, row, content))
        row, start, n, anchor, content, loops = (x[order] for x in (row, start, n, anchor, content, loops))
        new = np.concatenate([[True], content[1:] != content[:-1]])[:len(content)]
        group = np.cumsum(new) - 1
        copies = np.where(new, np.bincount(group, minlength=1)[group] if len(group) else 0, 0)
        if len(common):
            anchor = np.where(np.isin(anchor, common), content, anchor)
        # Settled rows need no company; a key of their own spreads them evenly.
        anchor = np.where(new, anchor, content + (row * 1000003 + start).astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(row, pa.int64()), pa.array(start, pa.int32()),
             pa.array(n, pa.int32()), pa.array(copies, pa.int32()), pa.array(~new), pa.array(loops)],
            names=[c.split()[0] for c in RUNS.split(", ")])


def groups_whole(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about ``size`` rows that never part rows of equal first column."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        keys = batch.column(0)
        if count >= size and keys[0] != keys[-1]:
            cut = int(np.searchsorted(keys.to_numpy(), keys[-1].as_py()))
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held, count = [batch.slice(cut)], batch.num_rows - cut
    if count:
        yield pa.Table.from_batches(held)


def compare_runs(batches: Iterator[pa.RecordBatch], keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Runs that repeat as a whole, and the ``open`` ones whose windows must be compared; input sorted by anchor, content, row, start."""
    for table in groups_whole(batches, 1 << 16):
        anchor, content, row, start, n, copies, settled, loops = (c.to_numpy() for c in table.columns)
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
        group, family = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
        total = np.bincount(group, copies)[group]
        repeated = ~new if keep_first else total > 1
        contents = np.bincount(family, new & ~settled)[family]
        common = anchor == content
        opened = new & ~settled & ((contents > 1) | loops | common)
        anchor = np.where(common, COMMON, anchor)
        for mask, is_open in ((settled | repeated, False), (opened, True)):
            if mask.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[mask]), pa.array(start[mask]), pa.array(n[mask]), pa.array(anchor[mask]),
                     pa.array(np.full(mask.sum(), is_open))], names=[c.split()[0] for c in FOUND.split(", ")])


def numbered(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows (row, id, text) with ``row`` unique and in the order of ids.

    Unique ids serve as row numbers. Where an id is null or repeats, the rows are
    sorted and numbered once and written, so that later reads agree.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    if not rows.groupBy("id").count().where("count > 1 or id is null").limit(1).count():
        return rows.select(F.col("id").alias("row"), "id", "text")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return saved(ordered.select(F.monotonically_increasing_id().alias("row"), "id", "text"), "numbered")


def with_lists(rows: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join texts with their list of (start, n, anchor) by row."""
    spans = lists.groupBy(F.col("row").alias("of")).agg(F.collect_list(F.struct("start", "n", "anchor")).alias("spans"))
    return rows.join(spans, F.col("row") == F.col("of"), how).drop("of")


def common_seeds(rows: DataFrame, search: Search) -> np.ndarray:
    """The seeds with the most runs among a sample of numbered rows, at most ``MOST_COMMON``."""
    none = np.zeros(0, np.uint64)
    found = (rows.where(F.pmod(F.xxhash64("row"), F.lit(SAMPLED)) == 0).select("row", "text")
             .mapInArrow(lambda b: run_rows(b, search, none), RUNS).where("not settled")
             .groupBy("anchor").count().where(F.col("count") >= COMMON_RUNS)
             .orderBy(F.desc("count"), "anchor").limit(MOST_COMMON).select("anchor"))
    return np.array([r["anchor"] for r in found.collect()], np.int64).view(np.uint64)


def repeated_runs(rows: DataFrame, search: Search, common: np.ndarray) -> DataFrame:
    """Step 1 of the search over numbered rows: whole repeats, and open runs."""
    runs = rows.select("row", "text").mapInArrow(lambda b: run_rows(b, search, common), RUNS)
    found = (runs.repartition("anchor").sortWithinPartitions("anchor", "content", "row", "start")
             .mapInArrow(lambda b: compare_runs(b, search.keep_first), FOUND))
    return saved(found, "runs")


def extended_windows(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """All placements of a window in the open runs of (row, text, spans), each with its hash."""
    for batch in batches:
        rows, spans = batch.column(0).to_numpy(), batch.column(2)
        for first, end, data, offsets in pieces(batch.column(1)):
            words, bounds = search.symbols(data, offsets)
            own = spans.slice(first, end - first)
            doc = np.repeat(np.arange(end - first), own.value_lengths().to_numpy())
            start, n = (own.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
            placed = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            doc = np.repeat(doc, n)
            at = bounds[doc] + placed
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(words, at, at + search.window).view(np.int64)), pa.array(rows[first + doc]), pa.array(placed, pa.int32())],
                names=["content", "row", "start"])


def covered(spans: pa.Scalar | list, window: int, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in a window of the given (start, n) spans."""
    if not spans:
        return np.zeros(length, dtype=bool)
    change = np.zeros(length + 1, np.int64)
    starts = np.array([s["start"] for s in spans])
    np.add.at(change, starts, 1)
    np.add.at(change, starts + np.array([s["n"] for s in spans]) + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
