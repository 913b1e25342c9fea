"""Removing byte passages that occurred before, over the sorted suffixes of many documents.

Most repeats are whole runs of windows alike. The text around all other recurring
seeds goes, grouped by seed, into the column-wise suffix construction, whose
common prefixes tell which 100-byte strings are equal. Seeds with too many different
surroundings for one task are the exception: their windows are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.repeats import COMMON, WINDOWS, Search, common_seeds, covered, extended_windows, groups_whole, numbered, repeated_runs, with_lists
from lodgeflow.llm.suffixes import equal_windows
from lodgeflow.llm.text import byte_values, pieces, span_hashes

# So many bytes of text, with the groups that end in them, are sorted together.
BATCH_BYTES = 2 << 20
SLICES = "anchor bigint, row bigint, start int, bytes binary"
REPEATS = "row bigint, start int, n int, anchor bigint"


def byte_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(data), offsets


def text_slices(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the open runs of (row, text, spans), but for those of common seeds."""
    for batch in batches:
        for first, end, data, offsets in pieces(batch.column(1)):
            text, out = data.tobytes(), []
            for i in range(end - first):
                row = batch.column(0)[first + i].as_py()
                for s in batch.column(2)[first + i].as_py():
                    if s["anchor"] == COMMON:
                        continue
                    at = int(offsets[i]) + s["start"]
                    out.append((s["anchor"], row, s["start"], text[at:at + s["n"] + window - 1]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                                                 names=[c.split()[0] for c in SLICES.split(", ")])


def worth_sorting(data: np.ndarray, bounds: np.ndarray, anchors: np.ndarray, window: int, seed: int) -> np.ndarray:
    """Slices that agree with another, or another place of their own, beyond the seed.

    A window reaches at least half its other bytes beyond the seed on one side, so slices without
    such company on either side can't share one.
    """
    half = (window - seed + 1) // 2
    values, at = byte_values(data), np.arange(len(data) - seed + 1)
    owner = np.searchsorted(bounds, at, side="right") - 1
    at = at[(span_hashes(values, at, at + seed).view(np.int64) == anchors[owner]) & (at + seed <= bounds[owner + 1])]
    owner, found = np.searchsorted(bounds, at, side="right") - 1, np.zeros(len(anchors), dtype=bool)
    for low, high in ((at - half, at + seed), (at, at + seed + half)):
        inside = (low >= bounds[owner]) & (high <= bounds[owner + 1])
        _, back, count = np.unique(span_hashes(values, low[inside], high[inside]), return_inverse=True, return_counts=True)
        found[owner[inside][count[back] > 1]] = True
    return found


def repeats_by_suffix(batches: Iterator[pa.RecordBatch], window: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Windows of the slices that are equal to an earlier one, as runs; slices come sorted by anchor."""
    for table in groups_whole(batches, BATCH_BYTES // (2 * window)):
        rows, starts = table.column(1).to_numpy(), table.column(2).to_numpy().astype(np.int64)
        column = table.column(3).combine_chunks()
        _, _, data, bounds = next(iter(pieces(column, 1 << 62)))
        useful = worth_sorting(data, bounds, table.column(0).to_numpy(), window, seed)
        if not useful.any():
            continue
        rows, starts = rows[useful], starts[useful]
        _, _, data, bounds = next(iter(pieces(column.filter(pa.array(useful)), 1 << 62)))
        string, offset, kind = equal_windows(data, bounds, window)
        row, start = rows[string], starts[string] + offset
        order = np.lexsort((start, row, kind))
        again = order[1:][kind[order[1:]] == kind[order[:-1]]]
        again = again[np.lexsort((start[again], row[again]))]
        row, start = row[again], start[again]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(start) != 1)])[:len(row)])
        n = np.diff(np.append(first, len(row)))
        yield pa.RecordBatch.from_arrays([pa.array(row[first]), pa.array(start[first], pa.int32()), pa.array(n, pa.int32()),
                                          pa.array(np.zeros(len(n), np.int64))], names=[c.split()[0] for c in REPEATS.split(", ")])


def without_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut the spans of (id, text, spans) out of the texts."""
    for batch in batches:
        spans, out = batch.column(2), []
        for first, end, data, offsets in pieces(batch.column(1)):
            for i in range(end - first):
                own = data[offsets[i]:offsets[i + 1]]
                gone = covered(spans[first + i].as_py(), window, len(own))
                out.append((len(own), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), own[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(),) * 3 + (pa.binary(),))]],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def later_windows(opened: DataFrame, search: Search) -> DataFrame:
    """Windows in the open runs of common seeds that are equal to an earlier one."""
    spans = F.filter("spans", lambda s: s["anchor"] == COMMON)
    windows = (opened.withColumn("spans", spans).where(F.size("spans") > 0)
               .mapInArrow(lambda b: extended_windows(b, search), WINDOWS))
    place = F.struct("row", "start")
    firsts = windows.groupBy("content").agg(F.count("*").alias("count"), F.min(place).alias("first")).where("count > 1")
    return (windows.join(firsts, "content").where(place > F.col("first"))
            .select("row", "start", F.lit(1).alias("n"), F.lit(0).cast("bigint").alias("anchor")))


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          window: int = 100, seed: int = 32) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document.
    Returns one row per row of ``docs``: the id column, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes; a cut may
    fall inside a character. Strings are judged on the input, never cross documents and
    may overlap. Null texts are empty. Rows with equal ids are taken in order of their text.
    """
    search = Search(byte_symbols, window, seed, keep_first=True)
    rows = numbered(docs, id_column, text_column)
    common = common_seeds(rows, search)
    found = repeated_runs(rows, search, common)
    opened = with_lists(rows.select("row", "text"), found.where("open"), "inner")
    slices = opened.mapInArrow(lambda b: text_slices(b, window), SLICES)
    sorted_out = (slices.repartition("anchor").sortWithinPartitions("anchor")
                  .mapInArrow(lambda b: repeats_by_suffix(b, window, seed), REPEATS))
    repeats = found.where("not open").select("row", "start", "n", "anchor").union(sorted_out)
    if len(common):
        repeats = repeats.union(later_windows(opened, search))
    return (with_lists(rows, repeats, "left").select("id", "text", "spans")
            .mapInArrow(lambda b: without_repeats(b, window), "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
            .withColumnRenamed("id", id_column))
