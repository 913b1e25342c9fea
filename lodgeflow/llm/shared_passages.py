"""Removing word passages that occur in more than one place, by seed and extend.

Documents are joined on winnowed seeds: of all 12-word seeds of a 35-word window, the one
with the lowest hash. Where a seed recurs, the match is extended both ways: every
placement of a window around the seed is compared with those around its other
occurrences. Occurrences that still agree stay together as a group, so a
passage found in a thousand documents costs a thousand rows, not a million pairs.
Neighbouring matches join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.repeats import WINDOWS, Search, common_seeds, covered, extended_windows, numbered, repeated_runs, with_lists
from lodgeflow.llm.text import SPACED_WORDS, byte_hashes, pieces, word_spans


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the documents' bounds among them."""
    starts, ends, bounds = word_spans(data, offsets, SPACED_WORDS)
    return byte_hashes(data, starts, ends), bounds


def without_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut the spans of (id, text, spans) out of the texts."""
    for batch in batches:
        spans, counts, removed, kept = batch.column(2), [], [], []
        for first, end, data, offsets in pieces(batch.column(1)):
            starts, ends, bounds = word_spans(data, offsets, SPACED_WORDS)
            text = data.tobytes()
            for i in range(end - first):
                lo, hi = bounds[i], bounds[i + 1]
                gone = covered(spans[first + i].as_py(), window, hi - lo)
                counts.append(hi - lo)
                removed.append(int(gone.sum()))
                kept.append(b" ".join(text[offsets[i]:offsets[i + 1]].split()) if not removed[-1] else
                            b" ".join([text[a:b] for a, b in zip(starts[lo:hi][~gone].tolist(), ends[lo:hi][~gone].tolist())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept"])


def remove_shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           window: int = 35, seed: int = 12) -> DataFrame:
    """Remove every word covered by a ``window``-word passage that also starts anywhere else.

    Returns one row per row of ``docs``: the id column, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by one space. All occurrences go, the first as
    well. Passages are judged on the input, lie within one document and may
    overlap. Null texts have no words. Repeated rows are copies of each other.
    """
    search = Search(word_symbols, window, seed, keep_first=False)
    rows = numbered(docs, id_column, text_column)
    found = repeated_runs(rows, search, common_seeds(rows, search))
    opened = (with_lists(rows.select("row", "text"), found.where("open"), "inner")
              .mapInArrow(lambda b: extended_windows(b, search), WINDOWS))
    again = opened.groupBy("content").count().where("count > 1").select("content")
    extended = opened.join(again, "content").select("row", "start", F.lit(1).alias("n"), F.lit(0).cast("bigint").alias("anchor"))
    repeats = found.where("not open").select("row", "start", "n", "anchor").union(extended)
    return (with_lists(rows, repeats, "left").select("id", "text", "spans")
            .mapInArrow(lambda b: without_repeats(b, window), "id bigint, n_words bigint, n_removed bigint, kept string")
            .withColumnRenamed("id", id_column))
