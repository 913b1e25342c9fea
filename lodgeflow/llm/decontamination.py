"""Finding benchmark passages in documents with Wu-Manber multi-pattern search over words.

Patterns are the benchmark's word windows. A table of shifts, looked up by the
hash of the last two words read, tells how far the search may jump without missing
a pattern; most positions are never looked at. Where the shift is zero, the same
hash names a bucket of patterns, and those are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import saved
from lodgeflow.llm.text import LOWER, byte_class, byte_hashes, pieces, word_spans

# Words are runs of digits, letters a to z and characters beyond ASCII.
PLAIN_WORDS = byte_class(outside=[(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
TABLE_BITS = 18


class PatternTable:
    """Shift and bucket tables for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[int, ...], set[int]]):
        self.length, self.patterns = length, patterns
        self.block = min(2, length)
        self.shifts = np.full(1 << TABLE_BITS, length - self.block + 1, dtype=np.int64)
        self.buckets: dict[int, list[tuple[int, ...]]] = defaultdict(list)
        for words in patterns:
            slots = self.slots(np.array(words, dtype=np.uint64))
            for k, slot in enumerate(slots.tolist()):
                self.shifts[slot] = min(self.shifts[slot], len(slots) - 1 - k)
            self.buckets[int(slots[-1])].append(words)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The table slot of the block that ends at each word, from the first full block on."""
        if self.block == 2:
            words = words[:-1] * np.uint64(31) + words[1:]
        return (words * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[int, set[int]]]:
        """First word and items of each place where a pattern occurs."""
        if len(words) < self.length:
            return
        slots = self.slots(words)
        shifts = self.shifts[slots].tolist()
        at, end, first = self.length - self.block, len(shifts), self.length - self.block
        while at < end:
            shift = shifts[at]
            if shift:
                at += shift
                continue
            start = at - first
            for pattern in self.buckets.get(int(slots[at]), ()):
                if words[start] == pattern[0] and tuple(words[start:start + self.length].tolist()) == pattern:
                    yield start, self.patterns[pattern]
            at += 1


def word_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    """The 64-bit hashes of each text's words."""
    for first, end, data, offsets in pieces(texts):
        data = LOWER[data]
        starts, ends, bounds = word_spans(data, offsets, PLAIN_WORDS)
        hashes = byte_hashes(data, starts, ends)
        for i in range(end - first):
            yield hashes[bounds[i]:bounds[i + 1]]


def pattern_tables(items: pa.Table, window: int) -> list[PatternTable]:
    """One table per pattern length: windows of ``window`` words, and shorter items whole."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, words in zip(items.column(0).to_pylist(), word_lists(items.column(1)), strict=True):
        length = min(window, len(words))
        for k in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[k:k + length].tolist())].add(item)
    return [PatternTable(length, patterns) for length, patterns in sorted(by_length.items())]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        window: int = 10, part_bytes: int = 16 << 20) -> DataFrame:
    """Per document the words that lie in an occurrence of a benchmark window.

    Returns one row per row of ``docs``: the id column, ``n_words``, ``n_hit``,
    ``item_ids`` (those with occurring windows, sorted as strings) and
    ``contaminated``. Null texts have no words; benchmark items without words
    match nothing. The benchmark is searched in parts of at most ``part_bytes`` of
    text (a larger item is a part of its own), so the tables sent to the executors are
    bounded however large it grows.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null and item_id is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // part_bytes + 1
    spark = docs.sparkSession
    # Each row keeps its own number, so repeated rows are told apart when parts are merged.
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    if parts > 1:
        rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "numbered")
    else:
        rows = rows.withColumn("row", F.lit(0).cast("bigint"))

    def search(part: int) -> DataFrame:
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        tables = spark.sparkContext.broadcast(pattern_tables(own.toArrow(), window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, found = [], [], []
                for words in word_lists(batch.column(1)):
                    starts, item_ids = {}, set()
                    for table in tables.value:
                        for start, of in table.occurrences(words):
                            starts[start] = max(starts.get(start, 0), start + table.length)
                            item_ids |= of
                    counts.append(len(words))
                    spans.append([x for s in sorted(starts) for x in (s, starts[s])])
                    found.append(sorted(item_ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int64())),
                     pa.array(found, pa.list_(pa.int64()))], names=["id", "row", "n_words", "spans", "items"])

        return rows.select("id", "text", "row").mapInArrow(run, "id bigint, row bigint, n_words bigint, spans array<bigint>, items array<bigint>")

    found = search(0)
    for part in range(1, parts):
        found = found.union(search(part))
    if parts > 1:
        found = (found.groupBy("id", "row").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                                                F.flatten(F.collect_list("items")).alias("items")))
    # Walk over the spans in order and add what each covers beyond those before it.
    covered = F.expr("""aggregate(array_sort(transform(sequence(0, size(spans) - 2, 2), i -> struct(spans[i] as s, spans[i + 1] as e))),
        struct(0L as hit, 0L as upto),
        (a, x) -> struct(a.hit + greatest(0L, x.e - greatest(a.upto, x.s)) as hit, greatest(a.upto, x.e) as upto), a -> a.hit)""")
    return found.select(F.col("id").alias(id_column), "n_words",
                        F.when(F.size("spans") > 0, covered).otherwise(F.lit(0).cast("bigint")).alias("n_hit"),
                        F.array_sort(F.transform(F.array_distinct("items"), lambda i: i.cast("string"))).alias("item_ids"),
                        (F.size("spans") > 0).alias("contaminated"))


def items_digest(item_ids: str = "item_ids") -> F.Column:
    """SHA-256 of the comma-joined item ids."""
    return F.sha2(F.concat_ws(",", F.col(item_ids)).cast("binary"), 256)


