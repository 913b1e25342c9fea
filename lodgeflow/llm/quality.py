"""Document quality: boosted trees over plain statistics of each text.

A text is described by counts of its characters, words and lines, none of which depends
on its language. A histogram gradient-boosted model learns from labelled documents: the
statistics are cut into bins once, so that finding a split is adding up gradients
per bin. All trees are complete and of one depth. They lie one behind another in
flat arrays, and numpy walks all texts down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import saved
from lodgeflow.llm.text import SPACED_WORDS, byte_class, byte_hashes, pieces, word_spans

LINE_ENDS = byte_class(outside=[(0x0A, 0x0A)])
# Groups of characters whose share of a text is one statistic each.
CHARACTERS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": "abcdefghijklmnopqrstuvwxyz", "digits": "0123456789", "spaces": " \t\r\v\f",
    "stops": ".?", "shouts": "!", "commas": ",;:", "quotes": "'\"()-", "bars": "|", "symbols": "#$%&*+/<=>@[\\]^_`{}~",
}
STATISTICS = ["bytes", "words", "lines", *CHARACTERS, "beyond_ascii", "entropy", "word_length", "word_length_spread", "longest_word", "short_words",
              "capital_words", "marked_words", "distinct_words", "distinct_pairs", "words_a_line", "short_lines", "ended_lines", "distinct_lines"]

_GROUPS = np.zeros((256, len(CHARACTERS)))
for _k, _group in enumerate(CHARACTERS.values()):
    _GROUPS[[ord(c) for c in _group], _k] = 1
_UPPER = byte_class(outside=[(0, 64), (91, 255)])
_LETTER = byte_class(outside=[(0, 64), (91, 96), (123, 127)])
_ENDS = _GROUPS[:, [4, 5]].any(1)


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring bounds."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
    return total[bounds[1:]] - total[bounds[:-1]]


def distinct(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many different keys lie between neighbouring bounds."""
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((keys, of))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (np.diff(of[order]) != 0) | (keys[order][1:] != keys[order][:-1])
    return np.bincount(of[order][new], minlength=len(bounds) - 1)


def text_statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of ``STATISTICS`` for the texts, in pieces; an empty or null text has zeros."""
    for first, end, data, offsets in pieces(texts):
        n, size = end - first, np.diff(offsets)
        counts = np.bincount(np.repeat(np.arange(n), size) * 256 + data, minlength=n * 256).reshape(n, 256)
        each = lambda sums, of: sums / np.maximum(of, 1)
        share = each(counts, size[:, None])
        entropy = -(share * np.log2(np.maximum(share, 1e-300))).sum(1)

        starts, ends, words = word_spans(data, offsets, SPACED_WORDS)
        length, hashes = (ends - starts).astype(float), byte_hashes(data, starts, ends)
        n_words, mean = np.diff(words), each(per_document(length, words), np.diff(words))
        longest = np.zeros(n)
        np.maximum.at(longest, np.repeat(np.arange(n), n_words), length)
        capital = _UPPER[data[starts]] & _UPPER[data[ends - 1]] & (length > 1)
        # A pair of words is told by both hashes; the last word of a text has no partner.
        pairs = hashes * np.uint64(3) + np.roll(hashes, -1)
        pairs[words[1:][n_words > 0] - 1] = 0

        line_starts, line_ends, lines = word_spans(data, offsets, LINE_ENDS)
        n_lines = np.diff(lines)
        line_words = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
        yield np.column_stack([
            np.log1p(size), np.log1p(n_words), np.log1p(n_lines), share @ _GROUPS, share[:, 128:].sum(1), entropy, mean,
            np.sqrt(np.maximum(each(per_document(length ** 2, words), n_words) - mean ** 2, 0)), np.log1p(longest),
            each(per_document(length <= 3, words), n_words), each(per_document(capital, words), n_words),
            each(per_document(~_LETTER[data[ends - 1]], words), n_words), each(distinct(hashes, words), n_words),
            each(distinct(pairs, words), n_words), each(n_words, n_lines), each(per_document(line_words <= 3, lines), n_lines),
            each(per_document(_ENDS[data[line_ends - 1]], lines), n_lines), each(distinct(byte_hashes(data, line_starts, line_ends), lines), n_lines),
        ]).astype(np.float32)


@dataclass
class Trees:
    """Complete trees of one depth: a row per tree, its inner nodes level by level, then its leaves.

    A text goes right at a node where its statistic is above the node's limit; node ``k`` leads to ``2k + 1`` and ``2k + 2``.
    """

    base: float
    statistic: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        inner = self.limit.shape[1]
        node, tree = np.zeros((len(x), len(self.limit)), np.int64), np.arange(len(self.limit))
        for _ in range((inner + 1).bit_length() - 1):
            right = np.take_along_axis(x, self.statistic[tree, node], 1) > self.limit[tree, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - inner].sum(1)))


def fit_trees(x: np.ndarray, label: np.ndarray, trees: int = 150, depth: int = 4, rate: float = 0.1, bins: int = 64,
              least: float = 3.0, smoothing: float = 2.0) -> Trees:
    """Boost trees on the logistic loss; ``least`` is the curvature a side of a split needs, ``smoothing`` shrinks small leaves."""
    n, width = x.shape
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(np.unique(edges[:, f]), x[:, f]) for f in range(width)], 1)
    limits = np.full((width, bins), np.inf, np.float32)
    for f in range(width):
        own = np.unique(edges[:, f])
        limits[f, :len(own)] = own
    place = binned + np.arange(width) * bins
    positive = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    inner, score = 2 ** depth - 1, np.full(n, np.log(positive / (1 - positive)))
    found = Trees(float(score[0]), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1)))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve, node = label - chance, chance * (1 - chance), np.zeros(n, np.int64)
        for level in range(depth):
            nodes, before = 2 ** level, 2 ** level - 1
            cell = ((node - before)[:, None] * width * bins + place).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(2) for v in (slope, curve))
            worth = lambda a, b: a ** 2 / (b + smoothing)
            gain = worth(g, h) + worth(g[..., -1:] - g, h[..., -1:] - h) - worth(g[..., -1:], h[..., -1:])
            gain[(h < least) | (h[..., -1:] - h < least) | np.isinf(limits)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            split = np.take_along_axis(gain.reshape(nodes, -1), best[:, None], 1)[:, 0] > 1e-9
            f, b = best // bins, best % bins
            found.statistic[t, before:before + nodes] = f
            found.limit[t, before:before + nodes] = np.where(split, limits[f, b], np.inf)
            at = node - before
            node = 2 * node + 1 + (split[at] & (binned[np.arange(n), f[at]] > b[at]))
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        found.leaf[t] = rate * g / (h + smoothing)
        score += found.leaf[t][leaf]
    return found


def held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, told by their ids alone, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id column and ``statistics`` of the whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for x in text_statistics(batch.column(1)):
                lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(x)), lists], names=["id", "statistics"])
                row += len(x)

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "id bigint, statistics array<float>").withColumnRenamed("id", id_column)


def fit_quality(described: DataFrame, labels: DataFrame, most_examples: int = 20_000) -> Trees | None:
    """Learn from described documents (doc_id, statistics) and their labels (doc_id, quality 0 or 1).

    At most ``most_examples`` rows, those with the lowest hashes of their ids, reach the
    driver, so its memory is bounded and reruns agree. Without any labelled row there is no model.
    """
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("of"), F.col("quality").cast("int").alias("quality"))
    examples = (described.join(known, F.col("doc_id") == F.col("of")).select("doc_id", "quality", "statistics")
                .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "statistics").limit(most_examples).toArrow())
    if not examples.num_rows:
        return None
    x = examples.column(2).combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    return fit_trees(x, examples.column(1).to_numpy().astype(float))


def score_quality(described: DataFrame, model: Trees | None) -> DataFrame:
    """Add ``score``, the probability of label 1, to described documents; 0.5 for all without a model."""
    held = described.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            score = held.value.scores(x) if held.value else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    return described.select("doc_id", "statistics").mapInArrow(run, "doc_id bigint, score double")


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels of documents that are not held out, and score every document.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted``. Null texts count as empty, repeated rows are scored each, documents
    with a null id are never learned from, and null or other labels are ignored.
    """
    described = saved(document_statistics(docs), "statistics")
    model = fit_quality(described.where(~held_out()), labels)
    return score_quality(described, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
