"""Alignment of two tokenizers' ids over the same texts, and how often ids are linked in a corpus.

Both tokenizers cover a text's bytes without gaps, so wherever tokens of both end at one
byte, the text can be cut. Cuts are found by divide and conquer: a bisect locates a common end near the
middle of an interval, and both halves are searched again. An interval
without a common end inside is a group: its tokens correspond as a whole, and those that
overlap are linked. All intervals of many documents are searched together, level by level.

How many documents hold a pair of ids linked is counted for the whole corpus. Documents are
handled in pieces of about a megabyte, and only a piece's different pairs are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.components import saved
from lodgeflow.llm.repeats import numbered
from lodgeflow.llm.text import list_column, pieces
from lodgeflow.llm.token_files import WordwiseEncoder

SPACE = "▁"
ALIGNED = ("piece bigint, id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "places array<int>, times array<int>, pairs array<bigint>, held array<int>")


class Vocabulary:
    """The bytes of every id, for joining the tokens of many documents at once."""

    def __init__(self, tokens: dict[int, bytes]):
        self.lengths = np.zeros(max(tokens) + 1, np.int64)
        self.lengths[list(tokens)] = [len(t) for t in tokens.values()]
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.flat = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        shift = self.starts[ids] - np.concatenate([[0], np.cumsum(lengths)])[:-1]
        return self.flat[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)]


def byte_level_alphabet() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: visible Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """A byte-level BPE file of the ``tokenizers`` library; strings of special tokens are plain text."""

    def __init__(self, path: str):
        self.encoder = WordwiseEncoder(path)
        self.encoder.tokenizer.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        self.vocabulary = Vocabulary({i: bytes(alphabet[c] for c in token) for token, i in self.encoder.tokenizer.get_vocab().items()})

    def encode(self, texts: list[str], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = self.encoder.encode(data, offsets)
        return ids.astype(np.int64), bounds


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        piece = lambda i: bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace(SPACE, " ").encode()
        self.vocabulary = Vocabulary({i: piece(i) for i in range(self.model.vocab_size())})

    def encode(self, texts: list[str], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(texts, num_threads=1)
        bounds = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        return np.fromiter((i for ids in found for i in ids), np.int64, int(bounds[-1])), bounds


_tokenizers: dict[str, ByteLevelTokenizer | PieceTokenizer] = {}


def tokenizer(path: str) -> ByteLevelTokenizer | PieceTokenizer:
    """The tokenizer of a file, loaded once a process."""
    if path not in _tokenizers:
        _tokenizers[path] = PieceTokenizer(path) if path.endswith(".model") else ByteLevelTokenizer(path)
    return _tokenizers[path]


def whole(ids: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts' tokens, joined, are the text's own bytes."""
    ends = np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])[bounds]
    same = np.diff(ends) == np.diff(offsets)
    of = np.repeat(np.arange(len(same)), np.diff(offsets))
    inside = same[of]
    other = vocabulary.joined(ids[np.repeat(same, np.diff(bounds))])
    same[of[inside][data[inside] != other]] = False
    return same


def next_common(a: np.ndarray, b: np.ndarray, place: np.ndarray, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Where ``a`` and ``b`` hold the next value of both, from the given places in ``a`` on (``side`` left) or back (right).

    Bisects go to and fro until both agree, at the latest at the first or last value, which are common.
    """
    step = -1 if side == "right" else 0
    i, j = place.copy(), np.searchsorted(b, a[place], side) + step
    while len(apart := np.flatnonzero(a[i] != b[j])):
        i[apart] = np.searchsorted(a, b[j[apart]], side) + step
        j[apart] = np.searchsorted(b, a[i[apart]], side) + step
    return i, j


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two rising sequences of all values they share; the first and the last must be common."""
    low, high = np.array([0]), np.array([len(a) - 1])
    cuts = [(low, low), (high, np.array([len(b) - 1]))]
    while len(low := low[wide := high - low > 1]):
        high = high[wide]
        middle = (low + high) // 2
        i, j = next_common(a, b, middle, "left")
        back = np.flatnonzero(i >= high)
        i[back], j[back] = next_common(a, b, middle[back], "right")
        inside = i > low
        low, high, i, j = low[inside], high[inside], i[inside], j[inside]
        cuts.append((i, j))
        low, high = np.concatenate([low, i]), np.concatenate([i, high])
    places, others = (np.concatenate(c) for c in zip(*cuts))
    order = np.unique(places, return_index=True)[1]
    return places[order], others[order]


def group_texts(ids: tuple[np.ndarray, np.ndarray], bounds: tuple[np.ndarray, np.ndarray], cuts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all documents' groups, such as ``5,6|7;8|9``, and the documents' bounds among them."""
    (a, b), (cut_a, cut_b) = ids, cuts
    order = np.empty(len(a) + len(b), np.int64)
    order[:len(a)] = np.arange(len(a)) + np.repeat(cut_b[:-1], np.diff(cut_a))
    order[len(a):] = np.arange(len(b)) + np.repeat(cut_a[1:], np.diff(cut_b))
    mark = np.full(len(order), ord(","), np.uint8)
    mark[cut_a[1:] - 1] = ord("|")
    mark[len(a) + cut_b[1:] - 1] = ord(";")
    mark[len(a) + bounds[1][1:] - 1] = 0
    digits = np.arange(max(a.max(), b.max()) + 1).astype("S")
    width = digits.dtype.itemsize
    text = np.zeros((len(order), width + 1), np.uint8)
    text[order, :width] = digits.view(np.uint8).reshape(-1, width)[np.concatenate([a, b])]
    text[order, width] = mark
    used = text != 0
    return text[used], np.concatenate([[0], np.cumsum(used.sum(1))])[bounds[0] + bounds[1]]


def align_piece(texts: list[str], data: np.ndarray, offsets: np.ndarray, tokenizers: tuple) -> dict[str, np.ndarray]:
    """Tokens, groups and links of some documents whose texts, each with a space before it, lie one behind another."""
    n = len(texts)
    encoded = [t.encode(texts, data, offsets) for t in tokenizers]
    good = np.logical_and.reduce([whole(ids, bounds, t.vocabulary, data, offsets) for t, (ids, bounds) in zip(tokenizers, encoded)])
    ids = tuple(i[np.repeat(good, np.diff(bounds))] for i, bounds in encoded)
    counts = [np.where(good, np.diff(bounds), 0) for _, bounds in encoded]
    found = {"n_a": counts[0], "n_b": counts[1]}
    if not good.any():
        none, bounds = np.zeros(0, np.int64), np.zeros(n + 1, np.int64)
        return found | {"n_groups": bounds[1:], "n_links": bounds[1:], "groups": (none.astype(np.uint8), bounds), "places": (none, bounds), "times": none, "pairs": none, "held": none}
    a, b = (np.concatenate([[0], np.cumsum(t.vocabulary.lengths[i])]) for t, i in zip(tokenizers, ids))
    cuts = shared_cuts(a, b)
    bounds = tuple(np.concatenate([[0], np.cumsum(c[good])]) for c in counts)
    per_text = lambda values: np.bincount(np.flatnonzero(good), values, n).astype(np.int64)
    spread = lambda limits: limits[np.concatenate([[0], np.cumsum(good)])]
    found["n_groups"] = per_text(np.diff(np.searchsorted(cuts[0], bounds[0])))
    text, text_bounds = group_texts(ids, bounds, cuts)
    found["groups"] = text, spread(text_bounds)
    # Between two neighbouring ends of any kind lies the overlap of exactly one pair of tokens.
    ends = np.unique(np.concatenate([a[1:], b[1:]]))
    links = ids[0][np.searchsorted(a[1:], ends)] << 32 | ids[1][np.searchsorted(b[1:], ends)]
    n_links = np.diff(np.searchsorted(ends, a[bounds[0]], "right"))
    found["n_links"] = per_text(n_links)
    pairs, place = np.unique(links, return_inverse=True)
    each, times = np.unique(np.repeat(np.arange(len(n_links)), n_links) * len(pairs) + place, return_counts=True)
    found["places"] = each % len(pairs), spread(np.searchsorted(each, np.arange(len(n_links) + 1) * len(pairs)))
    return found | {"times": times, "pairs": pairs, "held": np.bincount(each % len(pairs), minlength=len(pairs))}


def align_tokenizers(docs: DataFrame, first_file: str, second_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every text into the smallest groups that start and end with tokens of both tokenizers.

    Returns one row per row of ``docs``: ``id``, ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of tokens that overlap) and ``groups``: each group's ids of the first
    and the second tokenizer, as in ``5,6|7;8|9``. The columns after these are for ``count_links``. Each text is read with a
    space before it. Null and empty texts, and those that a tokenizer
    does not give back byte for byte, have no tokens. Rows with null or repeated ids count each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer(first_file), tokenizer(second_file)
        for batch in batches:
            for first, end, data, offsets in pieces(batch.column(2)):
                texts = [t or "" for t in batch.column(2)[first:end].to_pylist()]
                spaced = np.insert(data, offsets[:-1], 32)
                found = align_piece(texts, spaced, offsets + np.arange(len(offsets)), tokenizers)
                text, text_bounds = found["groups"]
                groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(text_bounds.astype(np.int32)), pa.py_buffer(text))
                places, place_bounds = found["places"]
                # The piece's different pairs go with its first document.
                once = np.full(len(texts) + 1, len(found["pairs"]))
                once[0] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(texts), batch.column(0)[first].as_py())), batch.column(1)[first:end],
                     *[pa.array(found[c].astype(np.int64)) for c in ("n_a", "n_b", "n_groups", "n_links")], groups,
                     list_column(places.astype(np.int32), place_bounds, pa.int32()), list_column(found["times"].astype(np.int32), place_bounds, pa.int32()),
                     list_column(found["pairs"], once, pa.int64()), list_column(found["held"].astype(np.int32), once, pa.int32())],
                    names=[c.split()[0] for c in ALIGNED.split(", ")])

    return numbered(docs, id_column, text_column).select("row", "id", "text").mapInArrow(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add to aligned documents how common their links are.

    A pair of ids counts as often as documents of the whole table hold it linked. ``n_best`` is the number
    of a document's links whose pair has the highest count of all pairs of its first id, ties included, and
    ``count_sum`` is the sum of the counts over all its links.
    """
    aligned = saved(aligned, "aligned")
    pairs = aligned.where(F.size("pairs") > 0).select("piece", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "p"))
    counts = pairs.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.held").alias("count"))
    # One id is paired with at most all ids of the other tokenizer.
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    judged = counts.withColumn("best", F.col("count") == highest)
    looked_up = pairs.select(F.col("piece").alias("of"), "place", F.col("p.pairs").alias("pair")).join(judged, "pair").select("of", "place", "count", "best")
    kept = [c for c in aligned.columns if c not in ("piece", "places", "times", "pairs", "held")]

    def add(documents: pa.Table, found: pa.Table) -> pa.Table:
        count, best = np.zeros(found.num_rows, np.int64), np.zeros(found.num_rows, np.int64)
        if found.num_rows:
            place = found.column("place").to_numpy()
            count[place], best[place] = found.column("count").to_numpy(), found.column("best").to_numpy()
        places, times = (documents.column(c).combine_chunks() for c in ("places", "times"))
        bounds = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
        at, times = places.flatten().to_numpy(), times.flatten().to_numpy()
        sums = [np.diff(np.concatenate([[0], np.cumsum(v[at] * times)])[bounds]) for v in (best, count)]
        return documents.select(kept).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    schema = aligned.select(*kept).schema.add("n_best", "long").add("count_sum", "long")
    return aligned.groupBy("piece").cogroup(looked_up.groupBy("of")).applyInArrow(add, schema)
