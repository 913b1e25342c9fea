"""Token-id files: all ids of many documents in one array, with compressed document bounds.

A data set is a folder of Parquet part files written by Spark's own committer, so
it can live in any store and a lost task leaves nothing behind. Each row is a
shard: the little-endian ids of some documents one behind another, the documents'
ids, and their bounds in Elias-Fano code. That code takes about
``2 + log2(ids / documents)`` bits a document, and its select structure returns any
bound without a table of 64-bit offsets. Shards follow each other by ``part`` and
``start``, in ascending order of document id unless another order is asked for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgeflow.llm.text import byte_hashes, pieces

SHARD_IDS = 1 << 20
CACHED_WORDS = 3 << 20
# Every so many documents the select structure keeps the place of a bound's bit.
SAMPLED = 256

SCHEMA = ("part int, start bigint, n_docs int, n_ids bigint, id_bytes int, doc_ids binary, "
          "low_bits int, low binary, high binary, samples binary, ids binary")


class EliasFano:
    """A rising sequence of numbers: low bits packed, high bits as steps in a bit array."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)[None, :] & 1).astype(np.uint8)
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(n, low_bits, np.packbits(low.ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SAMPLED].astype("<u4").tobytes())

    def _low(self, i: np.ndarray) -> np.ndarray:
        bits = i[:, None] * self.low_bits + np.arange(self.low_bits)[None, :]
        return ((self.low[bits >> 3] >> (bits & 7) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def select(self, i: int) -> int:
        """The ``i``-th value, reading only from the last sampled place on."""
        place = int(self.samples[i // SAMPLED])
        left, byte = i % SAMPLED, place >> 3
        bits = self.high[byte:byte + 1] & np.uint8(0xFF << (place & 7) & 0xFF)
        while left >= (here := int(np.bitwise_count(bits).sum())):
            left -= here
            byte += len(bits)
            bits = self.high[byte:byte + 64]
        place = 8 * byte + int(np.flatnonzero(np.unpackbits(bits, bitorder="little"))[left])
        return (place - i << self.low_bits) | int(self._low(np.array([i]))[0])

    def values(self) -> np.ndarray:
        at = np.arange(self.n)
        return (np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - at << self.low_bits) | self._low(at)


class WordwiseEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Its split pattern never joins a character with white space behind it, and never
    looks past the next word, so a text's ids are those of its words, each taken with the white
    space before it. Texts are cut there, and the library encodes what is not in the cache.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary writes each byte as one character.
        self.id_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.clear()

    def clear(self) -> None:
        # Hashes of the words seen, sorted, and where each word's ids are.
        self.keys, self.entries, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int32), 0
        self.flat, self.used = np.zeros(1 << 16, np.uint32), 0
        self.bounds = np.zeros(1 << 16, np.int64)

    @staticmethod
    def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words begin: at documents' starts and at white space behind a visible character."""
        space = (data == 32) | (data >= 9) & (data <= 13)
        visible = (data > 32) & (data < 127)
        # Letters beyond ASCII, but none whose lead byte also begins a white space character.
        tail = data >= 128
        tail[1:] &= data[:-1] != 0xC2
        tail[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = space[1:] & (visible | tail)[:-1]
        begins[offsets] = True
        begins[-1] = False
        return np.flatnonzero(begins)

    def learn(self, words: list[bytes]) -> None:
        """Encode new words, many in one text, and tell by the ids' lengths in bytes where each ends."""
        lengths, texts, size = list(map(len, words)), [[]], 0
        for word in words:
            # Only at a document's start does a word lack white space before it; it begins a text.
            if size > 1024 or word[0] > 32:
                texts.append([])
                size = 0
            texts[-1].append(word)
            size += len(word)
            # Only at a document's end can white space be last; nothing may follow it.
            if word[-1] <= 32 or word[-1] >= 128 and (word[-2] == 0xC2 or word[-3:-2] in (b"\xe1", b"\xe2", b"\xe3")):
                size = 1 << 30
        encoded = self.tokenizer.encode_batch_fast([b"".join(t).decode() for t in texts], add_special_tokens=False)
        ids = np.array([i for e in encoded for i in e.ids], np.uint32)
        ends = np.searchsorted(np.cumsum(self.id_lengths[ids]), np.cumsum(lengths)) + 1
        k = self.count
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while k + len(words) + 1 > len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        self.flat[self.used:self.used + len(ids)] = ids
        self.bounds[k + 1:k + len(words) + 1] = self.used + ends
        self.used += len(ids)
        self.count += len(words)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents of a piece, and the documents' bounds among them."""
        starts = self.cuts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        keys, first, back = np.unique(byte_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if self.count + len(keys) > CACHED_WORDS:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inner = at < len(self.keys)
        new[inner] = self.keys[at[inner]] != keys[inner]
        if new.any():
            text, where = data.tobytes(), first[new]
            count = self.count
            self.learn([text[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.entries = np.insert(self.entries, at[new], np.arange(count, self.count, dtype=np.int32))
            at = np.searchsorted(self.keys, keys)
        entry = self.entries[at][back]
        begin, count = self.bounds[entry], self.bounds[entry + 1] - self.bounds[entry]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.flat[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


_encoders: dict[str, WordwiseEncoder] = {}


def encoder_for(path: str) -> WordwiseEncoder:
    """The tokenizer of a file, kept by the Python worker between tasks."""
    if path not in _encoders:
        _encoders[path] = WordwiseEncoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = 0, order_column: str | None = None) -> None:
    """Encode every text whole, append ``end_id`` and write the shards in ascending order of id, or of ``order_column``.

    Null and empty texts give the end id alone. Rows with the same id stay
    together, ordered by text, so repeated rows are written one behind another; null ids come
    first. An empty table gives an empty data set.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = encoder_for(tokenizer_file), TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            nonlocal start
            doc_ids = np.concatenate([np.asarray(d, "<i8") for d, _, _ in held])
            ids = np.concatenate([i for _, i, _ in held])
            width = 2 if ids.max() < 1 << 16 else 4
            bounds = EliasFano.encode(np.cumsum(np.concatenate([n for _, _, n in held])))
            row = [part, start, len(doc_ids), len(ids), width, doc_ids.tobytes(), bounds.low_bits, bounds.low.tobytes(),
                   bounds.high.tobytes(), bounds.samples.tobytes(), ids.astype(f"<u{width}").tobytes()]
            start += len(ids)
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              names=[c.split()[0] for c in SCHEMA.split(", ")])

        size = 0
        for batch in batches:
            for first, end, data, offsets in pieces(batch.column(1)):
                ids, bounds = encoder.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                held.append((batch.column(0)[first:end].fill_null(-1 << 63), ids, np.diff(bounds) + 1))
                size += len(ids)
                if size >= SHARD_IDS:
                    yield shard()
                    held.clear()
                    size = 0
        if held:
            yield shard()

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"),
                       *([F.col(order_column).alias("place")] if order_column else []))
    order = ["place"] if order_column else []
    (rows.repartitionByRange(*order or ["id"]).sortWithinPartitions(*order, "id", "text")
     .mapInArrow(shards, SCHEMA).write.parquet(path))


def read_documents(spark: SparkSession, path: str, ids_kind: str, ids_column: Callable[[np.ndarray, np.ndarray], pa.Array]) -> DataFrame:
    """The documents of a data set, with ``ids_column`` made from each shard's ids and document bounds.

    Only each part's total, one number per writing task, is summed in one place.
    """
    shards = spark.read.schema(SCHEMA).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ends = EliasFano(row["n_docs"], row["low_bits"], row["low"], row["high"], row["samples"]).values()
                bounds = np.concatenate([[0], ends])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                doc_ids = np.frombuffer(row["doc_ids"], "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["part"]), pa.int32()), pa.array(doc_ids, mask=doc_ids == -1 << 63),
                     pa.array(bounds[:-1] + row["start"], pa.int64()), pa.array(np.diff(bounds), pa.int64()), ids_column(ids, bounds)],
                    names=["part", "doc_id", "start", "n_tokens", "ids"])

    found = shards.mapInArrow(documents, f"part int, doc_id bigint, start bigint, n_tokens bigint, ids {ids_kind}")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a data set: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    return read_documents(spark, path, "array<int>", lambda ids, bounds: pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))))


def read_chosen(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ``ids`` of some documents, one row for each time that one of the given ids was written.

    Each document's bounds are looked up alone, so shards are not decoded for a few documents.
    """
    wanted = np.array(doc_ids, np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                held, bounds = np.frombuffer(row["doc_ids"], "<i8"), EliasFano(row["n_docs"], row["low_bits"], row["low"], row["high"], row["samples"])
                places = np.flatnonzero(np.isin(held, wanted)).tolist()
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                found = [ids[bounds.select(i - 1) if i else 0:bounds.select(i)].astype(np.int32) for i in places]
                yield pa.RecordBatch.from_arrays([pa.array(held[places]), pa.array(found, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return spark.read.schema(SCHEMA).parquet(path).mapInArrow(find, "doc_id bigint, ids array<int>")


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers, for the ids."""
    def checksums(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        ids = ids.astype("<u4")
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64())

    return read_documents(spark, path, "bigint", checksums).withColumnRenamed("ids", "ids_crc32")
