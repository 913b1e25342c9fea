"""Near-duplicate documents by SimHash fingerprints, linked through deletion-variant signatures.

A fingerprint has 64 bits. Two fingerprints that differ in at most ``3`` bits
differ in at most one bit of their upper or of their lower half, so they agree on
that half once the differing bit is deleted. Each distinct fingerprint is indexed
under all one-bit deletions of both halves; those that meet under a signature
are verified by counting their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components, local_labels, saved
from lodgeflow.llm.text import LOWER, SPACED_WORDS, pieces, word_spans

HALF = 32
# Signatures shared by more fingerprints than this are cut a second time.
DENSE = 1024


def fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit SimHash of each text over its word shingles, each repeat of a shingle counted."""
    found = []
    for first, end, data, offsets in pieces(texts):
        data = LOWER[data]
        starts, ends, bounds = word_spans(data, offsets, SPACED_WORDS)
        for i in range(end - first):
            lo, hi = bounds[i], bounds[i + 1]
            if lo == hi:
                found.append(0)
                continue
            s, e = starts[lo:hi], ends[lo:hi]
            text = data[s[0]:e[-1]]
            if len(s) > 1 and not ((s[1:] - e[:-1] == 1).all() and (text[e[:-1] - s[0]] == 32).all()):
                text = b" ".join(text.tobytes().split())  # splits at the same six bytes
                lengths = e - s
                s = np.concatenate([[0], np.cumsum(lengths[:-1] + 1)])
                e = s + lengths
            else:
                text, s, e = text.tobytes(), s - s[0], e - s[0]
            width = min(shingle_words, len(s))
            digest = xxhash.xxh64_intdigest
            counts, total = np.zeros(64, dtype=np.int64), len(s) - width + 1
            for k in range(0, total, 1 << 14):
                stop = min(total, k + (1 << 14))
                h = np.array([digest(text[x:y], 42) for x, y in
                              zip(s[k:stop].tolist(), e[k + width - 1:stop + width - 1].tolist())], dtype=">u8")
                counts += np.unpackbits(h.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
            found.append(int(np.packbits(2 * counts > total).view(">u8")[0]))
    return np.array(found, dtype=np.uint64)


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Rows (id, fingerprint as a signed 64-bit number), one per row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fingerprints_of(batch.column(1), shingle_words).view(np.int64))],
                names=["id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "id bigint, fingerprint bigint")


def signatures(fingerprint: str = "fingerprint") -> F.Column:
    """All one-bit deletions of both halves, each packed with the half and the deleted bit.

    The upper 31 bits left over and the position are joined into one number.
    """
    return F.expr(f"""explode(transform(sequence(0, {2 * HALF - 1}), i ->
        (shiftleft(case when i < {HALF} then shiftrightunsigned({fingerprint}, {HALF})
                        else {fingerprint} & 4294967295 end
                   & ~shiftleft(1L, cast(i % {HALF} as int)), 6)) | i))""")


def close_pairs(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of equal key whose fingerprints differ in at most ``bits`` bits; keys come sorted."""
    a, b, at, step = [], [], np.arange(len(keys)), 0
    while len(at):
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= bits]
        a.append(near)
        b.append(near + step)
    return np.concatenate(a or [at]), np.concatenate(b or [at])


def dense_pairs(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among many fingerprints that share one signature, in memory linear in their number.

    They agree on one half but for one bit, so the other half is cut in two
    again and indexed by one-bit deletions; at most 2**18 can share both cuts.
    """
    a, b = [], []
    varying = np.bitwise_or.reduce(prints ^ prints[0])
    low_half = bool(varying & np.uint64(0xFFFFFFFF)) and np.bitwise_count(varying >> np.uint64(HALF)) <= 1
    base = 0 if low_half else HALF
    label = np.arange(len(prints))
    for part in (base, base + HALF // 2):
        for bit in range(HALF // 2):
            keep = np.uint64(((1 << HALF // 2) - 1) ^ (1 << bit)) << np.uint64(part)
            key = prints & keep
            order = np.argsort(key, kind="stable")
            x, y = close_pairs(key[order], prints[order], bits)
            x, y = order[x], order[y]
            apart = label[x] != label[y]
            a.append(x[apart])
            b.append(y[apart])
            if apart.any():
                label = local_labels(np.concatenate([np.arange(len(prints)), x]), np.concatenate([label, y]), len(prints))
    found = np.flatnonzero(label != np.arange(len(label)))
    return found, label[found]


def links_under_signatures(rows: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Spanning links (a, b) of the fingerprints under each signature; rows come sorted by signature."""
    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        sizes = np.diff(bounds)
        a, b = [], []
        sparse = np.repeat((sizes > 1) & (sizes <= DENSE), sizes)
        if sparse.any():
            own = prints[sparse]
            x, y = close_pairs(keys[sparse], own, bits)
            label = local_labels(x, y, len(own))
            moved = np.flatnonzero(label != np.arange(len(own)))
            a.append(own[moved])
            b.append(own[label[moved]])
        for k in np.flatnonzero(sizes > DENSE):
            own = prints[bounds[k]:bounds[k + 1]]
            x, y = dense_pairs(own, bits)
            a.append(own[x])
            b.append(own[y])
        none = np.zeros(0, np.uint64)
        pairs = np.unique(np.stack([np.concatenate([none, *a]), np.concatenate([none, *b])]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in np.ascontiguousarray(pairs)], names=["a", "b"])

    held_k, held_f, size = [], [], 0
    for batch in rows:
        if not batch.num_rows:
            continue
        held_k.append(batch.column(0).to_numpy())
        held_f.append(batch.column(1).to_numpy().view(np.uint64))
        size += batch.num_rows
        # All rows of the last signature wait for the next batch.
        if size >= 1 << 17 and held_k[-1][0] != held_k[-1][-1]:
            keys, prints = np.concatenate(held_k), np.concatenate(held_f)
            cut = int(np.searchsorted(keys, keys[-1]))
            yield links(keys[:cut], prints[:cut])
            held_k, held_f, size = [keys[cut:]], [prints[cut:]], len(keys) - cut
    if size:
        yield links(np.concatenate(held_k), np.concatenate(held_f))


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per row of ``docs``: the id column, ``fingerprint`` as 16 hex
    digits and ``component_id``, the smallest id reachable over links. Null and
    empty texts have fingerprint zero and link like any other. Equal
    fingerprints are one node, so exact copies cost nothing, repeated rows give
    repeated results, and an empty table gives no rows. ``max_bits`` is at most 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("deletion variants of two halves find at most 3 differing bits")
    prints = saved(with_fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    indexed = nodes.select(signatures().alias("signature"), "fingerprint")
    links = (indexed.repartition("signature").sortWithinPartitions("signature")
             .mapInArrow(lambda rows: links_under_signatures(rows, max_bits), "a bigint, b bigint"))
    roots = connected_components(links).select(F.col("node").alias("fingerprint"), "root")
    linked = saved(nodes.join(roots, "fingerprint"), "linked")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest"))
    linked = linked.join(smallest, "root").select("fingerprint", "smallest")
    alone = nodes.select("fingerprint", "first_id")
    component = (alone.join(linked, "fingerprint", "left")
                 .select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id")))
    return (prints.join(component, "fingerprint")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
