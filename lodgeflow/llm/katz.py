"""A Katz backoff language model: counted, discounted, normalised and evaluated with Spark.

Every n-gram of every length keeps its count, however rare it is. The n-grams that end
in the same two words, of any length, share the word before the last. So each token
moves once, with the words before it, to the task of that word, and there all n-grams
that its probability needs are counted, discounted and normalised. A word too common for
one task is spread over several by the word before it; they get the counts of the pairs
it begins. Tokens travel packed, with frequent words as short codes.

Small counts are discounted after Good and Turing. What the discounts take from a
context's n-grams goes to the next lower order, with a backoff weight that makes the
probabilities of all words after the context add up to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import saved
from lodgeflow.llm.repeats import numbered
from lodgeflow.llm.text import LOWER, PIECE_BYTES, SPACED_WORDS, byte_hashes, mixed, pieces, word_spans

# Counts up to this one are discounted.
SMALL = 5
# Stands for the end of a text, and before its first word.
END = np.int64(0)
# So many of the most frequent words have codes; others travel as their hashes.
CODES = 1 << 18
# About so many tokens are counted together.
GROUP_TOKENS = 1 << 20


def token_arrays(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes with an end token after every text, and the texts' bounds among them."""
    for first, end, data, offsets in pieces(texts, 3 * PIECE_BYTES):
        data = LOWER[data]
        starts, ends, bounds = word_spans(data, offsets, SPACED_WORDS)
        tokens = np.insert(byte_hashes(data, starts, ends).view(np.int64), bounds[1:], END)
        yield first, tokens, bounds + np.arange(end - first + 1)


def windows(tokens: np.ndarray, bounds: np.ndarray, length: int, end: np.int64 = END) -> np.ndarray:
    """One column per token: the token, last, and those before it; only end tokens stand before a text."""
    rows = [tokens]
    for _ in range(length - 1):
        before = np.roll(rows[0], 1)
        before[bounds[:-1]] = end
        rows.insert(0, before)
    return np.stack(rows)


def keys(words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Context and key of the n-grams of 1, 2 and more words that end each column.

    The bits of a context are rotated by a number that differs by length, or inner words would cancel out.
    """
    level = list(words.view(np.uint64))
    found = [(np.zeros_like(level[-1]), level[-1])]
    for k in range(2, len(words) + 1):
        bits = np.uint64(11 * k % 64)
        longer = [(a << bits | a >> np.uint64(64) - bits) ^ b for a, b in zip(level, level[1:])]
        found.append((level[-2], longer[-1]))
        level = longer
    return found


def ngrams(tokens: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, suffix and key of the n-gram that ends at each token; only end tokens stand before a text."""
    found = keys(windows(tokens, bounds, length))
    return found[-1][0].view(np.int64), found[max(length - 2, 0)][1].view(np.int64), found[-1][1].view(np.int64)


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts 1 to ``SMALL``, by Katz's formula; 1 where the figures do not allow one."""
    n = [counts_of_counts.get(r, 0) for r in range(SMALL + 2)]
    factors = np.ones(SMALL + 1)
    rest = (SMALL + 1) * n[SMALL + 1] / n[1] if n[1] else 1.0
    for r in range(1, SMALL + 1):
        if n[r] and n[r + 1] and rest < 1:
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
            factors[r] = factor if 0 < factor < 1 else 1.0
    return factors


def alike(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each different value stands, in their order, and the number of each value among them."""
    order = np.argsort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[order[1:]] != values[order[:-1]]
    of = np.empty(len(values), np.int64)
    of[order] = np.cumsum(new) - 1
    return order[new], of


def places(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands among sorted ones, and whether it is there at all."""
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


@dataclass
class Words:
    """What every task knows of the words: the frequent ones with their counts, and where n-grams are counted."""

    tokens: int
    types: int
    factors: np.ndarray
    frequent: np.ndarray  # sorted hashes
    counts: np.ndarray
    common: np.ndarray  # sorted hashes of the words that are spread over several groups
    first: np.ndarray  # the first group of each
    ways: np.ndarray  # their number
    groups: int  # groups that are shared by less common words

    def log(self, n: np.ndarray) -> np.ndarray:
        """The log10 probability of words by their counts."""
        # What the discounts take from seen words is the share of unseen ones; there is always some.
        seen = self.factors[0]
        unseen = 1 - seen if seen < 1 else 1 / (self.tokens + 1)
        kept = n * np.where(n <= SMALL, self.factors[np.minimum(n, SMALL)], 1.0)
        return np.log10(np.where(n > 0, kept / max(self.tokens, 1) * ((1 - unseen) / seen), unseen))

    def homes(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First group and number of groups of the word before the last, and the group of each column of words."""
        word = words[max(len(words) - 2, 0)]
        by = words[-3].view(np.uint64) if len(words) > 2 else np.arange(len(word), dtype=np.uint64)
        at, common = places(self.common, word)
        first = (mixed(word.view(np.uint64)) % np.uint64(self.groups)).astype(np.int64)
        ways = np.ones_like(first)
        first[common], ways[common] = self.first[at[common]], self.ways[at[common]]
        return first, ways, first + (mixed(by) % ways.astype(np.uint64)).astype(np.int64)


def count_words(texts: DataFrame, group_tokens: int) -> tuple[DataFrame, Words]:
    """The table of all words (word, n, everywhere: in the texts to learn from, and in all), and what tasks know of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = batch.column(1).to_numpy(zero_copy_only=False)
            for first, tokens, bounds in token_arrays(batch.column(0)):
                at, of = alike(tokens)
                word = tokens[at]
                n = np.bincount(of, np.repeat(learned[first:first + len(bounds) - 1], np.diff(bounds)), len(word)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n), pa.array(np.bincount(of, minlength=len(word)))],
                                                 names=["word", "n", "everywhere"])

    table = saved(texts.select("text", "learned").mapInArrow(run, "word bigint, n bigint, everywhere bigint")
                  .groupBy("word").agg(F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere")), "words")
    tokens, types, everywhere = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
                                          F.coalesce(F.sum("everywhere"), F.lit(0))).first()
    small = {r["n"]: r["count"] for r in table.where(F.col("n").between(1, SMALL + 1)).groupBy("n").count().collect()}
    factors = discounts(small)
    factors[0] = 1 - sum(small.get(r, 0) * r * (1 - factors[r]) for r in range(1, SMALL + 1)) / max(tokens, 1)
    top = table.orderBy(F.desc("everywhere"), "word").limit(CODES).toArrow()
    word, n, total = (top.column(c).to_numpy() for c in ("word", "n", "everywhere"))
    order = np.argsort(word)
    word, n, total = word[order], n[order], total[order]
    common, groups = total > group_tokens, int(everywhere // group_tokens + 1)
    ways = total[common] // group_tokens + 1
    return table, Words(tokens, types, factors, word, n, word[common], groups + np.cumsum(ways) - ways, ways, groups)


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers, their first bytes first, so that like bytes lie together and compress well."""
    return pa.compress(b"".join(a.reshape(-1, 1).view(np.uint8).T.tobytes() for a in arrays), codec="zstd", asbytes=True)


def unpacked(data: bytes, shapes: list[tuple[int, type]]) -> list[np.ndarray]:
    """The arrays that were packed, by their lengths and types."""
    sizes = [n * np.dtype(kind).itemsize for n, kind in shapes]
    raw, at, found = np.frombuffer(pa.decompress(data, sum(sizes), codec="zstd"), np.uint8), 0, []
    for (n, kind), size in zip(shapes, sizes):
        found.append(np.ascontiguousarray(raw[at:at + size].reshape(-1, n).T).view(kind).reshape(-1) if n else np.zeros(0, kind))
        at += size
    return found


def grouped_tokens(texts: DataFrame, known: Words, length: int) -> DataFrame:
    """Every token of the texts (row, text, learned) with the words before it, packed by the group that counts it.

    A piece is a run of texts that were packed together, named by the row of its first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, learned = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for first, tokens, bounds in token_arrays(batch.column(1)):
                words = windows(tokens, bounds, length)
                at, coded = places(known.frequent, np.append(tokens, END))
                code = np.where(coded, at, CODES).astype(np.uint32)
                codes = windows(code[:-1], bounds, length, code[-1])
                _, _, group = known.homes(words)
                # Small types are sorted much faster.
                order = np.argsort(group.astype(np.min_scalar_type(group.max())), kind="stable")
                text = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))[order]
                words, codes, group = words[:, order], codes[:, order], group[order]
                begins = np.flatnonzero(np.diff(group, prepend=-1))
                out = []
                for a, b in zip(begins, np.append(begins[1:], len(group))):
                    rare = words[:, a:b][codes[:, a:b] == CODES]
                    steps = np.diff(row[text[a:b]], prepend=0)
                    out.append((group[a], row[first], b - a, len(rare), packed(codes[:, a:b], rare, steps, learned[text[a:b]])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 4, pa.binary()))],
                                                 names=["group", "piece", "n", "n_rare", "data"])

    return (texts.select("row", "text", "learned").mapInArrow(run, "group bigint, piece bigint, n bigint, n_rare bigint, data binary")
            .repartition("group"))


def followers(texts: DataFrame, table: DataFrame, known: Words, length: int) -> DataFrame:
    """The words whose counts a group lacks: rare ones and, with the pairs' counts, all that follow a common word.

    Columns group, ways (number of groups from that one on), word, n (count of the pair), word_n.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = batch.column(1).to_numpy(zero_copy_only=False)
            for first, tokens, bounds in token_arrays(batch.column(0)):
                words = windows(tokens, bounds, length)
                group, ways, _ = known.homes(words)
                lacking = (group >= known.groups) | ~places(known.frequent, tokens)[1]
                n = np.repeat(learned[first:first + len(bounds) - 1], np.diff(bounds))[lacking]
                group, ways, word = group[lacking], ways[lacking], tokens[lacking]
                at, of = alike(mixed(group.astype(np.uint64) + np.uint64(1)) ^ word.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(group[at]), pa.array(ways[at]), pa.array(word[at]),
                                                  pa.array(np.bincount(of, n, len(at)).astype(np.int64))], names=["group", "ways", "word", "n"])

    found = (texts.select("text", "learned").mapInArrow(run, "group bigint, ways bigint, word bigint, n bigint")
             .groupBy("word", "group", "ways").agg(F.sum("n").alias("n")))
    return saved(found.join(table.select("word", F.col("n").alias("word_n")), "word").select("group", "ways", "word", "n", "word_n"), "followers")


def chunks(tokens: pa.Table, known: Words, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, rows and learned marks of a group's tokens, one packed piece at a time."""
    frequent = np.append(known.frequent, END)
    for n, n_rare, data in zip(*(tokens.column(c).to_pylist() for c in ("n", "n_rare")), tokens.column("data")):
        codes, rare, steps, learned = unpacked(data.as_buffer(), [(length * n, np.uint32), (n_rare, np.int64), (n, np.int64), (n, np.bool_)])
        words = frequent[np.minimum(codes, len(known.frequent))]
        words[codes == CODES] = rare
        yield words.reshape(length, n), np.cumsum(steps), learned


def different(tokens: pa.Table, known: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a group, in the order of their keys, and their counts.

    Memory follows the different n-grams, not how often they occur.
    """
    words, n, waiting, size = np.zeros((length, 0), np.int64), np.zeros(0, np.int64), [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate([words, *(w for w, _ in waiting)], axis=1)
        at, of = alike(keys(every)[-1][1])
        return every[:, at], np.bincount(of, np.concatenate([n, *(m for _, m in waiting)]), len(at)).astype(np.int64)

    for more, _, learned in chunks(tokens, known, length):
        waiting.append((more, learned))
        size += len(learned)
        if size > max(GROUP_TOKENS, len(n)):
            words, n = merged()
            waiting, size = [], 0
    return merged()


def backed_off(context: np.ndarray, n: np.ndarray, below: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The log10 probabilities of different n-grams by context, count and the next lower order's log10 probability."""
    contexts, of = alike(context)
    kept = n * np.where(n <= SMALL, factors[np.minimum(n, SMALL)], 1.0)
    total, given, covered = (np.bincount(of, v, len(contexts)) for v in (n, kept, np.where(n > 0, 10.0 ** below, 0.0)))
    seen = total > 0
    # A context without anything left over would leave no room for other words.
    total += given >= total * (1 - 1e-9)
    backoff = np.where(seen, np.log10((1 - given / total) / np.maximum(1 - covered, 1e-12)), 0.0)
    return np.where(n > 0, np.log10(np.maximum(kept, 1e-300) / total[of]), backoff[of] + below)


def evaluated(texts: DataFrame, longest: int, group_tokens: int, schema: str,
              report: Callable[[pa.Table, Words, np.ndarray, np.ndarray, np.ndarray], pa.Table]) -> tuple[DataFrame, int, int]:
    """What ``report`` makes of each group of n-grams (its tokens, the words' figures, and the n-grams' sorted keys,
    log10 probabilities and last words' counts), and the numbers of tokens and types learned from texts (row, text, learned)."""
    table, known = count_words(texts, group_tokens)
    tokens = grouped_tokens(texts, known, longest)
    lacking = followers(texts, table, known, longest)

    def small_counts(key: tuple, group: pa.Table) -> pa.Table:
        words, n = different(group, known, longest)
        rows = []
        for k, (_, gram) in enumerate(keys(words)[1:], 2):
            # The pairs of common words are counted over all their groups.
            if k > 2 or key[0].as_py() < known.groups:
                # The longest n-grams are all different.
                count = n if k == longest else np.bincount(alike(gram)[1], n).astype(np.int64)
                often = np.bincount(np.minimum(count, SMALL + 2), minlength=SMALL + 3)
                rows += [(k, r, int(often[r])) for r in range(1, SMALL + 2)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))], names=["length", "word", "n"])

    pairs = (lacking.where((F.col("group") >= known.groups) & F.col("n").between(1, SMALL + 1) & F.lit(longest > 1))
             .groupBy(F.lit(2).cast("bigint").alias("length"), F.col("n").alias("word")).agg(F.count("*").alias("n")))
    often = (tokens.groupBy("group").applyInArrow(small_counts, "length bigint, word bigint, n bigint").union(pairs)
             .groupBy("length", "word").agg(F.sum("n").alias("n")))
    every = texts.sparkSession.range(known.groups + int(known.ways.sum())).withColumnRenamed("id", "group")
    beside = (lacking.select(F.explode(F.sequence("group", F.col("group") + F.col("ways") - 1)).alias("group"), F.lit(1).cast("bigint").alias("length"),
                             "word", "n", "word_n")
              .union(every.crossJoin(F.broadcast(often)).select("group", "length", "word", "n", F.lit(0).cast("bigint"))))

    def run(key: tuple, group: pa.Table, beside: pa.Table) -> pa.Table:
        length, word, n, word_n = (beside.column(c).to_numpy() for c in ("length", "word", "n", "word_n"))
        factors = [discounts(dict(zip(word[length == k].tolist(), n[length == k].tolist()))) for k in range(2, longest + 1)]
        order = np.flatnonzero(length == 1)
        order = order[np.argsort(word[order])]
        word, pair_n, word_n = word[order], n[order], word_n[order]
        words, n = different(group, known, longest)
        found = keys(words)
        at, coded = places(known.frequent, words[-1])
        last_n = known.counts[at]
        last_n[~coded] = word_n[places(word, words[-1][~coded])[0]]
        log = known.log(last_n)
        for k, ((context, gram), factor) in enumerate(zip(found[1:], factors), 2):
            if k == 2 and key[0].as_py() >= known.groups:
                log = backed_off(np.zeros(len(word)), pair_n, known.log(word_n), factor)[places(word, words[-1])[0]]
            elif k == longest:
                log = backed_off(context, n, log, factor)
            else:
                first, of = alike(gram)
                log = backed_off(context[first], np.bincount(of, n).astype(np.int64), log[first], factor)[of]
        return report(group, known, found[-1][1], log, last_n)

    return tokens.groupBy("group").cogroup(beside.groupBy("group")).applyInArrow(run, schema), known.tokens, known.types


def model_table(texts: DataFrame, longest: int = 3, group_tokens: int = GROUP_TOKENS) -> tuple[DataFrame, int, int]:
    """The longest n-grams of texts (columns text, learned), and the numbers of tokens and types learned.

    Columns key (as ``ngrams`` gives it), log (log10 probability of the last word after the others) and word_n (that word's count).
    """
    def report(group: pa.Table, known: Words, key: np.ndarray, log: np.ndarray, word_n: np.ndarray) -> pa.Table:
        return pa.table({"key": key.view(np.int64), "log": log, "word_n": word_n})

    return evaluated(texts.select(F.lit(0).cast("bigint").alias("row"), "text", "learned"), longest, group_tokens,
                     "key bigint, log double, word_n bigint", report)


def held_out(id_column: str = "doc_id") -> Column:
    """A seventh of the documents, told by their ids alone, that the model does not learn from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 7 == 2


def document_scores(docs: DataFrame, longest: int = 3, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Learn from the documents that are not held out, and score all.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one word
    model) and ``score`` (log10 probability of the whole text). Null texts are empty.
    """
    rows = numbered(docs, "doc_id", "text")

    def sums(group: pa.Table, known: Words, key: np.ndarray, log: np.ndarray, word_n: np.ndarray) -> pa.Table:
        size, n, parts = np.log10(known.tokens + known.types + 1), [], []
        for words, row, _ in chunks(group, known, longest):
            gram = keys(words)[-1][1]
            # Keys are found much faster in their order.
            order, at = np.argsort(gram), np.empty(len(gram), np.int64)
            at[order] = np.searchsorted(key, gram[order])
            begins = np.flatnonzero(np.diff(row, prepend=~row[:1]))
            known_n, base, score = (np.add.reduceat(v, begins) for v in ((word_n[at] > 0).astype(np.int64), np.log10(word_n[at] + 1.0) - size, log[at]))
            n.append(len(begins))
            parts.append(packed(np.diff(row[begins], prepend=0), np.diff(begins, append=len(row)), known_n, base, score))
        return pa.table([group.column("piece"), pa.array(n, pa.int64()), pa.array(parts, pa.binary())], names=["piece", "n", "data"])

    def totals(piece: pa.Table) -> pa.Table:
        parts = [unpacked(data.as_buffer(), [(n, np.int64)] * 3 + [(n, np.float64)] * 2)
                 for n, data in zip(piece.column("n").to_pylist(), piece.column("data"))]
        row = np.concatenate([np.cumsum(p[0]) for p in parts])
        at, of = alike(row)
        sums = [np.bincount(of, np.concatenate(c)) for c in list(zip(*parts))[1:]]
        return pa.table([row[at], *(c.astype(np.int64) for c in sums[:2]), *sums[2:]], names=["of", "n_tokens", "n_known", "base_score", "score"])

    # Null ids are neither held out nor learned from.
    found, tokens, _ = evaluated(rows.select("row", "text", F.coalesce(~held_out("id"), F.lit(False)).alias("learned")), longest, group_tokens,
                                 "piece bigint, n bigint, data binary", sums)
    scores = found.groupBy("piece").applyInArrow(totals, "of bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scores.join(rows.select("row", "id"), F.col("of") == F.col("row")).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
