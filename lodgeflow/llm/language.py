"""Language identification in two steps: language family first, then the language within it.

Texts are counts of letter n-grams hashed into a fixed number of features. A linear
support vector machine per family tells it from the other families. Closely related
languages are then separated by one-versus-one machines, each trained on two of them
alone, that vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgeflow.llm.text import mixed, pieces

FEATURES = 1 << 13
UNKNOWN = "und"
# Families of widely used languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}


def family_of(language: str) -> str:
    return next((f for f, languages in FAMILIES.items() if language in languages), language)


def letter_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Per text the hashed counts of its 1- to 4-byte n-grams within words, and its number of letter bytes.

    Texts come lower-cased, with everything but letters turned into single spaces.
    """
    for first, end, data, offsets in pieces(texts):
        wide = np.zeros(len(data) + 3, np.uint64)
        wide[:len(data)] = data
        codes, code, inner = [], np.zeros(len(data), np.uint64), np.ones(len(data), dtype=bool)
        for k in range(4):
            # An n-gram may begin or end at a space, but not cross one.
            inner = inner & ((wide[k - 1:len(data) + k - 1] != 32) if k > 1 else True)
            code = code << np.uint64(8) | wide[k:len(data) + k]
            codes.append(np.where(inner, mixed(code + np.uint64(k << 40)) % np.uint64(FEATURES - 1) + np.uint64(1), np.uint64(0)).astype(np.int64))
        for i in range(end - first):
            a, b = offsets[i], offsets[i + 1]
            counts = np.zeros(FEATURES)
            # N-grams that would reach into the next text are left out.
            for k in range(4):
                counts += np.bincount(codes[k][a:max(a, b - k)], minlength=FEATURES)
            counts[0] = 0
            yield counts, int(b - a - np.count_nonzero(data[a:b] == 32))


def scaled(counts: np.ndarray) -> np.ndarray:
    """Dampen frequent n-grams and bring texts of all lengths to length one, with a constant for the bias."""
    x = np.sqrt(counts)
    x /= max(np.linalg.norm(x), 1e-12)
    x[0] = 0.1
    return x


def support_vector_machine(x: np.ndarray, rows: np.ndarray, sign: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine that tells the given rows of ``x`` apart, by coordinate ascent on its dual.

    Classes weigh alike however many examples they have.
    """
    limit = np.where(sign > 0, 0.5 / max((sign > 0).mean(), 1e-9), 0.5 / max((sign < 0).mean(), 1e-9)) * cost
    weights, alpha, square = np.zeros(x.shape[1], x.dtype), np.zeros(len(rows)), np.einsum("ij,ij->i", x, x)[rows]
    rng = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            row = x[rows[i]]
            step = np.clip(alpha[i] - (sign[i] * (row @ weights) - 1) / square[i], 0, limit[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights += np.float32(step * sign[i]) * row
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights


@dataclass
class LanguageModel:
    """Family machines (one against the rest) and, per family, one machine for each pair of languages."""

    families: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[str, tuple[list[tuple[str, str]], np.ndarray]]

    def predict(self, counts: np.ndarray) -> tuple[str, float]:
        """The language and a confidence from 0 to 1 that grows with the margins of both steps."""
        x, names = scaled(counts), list(self.families)
        margins = self.family_weights @ x if len(names) > 1 else np.ones(1)
        best = int(margins.argmax())
        languages, sure = self.families[names[best]], 1 / (1 + np.exp(-2 * margins[best]))
        if len(languages) == 1:
            return languages[0], float(sure)
        pairs, weights = self.pair_weights[names[best]]
        votes, total = dict.fromkeys(languages, 0), dict.fromkeys(languages, 0.0)
        for (a, b), margin in zip(pairs, weights @ x):
            votes[a if margin > 0 else b] += 1
            total[a] += margin
            total[b] -= margin
        winner = max(languages, key=lambda c: (votes[c], total[c]))
        return winner, float(sure / (1 + np.exp(-2 * total[winner] / (len(languages) - 1))))


def letters_only(text: Column) -> Column:
    """Lower-cased text with every run of other characters than letters as one space, and a space around it."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")), F.lit(" "))


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of the texts (third column) that have letters, as places and values of those other than zero.

    What is fitted on is thus of a bounded size, however long the texts are.
    """
    for batch in batches:
        rows, positions, values = [], [], []
        for row, (counts, letters) in enumerate(letter_counts(batch.column(2))):
            if letters:
                x = scaled(counts).astype(np.float32)
                used = np.flatnonzero(x)
                rows.append(row)
                positions.append(used.astype(np.uint16).tobytes())
                values.append(x[used].tobytes())
        kept = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(kept), batch.column(1).take(kept), pa.array(positions, pa.binary()), pa.array(values, pa.binary())],
                                         names=["lang", "rank", "positions", "values"])


def train(labelled: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """Learn from columns (id, text, lang), at most ``per_language`` texts of each language.

    The texts with the lowest hashes of their ids are taken, so reruns agree. Rows
    without a language or without letters are left out; without any row there is no model.
    """
    known = labelled.where("lang is not null and text is not null")
    # The share that is expected to give twice the bound keeps the ranking small for frequent languages.
    sizes = known.groupBy("lang").count().select(F.col("lang").alias("l"), F.least(F.lit(1.0), 2.0 * per_language / F.col("count")).alias("share"))
    order = F.xxhash64("id", F.length("text"))
    near = (known.withColumn("order", order).join(F.broadcast(sizes), F.col("lang") == F.col("l"))
            .where(F.pmod("order", F.lit(1 << 20)) < F.col("share") * (1 << 20)))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("order", F.lit(1 << 20)), "order")))
    sample = (ranked.where(F.col("rank") <= per_language).select("lang", "rank", letters_only(F.col("text")).alias("text"))
              .mapInArrow(features, "lang string, rank int, positions binary, values binary").toArrow().sort_by([("lang", "ascending"), ("rank", "ascending")]))
    if not sample.num_rows:
        return None
    x = np.zeros((sample.num_rows, FEATURES), np.float32)
    for i, (positions, values) in enumerate(zip(sample.column(2), sample.column(3))):
        x[i, np.frombuffer(positions.as_py(), np.uint16)] = np.frombuffer(values.as_py(), np.float32)
    everyone, names = np.arange(len(x)), np.array(sample.column(0).to_pylist())
    families: dict[str, list[str]] = {}
    for lang in sorted(set(names.tolist())):
        families.setdefault(family_of(lang), []).append(lang)
    group = np.array([family_of(lang) for lang in names.tolist()])
    family_weights = np.stack([support_vector_machine(x, everyone, np.where(group == f, 1.0, -1.0)) for f in families]) if len(families) > 1 else np.zeros((1, FEATURES))
    pair_weights = {}
    for family, members in families.items():
        pairs = list(combinations(members, 2))
        if pairs:
            weights = []
            for a, b in pairs:
                own = (names == a) | (names == b)
                weights.append(support_vector_machine(x, everyone[own], np.where(names[own] == a, 1.0, -1.0)))
            pair_weights[family] = pairs, np.stack(weights)
    return LanguageModel(families, family_weights, pair_weights)


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per row of ``docs``: the id column, ``lang_pred`` (``und`` for null
    texts and texts without a letter) and ``score``, from 0 to 1.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [held.value.predict(counts) if letters and held.value else (UNKNOWN, 0.0) for counts, letters in letter_counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), letters_only(F.col(text_column)).alias("text"))
    return rows.mapInArrow(run, "id bigint, lang_pred string, score double").withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, told by their ids alone, that no model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, and predict all: doc_id, held_out, lang_pred, score."""
    labelled = docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang")
    return predict_languages(docs, train(labelled)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
