"""The backoff model: exact sums to one, base scores and held-out gain."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest

from lodgeflow.llm.katz import document_scores, model_table, ngrams, token_arrays


def sentences(n):
    """Invented texts in which each word mostly decides the next."""
    rng, out = random.Random(6), []
    for i in range(n):
        words, at = [], rng.randrange(12)
        for _ in range(rng.randrange(1, 25)):
            at = (at * 5 + 1) % 12 if rng.random() < 0.8 else rng.randrange(12)
            words.append(f"W{at}" if rng.random() < 0.98 else f"rare{rng.randrange(99)}")
        out.append((i, " ".join(words)))
    return out


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_probabilities_after_any_context_sum_to_one(spark, longest):
    learned = [t for _, t in sentences(400)]
    words = sorted({w for t in learned for w in t.lower().split()}) + ["unknown"]
    contexts = ("", "w1", "w1 w6", "w6 w7", "rare1 w2", "w2 rare3", "neverseen")
    probes = {c: [c, *(f"{c} {w}" for w in words)] for c in contexts}
    rows = [(t, True) for t in learned] + [(t, False) for ts in probes.values() for t in ts]
    table, _, _ = model_table(spark.createDataFrame(rows, "text string, learned boolean"), longest)
    logs = {r.key: r.log for r in table.collect()}
    for context, texts in probes.items():
        # The word after the context; for the context alone, the end of the text.
        at, total = len(context.split()), 0.0
        for text in texts:
            _, tokens, bounds = next(iter(token_arrays(pa.array([text]))))
            total += 10 ** logs[int(ngrams(tokens, bounds, longest)[2][at])]
        assert total == pytest.approx(1, rel=1e-9)


def test_rare_ngrams_count_in_a_large_corpus(spark):
    rows = [(i, "a b " * 8000) for i in range(350)] + [(1000 + i, f"x{i} y{i}") for i in range(20)]
    found = document_scores(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).where("doc_id >= 1000 and not held_out").collect()
    assert found[0].train_tokens > 1 << 22
    # Each second word always follows the first, and then the text ends.
    assert all(r.score > -5 for r in found)


def test_scores(spark):
    rows = sentences(700) + [(900, None), (901, ""), (902, "new words only"), (903, "w1 W6"), (903, "w1 W6")]
    tokens_of = lambda t: [*(t or "").lower().split(), None]
    learned = Counter(w for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2 for w in tokens_of(t))
    n, v = sum(learned.values()), len(learned)
    found = document_scores(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    texts, gain = dict(rows), 0.0
    for r in found:
        tokens = tokens_of(texts[r.doc_id])
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) and r.train_tokens == n
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(learned[w] > 0 for w in tokens))
        assert r.base_score == pytest.approx(sum(math.log10((learned[w] + 1) / (n + v + 1)) for w in tokens))
        gain += (r.score - r.base_score) * r.held_out
    assert gain > 100


def plain_katz(learned, longest, most=5):
    """A function from a text's tokens to their log probability, by recursion over dictionaries of counts."""
    grams = lambda tokens, k: [tuple((["<s>"] * k + tokens)[i + 1:i + k + 1]) for i in range(len(tokens))]
    counts = [None] + [Counter(g for tokens in learned for g in grams(tokens, k)) for k in range(1, longest + 1)]

    def factors(k):
        n = Counter(counts[k].values())
        rest, found = (most + 1) * n[most + 1] / n[1], {}
        for r in range(1, most + 1):
            turing = (r + 1) * n[r + 1] / n[r] if n[r] else 0
            factor = (turing / r - rest) / (1 - rest) if rest < 1 and turing else 1
            found[r] = factor if 0 < factor < 1 else 1
        return found

    kept = [None] + [{g: c * f.get(c, 1) for g, c in counts[k].items()} for k in range(1, longest + 1) for f in [factors(k)]]
    total = sum(counts[1].values())
    unseen = 1 - sum(kept[1].values()) / total or 1 / (total + 1)
    after = [None] + [{} for _ in range(longest)]
    for k in range(2, longest + 1):
        for g in counts[k]:
            after[k].setdefault(g[:-1], []).append(g)

    @cache
    def chance(gram):
        k = len(gram)
        if k == 1:
            return kept[1][gram] / sum(kept[1].values()) * (1 - unseen) if gram in kept[1] else unseen
        seen = after[k].get(gram[:-1])
        if not seen:
            return chance(gram[1:])
        n, given = sum(counts[k][g] for g in seen), sum(kept[k][g] for g in seen)
        n += given >= n * (1 - 1e-9)
        if gram in counts[k]:
            return kept[k][gram] / n
        return (1 - given / n) / (1 - sum(chance(g[1:]) for g in seen)) * chance(gram[1:])

    return lambda tokens: sum(math.log10(chance(g)) for g in grams(tokens, longest))


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_scores_match_a_plain_model(spark, longest):
    rows = sentences(500) + [(900, None), (901, "new words only"), (902, "w1 w6 unheard w7")]
    tokens_of = lambda t: [*(t or "").lower().split(), None]
    score = plain_katz([tokens_of(t) for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2], longest)
    texts = dict(rows)
    for r in document_scores(spark.createDataFrame(rows, "doc_id long, text string"), longest).collect():
        assert r.score == pytest.approx(score(tokens_of(texts[r.doc_id])), rel=1e-9)


def test_words_too_common_for_one_task(spark):
    rows = sentences(500) + [(900, None), (901, "new words only"), (902, "w1 w6 unheard w7")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for longest in (1, 2, 3, 4):
        whole = {r.doc_id: r for r in document_scores(docs, longest).collect()}
        for r in document_scores(docs, longest, group_tokens=200).collect():
            assert r[:5] == whole[r.doc_id][:5]
            assert (r.base_score, r.score) == pytest.approx((whole[r.doc_id].base_score, whole[r.doc_id].score), rel=1e-9)


def test_empty_table(spark):
    assert document_scores(spark.createDataFrame([], "doc_id long, text string")).collect() == []
