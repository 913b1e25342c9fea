"""Shares, repeats and training order of the document mix."""

import random
from collections import Counter, defaultdict

import pytest

from lodgeflow.llm.mixing import WEIGHTS, mix_plan, mixed_documents


def filled_targets(sizes):
    """Share 150 % of all words by weight, one full source at a time."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, target, open_sources = 1.5 * sum(sizes.values()), {}, set(names)
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if share * weight[s] > 2 * sizes[s]}
        if not full:
            target |= {s: share * weight[s] for s in open_sources}
            break
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_sources -= full
    return target


def sample():
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.choice([1, 5, 40])), rng.choice(["a", "a", "a", "a", "b", "C", "d", None]))
            for i in range(2000)]
    return rows + [(3000, None, "a"), (3001, "", "empty"), (3002, "\t x\n", "b"), (7, "w w", "a")]


def test_targets_and_taken_words(spark):
    rows = sample()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    plan = mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(plan) == len(rows)
    target, taken = filled_targets(sizes), Counter()
    for r in plan:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert r.taken in (0, r["size"], 2 * r["size"]) and all(0 <= t <= 1 for t in r.due)
        taken[r.source] += r.taken
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 40


def test_targets_of_many_sources_of_similar_size(spark):
    # Most of these sources fill up one after another, and several are left that do not.
    sizes = {f"s{i:02}": 100 + 7 * (i * 5 % 20) for i in range(20)}
    rows = [(i, " ".join(["w"] * n), source) for i, (source, n) in enumerate(sizes.items())]
    found = {r.source: r.target for r in mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == pytest.approx(filled_targets(sizes))
    assert sum(found.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_training_order_follows_the_schedule(spark):
    docs = spark.createDataFrame(sample(), "doc_id long, text string, source string")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    order = [r.source for r in mixed.collect()]
    # Source C comes first by name, so its demand falls from 1.5 to 0.5 of its mean.
    half = len(order) // 2
    assert order[:half].count("C") > 1.3 * order[half:].count("C")


def test_empty_table(spark):
    assert mix_plan(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
