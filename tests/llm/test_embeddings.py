"""Embedding links and groups against all pairs."""

import numpy as np

from lodgeflow.llm import embeddings
from lodgeflow.llm.embeddings import embedding_groups, plan_for


def all_pairs(x):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    while True:
        new = np.array([min(group[i], group[near[i]].min(initial=len(x))) for i in range(len(x))])
        if (new == group).all():
            return near.sum(1), group
        group = new


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 64)
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((300, 32))
    x = np.concatenate([centres, centres[:150] + 0.25 * rng.standard_normal((150, 32)), centres[0] + 0.15 * rng.standard_normal((250, 32)), centres[:40]]).astype("f4").astype(float)
    found = embedding_groups(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, n_links int"))
    found = sorted(tuple(r) for r in found.collect())
    links, group = all_pairs(x)
    counted = np.array([r[1] for r in found])
    assert (counted <= links).all() and counted.sum() >= 0.98 * links.sum()
    assert np.mean([r[2] == g for r, g in zip(found, group)]) > 0.98
    assert all(r[3] == (r[0] == r[2]) for r in found)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]), (8, [inf, 1.0]),
            (9, [1.0, 0.0, 0.0]), (10, [1.0, -0.0]), (10, [1.0, 0.0]), (11, [1e-200, 0.0]), (12, [-1.0, 0.0])]
    found = sorted(tuple(r) for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())
    linked = {1, 2, 10, 11}
    assert found == sorted((i, 4 if i in linked else 0, 1 if i in linked else i, i == 1 or i not in linked) for i, _ in rows)
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_plan_grows_slowly():
    small, large = plan_for(1000, 0.9), plan_for(1_000_000, 0.9)
    assert small.routes < large.routes < 60 and small.least == large.least
