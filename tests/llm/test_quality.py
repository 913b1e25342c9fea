"""Quality scores: statistics against plain Python, tree traversal against recursion, accuracy on documents held out."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lodgeflow.llm.quality import STATISTICS, document_quality, fit_trees, text_statistics

DOCS = "doc_id long, text string, lang string, statistics string"


def test_statistics_match_plain_counts():
    texts = ["One two, TWO two.\nOne two\n\nOne two", None, "", "é!", " \n ", "x" * 3_000_000, "A|b"]
    rows = np.concatenate(list(text_statistics(pa.array(texts))))
    assert len(rows) == len(texts) and np.isfinite(rows).all()
    for text, row in zip(texts, rows):
        data, found = (text or "").encode(), dict(zip(STATISTICS, row))
        words, lines = data.split(), [line for line in data.split(b"\n") if line]
        assert found["bytes"] == pytest.approx(np.log1p(len(data))) and found["words"] == pytest.approx(np.log1p(len(words)))
        assert found["upper"] == pytest.approx(sum(65 <= b <= 90 for b in data) / max(len(data), 1))
        assert found["distinct_words"] == pytest.approx(len(set(words)) / max(len(words), 1))
        assert found["distinct_lines"] == pytest.approx(len(set(lines)) / max(len(lines), 1))
        assert found["short_lines"] == pytest.approx(sum(len(line.split()) <= 3 for line in lines) / max(len(lines), 1))
        shares = [n / len(data) for n in Counter(data).values()]
        assert found["entropy"] == pytest.approx(-sum(p * np.log2(p) for p in shares), abs=1e-5)


def test_trees_learn_and_are_walked_alike():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 5)).astype(np.float32)
    x[:, 4] = 1
    label = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_trees(x[:2000], label[:2000], trees=40, depth=3)

    def walk(row, tree):
        node = 0
        while node < model.limit.shape[1]:
            node = 2 * node + 1 + (row[model.statistic[tree, node]] > model.limit[tree, node])
        return model.leaf[tree, node - model.limit.shape[1]]

    scores = model.scores(x)
    for i in range(0, 3000, 100):
        assert scores[i] == pytest.approx(1 / (1 + np.exp(-model.base - sum(walk(x[i], t) for t in range(40)))))
    assert ((scores[2000:] > 0.5) == label[2000:]).mean() > 0.95


def test_one_label_only():
    model = fit_trees(np.ones((3, 2), np.float32), np.ones(3), trees=2)
    assert model.scores(np.zeros((1, 2), np.float32))[0] > 0.9


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = document_quality(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = found.score[found.quality == 1].to_numpy(), found.score[found.quality == 0].to_numpy()
    # The chance that a good document is scored above a bad one.
    assert (good[:, None] > bad[None, :]).mean() > 0.9
    assert (found.predicted == found.quality).mean() > 0.93


def test_odd_rows(spark):
    # Made-up rows: null ids, repeated ids, null and empty texts, a null label.
    docs = spark.createDataFrame([(1, "a b", "x", "y"), (1, "a b", None, None), (None, None, None, None), (2, "", "x", None), (3, "c " * 50000, "x", None)], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (3, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    found = document_quality(docs, labels).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.held_out is not None for r in found)
    assert {r.score for r in document_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert document_quality(docs.limit(0), labels).collect() == []
