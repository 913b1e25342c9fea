"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from lodgeflow.llm import lexical_search
from lodgeflow.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWERED = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS, QUERIES = "doc_id long, text string, score string, term string", "item_id long, text string, rank int"


def terms(text):
    return TERM.findall((text or "").translate(LOWERED))


def brute_force(docs, queries, best):
    counted = [(i, Counter(terms(t))) for i, t, *_ in docs if terms(t)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text, *_ in queries:
        scores = []
        for doc, c in counted:
            m = 100 - 25 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc if doc is not None else -1))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=str)


def rows_of(found):
    return sorted(((r[0], r[1], r[2] if r[2] is not None else -1, r[3]) for r in found.collect()), key=str)


def sample():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "naïve", "x_y", "a-b"]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), len(words) - 1)] for _ in range(n))
    docs = [(i * 3, text(rng.choice([1, 8, 60, 200])), "clash", "clash") for i in range(900)]
    docs += [(5000 + i, docs[7][1], None, None) for i in range(60)]
    return docs + [(9000, None, None, None), (9001, "", None, None), (9002, " .,;\n", None, None), (9003, text(60000), None, None)], text


@pytest.mark.parametrize("block", [64, 2048])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    docs, text = sample()
    queries = [(i, text(n), 1) for i, n in enumerate([1, 3, 10, 40, 40, 400])] + [(50, docs[7][1], 1), (51, "unheard", 1), (52, None, 1), (53, "W1 w1 W1", 1)]
    for best in (5, 20):
        assert rows_of(search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, QUERIES), best)) == brute_force(docs, queries, best)


def test_repeated_and_null_ids_count_each(spark):
    docs = [(1, "a b", None, None), (1, "a b", None, None), (None, "a", None, None), (2, "c", None, None), (3, "d e f", None, None)]
    queries = [(7, "a", 1), (7, "a", 1), (None, "c", 1)]
    assert rows_of(search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, QUERIES))) == brute_force(docs, queries, 20)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a", None, None)], DOCS), spark.createDataFrame([(1, "a", 1)], QUERIES)
    assert search(docs.limit(0), queries).collect() == [] and search(docs, queries.limit(0)).collect() == []


def test_documents_out_of_reach_leave_the_bundle():
    bundles = pa.table({"block": pa.array([0], pa.int32()), "query": [1], "terms": [[5, 6]], "weights": [[4000, 1]],
                        "rows": pa.array([[]], pa.list_(pa.int64())), "sums": pa.array([[]], pa.list_(pa.int64()))})
    postings = pa.table({"row": [1, 2, 3], "term": [5, 5, 5], "value": [9_000_000, 7_900_000, 8_500_000]})
    left = lexical_search.visit(postings, bundles, 3500, 1).to_pylist()[0]
    assert left["rows"] == [1, 3] and left["sums"] == [9_000_000, 8_500_000]
