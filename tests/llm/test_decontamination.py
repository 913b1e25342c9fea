"""Benchmark passages found by multi-pattern search against a brute-force version."""

import random
import re

import pytest

from lodgeflow.llm.decontamination import find_benchmark_text


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            p = words_of(passage)
            n = min(10, len(p))
            for k in range(len(p) - n + 1 if n else 0):
                for i in range(len(words) - n + 1):
                    if words[i:i + n] == p[k:k + n]:
                        hit.update(range(i, i + n))
                        found.add(item)
        out.append((doc, len(words), len(hit), sorted(map(str, found)), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_bytes", [1 << 24, 300])
def test_matches_brute_force(spark, part_bytes):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choices(["a", "b", "Çé", "D4", "e"], k=n))
    items = [(i, text(rng.choice([9, 12, 14, 30]))) for i in range(12)] + [(20, None), (21, "..."), (22, "b-a-a"), (None, "a")]
    docs = [(i, text(60) + "! " + items[i % 12][1].replace(" ", ", ") + " " + text(30)) for i in range(40)]
    docs += [(90, None), (91, ""), (92, "b a"), (93, "b, a. A"), (93, "b, a. A")]
    found = find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string"), part_bytes=part_bytes)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(docs, [i for i in items if i[0] is not None])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "x y")], "doc_id long, text string")
    assert [tuple(r) for r in find_benchmark_text(one, none).collect()] == [(1, 2, 0, [], False)]
    assert find_benchmark_text(one.limit(0), none).collect() == []
