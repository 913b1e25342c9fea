"""SimHash groups against a brute-force version."""

import random
import re

import numpy as np
import xxhash

from lodgeflow.llm.simhash import dense_pairs, simhash_groups
from lodgeflow.llm.components import local_labels


def brute_force(rows):
    prints = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = max(1, len(words) - 2)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(n)] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min(least.get(g, i), i)
    return sorted((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(rows, prints, group))


def test_matches_brute_force_with_odd_rows(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(60)]
    rows = []
    for i in range(40):
        words = rng.choices(vocabulary, k=120)
        rows.append((i * 7 % 41, " ".join(words)))
        for k in range(3):
            edited = list(words)
            edited[rng.randrange(120)] = "changed"
            rows.append((100 + i * 4 + k, "\t ".join(edited) if k else " ".join(edited)))
    rows += [(900, None), (901, ""), (902, " \n "), (903, "One"), (904, "one"), (905, "Über uns"), (905, "Über uns")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F_lit())
    found = sorted(tuple(r) for r in simhash_groups(docs).collect())
    assert found == brute_force(rows)


def F_lit():
    from pyspark.sql import functions as F
    return F.lit("a clashing column")


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_dense_signature_links_equal_all_pairs():
    rng = np.random.default_rng(1)
    for half in (0, 32):
        low = rng.integers(0, 1 << 12, 1500, dtype=np.uint64) << np.uint64(5 + half)
        prints = np.unique(low | (rng.integers(0, 2, 1500, dtype=np.uint64) << np.uint64(40 - half)))
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
        expected = local_labels(*np.nonzero(near), len(prints))
        assert (local_labels(*dense_pairs(prints, 3), len(prints)) == expected).all()
