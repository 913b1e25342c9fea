"""Removal of repeated passages against brute-force versions."""

import random
from collections import Counter

import numpy as np

from lodgeflow.llm import repeats
from lodgeflow.llm.byte_repeats import remove_repeated_bytes
from lodgeflow.llm.repeats import Search, numbered
from lodgeflow.llm.shared_passages import remove_shared_passages, word_symbols
from lodgeflow.llm.suffixes import sorted_suffixes


def documents():
    """Invented texts with copies, near copies, shared passages and loops."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(1, 5)))
    passage = [word() for _ in range(60)]
    docs = []
    for i in range(60):
        words = [word() for _ in range(rng.randrange(150))]
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            cut = rng.randrange(25)
            words[at:at] = passage[cut:cut + rng.choice([30, 35, 45, 60])]
        docs.append((i, " ".join(words)))
    docs += [(200 + i, docs[i][1]) for i in range(5)]
    docs += [(300 + i, docs[i][1].replace("a", "é", 3)) for i in range(5, 15)]
    docs += [(400, "x " * 300), (401, "a b c " * 60), (402, None), (403, ""), (404, " \n"), (405, "z" * 400), (406, "ab" * 90), (407, docs[3][1] + "\n" + docs[4][1])]
    return docs


def brute_force_words(docs):
    texts = [(t or "").split() for _, t in docs]
    seen = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    out = []
    for (doc, _), words in zip(docs, texts):
        gone = {i + k for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for k in range(35)}
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def test_shared_passages_match_brute_force(spark):
    docs = documents()
    for rows in (docs, docs + [docs[0], docs[0], (docs[1][0], "same id, other text")]):
        found = remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
        assert sorted(tuple(r) for r in found.collect()) == brute_force_words(rows)


def brute_force_bytes(docs):
    seen, out = set(), []
    for doc, text in sorted(docs, key=lambda r: (r[0], r[1] or "")):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        runs = sum(i - 1 not in gone for i in gone)
        out.append((doc, len(data), len(gone), runs, bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(out)


def test_repeated_bytes_match_brute_force(spark):
    docs = documents()
    for rows in (docs, docs + [docs[0], docs[0], (docs[1][0], "same id, other text")]):
        found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
        assert sorted((*r[:4], bytes(r[4])) for r in found.collect()) == brute_force_bytes(rows)


def common_surroundings():
    """Invented texts that share one passage, shorter than most windows, in 1,500 different surroundings."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=4))
    passage = [word() for _ in range(33)]
    docs = []
    for i in range(1500):
        before, after = [word() for _ in range(20)], [word() for _ in range(20)]
        if i % 50 == 0:
            before[-3:], after[:3] = ["same"] * 3, ["here"] * 3
        docs.append((i, " ".join(before + passage + after)))
    return docs


def test_common_seeds_match_brute_force(spark, monkeypatch):
    """Results don't depend on which seeds the sample finds to be common."""
    for least, docs in ((2, documents()), (20, common_surroundings())):
        monkeypatch.setattr(repeats, "SAMPLED", 1)
        monkeypatch.setattr(repeats, "COMMON_RUNS", least)
        table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        assert len(repeats.common_seeds(numbered(table, "doc_id", "text"), Search(word_symbols, 35, 12, keep_first=False)))
        assert sorted(tuple(r) for r in remove_shared_passages(table).collect()) == brute_force_words(docs)
        assert sorted((*r[:4], bytes(r[4])) for r in remove_repeated_bytes(table).collect()) == brute_force_bytes(docs)


def test_column_wise_suffixes_equal_sorted_suffixes():
    rng = random.Random(2)
    for alphabet in (b"ab", bytes(range(256))):
        strings = [bytes(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(40)] + [b"aaaa"] * 3
        suffixes = sorted((s[i:] + b"", k, i) for k, s in enumerate(strings) for i in range(len(s) + 1))
        # Equal suffixes are ordered by string, the shorter of two first.
        expected = [strings[k][i - 1] if i else -1 for _, k, i in suffixes]
        prefix = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        common = [0] + [prefix(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:])]
        data, bounds = np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0] + [len(s) for s in strings])
        found, prefixes = sorted_suffixes(data, bounds)
        assert [-1 if v == np.iinfo(found.dtype).max else v for v in found.tolist()] == expected
        assert prefixes.tolist() == common


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_shared_passages(none).collect() == []
    assert remove_repeated_bytes(none).collect() == []
