"""Groups and links of two tokenizers against a plain comparison of all token pairs."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lodgeflow.llm.token_alignment import align_tokenizers, byte_level_alphabet, count_links, shared_cuts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
COLUMNS = "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"


def test_shared_cuts_are_all_common_values():
    rng = np.random.default_rng(2)
    for size, share in ((1, 0.5), (2, 0.5), (40, 0.1), (500, 0.02), (3000, 0.6)):
        a, b = (np.unique(np.concatenate([[0, size], np.flatnonzero(rng.random(size) < share)])) for _ in range(2))
        i, j = shared_cuts(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def tokens_of(texts):
    first, second, alphabet = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_level_alphabet()
    first.encode_special_tokens = True
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        yield (a, b) if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole else ([], [])


def spans(tokens):
    at = 0
    for i, token in tokens:
        yield i, at, at + len(token)
        at += len(token)


def brute_force(texts):
    held, documents = Counter(), []
    for a, b in tokens_of(texts):
        a, b = list(spans(a)), list(spans(b))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, s, e in a if start < e <= end) + "|" + ",".join(str(i) for i, s, e in b if start < e <= end)
                  for start, end in zip([0, *cuts], cuts)]
        held.update(set(links))
        documents.append((a, b, links, groups))
    highest = Counter()
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    return [(len(a), len(b), len(groups), len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links), ";".join(groups))
            for a, b, links, groups in documents]


def test_matches_brute_force(spark):
    rng = random.Random(8)
    bits = [" ", "  ", "\n", "\t", "\r\n", ");\r", "word", "tokenizer", "Wörter", "it's", "été", "漢字", "1234", "!?", "\x1c", "\x00", "<|endoftext|>", "<s>", "<0x41>", "🙂", "é", "antidisestablishment"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(50))) for _ in range(150)]
    texts += [None, "", " ", "\n", "a▁b", "▁", "same text here", "same text here", "x" * 3000]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], "doc_id long, text string, piece long, groups string")
    found = sorted(tuple(r[c] for c in COLUMNS) for r in count_links(align_tokenizers(docs.repartition(5), *FILES)).collect())
    assert [r[1:] for r in found] == brute_force(texts)


def test_null_and_repeated_ids_and_empty_table(spark):
    texts = ["one two", "one two", "three", "four"]
    docs = spark.createDataFrame(list(zip([1, 1, None, None], texts)), "doc_id long, text string")
    found = sorted((tuple(r[c] for c in COLUMNS[1:]) for r in count_links(align_tokenizers(docs, *FILES)).collect()))
    assert found == sorted(brute_force(texts))
    assert count_links(align_tokenizers(docs.limit(0), *FILES)).collect() == []
