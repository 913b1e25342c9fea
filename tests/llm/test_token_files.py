"""Round trips through token-id files and their compressed bounds."""

import os
import random
import tempfile
import zlib

import numpy as np
from tokenizers import Tokenizer

from lodgeflow.llm.token_files import EliasFano, document_checksums, read_chosen, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_elias_fano_select_and_values():
    rng = np.random.default_rng(0)
    for n, step in ((1, 5), (700, 1), (3000, 900), (600, 1 << 14)):
        values = np.cumsum(rng.integers(0, step, n))
        coded = EliasFano.encode(values)
        assert (coded.values() == values).all()
        assert [coded.select(i) for i in range(0, n, 7)] == values[::7].tolist()


def test_round_trip_equals_whole_text_encoding(spark):
    rng = random.Random(4)
    bits = [" ", "  ", "\n", "\t ", " ", "　", " ", "word", "Wörter", "it's", "’s", "été", "漢字", "12", "!?", "à", "\x1c",
            "\u0085", "don't ", "<|endoftext|>", "🙂"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(400)] + [None, "", " ", "a" * 5000]
    rows = [(i * 13 % 1009, t) for i, t in enumerate(texts)] + [(5000, "twice"), (5000, "twice")]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, TOKENIZER)
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_files(spark, path).collect()) == expected
    sums = [(i, s, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for i, s, n, ids in expected]
    assert sorted(tuple(r) for r in document_checksums(spark, path).collect()) == sums


def test_empty_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, TOKENIZER)
    assert read_token_files(spark, path).collect() == []


def test_chosen_documents_equal_the_full_read(spark):
    rows = [(i * 3, "word " * (i % 7)) for i in range(900)] + [(30, "twice"), (None, "no id")]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ids")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, TOKENIZER)
    chosen = [0, 3, 30, 1500, 2697, 1]
    expected = sorted((r.doc_id, r.ids) for r in read_token_files(spark, path).collect() if r.doc_id in chosen)
    assert sorted((r.doc_id, r.ids) for r in read_chosen(spark, path, chosen).collect()) == expected and len(expected) == 6
    assert read_chosen(spark, path, []).collect() == []
