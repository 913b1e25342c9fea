"""Stages of the corpus pipeline on small invented tables."""

import corpus_pipeline
import pytest

from lodgeflow.session import new_work_dir

# Columns that the stages might use themselves are among those of the documents.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row long, plan_id string, due_times int, due_time double, component_id long"
PASSAGE = "ten words of a question that nobody should have seen before"
WORDS = {"en": "the house and garden were quiet with rain over every window that evening".split(),
         "de": "das haus und der garten lagen still im regen vor jedem fenster am abend".split()}


def odd_documents():
    """Made-up documents with null and repeated ids, null and empty texts, copies and a benchmark passage."""
    text = lambda lang, i: " ".join(WORDS[lang][(i * 7 + k * (i % 5 + 1)) % 13] + str(i * k % 11) * (k % 3 == 0) for k in range(12))
    rows = [(i, text(lang, i), lang, "ab"[i % 2]) for lang in WORDS for i in range(40 * (lang == "de"), 40 + 40 * (lang == "de"))]
    rows += [(None, text("en", 100), None, None), (None, "12 34 !", None, None), (None, None, "en", "a"), (3, "", "en", "a"), (3, text("de", 101), None, "b"),
             (5, f"so {PASSAGE} indeed", "en", "a"), (200, rows[9][1], "en", "a")]
    return [(*r, None, 7, "clash", 7, None, 7) for r in rows]


@pytest.fixture()
def folder(spark):
    path = new_work_dir(spark, "test-pipeline")
    spark.createDataFrame(odd_documents(), DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_language_stage_judges_each_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, folder)
    texts = [r[1] for r in odd_documents()]
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(t for t in texts if t and any(c.isalpha() for c in t))
    assert all(r.lang for r in kept.collect())
    german = corpus_pipeline.drop_unknown_languages(spark, docs, folder, ["de"]).collect()
    assert 35 <= len(german) <= 46 and sum(r.lang == "de" for r in german) >= 35


def test_benchmark_stage_drops_the_row_not_its_namesakes(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1 and kept.where("doc_id = 5").count() == 1


def test_every_stage_takes_odd_and_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert set(docs.columns) <= set(stage(spark, docs, folder).columns), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    assert corpus_pipeline.write_token_ids(spark, corpus_pipeline.mix_sources(spark, docs.limit(0), folder), folder).count() == 0


def test_whole_run(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    rows = {r.doc_id for r in found.collect()}
    # Of the copies 9 and 200 the first stays; the null ids left are those of clean texts.
    assert 200 not in rows and rows <= {r[0] for r in odd_documents()} and len(rows) > 40


def test_token_files_keep_the_training_order(spark):
    rows = [(i, f"text number {i}", "abc"[i % 3]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    wanted = [r.doc_id for r in sorted(mixed.collect(), key=lambda r: (r.due_time, r.doc_id))]
    found = corpus_pipeline.write_token_ids(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in found] == wanted != sorted(wanted)


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    first, second, third = ("the cat sat on the mat all day", "rates rise in every summer month", "no pets in rooms by the garden")
    rows = [(1, first), (1, first), (2, first), (None, second), (None, third), (5, third)]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(first, 1), (second, None), (third, None)])
