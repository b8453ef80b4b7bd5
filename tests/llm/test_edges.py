"""Language and the pipeline on empty tables, missing labels and odd documents, all made up for the test."""

import numpy as np
import pytest

import corpus_pipeline
from snapwatch.llm import language

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and to in that was for with this from have they".split(), "de-AT": "der die und das nicht ein ist mit auf für sich dem".split()}


def speak(lang, n, seed=0):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


def test_labels_with_regions_are_heard(spark):
    rows = [(i, speak(lang, 60, i), lang, "s", 1) for i, lang in enumerate(["en", "de-AT"] * 20)] + [(90, "xx yy zz", "und", "s", 1), (91, "xx yy", None, "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    model = language.train(docs)
    assert set(model) == {"en", "de-AT"}
    asked = spark.createDataFrame([(1, "", "DE"), (2, "", "de_CH"), (3, "", "EN-us"), (4, "", "fr"), (5, speak("en", 50), "de")], "doc_id long, text string, declared string")
    got = {r.doc_id: r.language for r in language.identify(asked, model, "doc_id", declared="declared", strength=1000.0).collect()}
    assert (got[1], got[2], got[3], got[5]) == ("de-AT", "de-AT", "en", "en")


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", 9), (2, None, "und", None, None)], DOCUMENTS)
    for labelled in (docs, docs.where("false")):
        model = language.train(labelled)
        assert not model
        assert {(r.language, r.accepted) for r in language.identify(docs, model, "doc_id", declared="lang", host="source").collect()} == {("und", False)}
    assert language.identify(docs.where("false"), {}, "doc_id").count() == 0


@pytest.mark.parametrize("labels", [True, False])
def test_pipeline_on_odd_documents(spark, tmp_path, labels):
    long = speak("en", 40, 1) + "\n" + speak("en", 40, 2)
    rows = [(1, long), (2, None), (3, ""), (4, " \n "), (5, long), (5, long), (6, speak("en", 80, 3) + "\n" + speak("en", 40, 1)), (7, speak("en", 5000, 4))]
    docs = spark.createDataFrame([(i, x, "en" if labels else None, "s", None) for i, x in rows], DOCUMENTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, None), (2, "")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {1, 6, 7} <= {r.doc_id for r in packed} and 5 not in {r.doc_id for r in packed}


def test_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_copies_leave_no_scraps(spark, tmp_path):
    """Documents of 30 lines; the second differs from the first in one line, the third shares only ten lines with it."""
    line = lambda seed: speak("en", 12, seed) + f" x{seed}"
    first = [line(i) for i in range(30)]
    texts = [first, [*first[:12], line(50), *first[13:]], first[:10] + [line(100 + i) for i in range(20)]]
    docs = spark.createDataFrame([(i, "\n".join(x), "en", "s", 1) for i, x in enumerate(texts)], DOCUMENTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.without_repeated_lines(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: r.text.count("\n") + 1 for r in kept} == {0: 30, 2: 20}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 2}
