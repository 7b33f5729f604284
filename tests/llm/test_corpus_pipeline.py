"""The corpus pipeline: every stage on odd documents, and a whole run."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_odd_documents(spark, small_dir):
    # Made-up documents: two copies, one that repeats a line, and texts without content.
    prose = "The first house stands by the river.\nA second line tells of the old tree.\nThe third one ends it here."
    rows = [(1, prose, "en", "a", len(prose), "x"), (2, prose, None, "a", None, "x"), (3, None, "en", None, 0, None),
            (4, "123 456", "en", "b", 7, "x"), (5, "", None, "b", 0, "x"),
            (6, "The first house stands by the river.\nBut another story follows, of the sea and of its many ships.",
             "en", None, 99, "x")]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars int, label string")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.dtypes
        docs = stage(spark, docs, small_dir)
        assert docs.dtypes == columns
        assert stage(spark, docs.limit(0), small_dir).count() == 0
        kept.append(sorted({r.doc_id for r in docs.collect()}))
    assert kept[:3] == [[1, 2, 6], [1, 6], [1, 6]]
    text = {r.doc_id: r for r in docs.collect()}
    assert text[1].text == prose
    assert text[6].text.startswith("But another") and text[6].n_chars == len(text[6].text)


def test_documents_without_languages_are_kept(spark, small_dir):
    docs = spark.createDataFrame([(1, "A text in some language.", None), (2, "12 + 3", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, small_dir).collect()] == [1]


def test_columns_with_clashing_names(spark, small_dir):
    # Columns that carry names the stages use themselves.
    docs = spark.createDataFrame([(1, "The old house stands by the river.", "en", "a", 34, 7, "x", 1.5, 2, "y")],
                                 "doc_id long, text string, lang string, source string, n_chars int, score int, "
                                 "lang_pred string, positions double, repeats int, `own text` string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert stage(spark, docs, small_dir).collect() == docs.collect()
    mixed = corpus_pipeline.mix_sources(spark, docs, small_dir)
    assert set(mixed.collect()) == set(docs.collect()) and mixed.dtypes == docs.dtypes


def test_numbered_lines_stay(spark, small_dir):
    # Made-up invoices.
    text = "\n".join(f"Invoice number {i:05} was paid in full." for i in range(200))
    docs = spark.createDataFrame([(1, text, len(text))], "doc_id long, text string, n_chars int")
    assert corpus_pipeline.drop_repeated_lines(spark, docs, small_dir).first().text == text


def test_first_copy_of_every_line_stays(spark, small_dir):
    # Made-up documents: the second repeats mostly its own line, but holds the first copy of what the third repeats.
    shared, own, again = "A line about the harbour at night.", "What only this text tells us.", "Buy two and get one free today!"
    texts = {1: "Something else that stands alone here.", 2: "\n".join([again] * 5 + [shared]),
             3: f"Yes.\n{shared}\nYes.\n{own}", 4: f"{again}\n{shared}\n"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").withColumn("n_chars", F.length("text"))
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, small_dir).collect()}
    assert kept == {1: texts[1], 2: f"{again}\n{shared}", 3: f"Yes.\nYes.\n{own}"}


def test_whole_run(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert len({r.doc_id for r in rows}) > 100
    assert all(len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens > 0 for r in rows)
