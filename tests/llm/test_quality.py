"""Quality scores: held-out ranking, calibration and odd documents."""

import numpy as np

from tracelink.llm import quality


def test_isotonic():
    assert quality.isotonic(np.array([3, 1, 2, 5, 4.0]), np.array([1, 1, 2, 1, 3.0])).tolist() == [
        2, 2, 2, 4.25, 4.25]


def test_held_out_ranking(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = quality.document_quality(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality"), "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    above = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    assert above >= 0.9
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.9


def test_odd_documents(spark):
    # Made-up rows: sentences are good, repeated signs are bad.
    labelled = spark.createDataFrame(
        [(f"A plain sentence, number {i} of a text.", 1) for i in range(40)]
        + [("### $$$ " * (i + 1), 0) for i in range(40)] + [(None, 0), ("x", None)], "text string, quality int")
    model = quality.learn_quality(quality.measured(labelled))
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "word " * 50_000, "a"), (3, "é", None)],
                                 "doc_id long, text string, predicted string")
    rows = quality.score_quality(quality.measured(docs), model).collect()
    assert [r.doc_id for r in rows] == [1, 2, 3, 3]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert quality.score_quality(quality.measured(docs.limit(0)), model).count() == 0


def test_summed_equations_equal_a_direct_solve(spark):
    rng = np.random.default_rng(4)
    rows = [(rng.random(quality.STATISTICS).tolist(), int(i % 3 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "statistics array<double>, quality int").repartition(7)
    model = quality.learn_quality(table, penalty=0.5)
    aside = table.where("pmod(xxhash64(statistics), 4) != 0").collect()
    features = model.expand(np.array([r.statistics for r in aside]))
    direct = np.linalg.solve(features.T @ features + 0.5 * np.eye(features.shape[1]),
                             features.T @ np.array([r.quality for r in aside], float))
    assert np.allclose(model.weights, direct)


def test_nothing_labelled(spark):
    none = quality.measured(spark.createDataFrame([], "text string, quality int"))
    docs = quality.measured(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    assert quality.score_quality(docs, quality.learn_quality(none)).first().score == 0.5
