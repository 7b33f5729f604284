"""Mix targets against a step-by-step fill, and the documents taken."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tracelink.llm import mixing


def fill(sizes, weights, total, epochs):
    targets, free = {}, dict(weights)
    while free:
        left = total - sum(targets.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        full = [s for s in free if share[s] > epochs * sizes[s]]
        if not full:
            return targets | share
        for s in full:
            targets[s] = epochs * sizes[s]
            del free[s]
    return targets


@pytest.mark.parametrize("sizes,total", [
    ({"a": 10, "b": 1000, "c": 50, None: 400}, 2190), ({"a": 5, "b": 5}, 7), ({"a": 5, "b": 5}, 99),
    ({"a": 0, "b": 8, "c": 8}, 12), ({"a": 3}, 4), ({"a": 10, "d": 10}, 30),
    ({"a": 10, "b": 20, "c": 30}, 90), ({"a": 10, "b": 20, "c": 30, "d": 10, None: 20}, 135), ({"a": 7, "d": 7}, 100)])
def test_targets(spark, sizes, total):
    weights = {s: 1 + i % 3 for i, s in enumerate(sizes)}
    table = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()],
                                  "source string, source_size long, weight int")
    got = {r.source: r.target for r in mixing.source_targets(table, F.lit(total), 2).collect()}
    assert got == pytest.approx(fill(sizes, weights, total, 2))


def test_catalog_mix(spark, small_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = mixing.mixed_documents(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len(re.findall(mixing.WORD, docs[r.doc_id].text or ""))
        assert r.taken <= 2 * r.size
        taken[source] += r.taken
        target[source] = r.target
        largest[source] = max(largest[source], r.size)
    for source in target:
        assert abs(taken[source] - target[source]) <= largest[source] / 2 + 1
    sizes = {docs[r.doc_id].source: r.source_size for r in rows}
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
    assert target == pytest.approx(fill(sizes, weights, 1.5 * sum(sizes.values()), 2))
    assert sorted(rows) == sorted(mixing.mixed_documents(spark, small_dir).collect())


def test_odd_documents(spark, tmp_path):
    rows = [(1, None, "a", 3), (2, "", None, 3), (3, "x y z", None, 3), (4, "one", "a", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size int").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in mixing.mixed_documents(spark, str(tmp_path)).collect()}
    assert [got[i].size for i in (1, 2, 3, 4)] == [0, 0, 3, 1]
    assert got[1].taken == got[2].taken == 0


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert mixing.mixed_documents(spark, str(tmp_path)).count() == 0
