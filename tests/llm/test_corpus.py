"""The most frequent words, found without sorting them, and arrays that grow."""

import numpy as np

from tracelink.llm import corpus


def test_most_frequent(spark):
    counts = spark.range(1000).selectExpr("concat('w', id) AS word", "id div 10 AS count", "id % 2 AS half")
    found = corpus.most_frequent(counts.drop("half"), 25).collect()
    assert 20 <= len(found) <= 25 and {r["count"] for r in found} == {99, 98, 97}
    halves = corpus.most_frequent(counts, 5, "half").collect()
    assert sorted((r.half, r["count"]) for r in halves) == [(0, 99)] * 5 + [(1, 99)] * 5
    assert corpus.most_frequent(counts.drop("half"), 2000).count() == 1000
    assert corpus.most_frequent(counts.drop("half").limit(0), 5).count() == 0


def test_growing():
    rows = corpus.Growing(int, 2)
    parts = [np.arange(2 * n).reshape(n, 2) for n in (0, 3, 1, 50)]
    for part in parts:
        rows.extend(part)
    assert rows.data[:rows.size].tolist() == np.concatenate(parts).tolist()


def test_worker_keeps_one_thing():
    made = []

    @corpus.kept_by_worker
    def first(name):
        made.append(name)
        return [name]

    second = corpus.kept_by_worker(lambda name: [name])
    assert first("a") is first("a") and made == ["a"]
    assert second("a") == ["a"] and first("a") == ["a"]
    assert made == ["a", "a"]
