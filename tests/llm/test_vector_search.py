"""Block-pruned search returns exactly what scoring every pair returns."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelink.llm import vector_search


def brute_force(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("count,segment_rows,query_rows", [(150, 40, 3), (150, 8192, 2048), (9, 2, 1), (1, 5, 5)])
def test_against_all_pairs(spark, count, segment_rows, query_rows):
    rng = np.random.default_rng(count)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(count)]
    rows += [(count + i, rows[0][1]) for i in range(count // 3)]  # many equal vectors
    vectors = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    table = vector_search.quantise(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = vector_search.top_k(table, F.col("vec_id") % 5 == 0, 7, segment_rows, query_rows)
    assert sorted(map(tuple, got.collect())) == brute_force(vectors, [i for i in vectors if i % 5 == 0], 7)


def counted_search(table, k, segment_rows, monkeypatch):
    """The search result, and how many pairs of a query and another segment were searched."""
    pairs = []
    reach = vector_search.reached_segments
    monkeypatch.setattr(vector_search, "reached_segments", lambda *a: pairs.append(reach(*a)) or pairs[-1])
    got = vector_search.top_k(table, F.col("vec_id") % 5 == 0, k, segment_rows)
    return sorted(map(tuple, got.collect())), sum(p.count() for p in pairs)


def test_clustered_vectors_skip_most_segments(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = {i: (rng.integers(-3, 4, 16) + 60 * (np.arange(16) == i % 16)).tolist() for i in range(640)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, impacts array<long>")
    got, pairs = counted_search(table, 7, 40, monkeypatch)
    assert got == brute_force(vectors, [i for i in vectors if i % 5 == 0], 7)
    assert pairs < 128 * 15 / 4


def test_equal_vectors_search_few_segments(spark, monkeypatch):
    vectors = {i: [3, -2] for i in range(600)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, impacts array<long>")
    got, pairs = counted_search(table, 7, 40, monkeypatch)
    assert got == brute_force(vectors, [i for i in vectors if i % 5 == 0], 7)
    assert pairs <= 120


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, None, 1), (20, [1.0, None], 1), (40, [nan, 1.0], 1), (60, [-inf, 1.0], 1), (80, [1.0, 2.0], 1),
            (81, [1.0], 1), (82, [], 1), (83, [-1e12, 5e6], 1)]
    table = vector_search.quantise(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int"))
    got = vector_search.top_k(table, F.col("vec_id") % 20 == 0, 20).collect()
    assert [tuple(r) for r in got] == [
        (80, 1, 81, 64 * 64), (80, 2, 82, 0), (80, 3, 83, 64 * 64 * (2 * 5_000_000 - 10**12))]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_k(vector_search.quantise(none), F.col("vec_id") % 20 == 0, 20).count() == 0


def test_catalog(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in table}
    got = vector_search.nearest_vectors(spark, small_dir).collect()
    assert sorted(map(tuple, got)) == brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
