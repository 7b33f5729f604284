"""Fingerprint estimates against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from tracelink.llm import fingerprints


def shingles(text, words=5):
    found = text.split()
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def test_estimates(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for size in (3, 40, 400, 9000):
        a = rng.choices(vocabulary, k=size)
        for kept in (0, 0.5, 0.9, 1):
            b = a[:int(kept * size)] + rng.choices(vocabulary, k=size - int(kept * size))
            rows.append((" ".join(a), "  ".join(b)))
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    got = spark.createDataFrame(rows, "a string, b string").select("a", "b", a.alias("x"), b.alias("y")).select(
        "a", "b", fingerprints.resemblance(F.col("x"), F.col("y")).alias("alike"),
        fingerprints.containment(F.col("x"), F.col("y")).alias("inside"),
        fingerprints.distinct_shingles(F.col("x")).alias("count")).collect()
    for r in got:
        one, two = shingles(r.a), shingles(r.b)
        exact = len(one) + len(two) < fingerprints.SIZE
        assert r.alike == pytest.approx(len(one & two) / len(one | two), abs=1e-9 if exact else 0.15)
        assert r.inside == pytest.approx(len(one & two) / len(one), abs=1e-9 if exact else 0.15)
        assert r["count"] == pytest.approx(len(one), rel=1e-9 if exact else 0.3)


def test_odd_texts(spark):
    rows = [(None,), ("",), (" \n\t",), ("one",), (" one\n",), ("a b c d e",), ("x " * 50_000,)]
    table = spark.createDataFrame(rows, "text string").select(fingerprints.fingerprint(F.col("text")).alias("f"))
    sizes = [len(r.f) for r in table.collect()]
    assert sizes == [0, 0, 0, 1, 1, 1, 1]
    first = table.limit(1).select(fingerprints.resemblance(F.col("f"), F.col("f")).alias("r"),
                                  fingerprints.containment(F.col("f"), F.col("f")).alias("c"),
                                  fingerprints.distinct_shingles(F.col("f")).alias("d")).first()
    assert tuple(first) == (1, 1, 0)


def test_merged_parts_equal_the_whole(spark):
    rows = [("a", list(range(-90, 90))), ("a", list(range(40, 300))), ("a", None), ("b", None), (None, [3])]
    parts = spark.createDataFrame(rows, "key string, fingerprint array<long>")
    got = {r.key: r.fingerprint for r in fingerprints.merge_fingerprints(parts, ["key"]).collect()}
    assert got == {"a": list(range(-90, -90 + fingerprints.SIZE)), "b": [], None: [3]}
    assert fingerprints.merge_fingerprints(parts.limit(0), ["key"]).count() == 0
