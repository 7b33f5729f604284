"""Document quality from text statistics, by kernel ridge regression on random features.

Random Fourier features approximate a Gaussian kernel over a few statistics of a document.  Partitions
sum the normal equations, so all labelled documents count and only a fixed-size system is
solved; isotonic regression on documents kept aside turns ridge scores into probabilities.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelink.llm import corpus
from tracelink.llm.language_id import held_out_fold
from tracelink.session import materialize
from tracelink.sources.tables import read_table

# Each byte's kind: letters of any alphabet, capitals, digits, white space, sentence marks, other signs.
KINDS = np.full(256, 5)
KINDS[128:] = KINDS[ord("a"):ord("z") + 1] = 0
KINDS[ord("A"):ord("Z") + 1] = 1
KINDS[ord("0"):ord("9") + 1] = 2
KINDS[[9, 10, 11, 12, 13, 32]] = 3
KINDS[[*b".,;:'\"-()?"]] = 4
STATISTICS = 12


def statistics(text: str | None) -> list[float]:
    """What a document looks like: sizes on a log scale and shares between 0 and 1."""
    data = (text or "").encode()
    kinds = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=6) / max(len(data), 1)
    words = (text or "").split()
    count = max(len(words), 1)
    distinct = len(set(words))
    repeated = sum(map(operator.eq, words, words[1:]))
    lines = data.count(b"\n") + 1
    return [*kinds.tolist(), np.log1p(count), np.log1p(len(data) / count), np.log1p(count / lines),
            np.log1p(distinct) / np.log1p(count), repeated / count, distinct / count]


class QualityModel:
    """Standardised statistics, random features, ridge weights and a calibration curve."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int = 256, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1)
        self.directions = rng.normal(size=(len(mean), features)) / np.sqrt(len(mean))
        self.phases = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.raw, self.probability = np.array([0.0]), np.array([0.5])

    def expand(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def ridge_score(self, values: np.ndarray) -> np.ndarray:
        return np.clip(self.expand(values) @ self.weights, -1, 2)

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge_score(values), self.raw, self.probability)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest never-falling sequence: neighbours that fall are pooled into their mean."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += size
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def measured(docs: DataFrame) -> DataFrame:
    """The documents with their ``statistics`` in place of ``text``; such a column is replaced."""
    kept = [c for c in docs.columns if c.lower() not in ("text", "statistics")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in corpus.slices(batches):
            found = [statistics(text) for text in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(found)],
                                             [*kept, "statistics"])

    schema = docs.select(*kept).schema.add("statistics", T.ArrayType(T.DoubleType()))
    return docs.select(*kept, "text").mapInArrow(measure, schema)


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("statistics").flatten().to_numpy().reshape(rows.num_rows, -1)


def learn_quality(labelled: DataFrame, penalty: float = 1.0) -> QualityModel:
    """Learn from ``statistics`` (see :func:`measured`) and the 0 or 1 in ``quality``; rows with a null label are skipped.

    A quarter of the rows, picked by a hash of their statistics, calibrates.
    Without labelled rows every document scores 0.5.
    """
    table = materialize(labelled.where("quality is not null")
                        .select("statistics", F.col("quality").cast("double").alias("quality"))
                        .withColumn("aside", F.pmod(F.xxhash64("statistics"), F.lit(4)) == 0))
    if table.isEmpty():
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS))
    vector = array_to_vector("statistics")
    summary = table.select(Summarizer.metrics("mean", "std").summary(vector).alias("s")).first()["s"]
    model = QualityModel(summary["mean"].toArray(), summary["std"].toArray())

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.weights), len(model.weights) + 1))
        for rows in corpus.slices(batches):
            features = model.expand(_matrix(rows))
            total += features.T @ np.column_stack([features, rows.column("quality").to_numpy()])
        yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "sums": pa.array(total.tolist())})

    summed = (table.where("not aside").mapInArrow(sums, "row long, sums array<double>")
              .groupBy("row").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).orderBy("row").collect())
    if summed:
        system = np.array([row["sums"].toArray() for row in summed])
        model.weights = np.linalg.solve(system[:, :-1] + penalty * np.eye(len(system)), system[:, -1])

    def ridge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in corpus.slices(batches):
            yield pa.RecordBatch.from_pydict({"raw": model.ridge_score(_matrix(rows)).round(3),
                                              "quality": rows.column("quality")})

    # Ridge scores lie between -1 and 2, so three decimals make 3,001 groups at most.
    curve = (table.where("aside").mapInArrow(ridge, "raw double, quality double").groupBy("raw")
             .agg(F.avg("quality").alias("share"), F.count("*").alias("rows")).orderBy("raw").collect())
    if curve:
        model.raw = np.array([row["raw"] for row in curve])
        model.probability = isotonic(np.array([row["share"] for row in curve]),
                                     np.array([row["rows"] for row in curve], float))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``statistics`` by ``score``, the probability of good quality, and ``predicted``, 1 from one half on.

    Null and empty texts are scored like any other.  Columns of the new names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("statistics", "score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in corpus.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), pa.array(model.score(_matrix(rows)))], [*kept, "score"])

    scored = docs.select(*kept, "statistics").mapInArrow(
        score, docs.select(*kept).schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from two thirds of the labelled ones.

    ``held_out`` marks the fold that nothing is learned from.
    """
    docs = materialize(measured(corpus.documents(spark, folder).select(
        "doc_id", "text", held_out_fold(3, 1).alias("held_out"))))
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = learn_quality(docs.where("not held_out").join(labels, "doc_id"))
    return score_quality(docs, model)
