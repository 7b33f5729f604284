"""Exact top-k search by integer inner product, a block of vectors at a time.

Vectors are quantised to integer impacts and laid out so that similar ones stand
together.  A block keeps the largest impact of every term (a dimension, with its sign), so the
sum over a query's terms bounds the score of everything inside.  Each query reads blocks in
the order of these bounds and stops at the first that cannot reach its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelink.session import materialize
from tracelink.sources.tables import read_table

RESULT = "query_id long, vec_id long, score long"


def quantise(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``impacts``, floor(scale * x) of every component x.

    Vectors that are null or hold null, infinite or NaN components take no part.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~unusable).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("impacts"))


def lay_out(vectors: DataFrame, segment_rows: int) -> DataFrame:
    """Cut the vectors into segments of about ``segment_rows``, similar ones together.

    The order is that of the strongest dimensions, then of the vectors, then ``vec_id``, so
    any number of equal vectors spreads over segments that hold little else.
    """
    terms = F.transform("impacts", lambda x, i: F.struct(
        (-F.abs(x)).alias("order"), F.when(x > 0, i).otherwise(-i - 1).alias("term")))
    place = F.transform(F.slice(F.array_sort(terms), 1, 4), lambda s: s["term"])
    ordered = vectors.withColumn("place", place)
    segments = max(1, -(-vectors.count() // segment_rows))
    return materialize(ordered.repartitionByRange(segments, "place", "impacts", "vec_id")
                       .sortWithinPartitions("place", "impacts", "vec_id")
                       .select(F.spark_partition_id().alias("segment"), "vec_id", "impacts"))


def _matrix(impacts: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(impacts), width), np.int64)
    for row, values in zip(out, impacts):
        row[:len(values)] = values
    return out


def _matrices(*columns: pd.Series) -> list[np.ndarray]:
    """Queries and what they are compared with as matrices of one width."""
    width = max(1, *(c.map(len).max() for c in columns))
    asked, *stored = (_matrix(c, width) for c in columns)
    largest = float(np.abs(asked).max()) * max(float(np.abs(m).max()) for m in stored) * width
    if largest < 2**53:  # then floating point is exact, and much faster
        return [m.astype(np.float64) for m in (asked, *stored)]
    return [asked, *stored]


def _bounds(asked: np.ndarray, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """The most that each query can score with vectors between ``down`` and ``up``."""
    return np.maximum(asked, 0) @ up.T + np.minimum(asked, 0) @ down.T


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best entries: high scores first, then small ids."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def search_segment(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, block_rows: int = 128) -> pd.DataFrame:
    """The k best vectors of one segment for each query.

    Only vectors that beat the query's ``floor`` count, or reach it with an id below ``last``.
    """
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    asked, stored = _matrices(queries["terms"], vectors["impacts"])
    own, ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
    starts = np.arange(0, len(stored), block_rows)
    bounds = _bounds(asked, np.maximum.reduceat(stored, starts), np.minimum.reduceat(stored, starts))
    order = np.argsort(-bounds, axis=1, kind="stable")
    floor, last = (queries[c].to_numpy(np.int64, copy=True) for c in ("floor", "last"))
    query, found, scores = (np.zeros(0, np.int64) for _ in range(3))
    for turn in range(len(starts)):
        block = order[:, turn]
        open_queries = np.flatnonzero(bounds[np.arange(len(asked)), block] >= floor)
        if not len(open_queries):
            break
        parts = [(query, found, scores)]
        for number in np.unique(block[open_queries]):
            asking = open_queries[block[open_queries] == number]
            inside = slice(starts[number], starts[number] + block_rows)
            score = (asked[asking] @ stored[inside].T).astype(np.int64)
            least = floor[asking, None]
            hit = (score > least) | (score == least) & (ids[inside] < last[asking, None])
            row, column = np.nonzero(hit & (own[asking, None] != ids[inside]))
            parts.append((asking[row], ids[inside][column], score[row, column]))
        query, found, scores = (np.concatenate(x) for x in zip(*parts))
        kept = _best(query, found, scores, k)
        query, found, scores = query[kept], found[kept], scores[kept]
        full = np.flatnonzero(np.diff(query, append=-1))  # each query's last entry
        full = full[np.bincount(query, minlength=len(asked))[query[full]] == k]
        floor[query[full]], last[query[full]] = scores[full], found[full]
    return pd.DataFrame({"query_id": own[query], "vec_id": found, "score": scores})


def _search(queries: DataFrame, segments: DataFrame, k: int) -> DataFrame:
    """Join query groups with segments and search each pair in a task of bounded size."""
    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        return search_segment(asked, stored, k)

    asked = queries.select("segment", "part", "query_id", "terms", "floor", "last")
    return asked.groupBy("segment", "part").cogroup(segments.groupBy("segment", "part")).applyInPandas(
        search, RESULT)


def outline(segments: DataFrame, k: int) -> DataFrame:
    """The largest and smallest impact of every dimension, and the smallest ``vec_id``, of each segment.

    Of segments that are full of one and the same vector, only the first can hold any of the k best.
    """
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged = []
        for segment, part in rows.groupby("segment"):
            width = part["up"].map(len).max()
            merged.append((segment, _matrix(part["up"], width).max(0), _matrix(part["down"], width).min(0),
                           part["first"].min(), part["size"].sum()))
        return pd.DataFrame(merged, columns=["segment", "up", "down", "first", "size"])

    schema = "segment int, up array<long>, down array<long>, first long, size long"
    single = segments.select("segment", F.col("impacts").alias("up"), F.col("impacts").alias("down"),
                             F.col("vec_id").alias("first"), F.lit(1).alias("size"))
    merged = single.mapInPandas(lambda batches: map(merge, batches), schema).groupBy("segment").applyInPandas(merge, schema)
    alike = (F.col("up") == F.col("down")) & (F.col("size") > k)
    earlier = F.row_number().over(Window.partitionBy("up", "down", "alike").orderBy("first"))
    return (merged.withColumn("alike", alike).withColumn("earlier", earlier)
            .where("not alike or earlier = 1").select("segment", "up", "down", "first"))


def reached_segments(queries: DataFrame, outlines: DataFrame, away: range, count: int, parts: int,
                     group: int = 4096) -> DataFrame:
    """``query_id`` and ``segment`` wherever a segment can improve the query's result.

    Only segments that stand ``away`` from the query's own are asked, in a circle of ``count``.  The outlines are compared in groups, each with one part of the queries at a time.
    """
    def reach(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "segment": []}, dtype=np.int64)]
        for start in range(0, len(asked) if len(stored) else 0, 1024):
            some = asked.iloc[start:start + 1024]
            bounds = _bounds(*_matrices(some["terms"], stored["up"], stored["down"]))
            floor, last, home = (some[c].to_numpy()[:, None] for c in ("floor", "last", "home"))
            better = (bounds > floor) | (bounds == floor) & (stored["first"].to_numpy() < last)
            steps = (stored["segment"].to_numpy() - home) % count
            row, column = np.nonzero(better & (steps >= away.start) & (steps < away.stop))
            found.append(pd.DataFrame({"query_id": some["query_id"].to_numpy()[row],
                                       "segment": stored["segment"].to_numpy()[column]}))
        return pd.concat(found)

    stored = outlines.select("*", F.floor(F.col("segment") / group).alias("group"),
                             F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit((count - 1) // group)).cast("array<long>")).alias("group"),
                           F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"))
    return asked.groupBy("group", "part").cogroup(stored.groupBy("group", "part")).applyInPandas(
        reach, "query_id long, segment int")


def top_k(vectors: DataFrame, is_query: Column, k: int, segment_rows: int = 8192,
          query_rows: int = 2048) -> DataFrame:
    """The k best vectors for every row that ``is_query`` picks: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vec_id`` is unique.  A query never finds its own.  Equal scores go to the smaller ``vec_id``.  With fewer
    than k candidates all are returned.  Vectors of different lengths compare as if
    padded with zeros.  First every query searches the segment it stands in, then those around it, eight times
    as many in every round.  Its k-th result so far is a floor: a query is sent only to segments
    whose outline can beat it.  So the hits of a round stay in proportion to the queries.
    """
    segments = lay_out(vectors, segment_rows)
    lowest, highest = F.lit(-2**63), F.lit(2**63 - 1)
    queries = segments.where(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("impacts").alias("terms"), F.col("segment").alias("home"))
    found = materialize(_search(
        queries.select("*", F.col("home").alias("segment"), F.lit(0).alias("part"), lowest.alias("floor"),
                       highest.alias("last")),
        segments.withColumn("part", F.lit(0)), k))
    outlines = materialize(outline(segments, k))
    count = (segments.agg(F.max("segment")).first()[0] or 0) + 1
    parts = max(1, -(-queries.count() // (16 * query_rows)))
    near = 1
    while near < count:
        worst = found.groupBy("query_id").agg(
            F.max(F.struct((-F.col("score")).alias("order"), "vec_id")).alias("worst"), F.count("*").alias("hits"))
        full = F.col("hits") == k
        asked = queries.join(worst, "query_id", "left").select(
            "query_id", "terms", "home", F.when(full, -F.col("worst.order")).otherwise(lowest).alias("floor"),
            F.when(full, F.col("worst.vec_id")).otherwise(highest).alias("last"))
        reached = materialize(reached_segments(asked, outlines, range(near, 8 * near), count, parts))
        loads = reached.groupBy("segment").agg(F.ceil(F.count("*") / query_rows).cast("int").alias("parts"))
        sent = (asked.join(reached, "query_id").join(loads, "segment")
                .withColumn("part", F.pmod(F.xxhash64("query_id"), F.col("parts")).cast("int")))
        stored = segments.join(loads, "segment").select(
            "segment", "vec_id", "impacts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        found = materialize(_ranked(found.unionByName(_search(sent, stored, k)), k).drop("rank"))
        near *= 8
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best hits of each query with their ranks."""
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id")))
    return (found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("position", "hit"))
            .select("query_id", (F.col("position") + 1).alias("rank"), "hit.vec_id",
                    (-F.col("hit.order")).alias("score")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = quantise(read_table(spark, folder, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 20 == 0, k=20)
