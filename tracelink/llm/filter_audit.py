"""What each filter of a corpus removes, alone and behind the others, in every order they could run.

A document fails some of the filters; that set is a bit mask, and it decides what happens to the document at every
step of every order.  Each mask is mapped to one wide integer with a counter for each of these outcomes.  Sums
of such integers add up all counters at once.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm import corpus
from tracelink.session import materialize
from tracelink.sources.tables import read_table

# The filters of :func:`failed_filters`, from the lowest bit of a mask on.
FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = re.compile(rb"[#$%&*|]")
# A counter takes 64 bits, so no number of documents flows over into its neighbour.
COUNTER = np.dtype("<u8")
OUTCOMES = ["kept", "removed", "redundant"]


def failed_on_text(data: bytes, characters: int) -> int:
    """The mask of filters that a text fails by itself.

    A: fewer than 200 words; B: fewer than half of the words are distinct; C: more than 3 % capitals; D: holds one
    of the signs ``#$%&*|``.
    """
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * characters,
              SIGNS.search(data) is not None]
    return sum(fails << bit for bit, fails in enumerate(failed))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``failed``, the mask of filters that each document fails.

    Filter E fails if a smaller ``doc_id`` has exactly the same text.  A null text counts as empty, a null
    language as an empty part.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in corpus.slices(batches):
            texts = rows.column("text").to_pylist()
            raw = [text.encode() for text in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "part": rows.column("part"),
                "failed": pa.array([failed_on_text(data, len(text)) for data, text in zip(raw, texts)], pa.int32()),
                "digest": [xxhash.xxh3_128_digest(data) for data in raw]})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    judged = materialize(texts.mapInArrow(judge, "doc_id long, part string, failed int, digest binary"))
    # Joined on both columns, so the copies of one text are spread over all tasks.
    first = judged.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first"))
    repeats = F.when(F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return judged.join(first, (F.col("digest") == F.col("same")) & (F.col("doc_id") == F.col("first")), "left").select(
        "doc_id", "part", F.col("failed").bitwiseOR(repeats).alias("failed"))


class Counters:
    """Integers with a counter for every order, step and outcome of ``filters``."""

    def __init__(self, filters: str):
        self.filters = filters
        self.orders = ["".join(order) for order in permutations(filters)]
        self.shape = len(self.orders), len(filters), len(OUTCOMES)

    @functools.cache
    def packed(self, failed: int) -> int:
        """What happens to a document that fails these filters, as ones and zeros."""
        counts = np.zeros(self.shape, COUNTER)
        for o, order in enumerate(self.orders):
            there = True
            for step, name in enumerate(order):
                fails = failed >> self.filters.index(name) & 1
                counts[o, step] = there and not fails, there and fails, fails and not there
                there = there and not fails
        return int.from_bytes(counts.tobytes(), "little")

    def unpack(self, total: int) -> np.ndarray:
        """Counts by order, step and outcome."""
        size = int(np.prod(self.shape)) * COUNTER.itemsize
        return np.frombuffer(total.to_bytes(size, "little"), COUNTER).reshape(self.shape).astype(np.int64)

    def table(self, total: int, good: int, toxic: int) -> pd.DataFrame:
        """One row for each order and step, from the sums over all, the good and the toxic documents."""
        counts = self.unpack(total)
        removed = OUTCOMES.index("removed")
        own = np.array([[self.filters.index(name) for name in order] for order in self.orders])
        # A filter that runs last removes what no other does.
        alone = np.zeros(len(self.filters), np.int64)
        alone[own[:, -1]] = counts[:, -1, removed]
        shares = np.zeros(len(self.filters), np.int64)
        np.add.at(shares, own, counts[:, :, removed])
        return pd.DataFrame({
            "filter_order": np.repeat(self.orders, len(self.filters)),
            "step": np.tile(np.arange(1, len(self.filters) + 1, dtype=np.int32), len(self.orders)),
            **{name: counts[:, :, i].ravel() for i, name in enumerate(OUTCOMES)},
            "unique_fails": alone[own].ravel(),
            "good_lost": self.unpack(good)[:, :, removed].ravel(),
            "toxic_lost": self.unpack(toxic)[:, :, removed].ravel(),
            "shapley": shares[own].ravel()})


def audit_filters(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What happens at each step of each order of the filters, one row per ``part``, order and step.

    ``judged`` holds ``part``, ``failed`` (a mask, the first filter in the lowest bit), ``good`` and ``toxic``
    (true, false or null) for every document.  Columns: ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed earlier), ``unique_fails`` (failing its filter alone), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what the filter removes summed over all orders.
    A part has rows for every order and step, zeros included; without documents there is no part.

    Documents with equal masks are counted before the shuffle, so a part brings at most four rows for each mask
    to its task, however many documents it has.
    """
    counters = Counters(filters)
    alike = judged.groupBy("part", "failed", F.coalesce("good", F.lit(False)).alias("good"),
                           F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.count("*").alias("docs"))

    def add_up(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        total = good = toxic = 0
        for row in rows.itertuples():
            outcome = int(row.docs) * counters.packed(int(row.failed))
            total += outcome
            good += outcome * bool(row.good)
            toxic += outcome * bool(row.toxic)
        found = counters.table(total, good, toxic)
        found.insert(0, "part", key[0])
        return found

    return alike.groupBy("part").applyInPandas(
        add_up, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five corpus filters over all documents, for each language.

    Labels tell which removed documents were good or toxic; unlabelled ones count as neither.
    """
    labels = read_table(spark, folder, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = failed_filters(corpus.documents(spark, folder))
    return audit_filters(failed.join(labels, F.col("doc_id") == F.col("labelled"), "left"))


# DuckDB SQL that states what filter_interactions returns, for tests.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT t.doc_id, part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           map {
               'A': len(words) < 200,
               'B': 100 * len(list_distinct(words)) < 50 * len(words),
               'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
               'D': regexp_matches(text, '[#$%&*|]'),
               'E': t.doc_id > min(t.doc_id) OVER (PARTITION BY text)} AS fails
    FROM texts t LEFT JOIN labels l ON t.doc_id = l.doc_id),
letters(f) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
steps AS (
    SELECT filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS f, filter_order[:step - 1] AS earlier
    FROM orders, range(1, 6) s(step)),
outcomes AS (
    SELECT part, filter_order, step, f, good, toxic, fails[f] AS failed,
           len(list_filter(string_split(earlier, ''), lambda x: x <> '' AND fails[x])) > 0 AS gone,
           len(list_filter(map_values(fails), lambda x: x)) = 1 AND fails[f] AS alone
    FROM judged, steps),
counts AS (
    SELECT part, filter_order, step, f,
           count(*) FILTER (NOT gone AND NOT failed) AS kept,
           count(*) FILTER (NOT gone AND failed) AS removed,
           count(*) FILTER (gone AND failed) AS redundant,
           count(*) FILTER (alone) AS unique_fails,
           count(*) FILTER (NOT gone AND failed AND good) AS good_lost,
           count(*) FILTER (NOT gone AND failed AND toxic) AS toxic_lost
    FROM outcomes GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley
FROM counts
"""
