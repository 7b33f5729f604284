"""Document fingerprints: the smallest shingle hashes of a text, as column expressions.

A fingerprint is the sorted array of a document's ``SIZE`` smallest distinct shingle
hashes (all of them, if there are fewer).  Fingerprints of parts merge into the fingerprint of the
whole, and two of them estimate how much their documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
WORD_BREAK = r"[\x20\x09-\x0D]+"


def fingerprint(text: Column, words: int = 5, size: int = SIZE) -> Column:
    """Fingerprint of a text's runs of ``words`` words.

    A shorter text counts as one run; a null text or one without words has an empty fingerprint.
    """
    found = F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")
    hashes = F.transform(found, lambda word: F.xxhash64(word))

    def shingles(word: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(word) - words, F.lit(0)))
        runs = F.transform(starts, lambda i: F.xxhash64(*(F.get(word, i + n) for n in range(words))))
        return F.when(F.size(word) > 0, runs).otherwise(F.array().cast("array<bigint>"))

    # A one-element array binds the word hashes to a name, so they are computed once.
    runs = F.element_at(F.transform(F.array(hashes), shingles), 1)
    return F.slice(F.sort_array(F.array_distinct(runs)), 1, size)


def _common_range(a: Column, b: Column, size: int) -> tuple[Column, Column, Column]:
    """Hashes of a, of b and of both, up to the hash that both fingerprints cover completely."""
    top = F.lit(2**63 - 1)
    limit = F.least(*(F.when(F.size(x) >= size, F.element_at(x, -1)).otherwise(top) for x in (a, b)))
    return tuple(F.size(F.filter(x, lambda h: h <= limit)) for x in (a, b, F.array_intersect(a, b)))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles that both documents have; two empty ones are alike."""
    in_a, in_b, shared = _common_range(a, b, size)
    either = in_a + in_b - shared
    return F.when(either > 0, shared / either).otherwise(F.lit(1.0))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has too; an empty document is contained in any."""
    in_a, _, shared = _common_range(a, b, size)
    return F.when(in_a > 0, shared / in_a).otherwise(F.lit(1.0))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Number of distinct shingles: exact below ``size``, estimated from the largest hash above."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def merge_fingerprints(parts: DataFrame, keys: list[str], column: str = "fingerprint",
                       size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of parts.

    Each task keeps the ``size`` smallest hashes of a group before the
    shuffle, so a group of any size is merged.  Groups whose parts are all null or empty get an empty one.
    """
    hashes = parts.select(*keys, F.explode_outer(column).alias("_hash"))
    ranked = hashes.withColumn("_rank", F.dense_rank().over(
        Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last())))
    smallest = ranked.where(F.col("_rank") <= size).groupBy(*keys, "_hash").agg(F.lit(1))
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
