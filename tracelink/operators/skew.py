"""Joins that stay balanced when one key holds a large share of the rows.

In contact data one person can be the end of a tenth (or more) of all
contact rows.  A shuffled join sends all rows of a key to one task, so that
task would do a tenth of the work alone.  :func:`hot_keys` finds the keys
that hold many rows with one partially aggregated pass; :func:`skew_join`
joins the other keys normally and spreads each hot key over several tasks
(a deterministic hash of the row picks the task on the large side; the
small side's rows of hot keys are copied to every task).  Results are
exactly those of the plain join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with fewer rows than this is never worth splitting.
HOT_KEY_MIN_ROWS = 10_000


def hot_keys(df: DataFrame, key: str, min_rows: int | None = None, rows: str | None = None) -> dict:
    """Non-null keys that hold more than a quarter of an even partition, with the parts to split them into.

    There can be no more than four such keys for each shuffle partition, so the
    list stays small however large the data; every other key fits a partition.  Counts aggregate
    partially before the shuffle.  ``min_rows`` defaults to ``HOT_KEY_MIN_ROWS``.  With ``rows``, each row counts
    as many times as that column says.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.sum(rows) if rows else F.count(F.lit(1))
    least = max(HOT_KEY_MIN_ROWS if min_rows is None else min_rows, (df.select(size).first()[0] or 0) / (4 * partitions))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(size.alias("count")).where(F.col("count") >= least)
    return {row[0]: _parts(row["count"] / least) for row in counts.collect()}


def _parts(shares: float) -> int:
    """A power of two, so that few different numbers occur."""
    return 2 ** max(1, math.ceil(math.log2(shares)))


def _splits(col: Column, keys: dict) -> Column:
    out = F.lit(1)
    for parts in sorted(set(keys.values())):
        out = F.when(col.isin([k for k, n in keys.items() if n == parts]), parts).otherwise(out)
    return out


def place_of(key: str, keys: dict, *columns: str) -> Column:
    """Which of the tasks that share a hot key takes a row, by a hash of ``columns``; 0 for every other key."""
    return F.pmod(F.xxhash64(*columns), _splits(F.col(key), keys)).cast("int")


def every_place(key: str, keys: dict) -> Column:
    """All places that :func:`place_of` gives to rows of a key, for the rows that must meet them."""
    return F.explode(F.sequence(F.lit(0), _splits(F.col(key), keys) - 1))


def skew_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
              how: str = "inner", keys: dict | None = None) -> DataFrame:
    """``big.join(small, big[big_key] == small[small_key], how)``, split on hot keys.

    ``how`` is one of inner, left, left_semi, left_anti (``big`` is the left
    side).  ``keys`` are the hot keys of ``big`` (see :func:`hot_keys`); the
    two key columns must have different names.

    One join on ``(key, salt)``: rows of cold keys get salt 0 on both sides,
    so they join as before; rows of a hot key on the big side get a salt
    from a hash of the row, and the small side's rows of that key are copied
    once per salt.  Each input is scanned once.
    """
    if big_key == small_key:
        raise ValueError("give the two key columns different names")
    if not keys:
        return big.join(small, F.col(big_key) == F.col(small_key), how)
    spread = big.withColumn("_salt", place_of(big_key, keys, *big.columns))
    copies = small.withColumn("_salt_copy", every_place(small_key, keys))
    condition = (F.col(big_key) == F.col(small_key)) & (F.col("_salt") == F.col("_salt_copy"))
    joined = spread.join(copies, condition, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_salt")
    return joined.drop("_salt", "_salt_copy")


def on_grid(df: DataFrame, key: str, keys: dict, own: str, every: str) -> DataFrame:
    """One side of a join of two sides that may both hold very many rows of the hot keys ``keys``.

    The rows of a hot key meet in a grid of tasks.  A hash of the row gives its place ``own`` along one direction, and it is
    copied to every place ``every`` along the other.  With the two names swapped on the other side, each pair meets once.
    """
    side = _splits(F.col(key), {k: _parts(math.sqrt(parts)) for k, parts in keys.items()})
    return df.select("*", F.pmod(F.xxhash64(*df.columns), side).cast("int").alias(own),
                     F.explode(F.sequence(F.lit(0), side - 1)).alias(every))


def grid_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, keys: dict) -> DataFrame:
    """An inner join on one key, split on hot keys, where either side may hold very many rows of them (see :func:`on_grid`)."""
    if not keys:
        return left.join(right, F.col(left_key) == F.col(right_key))
    joined = on_grid(left, left_key, keys, "_row", "_left_column").join(
        on_grid(right, right_key, keys, "_column", "_right_row"),
        (F.col(left_key) == F.col(right_key)) & (F.col("_row") == F.col("_right_row"))
        & (F.col("_left_column") == F.col("_column")))
    return joined.drop("_row", "_left_column", "_column", "_right_row")
