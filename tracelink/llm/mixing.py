"""Mixing sources to target weights: how often each document enters a training mix.

Every source gets a share of the mix in proportion to its weight, but no more
than ``max_epochs`` times its own size; what a full source cannot take goes to
the others by weight, like water that fills vessels of different heights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelink.llm import corpus
from tracelink.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to its ``source_size`` and ``weight``.

    In order of size per weight (equal ones by name), a source is full if an even split of what is
    left over the sources from it on would exceed its cap; the rest share by weight.  The table has
    one row per source, so one task orders it.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cap = max_epochs * F.col("source_size")
    everyone = Window.partitionBy()
    filled = (sources.withColumn("total", total)
              .withColumn("cap", cap)
              .withColumn("spare", F.greatest(F.lit(0.0), F.col("total") - F.sum("cap").over(upto) + F.col("cap")))
              .withColumn("open_weight", F.sum("weight").over(everyone) - F.sum("weight").over(upto)
                          + F.col("weight"))
              .withColumn("level", F.col("spare") / F.col("open_weight"))
              .withColumn("place", F.row_number().over(order)))
    # The level at which the first source stays below its cap holds for all after it.
    below = F.col("level") * F.col("weight") < F.col("cap")
    final = F.min(F.when(below, F.struct("place", "level"))).over(everyone)
    return (filled.withColumn("final", final["level"])
            .withColumn("target", F.when(F.col("final").isNull(), F.col("cap"))
                        .otherwise(F.least("cap", F.col("final") * F.col("weight"))))
            .select(*sources.columns, "target"))


def mix_repeats(sizes: DataFrame, targets: DataFrame, seed: int = 0, buckets: int = 4096) -> DataFrame:
    """Add ``repeats``, the number of times each document enters the mix.

    A document enters once for every whole time its source fits into the target; the rest
    goes to documents in a seeded random order until the target is reached, so a source misses it by
    half a document at most.  The order is cut into ``buckets`` ranges per source, so no task orders
    a whole source.
    """
    place = F.xxhash64("doc_id", "size", F.lit(seed))
    placed = sizes.withColumn("place", place).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
              .select("source", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("start")))
    known = starts.join(targets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    within = (Window.partitionBy("source", "bucket").orderBy("place", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = placed.withColumn("upto", F.sum("size").over(within)).alias("d").join(
        known.alias("k"), F.col("d.source").eqNullSafe(F.col("k.source"))
        & (F.col("d.bucket") == F.col("k.bucket")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    return ranked.select("d.doc_id", "d.source", "size", "source_size", "target",
                         (whole + (middle < rest).cast("long")).alias("repeats"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words; a null text has none."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    return docs.select("doc_id", "source", words.cast("long").alias("size"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the whole corpus to one and a half times its words, no source more than twice.

    Sources in code point order, unnamed ones last, weigh 3, 1, 2 and so on.
    """
    sizes = materialize(document_sizes(corpus.documents(spark, folder)))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)),
                                                  (position - 1) % 3 + 1)))
    total = 1.5 * F.sum("source_size").over(Window.partitionBy())
    repeats = mix_repeats(sizes, source_targets(sources, total, max_epochs=2))
    return repeats.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("repeats")).alias("taken"))
