"""Connected components of a graph, direction ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelink.session import materialize, materialize_counted, release


def component_labels(edges: DataFrame) -> DataFrame:
    """Columns ``(id, label)``: each node of ``edges`` (a, b) with its component's smallest id.

    Star contraction: every round hangs each node's larger neighbours, then its
    smaller ones, on the smallest node around it.  Long chains fold up in
    about log(nodes) rounds, and the loop ends only when a round changes
    nothing.  Node minima aggregate before their shuffle; the joins back to a node with very
    many neighbours are left to adaptive skew splitting.  Self-loops, repeated
    edges and null ends are ignored, so a node with no other edge is not returned.
    """
    tree, seen = materialize_counted(_downward(edges.select("a", "b")), **_digest())
    while True:
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = _downward(both.where("b > a").join(nearest, "a")
                          .select(F.col("b").alias("a"), F.col("root").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = _downward(large.join(lowest, "a")
                          .select(F.col("b").alias("a"), F.col("root").alias("b"))
                          .unionByName(lowest.select("a", F.col("root").alias("b"))))
        contracted, digest = materialize_counted(small, **_digest())
        release(tree)
        tree = contracted
        if digest == seen:
            break
        seen = digest
    return (tree.select(F.col("a").alias("id"), F.col("b").alias("label"))
            .unionByName(tree.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct()))


def _digest() -> dict[str, Column]:
    """Aggregates that stay equal from one round to the next only if the edges do."""
    return {"edges": F.count(F.lit(1)), "digest": F.bit_xor(F.xxhash64("a", "b"))}


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end."""
    return (edges.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Label every distinct person with the smallest id of its component.

    Isolated people keep their own id.
    """
    ids = vertices.select("id").where(F.col("id").isNotNull()).distinct()
    linked = component_labels(links.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return materialize(ids.join(linked, "id", "left")
                       .select("id", F.coalesce("label", "id").alias("label")))
