"""The contact graph: cleaning raw contact rows into links, and graph profiles.

A *link* is a distinct ordered pair ``(src, dst)`` of two different known
people; ``src`` had contact with ``dst``, so ``src`` is a contact of a case
whose person is ``dst``.  Every tracing query starts from links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelink.operators.skew import hot_keys, skew_join


def person_ids(vertices: DataFrame) -> DataFrame:
    """Distinct, non-null vertex ids (repeated people rows change nothing)."""
    return vertices.select("id").where(F.col("id").isNotNull()).distinct()


def hot_people(edges: DataFrame, columns: tuple[str, ...] = ("dst",)) -> dict:
    """People who are an end of very many raw contact rows (see ``hot_keys``).

    Counted on the raw rows, so the list covers every hot key of the links
    derived from them; splitting a key that turns out not to be hot costs a
    little and changes no result.
    """
    ends = None
    for c in columns:
        part = edges.select(F.col(c).alias("_end"))
        ends = part if ends is None else ends.unionByName(part)
    return hot_keys(ends, "_end")


def build_graph(vertices: DataFrame, edges: DataFrame, symmetric: bool = False,
                hot: dict | None = None) -> DataFrame:
    """Distinct directed links between two different, known people.

    Drops self-loops, repeated rows, parallel edges (same pair at other
    times) and edges whose end is null or not a vertex id.  Matching is
    exact: case and white space count.  With ``symmetric=True`` every link
    is also added reversed, reading the contact file as undirected.

    Plan: the semi-join on ``src`` shuffles edges by ``src``, which already
    clusters the ``(src, dst)`` de-duplication, so repeats collapse without
    a second shuffle; the semi-join on ``dst`` then runs on distinct pairs.
    A person who is ``dst`` of a large share of all rows would make that
    shuffle skewed, so hot ``dst`` keys (``hot``, found when not given) are
    split across tasks.
    """
    ids = vertices.select("id").where(F.col("id").isNotNull())
    pairs = (edges.select("src", "dst")
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                    & (F.col("src") != F.col("dst"))))
    distinct_pairs = (pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                      .distinct())
    keys = hot_people(edges) if hot is None else hot
    links = skew_join(distinct_pairs, ids.select(F.col("id").alias("_dst_id")),
                      "dst", "_dst_id", "left_semi", keys).select("src", "dst")
    if symmetric:
        links = links.unionByName(links.select(F.col("dst").alias("src"),
                                               F.col("src").alias("dst"))).distinct()
    return links


def links_into(people: DataFrame, vertices: DataFrame, edges: DataFrame,
               hot: dict | None = None) -> DataFrame:
    """The links of :func:`build_graph` whose ``dst`` is one of ``people`` (column ``id``).

    Contact rows are reduced to those people before anything else, so only their
    contacts are shuffled, matched with ``vertices`` and de-duplicated.
    """
    ids = vertices.select("id").where(F.col("id").isNotNull())
    wanted = people.select("id").join(ids, "id", "left_semi").distinct()
    pairs = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    near = skew_join(pairs, wanted.select(F.col("id").alias("_wanted")), "dst", "_wanted", "left_semi",
                     hot_people(edges) if hot is None else hot)
    return near.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").select("src", "dst").distinct()


def link_summary(vertices: DataFrame, edges: DataFrame, hot: dict | None = None) -> DataFrame:
    """One row per link with how often, when and how long contact was reported.

    Aggregates raw rows per pair first (map-side partial aggregation), then
    keeps the pairs that are links.
    """
    ids = vertices.select("id").where(F.col("id").isNotNull())
    per_pair = (edges
                .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                       & (F.col("src") != F.col("dst")))
                .groupBy("src", "dst")
                .agg(F.count(F.lit(1)).alias("reports"),
                     F.min("seenDttm").alias("firstSeen"),
                     F.max("seenDttm").alias("lastSeen"),
                     F.sum(F.col("durationMin").cast("bigint")).alias("totalMinutes")))
    known_src = per_pair.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    keys = hot_people(edges) if hot is None else hot
    return (skew_join(known_src, ids.select(F.col("id").alias("_dst_id")), "dst", "_dst_id",
                      "left_semi", keys)
            .select("src", "dst", "reports", "firstSeen", "lastSeen", "totalMinutes"))


def contact_degrees(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """In- and out-degree of every distinct person; 0 when unlinked.

    Degrees are counted with partial aggregation before the shuffle, so a
    person who is the end of a large share of links costs no skew.
    """
    ids = person_ids(vertices)
    indeg = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("inDegree"))
    outdeg = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outDegree"))
    return (ids.join(indeg, "id", "left").join(outdeg, "id", "left")
            .select("id",
                    F.coalesce("inDegree", F.lit(0)).cast("bigint").alias("inDegree"),
                    F.coalesce("outDegree", F.lit(0)).cast("bigint").alias("outDegree")))


def top_contacted_people(degrees: DataFrame, k: int = 100) -> DataFrame:
    """The k people with the most incoming links, ties by id ascending.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by a merge
    of at most k rows per partition; the rank is numbered on those k rows.
    """
    top = degrees.orderBy(F.col("inDegree").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("inDegree").desc(), F.col("id").asc())
    return top.select("id", "inDegree", F.row_number().over(w).cast("int").alias("rank"))


def dangling_edges(vertices: DataFrame, edges: DataFrame, hot: dict | None = None) -> DataFrame:
    """Contact rows that cannot join the graph, repeated rows kept.

    ``reason`` is ``null_end`` when an end is null, otherwise ``missing_src``,
    ``missing_dst`` or ``missing_both``.  Self-loops between known people are
    not dangling.
    """
    ids = person_ids(vertices)
    src_ids = ids.select(F.col("id").alias("_src_id"))
    dst_ids = ids.select(F.col("id").alias("_dst_id"))
    rows = edges.select("src", "dst", "seenDttm")
    with_src = rows.join(src_ids, F.col("src") == F.col("_src_id"), "left")
    keys = hot_people(edges) if hot is None else hot
    joined = skew_join(with_src, dst_ids, "dst", "_dst_id", "left", keys)
    src_known = F.col("_src_id").isNotNull()
    dst_known = F.col("_dst_id").isNotNull()
    reason = (F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("null_end"))
              .when(~src_known & ~dst_known, F.lit("missing_both"))
              .when(~src_known, F.lit("missing_src"))
              .when(~dst_known, F.lit("missing_dst")))
    return (joined.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("src", "dst", "seenDttm", "reason"))


def graph_profile(vertices: DataFrame, edges: DataFrame, links: DataFrame,
                  hot: dict | None = None) -> DataFrame:
    """One-row quality profile of the graph inputs.

    Each figure is a global aggregate; the parts are stacked with
    ``unionByName`` and folded into one row, so no join is needed.
    """
    ids = person_ids(vertices)
    both_ends = F.col("src").isNotNull() & F.col("dst").isNotNull()
    edge_stats = edges.agg(
        F.count(F.lit(1)).alias("edgeRows"),
        F.count(F.when(~both_ends, 1)).alias("nullEndEdges"),
        F.count(F.when(both_ends & (F.col("src") == F.col("dst")), 1)).alias("selfLoopEdges"))
    distinct_rows = edges.distinct().agg(F.count(F.lit(1)).alias("_distinctEdgeRows"))
    dangling = (dangling_edges(vertices, edges, hot).where(F.col("reason") != "null_end")
                .agg(F.count(F.lit(1)).alias("danglingEdges")))
    vertex_stats = vertices.agg(F.count(F.lit(1)).alias("vertexRows"))
    vertex_ids = ids.agg(F.count(F.lit(1)).alias("vertexIds"))
    link_stats = links.agg(F.count(F.lit(1)).alias("links"))
    linked = (links.select(F.col("src").alias("id"))
              .unionByName(links.select(F.col("dst").alias("id")))
              .distinct().agg(F.count(F.lit(1)).alias("linkedPeople")))
    parts = [vertex_stats, vertex_ids, edge_stats, distinct_rows, dangling, link_stats, linked]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    row = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return row.select(
        F.col("vertexRows").cast("bigint"),
        F.col("vertexIds").cast("bigint"),
        F.col("edgeRows").cast("bigint"),
        F.col("nullEndEdges").cast("bigint"),
        F.col("selfLoopEdges").cast("bigint"),
        (F.col("edgeRows") - F.col("_distinctEdgeRows")).cast("bigint").alias("repeatedEdgeRows"),
        F.col("danglingEdges").cast("bigint"),
        F.col("links").cast("bigint"),
        F.col("linkedPeople").cast("bigint"),
    )
