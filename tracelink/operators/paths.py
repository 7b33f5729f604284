"""Hop distances on the contact graph.

Distance runs from a person *to* a landmark along link direction: with
landmark ``L`` and link ``B -> L``, ``B`` is at distance 1.  All landmarks are
searched together by one breadth-first search that walks links backwards,
one distributed step per hop.  Each hop's new frontier is written as a table
in the shared checkpoint folder, which cuts lineage and survives executor
loss; the loop only asks Spark how many rows the frontier holds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelink.operators.graph import person_ids
from tracelink.operators.link_store import LinkStore
from tracelink.operators.skew import every_place, hot_keys, place_of, skew_join
from tracelink.session import finer_partitions, finer_shuffles, materialize, materialize_counted, release

def landmark_frame(vertices: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Distinct landmarks (column ``landmark``) that are people."""
    ids = vertices.select(F.col("id").alias("landmark")).where(F.col("landmark").isNotNull())
    return (landmarks.select("landmark").where(F.col("landmark").isNotNull())
            .join(ids, "landmark", "left_semi").distinct())


def _readable(links: DataFrame | LinkStore) -> tuple[Callable[[DataFrame], DataFrame], dict]:
    """A function that reads the links into a frontier's people, and the people with very many links.

    Links are written once, unless they come as a :class:`LinkStore`, of which only the needed parts are read.
    """
    if isinstance(links, LinkStore):
        return lambda frontier: links.into(frontier, "id"), links.hot
    written = materialize(links.select("src", "dst"))
    return lambda frontier: written, hot_keys(written, "dst")


def _step_back(links: DataFrame, frontier: DataFrame, hot: dict) -> DataFrame:
    """``(id, landmark)`` for every link into the frontier; repeated where several links lead to a landmark."""
    edges = links.select(F.col("src").alias("_from"), F.col("dst").alias("_to"))
    return skew_join(edges, frontier, "_to", "id", "inner", hot).select(F.col("_from").alias("id"), "landmark")


def hop_distances(links: DataFrame | LinkStore, landmarks: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Shortest hop count from every person to every landmark it can reach.

    ``landmarks`` holds one column ``landmark`` of distinct person ids.
    Returns ``(id, landmark, distance)``; each landmark is at distance 0 from
    itself.  ``max_hops`` stops the search early (``None``: no limit).
    Parallel links count once because links are distinct pairs.  Links are
    written once, unless they come as a :class:`LinkStore`, of which each hop reads only the
    parts it needs.  Frontiers are written too, so Spark knows their size and decides whether to broadcast them.
    """
    return _search(*_readable(links), landmarks, max_hops)


def _search(links_into: Callable[[DataFrame], DataFrame], hot: dict, landmarks: DataFrame,
            max_hops: int | None) -> DataFrame:
    frontier, stats = materialize_counted(landmarks.select(
        F.col("landmark").alias("id"), "landmark", F.lit(0).alias("distance")),
        rows=F.count(F.lit(1)))
    reached = [frontier]
    size = stats["rows"]
    hop = 0
    while size > 0 and (max_hops is None or hop < max_hops):
        hop += 1
        step = _step_back(links_into(frontier), frontier, hot).distinct()
        seen = reduce(DataFrame.unionByName,
                      [part.select("id", "landmark") for part in reached])
        with finer_shuffles(frontier.sparkSession, size):
            frontier, stats = materialize_counted(
                step.join(seen, ["id", "landmark"], "left_anti").withColumn("distance", F.lit(hop)),
                rows=F.count(F.lit(1)))
        size = stats["rows"]
        if size:
            reached.append(frontier)
    return reduce(DataFrame.unionByName, reached).select(
        "id", "landmark", F.col("distance").cast("int").alias("distance"))


def people_within(cases: DataFrame, links: DataFrame | LinkStore, k: int) -> DataFrame:
    """``caseId``, ``nric``, ``contactId`` and ``distance``: everyone within ``k`` hops of each row of ``cases``.

    A person with several cases is searched once.  Most people are found in the last hop.  They are not written by
    themselves, and are shuffled only once, to the landmark they lead to: there repeats and longer paths drop out,
    and the landmark's cases are joined.  A landmark with very many rows is spread over several tasks.
    """
    links_into, hot = _readable(links)
    cases = cases.select("caseId", "nric").where(F.col("nric").isNotNull())
    landmarks = materialize(cases.groupBy(F.col("nric").alias("landmark")).agg(F.count(F.lit(1)).alias("cases")))
    near = _search(links_into, hot, landmarks.select("landmark"), k - 1)
    frontier = near.where(F.col("distance") == k - 1)
    links = links_into(frontier)
    last = _step_back(links, frontier.select("id", "landmark"), hot)

    # How many rows each landmark can get at most decides how they are dealt.
    degrees = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("links"))
    found = near.groupBy("landmark").agg(F.count(F.lit(1)).alias("found")).unionByName(
        frontier.join(degrees, "id").groupBy("landmark").agg(F.sum("links").alias("found")))
    sizes = materialize(found.join(landmarks, "landmark").select("landmark", (F.col("found") * F.col("cases")).alias("rows")))
    large = hot_keys(sizes, "landmark", rows="rows")
    rows = sizes.agg(F.sum("rows")).first()[0] or 0
    usual, parts = (finer_partitions(near.sparkSession, n, each=250_000) for n in (0, rows))

    paths = near.unionByName(last.withColumn("distance", F.lit(k))).withColumn("_place", place_of("landmark", large, "id"))
    # A number is only given where it is needed, as Spark merges no small partitions then.
    dealt = paths.repartition(*[parts] * (parts > usual), "landmark", "_place")
    shortest = dealt.groupBy("landmark", "_place", "id").agg(F.min("distance").alias("distance")).where("distance > 0")
    copies = cases.withColumn("_copy", every_place("nric", large))
    return (shortest.join(copies, (F.col("landmark") == F.col("nric")) & (F.col("_place") == F.col("_copy")))
            .select("caseId", "nric", F.col("id").alias("contactId"), "distance"))


def shortest_paths(vertices: DataFrame, links: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Every distinct person with a map of hop counts to reachable landmarks.

    A person who reaches no landmark gets an empty map, never null.  Map size
    is bounded by the number of landmarks.
    """
    lm = landmark_frame(vertices, landmarks)
    dist = hop_distances(links, lm)
    maps = (dist.groupBy("id")
            .agg(F.map_from_entries(F.collect_list(F.struct("landmark", "distance")))
                 .alias("distances")))
    ids = vertices.select("id").where(F.col("id").isNotNull()).distinct()
    empty = F.create_map().cast("map<string,int>")
    return (ids.join(maps, "id", "left")
            .select("id", F.coalesce("distances", empty).alias("distances")))


def explode_distances(paths: DataFrame) -> DataFrame:
    """One row per person and reachable landmark; empty maps give no rows."""
    return paths.select("id", F.explode("distances").alias("landmark", "distance"))


def filter_distance(pairs: DataFrame, k: int = 1) -> DataFrame:
    """Person-landmark pairs at exactly ``k`` hops."""
    return pairs.where(F.col("distance") == F.lit(k)).select("id", "landmark", "distance")


def reach_by_hop(pairs: DataFrame) -> DataFrame:
    """Per landmark and distance, how many people lie at that distance."""
    return (pairs.groupBy("landmark", "distance")
            .agg(F.count(F.lit(1)).alias("people"))
            .select("landmark", F.col("distance").cast("int"), F.col("people").cast("bigint")))


def contacts_within_k_hops(cases: DataFrame, vertices: DataFrame, links: DataFrame,
                           k: int = 2) -> DataFrame:
    """For every case whose person is a vertex, everyone within k hops.

    Links only lead to vertices, so other case persons find nobody.
    """
    return people_within(cases, links, k)


def approx_reach_within_k_hops(targets: DataFrame, vertices: DataFrame, links: DataFrame,
                               k: int = 3, lg_config_k: int = 12) -> DataFrame:
    """Estimated number of people with a path of at most k links to each target.

    A HyperLogLog sketch stands for the set of people that reach someone within h hops, the person included, so the estimate
    minus one is the reach; small sets are counted exactly.  One round merges the sketches of in-neighbours
    (``hll_union_agg`` with partial aggregation, so a person with very many in-links costs no skew).  Before that, the links
    are followed back from the targets: a round makes sketches only of people that a later round asks for.
    """
    links = materialize(links.select("src", "dst"))
    hot = hot_keys(links, "dst")
    wanted = [materialize(landmark_frame(vertices, targets.select(F.col("nric").alias("landmark")))
                          .select(F.col("landmark").alias("id")))]
    into: list[DataFrame] = []
    for _ in range(k):
        into.append(materialize(skew_join(links, wanted[-1], "dst", "id", "left_semi", hot)))
        wanted.append(into[-1].select(F.col("src").alias("id")).distinct())
    release(links)
    alone = materialize(person_ids(vertices).groupBy("id").agg(F.hll_sketch_agg("id", lg_config_k).alias("sketch")))
    sketches = alone
    for people, near in zip(reversed(wanted[:-1]), reversed(into)):
        passed = near.join(sketches, F.col("src") == F.col("id")).select(F.col("dst").alias("id"), "sketch")
        sketches = (passed.unionByName(alone.join(people, "id", "left_semi"))
                    .groupBy("id").agg(F.hll_union_agg("sketch", True).alias("sketch")))
    estimate = F.round(F.hll_sketch_estimate("sketch")) - F.lit(1)
    return (sketches.join(wanted[0], "id", "left_semi")
            .select(F.col("id").alias("nric"),
                    F.greatest(estimate, F.lit(0)).cast("double").alias("reach")))
