"""Who infected whom, and who could have been infected: tracing that respects time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelink.functions.times import wall_clock_micros
from tracelink.operators.graph import hot_people
from tracelink.operators.skew import grid_join, hot_keys, skew_join
from tracelink.session import materialize, materialize_counted, release


def case_persons(cases: DataFrame, vertices: DataFrame) -> DataFrame:
    """``nric`` and ``firstDiagnosedDt`` of the known people with a diagnosed case."""
    ids = vertices.select(F.col("id").alias("nric"))
    return (cases.where("nric is not null and diagnosedDt is not null").groupBy("nric")
            .agg(F.min("diagnosedDt").alias("firstDiagnosedDt")).join(ids, "nric", "left_semi"))


def seen_before(seen: Column, day: Column, days: int) -> Column:
    """Whether a time lies on ``day`` or one of the ``days`` before."""
    return F.to_date(seen).between(F.date_sub(day, days), day)


def infectors(persons: DataFrame, edges: DataFrame, days: int = 14, hot: dict | None = None) -> DataFrame:
    """``nric`` and ``infectorNric`` of the case persons whose infection someone explains.

    The infector was diagnosed on an earlier date, and the person had contact with them on the day of the
    person's first diagnosis or the ``days`` before.  Of several, the one met last counts, then the smallest
    ``infectorNric``.  ``hot`` holds people who are either end of very many contact rows.
    """
    keys = hot_people(edges, ("src", "dst")) if hot is None else hot
    met = edges.select("src", "dst", "seenDttm").where("src != dst and seenDttm is not null")
    earlier = persons.select(F.col("nric").alias("infectorNric"), F.col("firstDiagnosedDt").alias("_earlier"))
    later = persons.select("nric", "firstDiagnosedDt")
    pairs = skew_join(skew_join(met, earlier, "dst", "infectorNric", "inner", keys), later, "src", "nric", "inner", keys)
    possible = pairs.where((F.col("_earlier") < F.col("firstDiagnosedDt"))
                           & seen_before(F.col("seenDttm"), F.col("firstDiagnosedDt"), days))
    last = F.min(F.struct((-wall_clock_micros(F.col("seenDttm"))).alias("ago"), "infectorNric"))
    return possible.groupBy("nric").agg(last.alias("last")).select("nric", "last.infectorNric")


def tree_places(parents: DataFrame, node: str, parent: str) -> DataFrame:
    """``node``, ``root`` and ``generation`` for trees given by each node's parent, null for a root.

    Every node points to its parent at first, then to what its parent points to, and so on: the distance doubles
    in each round, so a chain of a thousand takes ten.
    """
    places = materialize(parents.select(F.col(node).alias("node"), F.coalesce(parent, node).alias("root"),
                                        F.col(parent).isNotNull().cast("int").alias("generation")))
    moved = 1
    while moved:
        above = places.select(F.col("node").alias("_node"), F.col("root").alias("_root"),
                              F.col("generation").alias("_more"))
        # Most nodes soon point to a few roots.
        jumped = skew_join(places, above, "root", "_node", "inner", hot_keys(places, "root"))
        further, stats = materialize_counted(
            jumped.select("node", F.col("_root").alias("root"), (F.col("generation") + F.col("_more")).alias("generation"),
                          (F.col("_more") > 0).alias("moved")), moved=F.count_if("moved"))
        release(places)
        places, moved = further, stats["moved"]
    return places.select("node", "root", "generation")


def transmission_trees(cases: DataFrame, vertices: DataFrame, edges: DataFrame, days: int = 14,
                       hot: dict | None = None) -> DataFrame:
    """All case persons in trees of probable infections (see :func:`infectors`).

    ``generation`` is 0 without an infector, otherwise the infector's plus 1; ``rootNric`` is the person
    at the top of the tree; ``infected`` the number of persons that someone is the infector of.
    """
    persons = materialize(case_persons(cases, vertices))
    known = infectors(persons, edges, days, hot).withColumnRenamed("nric", "_infected")
    linked = materialize(persons.join(known, F.col("nric") == F.col("_infected"), "left").drop("_infected"))
    counts = (linked.where("infectorNric is not null").groupBy(F.col("infectorNric").alias("_infector"))
              .agg(F.count("*").alias("infected")))
    return (linked.join(tree_places(linked, "nric", "infectorNric"), F.col("nric") == F.col("node"))
            .join(counts, F.col("nric") == F.col("_infector"), "left")
            .select("nric", "firstDiagnosedDt", "infectorNric", "generation", F.col("root").alias("rootNric"),
                    F.coalesce("infected", F.lit(0)).cast("bigint").alias("infected")))


def contact_window_reach(cases: DataFrame, vertices: DataFrame, edges: DataFrame, k: int = 2, days: int = 14,
                         hot: dict | None = None) -> DataFrame:
    """For each case, the people whom infection can have reached through at most ``k`` contacts before its diagnosis.

    Only contacts on the day of the case's diagnosis or the ``days`` before count, and along a chain that leads away
    from the case person none is earlier than the one before.  ``distance`` is the fewest contacts of such a
    chain.  Cases without a person or diagnosis reach nobody.

    One search runs for all cases, hop by hop.  Of all ways to a person with so many hops only the earliest is kept, and
    only if no way with fewer hops is as early; nothing else could lead further.  Only people who were found are looked up
    among the known ones, not every end of a contact.
    """
    keys = hot_people(edges, ("src", "dst")) if hot is None else hot
    met = edges.select("src", "dst", "seenDttm").where("src != dst and seenDttm is not null")
    ids = vertices.select(F.col("id").alias("_id")).where("_id is not null")
    case = ["nric", "diagnosedDt"]
    begun = (cases.where("nric is not null and diagnosedDt is not null").select(*case).distinct()
             .join(ids, F.col("nric") == F.col("_id"), "left_semi"))
    start = F.date_sub("diagnosedDt", days).cast("timestamp_ntz")
    frontier = begun.select(*case, F.col("nric").alias("person"), start.alias("since"))
    reached: list[DataFrame] = []
    for hop in range(1, k + 1):
        step = grid_join(met, frontier, "dst", "person", keys).where(
            (F.col("seenDttm") >= F.col("since")) & (F.to_date("seenDttm") <= F.col("diagnosedDt"))
            & (F.col("src") != F.col("nric")))
        found = step.groupBy(*case, F.col("src").alias("person")).agg(F.min("seenDttm").alias("since"))
        found = skew_join(found, ids, "person", "_id", "left_semi", keys)
        if reached:
            earlier = reduce(DataFrame.unionByName, reached).groupBy(*case, "person").agg(F.min("since").alias("_best"))
            found = found.join(earlier, [*case, "person"], "left").where("_best is null or since < _best").drop("_best")
        frontier, stats = materialize_counted(found.withColumn("distance", F.lit(hop)), rows=F.count("*"))
        reached.append(frontier)
        frontier = frontier.drop("distance")
        if not stats["rows"]:
            break
    if not reached:
        reached.append(frontier.withColumn("distance", F.lit(0)).limit(0))
    nearest = (reduce(DataFrame.unionByName, reached).groupBy(F.col("nric").alias("_nric"), F.col("diagnosedDt").alias("_day"),
                                                              F.col("person").alias("contactId"))
               .agg(F.min("distance").alias("distance")))
    own = cases.select("caseId", *case)
    return (skew_join(nearest, own, "_nric", "nric", "inner", hot_keys(nearest, "_nric"))
            .where(F.col("_day") == F.col("diagnosedDt")).select("caseId", "nric", "contactId", "distance"))


def hidden_spreaders(trees: DataFrame, cases: DataFrame, vertices: DataFrame, edges: DataFrame, days: int = 14,
                     least: int = 2, hot: dict | None = None) -> DataFrame:
    """People never registered as a case who met several case persons whose infection nobody explains.

    ``trees`` are those of :func:`transmission_trees`.  A person counts as unexplained without an infector, unless a case of
    theirs was imported.  Meetings on the day of their first diagnosis or the ``days`` before count.  Returns
    ``personId``, ``met`` (unexplained persons, ``least`` or more), ``firstSeen`` and ``lastSeen``.
    """
    keys = hot_people(edges, ("src", "dst")) if hot is None else hot
    imported = cases.where("importedCase and nric is not null").select("nric")
    unexplained = (trees.where("infectorNric is null").select("nric", "firstDiagnosedDt")
                   .join(imported, "nric", "left_anti"))
    registered = cases.where("nric is not null").select(F.col("nric").alias("_registered"))
    ids = vertices.select(F.col("id").alias("_id")).where("_id is not null")
    met = edges.select("src", "dst", "seenDttm").where("src != dst and seenDttm is not null")
    near = skew_join(met, unexplained, "src", "nric", "inner", keys).where(
        seen_before(F.col("seenDttm"), F.col("firstDiagnosedDt"), days))
    # One row for each pair, before anything else is looked up.
    pairs = near.groupBy("src", "dst").agg(F.min("seenDttm").alias("first"), F.max("seenDttm").alias("last"))
    free = skew_join(skew_join(pairs, registered, "dst", "_registered", "left_anti", keys), ids, "dst", "_id", "left_semi", keys)
    return (free.groupBy(F.col("dst").alias("personId"))
            .agg(F.count("*").alias("met"), F.min("first").alias("firstSeen"), F.max("last").alias("lastSeen"))
            .where(F.col("met") >= least))
