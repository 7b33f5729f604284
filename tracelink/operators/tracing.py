"""Tracing cases against the contact graph.

The flagship question: who is exactly one link away from each case person?
All-pairs shortest paths followed by ``distance = 1`` is the same as an
equi-join of cases to links on ``nric = dst``, which is what runs here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelink.operators.graph import build_graph, hot_people
from tracelink.operators.skew import hot_keys, skew_join


def case_keys(cases: DataFrame) -> DataFrame:
    """``(caseId, nric)`` of cases that have an identity number."""
    return cases.select("caseId", "nric").where(F.col("nric").isNotNull())


def matched_cases(cases: DataFrame, vertices: DataFrame) -> DataFrame:
    """Cases whose nric is a person of the graph: the usable landmarks."""
    ids = vertices.select(F.col("id").alias("nric")).where(F.col("nric").isNotNull())
    return case_keys(cases).join(ids, "nric", "left_semi").select("caseId", "nric")


def unmatched_cases(cases: DataFrame, vertices: DataFrame) -> DataFrame:
    """Cases tracing cannot place: a null nric or one that is no person."""
    ids = vertices.select(F.col("id").alias("nric")).where(F.col("nric").isNotNull())
    return (cases.select("caseId", "nric")
            .join(ids, "nric", "left_anti")
            .select("caseId", "nric"))


def direct_contacts(cases: DataFrame, links: DataFrame, *extra: str,
                    hot: dict | None = None) -> DataFrame:
    """One row per case and per link into the case person.

    ``(caseId, nric, contactId, distance=1)``; ``extra`` case columns may be
    carried along.  Every case is traced whatever its status; a person with
    several cases gets the same contacts under each caseId.  People with very
    many incoming links (``hot``, found when not given) are joined spread
    over several tasks.
    """
    keyed = cases.select("caseId", "nric", *extra).where(F.col("nric").isNotNull())
    edges = links.select(F.col("src").alias("contactId"), "dst")
    keys = hot_keys(edges, "dst") if hot is None else hot
    return (skew_join(edges, keyed, "dst", "nric", "inner", keys)
            .select("caseId", "nric", "contactId", F.lit(1).alias("distance"), *extra))


def symmetric_direct_contacts(cases: DataFrame, vertices: DataFrame, edges: DataFrame,
                              hot: dict | None = None) -> DataFrame:
    """Direct contacts when each link also counts reversed.

    ``hot`` should cover people hot at either end of the contact rows.
    """
    keys = hot_people(edges, ("dst", "src")) if hot is None else hot
    return direct_contacts(cases, build_graph(vertices, edges, symmetric=True, hot=keys), hot=keys)


def preview_contacts(contacts: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` contacts per case, the smallest contactIds.

    ``row_number() <= n`` is planned with a group limit before the shuffle,
    so even a case with a huge contact list ships at most ``n`` rows per map
    task to the final ranking.
    """
    w = Window.partitionBy("caseId").orderBy(F.col("contactId").asc())
    return (contacts.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n)
            .select("caseId", "nric", "contactId", "distance"))


def case_contact_counts(cases: DataFrame, links: DataFrame) -> DataFrame:
    """Number of direct contacts of every case, zero included.

    In-degrees are counted per person first (partial aggregation), then
    joined to cases, so no case-contact rows are ever built.
    """
    indeg = links.groupBy(F.col("dst").alias("nric")).agg(F.count(F.lit(1)).alias("contacts"))
    return (cases.select("caseId", "nric")
            .join(indeg, "nric", "left")
            .select("caseId", "nric",
                    F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts")))


def contacts_to_notify(cases: DataFrame, links: DataFrame, hot: dict | None = None,
                       hot_contacts: dict | None = None) -> DataFrame:
    """Contacts of active cases who are not registered cases themselves.

    ``hot_contacts`` are people who are contacts of very many cases; their
    rows are spread over several tasks in the anti-join.
    """
    active = cases.where(F.col("active"))
    contacts = direct_contacts(active, links, hot=hot)
    registered = (cases.select(F.col("nric").alias("_registered"))
                  .where(F.col("_registered").isNotNull()))
    keys = hot_keys(contacts, "contactId") if hot_contacts is None else hot_contacts
    return (skew_join(contacts, registered, "contactId", "_registered", "left_anti", keys)
            .groupBy("contactId")
            .agg(F.countDistinct("caseId").alias("activeCases"))
            .select("contactId", F.col("activeCases").cast("bigint")))


def linked_cases(cases: DataFrame, links: DataFrame, hot: dict | None = None,
                 hot_contacts: dict | None = None) -> DataFrame:
    """Pairs of cases where one case person is a direct contact of the other.

    ``hot_contacts`` are people who are contacts of very many cases; their
    rows are spread over several tasks in the join.
    """
    contacts = direct_contacts(cases, links, hot=hot).select("caseId", "contactId")
    second = case_keys(cases).select(F.col("caseId").alias("contactCaseId"),
                                     F.col("nric").alias("_contactNric"))
    keys = hot_keys(contacts, "contactId") if hot_contacts is None else hot_contacts
    return (skew_join(contacts, second, "contactId", "_contactNric", "inner", keys)
            .select("caseId", "contactId", "contactCaseId"))


def contact_exposure_counts(cases: DataFrame, links: DataFrame,
                            hot: dict | None = None) -> DataFrame:
    """Per contact: how many cases and case persons, and the first case update."""
    contacts = direct_contacts(cases, links, "lastUpdatedDttm", hot=hot)
    return (contacts.groupBy("contactId")
            .agg(F.countDistinct("caseId").alias("cases"),
                 F.countDistinct("nric").alias("casePersons"),
                 F.min("lastUpdatedDttm").alias("firstCaseUpdate"))
            .select("contactId", F.col("cases").cast("bigint"),
                    F.col("casePersons").cast("bigint"), "firstCaseUpdate"))


def approx_distinct_contacts(cases: DataFrame, links: DataFrame,
                             relative_error: float = 0.01, hot: dict | None = None) -> DataFrame:
    """Estimated distinct contacts per registration day (HyperLogLog++)."""
    contacts = direct_contacts(cases, links, "lastUpdatedDttm", hot=hot)
    return (contacts.groupBy(F.to_date("lastUpdatedDttm").alias("updatedDate"))
            .agg(F.approx_count_distinct("contactId", relative_error).alias("contacts"))
            .select("updatedDate", F.col("contacts").cast("double")))


QUANTILES = [0.5, 0.9, 0.99]


def approx_contact_count_quantiles(counts: DataFrame, quantiles: list[float] | None = None,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of contacts per case (rank error 1/accuracy).

    ``percentile_approx`` returns values that occur in the data.
    """
    qs = quantiles or QUANTILES
    agg = counts.agg(F.percentile_approx("contacts", qs, accuracy).alias("values"))
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    return (agg.select(F.arrays_zip(q_array.alias("q"), F.col("values").alias("contacts"))
                       .alias("pairs"))
            .select(F.explode("pairs").alias("p"))
            .select(F.col("p.q").cast("double").alias("q"),
                    F.col("p.contacts").cast("bigint").alias("contacts")))


def cluster_cases(cases: DataFrame, vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Cases with the component of their person and the component's case count.

    Case counts are aggregated per component (partial aggregation) and joined
    back, instead of a window over one huge component.
    """
    placed = (matched_cases(cases, vertices)
              .join(labels.select(F.col("id").alias("nric"), F.col("label").alias("clusterId")),
                    "nric"))
    sizes = (placed.groupBy(F.col("clusterId").alias("_cluster"))
             .agg(F.count(F.lit(1)).alias("clusterCases")))
    return (skew_join(placed, sizes, "clusterId", "_cluster", "inner",
                      hot_keys(placed, "clusterId"))
            .select("caseId", "nric", "clusterId", F.col("clusterCases").cast("bigint")))


def exposure_window_contacts(cases: DataFrame, vertices: DataFrame, edges: DataFrame,
                             days: int = 14, hot: dict | None = None) -> DataFrame:
    """Direct contacts seen within ``days`` days before each case's diagnosis.

    For every case with a diagnosis date D and every link into the case
    person, the contact rows of that link with ``seenDttm`` from the start
    of day D - ``days`` to the end of day D: ``reports``, ``firstSeen``,
    ``lastSeen`` and ``totalMinutes`` (null when no duration was given).
    Links without such rows are absent.

    Contact rows meet the cases first, in one shuffle; only those in a case's window go on.
    """
    ids = vertices.select(F.col("id").alias("_id")).where(F.col("_id").isNotNull())
    diagnosed = (cases.select("caseId", "nric", "diagnosedDt")
                 .where(F.col("nric").isNotNull() & F.col("diagnosedDt").isNotNull())
                 .join(ids, F.col("nric") == F.col("_id"), "left_semi"))
    met = edges.select("src", "dst", "seenDttm", "durationMin").where((F.col("src") != F.col("dst")) & F.col("seenDttm").isNotNull())
    keys = hot_people(edges) if hot is None else hot
    near = (skew_join(met, diagnosed, "dst", "nric", "inner", keys)
            .where(F.to_date("seenDttm").between(F.date_sub("diagnosedDt", days), F.col("diagnosedDt")))
            .groupBy("caseId", "nric", F.col("src").alias("contactId"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.min("seenDttm").alias("firstSeen"),
                 F.max("seenDttm").alias("lastSeen"),
                 F.sum(F.col("durationMin").cast("bigint")).alias("totalMinutes")))
    return near.join(ids, F.col("contactId") == F.col("_id"), "left_semi")


def secondary_cases(cases: DataFrame, links: DataFrame, hot_cases: list | None = None,
                    hot_contacts: dict | None = None) -> DataFrame:
    """Per case with contacts: how many of them were registered as cases later.

    ``contacts`` counts the case's distinct direct contacts; ``laterCases``
    those who have a registry case updated strictly after this case;
    ``firstLaterCase`` the earliest such update (null when none).  A person
    who is a contact of very many cases (``hot_contacts``) is joined spread
    over several tasks.
    """
    contacts = direct_contacts(cases, links, "lastUpdatedDttm", hot=hot_cases)
    registered = (cases.select(F.col("nric").alias("_contactNric"),
                               F.col("lastUpdatedDttm").alias("_contactUpdated"))
                  .where(F.col("_contactNric").isNotNull()))
    keys = hot_keys(contacts, "contactId") if hot_contacts is None else hot_contacts
    joined = skew_join(contacts, registered, "contactId", "_contactNric", "left", keys)
    later = F.col("_contactUpdated") > F.col("lastUpdatedDttm")
    return (joined.groupBy("caseId", "nric")
            .agg(F.countDistinct("contactId").alias("contacts"),
                 F.countDistinct(F.when(later, F.col("contactId"))).alias("laterCases"),
                 F.min(F.when(later, F.col("_contactUpdated"))).alias("firstLaterCase"))
            .select("caseId", "nric", F.col("contacts").cast("bigint"),
                    F.col("laterCases").cast("bigint"), "firstLaterCase"))


CHANNELS = ["checkin", "proximity", "manual"]


def contact_channel_mix(cases: DataFrame, vertices: DataFrame, edges: DataFrame,
                        hot: dict | None = None) -> DataFrame:
    """Per case with contacts: distinct direct contacts reported by each channel.

    A contact reported by several channels counts once in each; ``other``
    counts contacts reported with a null or unlisted channel.  Channels are
    reduced to one row per link and channel before the join to cases.
    """
    ids = vertices.select("id").where(F.col("id").isNotNull())
    channel = F.when(F.col("channel").isin(*CHANNELS), F.col("channel")).otherwise(F.lit("other"))
    per_link = (edges
                .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                       & (F.col("src") != F.col("dst")))
                .select("src", "dst", channel.alias("via")).distinct())
    keys = hot_people(edges) if hot is None else hot
    known = (per_link.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .withColumnRenamed("src", "contactId"))
    known = skew_join(known, ids.select(F.col("id").alias("_dst_id")), "dst", "_dst_id",
                      "left_semi", keys)
    keyed = cases.select("caseId", "nric").where(F.col("nric").isNotNull())
    joined = skew_join(known, keyed, "dst", "nric", "inner", keys)
    # (caseId, contactId, via) rows are distinct: links per channel are
    # distinct and caseId is unique, so plain counts are distinct counts.
    return (joined.groupBy("caseId", "nric")
            .agg(*[F.count(F.when(F.col("via") == F.lit(c), 1)).cast("bigint").alias(c)
                   for c in CHANNELS + ["other"]]))
