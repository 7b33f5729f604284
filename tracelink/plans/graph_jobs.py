"""Jobs over the contact graph and the case registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.operators import components, graph, paths, tracing
from tracelink.plans.catalog import Catalog
from tracelink.session import new_run_dir


def scan_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """People as graph vertices, rows as stored."""
    return Catalog(spark, base_dir).people()


def scan_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact rows as graph edges, rows as stored."""
    return Catalog(spark, base_dir).edges()


def build_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct links between two different known people."""
    return Catalog(spark, base_dir).links()


def dangling_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact rows with a null or unknown end, and why."""
    cat = Catalog(spark, base_dir)
    return graph.dangling_edges(cat.people(), cat.edges(), cat.hot_people())


def graph_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality profile of people and contact rows."""
    cat = Catalog(spark, base_dir)
    return graph.graph_profile(cat.people(), cat.edges(), cat.links(), cat.hot_people())


def contact_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """In- and out-degree of every person."""
    cat = Catalog(spark, base_dir)
    return graph.contact_degrees(cat.people(), cat.links())


def top_contacted_people(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k people with the most incoming links."""
    return graph.top_contacted_people(contact_degrees(spark, base_dir), k)


def link_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per link: reports, first and last sighting, total minutes; written as a table."""
    cat = Catalog(spark, base_dir)
    out = new_run_dir(spark, "link_summary")
    graph.link_summary(cat.people(), cat.edges(), cat.hot_people()).write.parquet(out)
    return spark.read.parquet(out)


def direct_contacts(spark: SparkSession, base_dir: str, live: bool = False) -> DataFrame:
    """Flagship trace: everyone one link into each registered case person.

    ``live`` also traces the cases registered from posts.
    """
    cat = Catalog(spark, base_dir, live)
    return tracing.direct_contacts(cat.registry(), cat.case_links(), hot=cat.hot_people())


def symmetric_direct_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct contacts with the contact file read as undirected."""
    cat = Catalog(spark, base_dir)
    return tracing.symmetric_direct_contacts(cat.registry(), cat.people(), cat.edges())


def preview_contacts(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """At most n direct contacts per case, smallest contactIds first."""
    return tracing.preview_contacts(direct_contacts(spark, base_dir), n)


def matched_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases whose nric is a person of the graph."""
    cat = Catalog(spark, base_dir)
    return tracing.matched_cases(cat.registry(), cat.people())


def unmatched_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases with a null or unknown nric."""
    cat = Catalog(spark, base_dir)
    return tracing.unmatched_cases(cat.registry(), cat.people())


def case_contact_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct-contact count of every case, zero included."""
    cat = Catalog(spark, base_dir)
    return tracing.case_contact_counts(cat.registry(), cat.case_links())


def contacts_to_notify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts of active cases who are not registered cases."""
    cat = Catalog(spark, base_dir)
    return tracing.contacts_to_notify(cat.registry(), cat.case_links(), cat.hot_people(),
                                      graph.hot_people(cat.edges(), ("src",)))


def linked_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case pairs where one case person is a direct contact of the other."""
    cat = Catalog(spark, base_dir)
    return tracing.linked_cases(cat.registry(), cat.case_links(), cat.hot_people(),
                                graph.hot_people(cat.edges(), ("src",)))


def contact_exposure_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contact: cases, case persons and the first case update."""
    cat = Catalog(spark, base_dir)
    return tracing.contact_exposure_counts(cat.registry(), cat.case_links(), cat.hot_people())


def contacts_of_cases_since(spark: SparkSession, base_dir: str,
                            since: str = "2021-09-01 00:00:00") -> DataFrame:
    """Daily run: direct contacts of cases updated strictly after ``since``."""
    from tracelink.operators.registry import cases_since
    cat = Catalog(spark, base_dir)
    return tracing.direct_contacts(cases_since(cat.registry(), since), cat.case_links(),
                                   hot=cat.hot_people())


def approx_distinct_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct contacts per registration day."""
    cat = Catalog(spark, base_dir)
    return tracing.approx_distinct_contacts(cat.registry(), cat.case_links(), hot=cat.hot_people())


def approx_contact_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of contacts per case."""
    return tracing.approx_contact_count_quantiles(case_contact_counts(spark, base_dir))


def default_landmarks(cat: Catalog, count: int = 3) -> DataFrame:
    """The nric of the ``count`` matched cases with the smallest caseId."""
    matched = tracing.matched_cases(cat.registry(), cat.people())
    return (matched.orderBy("caseId").limit(count)
            .select(F.col("nric").alias("landmark")))


def _landmarks(cat: Catalog, landmarks: list[str] | None) -> DataFrame:
    """The given persons, or the default landmarks; repeated and unknown ids are dropped."""
    chosen = default_landmarks(cat) if landmarks is None else cat.spark.createDataFrame(
        [(person,) for person in landmarks], "landmark string")
    return paths.landmark_frame(cat.people(), chosen)


def shortest_paths(spark: SparkSession, base_dir: str, landmarks: list[str] | None = None) -> DataFrame:
    """Per person, hop counts to the landmarks."""
    cat = Catalog(spark, base_dir)
    return paths.shortest_paths(cat.people(), cat.links(), _landmarks(cat, landmarks))


def explode_distances(spark: SparkSession, base_dir: str, landmarks: list[str] | None = None,
                      max_hops: int | None = None) -> DataFrame:
    """One row per person and landmark that it reaches within ``max_hops``."""
    cat = Catalog(spark, base_dir)
    return paths.hop_distances(cat.links(), _landmarks(cat, landmarks), max_hops)


def filter_distance(spark: SparkSession, base_dir: str, k: int = 1,
                    landmarks: list[str] | None = None) -> DataFrame:
    """Person-landmark pairs at exactly k hops; the search stops there."""
    return paths.filter_distance(explode_distances(spark, base_dir, landmarks, max_hops=k), k)


def reach_by_hop(spark: SparkSession, base_dir: str, landmarks: list[str] | None = None) -> DataFrame:
    """Per landmark, people at each shortest distance."""
    return paths.reach_by_hop(explode_distances(spark, base_dir, landmarks))


def contacts_within_k_hops(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """For every case, everyone within k hops, with the shortest distance."""
    cat = Catalog(spark, base_dir)
    return paths.contacts_within_k_hops(cat.registry(), cat.people(), cat.links(), k)


def approx_reach_within_k_hops(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Estimated size of each case person's k-hop exposure neighbourhood."""
    cat = Catalog(spark, base_dir)
    targets = tracing.matched_cases(cat.registry(), cat.people())
    return paths.approx_reach_within_k_hops(targets, cat.people(), cat.links(), k)


def case_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases grouped by the connected component of their person."""
    cat = Catalog(spark, base_dir)
    labels = components.connected_components(cat.people(), cat.links())
    return tracing.cluster_cases(cat.registry(), cat.people(), labels)


def exposure_window_contacts(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """Direct contacts seen within ``days`` days before each case's diagnosis."""
    cat = Catalog(spark, base_dir)
    return tracing.exposure_window_contacts(cat.registry(), cat.people(), cat.edges(), days,
                                            hot=cat.hot_people())


def secondary_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per case, how many of its direct contacts were registered as cases later."""
    cat = Catalog(spark, base_dir)
    hot_contacts = graph.hot_people(cat.edges(), ("src",))
    return tracing.secondary_cases(cat.registry(), cat.case_links(), cat.hot_people(), hot_contacts)


def contact_channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per case, distinct direct contacts by reporting channel."""
    cat = Catalog(spark, base_dir)
    return tracing.contact_channel_mix(cat.registry(), cat.people(), cat.edges(),
                                       cat.hot_people())


# SQL (DuckDB dialect, over views named like the catalog tables) stating what
# the job of the same name returns; the test suite compares the two.  The
# jobs never run it.

LINKS_CTE = """
links AS (
  SELECT DISTINCT src, dst FROM contact_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people))
"""

SCAN_VERTICES_SQL = "SELECT id, name, passType, birthDt, postalCode FROM people"

SCAN_EDGES_SQL = "SELECT src, dst, seenDttm, durationMin, channel FROM contact_edges"

BUILD_GRAPH_SQL = f"WITH {LINKS_CTE} SELECT src, dst FROM links"

DIRECT_CONTACTS_SQL = f"""
WITH {LINKS_CTE}
SELECT r.caseId, r.nric, l.src AS contactId, 1 AS distance
FROM case_registry r JOIN links l ON l.dst = r.nric
"""

SYMMETRIC_DIRECT_CONTACTS_SQL = f"""
WITH {LINKS_CTE},
both_ways AS (SELECT src, dst FROM links UNION SELECT dst AS src, src AS dst FROM links)
SELECT r.caseId, r.nric, b.src AS contactId, 1 AS distance
FROM case_registry r JOIN both_ways b ON b.dst = r.nric
"""

PREVIEW_CONTACTS_SQL = f"""
WITH {LINKS_CTE},
contacts AS (
  SELECT r.caseId, r.nric, l.src AS contactId, 1 AS distance,
         row_number() OVER (PARTITION BY r.caseId ORDER BY l.src) AS rn
  FROM case_registry r JOIN links l ON l.dst = r.nric)
SELECT caseId, nric, contactId, distance FROM contacts WHERE rn <= 20
"""

MATCHED_CASES_SQL = """
SELECT caseId, nric FROM case_registry WHERE nric IN (SELECT id FROM people)
"""

UNMATCHED_CASES_SQL = """
SELECT caseId, nric FROM case_registry
WHERE nric IS NULL OR nric NOT IN (SELECT id FROM people)
"""

CASE_CONTACT_COUNTS_SQL = f"""
WITH {LINKS_CTE},
indeg AS (SELECT dst, count(*) AS n FROM links GROUP BY dst)
SELECT r.caseId, r.nric, CAST(coalesce(i.n, 0) AS BIGINT) AS contacts
FROM case_registry r LEFT JOIN indeg i ON i.dst = r.nric
"""

CONTACTS_TO_NOTIFY_SQL = f"""
WITH {LINKS_CTE}
SELECT l.src AS contactId, CAST(count(DISTINCT r.caseId) AS BIGINT) AS activeCases
FROM case_registry r JOIN links l ON l.dst = r.nric
WHERE r.active AND l.src NOT IN (SELECT nric FROM case_registry WHERE nric IS NOT NULL)
GROUP BY l.src
"""

LINKED_CASES_SQL = f"""
WITH {LINKS_CTE}
SELECT a.caseId, l.src AS contactId, b.caseId AS contactCaseId
FROM case_registry a JOIN links l ON l.dst = a.nric JOIN case_registry b ON b.nric = l.src
"""

CONTACT_EXPOSURE_COUNTS_SQL = f"""
WITH {LINKS_CTE}
SELECT l.src AS contactId, CAST(count(DISTINCT r.caseId) AS BIGINT) AS cases,
       CAST(count(DISTINCT r.nric) AS BIGINT) AS casePersons,
       min(r.lastUpdatedDttm) AS firstCaseUpdate
FROM case_registry r JOIN links l ON l.dst = r.nric
GROUP BY l.src
"""

CONTACTS_OF_CASES_SINCE_SQL = f"""
WITH {LINKS_CTE}
SELECT r.caseId, r.nric, l.src AS contactId, 1 AS distance
FROM case_registry r JOIN links l ON l.dst = r.nric
WHERE r.lastUpdatedDttm > TIMESTAMP '2021-09-01 00:00:00'
"""

CONTACTS_WITHIN_K_HOPS_SQL = f"""
WITH {LINKS_CTE},
hops AS (
  SELECT n, p, min(d) AS d FROM (
    SELECT dst AS n, src AS p, 1 AS d FROM links
    UNION ALL
    SELECT a.dst AS n, b.src AS p, 2 AS d FROM links a JOIN links b ON b.dst = a.src
    WHERE b.src <> a.dst) t
  GROUP BY n, p)
SELECT r.caseId, r.nric, h.p AS contactId, CAST(h.d AS INT) AS distance
FROM case_registry r JOIN hops h ON h.n = r.nric
"""

CONTACT_DEGREES_SQL = f"""
WITH {LINKS_CTE},
ids AS (SELECT DISTINCT id FROM people),
indeg AS (SELECT dst AS id, count(*) AS n FROM links GROUP BY dst),
outdeg AS (SELECT src AS id, count(*) AS n FROM links GROUP BY src)
SELECT ids.id, CAST(coalesce(indeg.n, 0) AS BIGINT) AS inDegree,
       CAST(coalesce(outdeg.n, 0) AS BIGINT) AS outDegree
FROM ids LEFT JOIN indeg ON indeg.id = ids.id LEFT JOIN outdeg ON outdeg.id = ids.id
"""

TOP_CONTACTED_PEOPLE_SQL = f"""
WITH {LINKS_CTE},
ids AS (SELECT DISTINCT id FROM people),
indeg AS (SELECT dst AS id, count(*) AS n FROM links GROUP BY dst),
ranked AS (
  SELECT ids.id, CAST(coalesce(indeg.n, 0) AS BIGINT) AS inDegree,
         row_number() OVER (ORDER BY coalesce(indeg.n, 0) DESC, ids.id ASC) AS rn
  FROM ids LEFT JOIN indeg ON indeg.id = ids.id)
SELECT id, inDegree, CAST(rn AS INT) AS rank FROM ranked WHERE rn <= 100
"""

DANGLING_EDGES_SQL = """
WITH ids AS (SELECT DISTINCT id FROM people),
e AS (
  SELECT src, dst, seenDttm,
         src IN (SELECT id FROM ids) AS src_known, dst IN (SELECT id FROM ids) AS dst_known
  FROM contact_edges)
SELECT src, dst, seenDttm,
       CASE WHEN src IS NULL OR dst IS NULL THEN 'null_end'
            WHEN NOT src_known AND NOT dst_known THEN 'missing_both'
            WHEN NOT src_known THEN 'missing_src'
            ELSE 'missing_dst' END AS reason
FROM e
WHERE src IS NULL OR dst IS NULL OR NOT src_known OR NOT dst_known
"""

GRAPH_PROFILE_SQL = f"""
WITH {LINKS_CTE},
ids AS (SELECT DISTINCT id FROM people)
SELECT
  (SELECT count(*) FROM people) AS vertexRows,
  (SELECT count(*) FROM ids) AS vertexIds,
  (SELECT count(*) FROM contact_edges) AS edgeRows,
  (SELECT count(*) FROM contact_edges WHERE src IS NULL OR dst IS NULL) AS nullEndEdges,
  (SELECT count(*) FROM contact_edges WHERE src = dst) AS selfLoopEdges,
  (SELECT count(*) FROM contact_edges)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM contact_edges) d) AS repeatedEdgeRows,
  (SELECT count(*) FROM contact_edges WHERE src IS NOT NULL AND dst IS NOT NULL
     AND (src NOT IN (SELECT id FROM ids) OR dst NOT IN (SELECT id FROM ids))) AS danglingEdges,
  (SELECT count(*) FROM links) AS links,
  (SELECT count(*) FROM (SELECT src AS id FROM links UNION SELECT dst FROM links) u) AS linkedPeople
"""

LINK_SUMMARY_SQL = f"""
WITH {LINKS_CTE}
SELECT e.src, e.dst, CAST(count(*) AS BIGINT) AS reports, min(e.seenDttm) AS firstSeen,
       max(e.seenDttm) AS lastSeen, CAST(sum(e.durationMin) AS BIGINT) AS totalMinutes
FROM contact_edges e JOIN links l ON l.src = e.src AND l.dst = e.dst
GROUP BY e.src, e.dst
"""

REACH_BY_HOP_SQL = f"""
WITH RECURSIVE {LINKS_CTE},
landmarks AS (
  SELECT nric AS landmark FROM case_registry
  WHERE nric IN (SELECT id FROM people) ORDER BY caseId LIMIT 3),
walk(id, landmark, distance) AS (
  SELECT DISTINCT landmark, landmark, 0 FROM landmarks
  UNION
  SELECT l.src, w.landmark, w.distance + 1
  FROM walk w JOIN links l ON l.dst = w.id
  WHERE w.distance < 40),
best AS (SELECT id, landmark, min(distance) AS distance FROM walk GROUP BY id, landmark)
SELECT landmark, CAST(distance AS INT) AS distance, CAST(count(*) AS BIGINT) AS people
FROM best GROUP BY landmark, distance
"""

EXPLODE_DISTANCES_SQL = f"""
WITH RECURSIVE {LINKS_CTE},
landmarks AS (
  SELECT nric AS landmark FROM case_registry
  WHERE nric IN (SELECT id FROM people) ORDER BY caseId LIMIT 3),
walk(id, landmark, distance) AS (
  SELECT DISTINCT landmark, landmark, 0 FROM landmarks
  UNION
  SELECT l.src, w.landmark, w.distance + 1
  FROM walk w JOIN links l ON l.dst = w.id
  WHERE w.distance < 40)
SELECT id, landmark, CAST(min(distance) AS INT) AS distance FROM walk GROUP BY id, landmark
"""

FILTER_DISTANCE_SQL = f"""
SELECT id, landmark, distance FROM ({EXPLODE_DISTANCES_SQL}) d WHERE distance = 1
"""

EXPOSURE_WINDOW_CONTACTS_SQL = f"""
WITH {LINKS_CTE}
SELECT r.caseId, r.nric, e.src AS contactId, CAST(count(*) AS BIGINT) AS reports,
       min(e.seenDttm) AS firstSeen, max(e.seenDttm) AS lastSeen,
       CAST(sum(e.durationMin) AS BIGINT) AS totalMinutes
FROM case_registry r
JOIN links l ON l.dst = r.nric
JOIN contact_edges e ON e.src = l.src AND e.dst = l.dst
WHERE r.diagnosedDt IS NOT NULL AND e.seenDttm IS NOT NULL
  AND CAST(e.seenDttm AS DATE) BETWEEN r.diagnosedDt - INTERVAL 14 DAY AND r.diagnosedDt
GROUP BY r.caseId, r.nric, e.src
"""

SECONDARY_CASES_SQL = f"""
WITH {LINKS_CTE},
contacts AS (
  SELECT r.caseId, r.nric, r.lastUpdatedDttm, l.src AS contactId
  FROM case_registry r JOIN links l ON l.dst = r.nric)
SELECT c.caseId, c.nric, CAST(count(DISTINCT c.contactId) AS BIGINT) AS contacts,
       CAST(count(DISTINCT CASE WHEN o.lastUpdatedDttm > c.lastUpdatedDttm
                                THEN c.contactId END) AS BIGINT) AS laterCases,
       min(CASE WHEN o.lastUpdatedDttm > c.lastUpdatedDttm THEN o.lastUpdatedDttm END)
         AS firstLaterCase
FROM contacts c LEFT JOIN case_registry o ON o.nric = c.contactId
GROUP BY c.caseId, c.nric
"""

CONTACT_CHANNEL_MIX_SQL = f"""
WITH {LINKS_CTE},
via AS (
  SELECT DISTINCT e.src, e.dst,
         CASE WHEN e.channel IN ('checkin', 'proximity', 'manual') THEN e.channel
              ELSE 'other' END AS via
  FROM contact_edges e JOIN links l ON l.src = e.src AND l.dst = e.dst)
SELECT r.caseId, r.nric,
       CAST(count(DISTINCT CASE WHEN v.via = 'checkin' THEN v.src END) AS BIGINT) AS checkin,
       CAST(count(DISTINCT CASE WHEN v.via = 'proximity' THEN v.src END) AS BIGINT) AS proximity,
       CAST(count(DISTINCT CASE WHEN v.via = 'manual' THEN v.src END) AS BIGINT) AS manual,
       CAST(count(DISTINCT CASE WHEN v.via = 'other' THEN v.src END) AS BIGINT) AS other
FROM case_registry r JOIN via v ON v.dst = r.nric
GROUP BY r.caseId, r.nric
"""
