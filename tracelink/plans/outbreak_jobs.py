"""Jobs that follow an outbreak: infections in time, quarantine, care."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelink.operators import quarantine, registry, risk, spelling, transmission
from tracelink.plans.catalog import Catalog


def transmission_trees(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """Who probably infected whom, with generations and the root of each tree."""
    cat = Catalog(spark, base_dir)
    return transmission.transmission_trees(cat.registry(), cat.people(), cat.edges(), days, cat.hot_ends())


def contact_window_reach(spark: SparkSession, base_dir: str, k: int = 2, days: int = 14) -> DataFrame:
    """For every case, people whom infection can have reached in the days before the diagnosis."""
    cat = Catalog(spark, base_dir)
    return transmission.contact_window_reach(cat.registry(), cat.people(), cat.edges(), k, days, cat.hot_ends())


def hidden_spreaders(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """People who are no case but met several case persons whose infection nobody explains."""
    cat = Catalog(spark, base_dir)
    trees = transmission.transmission_trees(cat.registry(), cat.people(), cat.edges(), days, cat.hot_ends())
    return transmission.hidden_spreaders(trees, cat.registry(), cat.people(), cat.edges(), days, hot=cat.hot_ends())


def infection_risk(spark: SparkSession, base_dir: str, reset: float = 0.15) -> DataFrame:
    """How strongly the contact graph ties each person to the active cases, for testing the right people."""
    cat = Catalog(spark, base_dir)
    return risk.infection_risk(cat.registry(), cat.people(), cat.links(), reset)


def missed_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct contacts that tracing misses because identity numbers are spelled differently."""
    cat = Catalog(spark, base_dir)
    return spelling.missed_contacts(cat.registry(), cat.people(), cat.edges())


def quarantine_periods(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """The quarantine list: the days that everyone exposed to a case must stay at home."""
    cat = Catalog(spark, base_dir)
    exposed = quarantine.exposures(cat.registry(), cat.people(), cat.edges(), days, cat.hot_ends())
    return quarantine.quarantine_periods(exposed, days)


def daily_care_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every day, how many people were active cases and where they were cared for."""
    return registry.daily_care_load(Catalog(spark, base_dir).registry())


# SQL (DuckDB dialect, over views named like the catalog tables) stating what
# the job of the same name returns; the test suite compares the two.  The
# jobs never run it.

_CONTACT_TIMES = """
met AS (
    SELECT DISTINCT src, dst, seenDttm FROM contact_edges
    WHERE src <> dst AND seenDttm IS NOT NULL AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people))
"""

TRANSMISSION_TREES_SQL = f"""
WITH RECURSIVE {_CONTACT_TIMES},
persons AS (
    SELECT nric, min(diagnosedDt) AS firstDiagnosedDt FROM case_registry
    WHERE diagnosedDt IS NOT NULL AND nric IN (SELECT id FROM people) GROUP BY nric),
ranked AS (
    SELECT p.nric, i.nric AS infectorNric, row_number() OVER (PARTITION BY p.nric ORDER BY seenDttm DESC, i.nric) AS r
    FROM met JOIN persons p ON src = p.nric JOIN persons i ON dst = i.nric
    WHERE i.firstDiagnosedDt < p.firstDiagnosedDt
      AND CAST(seenDttm AS DATE) BETWEEN p.firstDiagnosedDt - 14 AND p.firstDiagnosedDt),
linked AS (
    SELECT p.*, r.infectorNric FROM persons p LEFT JOIN ranked r ON p.nric = r.nric AND r.r = 1),
trees AS (
    SELECT nric, 0 AS generation, nric AS rootNric FROM linked WHERE infectorNric IS NULL
    UNION ALL
    SELECT l.nric, t.generation + 1, t.rootNric FROM linked l JOIN trees t ON l.infectorNric = t.nric)
SELECT nric, firstDiagnosedDt, infectorNric, generation, rootNric,
       (SELECT count(*) FROM linked o WHERE o.infectorNric = l.nric) AS infected
FROM linked l JOIN trees t USING (nric)
"""

CONTACT_WINDOW_REACH_SQL = f"""
WITH {_CONTACT_TIMES},
near AS (
    SELECT caseId, nric, diagnosedDt, src, seenDttm FROM case_registry JOIN met ON dst = nric
    WHERE CAST(seenDttm AS DATE) BETWEEN diagnosedDt - 14 AND diagnosedDt),
far AS (
    SELECT caseId, nric, m.src FROM near n JOIN met m ON m.dst = n.src
    WHERE m.seenDttm >= n.seenDttm AND CAST(m.seenDttm AS DATE) <= diagnosedDt AND m.src <> nric)
SELECT caseId, nric, src AS contactId, CAST(min(distance) AS INTEGER) AS distance
FROM (SELECT caseId, nric, src, 1 AS distance FROM near UNION ALL SELECT caseId, nric, src, 2 FROM far)
GROUP BY caseId, nric, src
"""

QUARANTINE_PERIODS_SQL = f"""
WITH {_CONTACT_TIMES},
exposures AS (
    SELECT DISTINCT src AS contactId, CAST(seenDttm AS DATE) AS seen, caseId FROM case_registry JOIN met ON dst = nric
    WHERE CAST(seenDttm AS DATE) BETWEEN diagnosedDt - 14 AND diagnosedDt),
marked AS (
    SELECT *, seen > max(seen) OVER (PARTITION BY contactId ORDER BY seen
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) + 15 AS gap
    FROM exposures),
periods AS (
    SELECT *, (SELECT count(DISTINCT o.seen) FROM marked o
               WHERE o.contactId = m.contactId AND o.gap AND o.seen <= m.seen) AS period
    FROM marked m)
SELECT contactId, min(seen) AS startDt, max(seen) + 14 AS endDt, count(DISTINCT caseId) AS cases
FROM periods GROUP BY contactId, period
"""

DAILY_CARE_LOAD_SQL = """
WITH days AS (
    SELECT CAST(unnest(generate_series(min(CAST(lastUpdatedDttm AS DATE)), max(CAST(lastUpdatedDttm AS DATE)),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM case_registry),
states AS (
    SELECT day, arg_max(struct_pack(active, activeStatus, deceased), struct_pack(lastUpdatedDttm, caseId)) AS s
    FROM days JOIN case_registry ON CAST(lastUpdatedDttm AS DATE) <= day
    WHERE nric IS NOT NULL GROUP BY day, nric)
SELECT day, count(s) AS persons, count(*) FILTER (s.active) AS active,
       count(*) FILTER (s.active AND s.activeStatus = 'IN_COMMUNITY_FACILITY') AS inFacility,
       count(*) FILTER (s.active AND s.activeStatus = 'HOSPITALIZED_STABLE') AS stable,
       count(*) FILTER (s.active AND s.activeStatus = 'HOSPITALIZED_CRITICAL') AS critical,
       count(*) FILTER (s.deceased) AS deceased
FROM days LEFT JOIN states USING (day) GROUP BY day
"""

HIDDEN_SPREADERS_SQL = f"""
WITH {_CONTACT_TIMES},
persons AS ({{trees}}),
unexplained AS (
    SELECT nric, firstDiagnosedDt FROM persons
    WHERE infectorNric IS NULL AND nric NOT IN (SELECT nric FROM case_registry WHERE importedCase AND nric IS NOT NULL))
SELECT dst AS personId, count(DISTINCT src) AS met, min(seenDttm) AS firstSeen, max(seenDttm) AS lastSeen
FROM met JOIN unexplained ON src = nric
WHERE CAST(seenDttm AS DATE) BETWEEN firstDiagnosedDt - 14 AND firstDiagnosedDt
  AND dst NOT IN (SELECT nric FROM case_registry WHERE nric IS NOT NULL)
GROUP BY dst HAVING count(DISTINCT src) >= 2
""".format(trees=TRANSMISSION_TREES_SQL)

MISSED_CONTACTS_SQL = r"""
WITH plain_people AS (SELECT DISTINCT nullif(upper(trim(id, E' \t\r\n')), '') AS id FROM people),
plain_links AS (
    SELECT DISTINCT nullif(upper(trim(src, E' \t\r\n')), '') AS src, nullif(upper(trim(dst, E' \t\r\n')), '') AS dst
    FROM contact_edges),
wide AS (
    SELECT DISTINCT caseId, nric, src AS contactId
    FROM case_registry JOIN plain_links ON dst = upper(trim(nric, E' \t\r\n'))
    WHERE src <> dst AND src IN (SELECT id FROM plain_people) AND dst IN (SELECT id FROM plain_people)),
exact AS (
    SELECT caseId, upper(trim(src, E' \t\r\n')) AS contactId FROM case_registry JOIN contact_edges ON dst = nric
    WHERE src <> dst AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people))
SELECT caseId, nric, contactId, CASE WHEN nric IN (SELECT id FROM people) THEN 'contact' ELSE 'case' END AS cause
FROM wide ANTI JOIN exact USING (caseId, contactId)
"""
