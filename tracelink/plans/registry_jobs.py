"""Jobs over the registry, the request log and the case topic (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelink.functions import codec
from tracelink.operators import messages as msg
from tracelink.operators import registry as reg
from tracelink.plans.catalog import Catalog

DEFAULT_SINCE = "2021-09-01 00:00:00"


def cases_since(spark: SparkSession, base_dir: str, since: str = DEFAULT_SINCE, live: bool = False) -> DataFrame:
    """Registry cases updated strictly after ``since``; ``live`` adds those registered from posts."""
    return reg.cases_since(Catalog(spark, base_dir, live).registry(), since)


def project_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry cases narrowed to the consumer's 15 fields."""
    return reg.project_cases(Catalog(spark, base_dir).registry())


def convert_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case times formatted and parsed in the query interface's patterns."""
    return reg.convert_times(Catalog(spark, base_dir).registry())


def latest_case_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest case of every person, with the person's case count."""
    return reg.latest_case_per_person(Catalog(spark, base_dir).registry())


def repeat_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons registered more than once."""
    return reg.repeat_registrations(Catalog(spark, base_dir).registry())


def daily_case_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily case counts by diagnosis date."""
    return reg.daily_case_counts(Catalog(spark, base_dir).registry())


def ingest_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded single-case registration requests."""
    return reg.ingest_cases(Catalog(spark, base_dir).posts())


def ingest_case_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded bulk registration requests, one row per element."""
    return reg.ingest_case_batches(Catalog(spark, base_dir).posts())


def post_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration requests that register nothing, with the reason."""
    return reg.post_rejects(Catalog(spark, base_dir).posts())


def stamp_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """All accepted requests' cases with new ids and one registration time."""
    requests = reg.classify_requests(Catalog(spark, base_dir).posts())
    return reg.stamp_cases(reg.accepted_cases(requests))


def repeated_post_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bodies sent under several request ids."""
    return reg.repeated_post_bodies(Catalog(spark, base_dir).posts())


def decode_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case messages accepted on ingest, decoded to typed records."""
    return codec.decode_messages(Catalog(spark, base_dir).messages(), "ingest")


def validate_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest and trace verdicts for every case message."""
    return codec.validate_messages(Catalog(spark, base_dir).messages())


def encode_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry cases as keyless JSON messages."""
    return codec.encode_cases(Catalog(spark, base_dir).registry())


def duplicate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message texts delivered more than once."""
    return msg.duplicate_messages(Catalog(spark, base_dir).messages())


def message_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per tracing outcome."""
    return msg.message_reject_summary(Catalog(spark, base_dir).messages())


def publish_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry cases against their copies on the case topic."""
    cat = Catalog(spark, base_dir)
    return msg.publish_reconciliation(cat.registry(), cat.messages())


# SQL (DuckDB dialect, over views named like the catalog tables) stating what
# the job of the same name returns; the test suite compares the two.  The
# jobs never run it.

CASES_SINCE_SQL = """
SELECT * FROM case_registry WHERE lastUpdatedDttm > TIMESTAMP '2021-09-01 00:00:00'
"""

PROJECT_CASES_SQL = """
SELECT caseId, nric, passType, nationality, race, name, age, sex, active, activeStatus,
       importedCase, importedFromCountry, hospitalizedHospital, dischargedDt, deceased
FROM case_registry
"""

CONVERT_TIMES_SQL = """
SELECT caseId, strftime(lastUpdatedDttm, '%Y-%m-%d %H:%M:%S') AS updatedText,
       date_trunc('second', lastUpdatedDttm) AS updatedParsed,
       strftime(diagnosedDt, '%Y-%m-%d') AS diagnosedText
FROM case_registry
"""

LATEST_CASE_PER_PERSON_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nric ORDER BY lastUpdatedDttm DESC, caseId DESC) AS rn,
         count(*) OVER (PARTITION BY nric) AS cases
  FROM case_registry WHERE nric IS NOT NULL)
SELECT caseId, nric, passType, nationality, race, name, birthDt, age, sex, diagnosedDt, active,
       activeStatus, importedCase, importedFromCountry, hospitalizedHospital, admittedDt,
       dischargedDt, deceased, deceasedDt, createdDttm, lastUpdatedDttm,
       CAST(cases AS BIGINT) AS cases
FROM ranked WHERE rn = 1
"""

REPEAT_REGISTRATIONS_SQL = """
SELECT nric, CAST(count(*) AS BIGINT) AS cases, min(lastUpdatedDttm) AS firstUpdated,
       max(lastUpdatedDttm) AS lastUpdated, list_sort(list(caseId)) AS caseIds
FROM case_registry WHERE nric IS NOT NULL
GROUP BY nric HAVING count(*) >= 2
"""

DAILY_CASE_COUNTS_SQL = """
SELECT diagnosedDt, CAST(count(*) AS BIGINT) AS cases,
       CAST(count(DISTINCT nric) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE importedCase) AS BIGINT) AS importedCases,
       CAST(count(*) FILTER (WHERE deceased) AS BIGINT) AS deceased
FROM case_registry GROUP BY diagnosedDt
"""

REPEATED_POST_BODIES_SQL = """
SELECT body, CAST(count(DISTINCT requestId) AS BIGINT) AS requests,
       min(requestId) AS firstRequestId, min(receivedDttm) AS firstReceived,
       max(receivedDttm) AS lastReceived
FROM case_posts WHERE body IS NOT NULL
GROUP BY body HAVING count(DISTINCT requestId) >= 2
"""

DUPLICATE_MESSAGES_SQL = """
SELECT value, CAST(count(*) AS BIGINT) AS copies, min("timestamp") AS firstTimestamp,
       max("timestamp") AS lastTimestamp
FROM case_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""

PUBLISH_RECONCILIATION_SQL = """
WITH m AS (
  SELECT json_extract_string(value, '$.caseId') AS caseId, "timestamp"
  FROM case_messages
  WHERE coalesce(try(json_valid(value)), false) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.caseId') = 'VARCHAR'),
agg AS (
  SELECT caseId, count(*) AS copies, min("timestamp") AS firstPublished FROM m GROUP BY caseId)
SELECT r.caseId, CAST(coalesce(a.copies, 0) AS BIGINT) AS copies, a.firstPublished,
       (epoch_us(a.firstPublished) - epoch_us(r.lastUpdatedDttm)) / 1e6 AS delaySeconds
FROM case_registry r LEFT JOIN agg a ON a.caseId = r.caseId
"""
