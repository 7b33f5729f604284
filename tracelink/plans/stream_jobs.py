"""Streaming and writing jobs run to completion over a catalog folder.

Each job streams its source table's files (the topic's file stand-in for
case messages), writes its outputs under a fresh run folder inside the
shared checkpoint folder and returns the written result as a DataFrame.
These are one-shot catch-up runs: they use ``availableNow`` triggers, which
process everything available and stop; the job functions keep their
continuous triggers (1 s for tracing, 10 s for the registry feed) for
long-running deployments.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelink import schema as S
from tracelink.functions import codec
from tracelink.operators import messages, tracing
from tracelink.operators import registry as reg
from tracelink.operators.erasure import mark_people
from tracelink.operators.graph import links_into
from tracelink.plans.catalog import Catalog
from tracelink.plans.registry_jobs import DEFAULT_SINCE
from tracelink.sources import topic as topic_io
from tracelink.sources.tables import TABLE_SCHEMAS, read_registry, read_table, stream_table, table_path
from tracelink.streaming import jobs, registration
from tracelink.streaming.sinks import read_batches
from tracelink.session import materialize, new_run_dir, release

log = logging.getLogger("tracelink.jobs")

CONTACT_SCHEMA = T.StructType([
    T.StructField("caseId", T.StringType()), T.StructField("nric", T.StringType()),
    T.StructField("contactId", T.StringType()), T.StructField("distance", T.IntegerType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType())])
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + list(S.CASE_SCHEMA.fields))
HOURLY_SCHEMA = T.StructType([
    T.StructField("windowStart", T.TimestampType()), T.StructField("windowEnd", T.TimestampType()),
    T.StructField("messages", T.LongType()), T.StructField("accepted", T.LongType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("caseId", T.StringType()), T.StructField("nric", T.StringType()),
    T.StructField("contactId", T.StringType()), T.StructField("seenDttm", T.TimestampNTZType())])
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType())])
ERASURE_SCHEMA = T.StructType([
    T.StructField("tableName", T.StringType()), T.StructField("rowsBefore", T.LongType()),
    T.StructField("rowsRemoved", T.LongType()), T.StructField("rowsChanged", T.LongType())])
SUBSCRIBED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def _finish(*queries) -> None:
    for query in queries:
        try:
            query.processAllAvailable()
        finally:
            query.stop()


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_io.subscribe_cases(spark, folder=table_path(base_dir, "case_messages"))


def _posts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, table_path(base_dir, "case_posts"), S.POSTS_SCHEMA)


def trace_stream(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    """Stream the case topic and append the direct contacts of accepted messages."""
    run = new_run_dir(spark, "trace_stream")
    q = jobs.trace_stream(_messages(spark, base_dir), Catalog(spark, base_dir).links(),
                          f"{run}/contacts", f"{run}/rejects", f"{run}/checkpoint", k=k,
                          available_now=True)
    _finish(q)
    return read_batches(spark, f"{run}/contacts", CONTACT_SCHEMA)


def trace_stream_k_hops(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Stream the case topic and append everyone within k hops of each case."""
    return trace_stream(spark, base_dir, k=k)


def dedup_trace_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream trace in which re-sent messages do not repeat contacts."""
    run = new_run_dir(spark, "dedup_trace_stream")
    traced, rejects = jobs.dedup_trace_stream(
        _messages(spark, base_dir), Catalog(spark, base_dir).links(),
        f"{run}/contacts", f"{run}/rejects", f"{run}/checkpoint", available_now=True)
    _finish(traced, rejects)
    return read_batches(spark, f"{run}/contacts", CONTACT_SCHEMA)


def message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the case topic into a quarantine of rejected messages."""
    run = new_run_dir(spark, "message_quarantine")
    _finish(jobs.quarantine_stream(_messages(spark, base_dir), f"{run}/quarantine",
                                   f"{run}/checkpoint", available_now=True))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{run}/quarantine")


def archive_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the case topic into a typed archive of accepted messages."""
    run = new_run_dir(spark, "archive_cases")
    _finish(jobs.archive_cases(_messages(spark, base_dir), f"{run}/archive", f"{run}/rejects",
                               f"{run}/checkpoint", available_now=True))
    return read_batches(spark, f"{run}/archive", ARCHIVE_SCHEMA)


def subscribe_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribe to the case topic and record every message."""
    run = new_run_dir(spark, "subscribe_cases")
    _finish(jobs.subscribe_to_folder(_messages(spark, base_dir), f"{run}/messages",
                                     f"{run}/checkpoint", available_now=True))
    return spark.read.schema(SUBSCRIBED_SCHEMA).parquet(f"{run}/messages")


def incremental_feed(spark: SparkSession, base_dir: str, since: str | None = None, live: bool = False) -> DataFrame:
    """Stream newly registered cases out of the registry; ``live`` adds those registered from posts."""
    run = new_run_dir(spark, "incremental_feed")
    _finish(jobs.incremental_feed(Catalog(spark, base_dir, live).registry_stream(), f"{run}/feed",
                                  f"{run}/checkpoint", since=since,
                                  available_now=True))
    return spark.read.schema(S.CASE_SCHEMA).parquet(f"{run}/feed")


def publish_registry_feed(spark: SparkSession, base_dir: str,
                          topic: str = "case_feed") -> DataFrame:
    """Stream new registry cases to the case topic as JSON messages."""
    run = new_run_dir(spark, "publish_registry_feed")
    _finish(jobs.publish_registry_feed(Catalog(spark, base_dir).registry_stream(), f"{run}/checkpoint",
                                       topic=topic, folder=f"{run}/topic",
                                       available_now=True))
    return read_batches(spark, f"{run}/topic", TOPIC_SCHEMA).select("key", "value")


def messages_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming monitor of messages and accepted messages per hour."""
    run = new_run_dir(spark, "messages_per_hour")
    out = f"{run}/hourly"
    _finish(jobs.messages_per_hour(_messages(spark, base_dir), out, f"{run}/checkpoint",
                                   available_now=True))
    newest = jobs.latest_version(spark, out)
    if newest is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{out}/batch={newest}")


def upsert_person_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current status per person, merged from the case topic."""
    run = new_run_dir(spark, "upsert_person_status")
    out = f"{run}/status"
    _finish(jobs.upsert_person_status(_messages(spark, base_dir), out, f"{run}/checkpoint",
                                      available_now=True))
    columns = jobs.STATUS_COLUMNS
    table = jobs.person_status(spark, out)
    if table is None:
        schema = T.StructType([f for f in S.CASE_SCHEMA.fields if f.name in columns])
        return spark.createDataFrame([], schema).select(*columns)
    return table.select(*columns)


def register_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register logged requests: decode, validate, stamp and append.  Returns all cases registered so far.

    A catalog's registrations last: every run, in any session with the same checkpoint folder, continues
    where the last one stopped, so a request registers once and its cases keep their ids.
    """
    cat = Catalog(spark, base_dir)
    registered = cat.registration_dir("registered")
    _finish(registration.register_cases(
        _posts_stream(spark, base_dir), cat.registration_dir("registry"), registered,
        cat.registration_dir("rejected"), cat.registration_dir("checkpoint"), available_now=True))
    return read_batches(spark, registered, registration.REGISTERED_SCHEMA)


def append_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry after appending newly registered cases."""
    register_cases(spark, base_dir)
    return Catalog(spark, base_dir, live=True).registry()


def register_then_poll(spark: SparkSession, base_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Register the posted cases, then return all cases updated after ``since``, old and new."""
    return reg.cases_since(append_registry(spark, base_dir), since)


def posts_to_contacts(spark: SparkSession, base_dir: str, topic: str = "case_feed") -> DataFrame:
    """End to end: register posted cases, publish them, trace their contacts."""
    registered = register_cases(spark, base_dir)
    run = new_run_dir(spark, "posts_to_contacts")
    cat = Catalog(spark, base_dir)
    topic_io.publish(codec.encode_cases(registered), topic=topic, folder=f"{run}/topic")
    persons = registered.select(F.col("nric").alias("id"))
    links = links_into(persons, cat.people(), cat.edges(), cat.hot_people())
    contacts = tracing.direct_contacts(registered, links, "requestId", "position",
                                       hot=cat.hot_people())
    (contacts.select("requestId", "position", "caseId", "nric", "contactId", "distance")
     .write.parquet(f"{run}/contacts"))
    return spark.read.parquet(f"{run}/contacts")


def publish_cases(spark: SparkSession, base_dir: str, topic: str = "case_feed") -> DataFrame:
    """Send every registry case once to the case topic."""
    run = new_run_dir(spark, "publish_cases")
    registry = read_registry(spark, Catalog(spark, base_dir).path("case_registry"))
    topic_io.publish(codec.encode_cases(registry), topic=topic, folder=f"{run}/topic")
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{run}/topic")


def publish_text(spark: SparkSession, base_dir: str, topic: str = "case_posts_raw") -> DataFrame:
    """Forward raw request bodies unchanged to a topic."""
    run = new_run_dir(spark, "publish_text")
    posts = Catalog(spark, base_dir).posts()
    topic_io.publish(posts.select(F.lit(None).cast("string").alias("key"),
                                  F.col("body").alias("value")),
                     topic=topic, folder=f"{run}/topic")
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{run}/topic")


def republish_untraced_cases(spark: SparkSession, base_dir: str, topic: str = "case_feed") -> DataFrame:
    """Send every case again that tracing never accepted; returns what was sent, and why."""
    run = new_run_dir(spark, "republish_untraced_cases")
    cat = Catalog(spark, base_dir)
    lost = materialize(messages.untraced_cases(cat.registry(), cat.messages(), topic))
    topic_io.publish(lost, topic=topic, folder=f"{run}/topic")
    return lost


def restore_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild a lost registry from the case topic, with the ids and times that the cases had.

    The result is written as the registry table of a new catalog folder, which every registry job can read.
    Rejected messages are listed beside it, since they may hold lost cases.
    """
    run = new_run_dir(spark, "restore_registry")
    position = ["topic", "partition", "offset", "timestamp"]
    decoded = materialize(codec.classify_messages(Catalog(spark, base_dir).messages(), "ingest", keep=position))
    messages.restored_cases(decoded.where("reason is null")).write.parquet(table_path(run, "case_registry"))
    decoded.where("reason is not null").select(*position, "value", "reason").write.parquet(f"{run}/rejected")
    release(decoded)
    return Catalog(spark, run).registry()


def erase_people(spark: SparkSession, base_dir: str, persons: list[str | None]) -> DataFrame:
    """Carry out erasure requests: write the catalog anew without the given people, and report what went.

    The new catalog's folder is logged.  It takes the place of the old one, whose files the caller
    deletes.  A registry feed that continues on it sends no case again, since it remembers their ids.
    The report and the log hold counts only.
    """
    run = new_run_dir(spark, "erase_people")
    report = []
    for name in TABLE_SCHEMAS:
        table = read_table(spark, base_dir, name)
        marked = mark_people(table, persons, arrays="body" if name == "case_posts" else None)
        seen = Observation()
        counts = [F.count(F.lit(1)).alias("rowsBefore"), F.count_if("_removed").alias("rowsRemoved"),
                  F.count_if("_changed").alias("rowsChanged")]
        (marked.observe(seen, *counts).where(~F.col("_removed")).select(*table.columns)
         .write.parquet(table_path(run, name)))
        report.append((name, *(seen.get[c] for c in ERASURE_SCHEMA.fieldNames()[1:])))
    log.info("Catalog without the erased people: %s", run)
    return spark.createDataFrame(report, ERASURE_SCHEMA)


def isolation_breach_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream contact reports and raise an alert for each person met by someone who should be isolated."""
    run = new_run_dir(spark, "isolation_breach_alerts")
    cat = Catalog(spark, base_dir)
    _finish(jobs.isolation_breaches(
        stream_table(spark, cat.path("contact_edges"), S.EDGES_SCHEMA), cat.registry(), cat.people(),
        f"{run}/alerts", f"{run}/checkpoint", hot=cat.hot_people(), available_now=True))
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{run}/alerts")


# SQL (DuckDB dialect, over views named like the catalog tables) stating what
# the job of the same name returns; the test suite compares the two.  The
# jobs never run it.

SUBSCRIBE_CASES_SQL = """
SELECT "partition", "offset", key, value FROM case_messages
"""

INCREMENTAL_FEED_SQL = "SELECT * FROM case_registry"

PUBLISH_TEXT_SQL = """
SELECT 'case_posts_raw' AS topic, CAST(NULL AS VARCHAR) AS key, body AS value FROM case_posts
"""

ISOLATION_BREACH_ALERTS_SQL = """
WITH current AS (
    SELECT * FROM case_registry WHERE nric IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nric ORDER BY lastUpdatedDttm DESC, caseId DESC) = 1)
SELECT DISTINCT caseId, nric, src AS contactId, seenDttm
FROM contact_edges JOIN current ON dst = nric
WHERE active AND src <> dst AND CAST(seenDttm AS DATE) > diagnosedDt
  AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
"""
