"""Streaming jobs over the case topic and the registry.

Every job takes its source as a streaming DataFrame (see
:mod:`tracelink.sources.topic` and :func:`tracelink.sources.tables.stream_table`),
its output folders and a checkpoint location, and returns the started
``StreamingQuery``.  Restarting a job with the same checkpoint resumes after
the last committed micro-batch; outputs are written once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelink import schema as S
from tracelink.functions import codec
from tracelink.operators.link_store import LinkStore
from tracelink.operators.paths import people_within
from tracelink.operators.registry import latest_case_per_person
from tracelink.operators.skew import skew_join
from tracelink.session import materialize
from tracelink.session import path_exists
from tracelink.sources import topic as topic_io
from tracelink.streaming.sinks import batch_path, committed, log_count, write_batch

TRACE_TRIGGER = "1 second"
FEED_TRIGGER = "10 seconds"

QUARANTINE_COLUMNS = ["partition", "offset", "timestamp", "value", "reason"]


def _start(stream: DataFrame, handler, checkpoint: str, trigger: str | None,
           available_now: bool, name: str) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger)
    return writer.start()


def trace_accepted(accepted: DataFrame, links: LinkStore, k: int = 1) -> DataFrame:
    """Contacts of accepted messages ``(caseId, nric)``, each message alone.

    ``k = 1`` is a join to links, in which people with very many links are spread over
    several tasks.  ``k > 1`` runs a bounded search from the batch's distinct case persons and joins
    back to every message.  Both read only the parts of the links that they need.
    """
    keyed = accepted.select("caseId", "nric").where(F.col("nric").isNotNull())
    if k == 1:
        edges = links.into(keyed, "nric").select(F.col("src").alias("contactId"), "dst")
        return skew_join(edges, keyed, "dst", "nric", "inner", links.hot).select(
            "caseId", "nric", "contactId", F.lit(1).alias("distance"))
    return people_within(keyed, links, k)


def trace_stream(messages: DataFrame, links: DataFrame, contacts_dir: str, rejects_dir: str,
                 checkpoint: str, k: int = 1, trigger: str = TRACE_TRIGGER,
                 available_now: bool = False) -> StreamingQuery:
    """Trace every accepted case message; send rejected ones to ``rejects_dir``.

    The contact graph is stored once, before the stream starts.  A bad
    message only becomes a reject row with its reason; it never stops the
    query.  A re-sent message is traced again (at-least-once delivery shows).
    """
    stored = LinkStore(links)
    classified = codec.classify_messages(
        messages, "trace", keep=["partition", "offset", "timestamp"], columns=["caseId", "nric"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if committed(batch.sparkSession, contacts_dir, batch_id) and \
                committed(batch.sparkSession, rejects_dir, batch_id):
            return
        batch = batch.persist()
        rejects = batch.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        contacts = trace_accepted(batch.where(F.col("reason").isNull()), stored, k)
        write_batch(contacts, contacts_dir, batch_id)
        write_batch(rejects, rejects_dir, batch_id)
        log_count("trace_stream", batch_id, batch.count())
        batch.unpersist()

    return _start(classified, handle, checkpoint, trigger, available_now, "trace_stream")


def dedup_trace_stream(messages: DataFrame, links: DataFrame, contacts_dir: str,
                       rejects_dir: str, checkpoint: str, trigger: str = TRACE_TRIGGER,
                       available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Trace each distinct case once, however often its message is re-sent.

    Contact rows depend only on ``(caseId, nric)`` and the static graph, so
    accepted messages are de-duplicated on that pair in streaming state
    (kept in the checkpoint) before tracing: the state holds one key per
    case, not one per contact row.  Rejects go to their own query.
    """
    stored = LinkStore(links)
    classified = codec.classify_messages(
        messages, "trace", keep=["partition", "offset", "timestamp"], columns=["caseId", "nric"])
    accepted = (classified.where(F.col("reason").isNull())
                .select("caseId", "nric").dropDuplicates(["caseId", "nric"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(trace_accepted(batch, stored), contacts_dir, batch_id)
        batch.unpersist()

    rejects = (classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
               .writeStream.queryName("dedup_trace_rejects").format("parquet")
               .option("path", rejects_dir)
               .option("checkpointLocation", f"{checkpoint}/rejects"))
    rejects = rejects.trigger(availableNow=True) if available_now else \
        rejects.trigger(processingTime=trigger)
    traced = _start(accepted, handle, f"{checkpoint}/contacts", trigger, available_now,
                    "dedup_trace_stream")
    return traced, rejects.start()


def quarantine_stream(messages: DataFrame, out_dir: str, checkpoint: str,
                      trigger: str = TRACE_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Keep every message tracing refuses, unchanged, with its reason.

    A file sink with a checkpoint: a restart adds only new rejects.
    """
    classified = codec.classify_messages(
        messages, "trace", keep=["partition", "offset", "timestamp"], columns=[])
    writer = (classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
              .writeStream.queryName("message_quarantine").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger)
    return writer.start()


def archive_cases(messages: DataFrame, archive_dir: str, rejects_dir: str, checkpoint: str,
                  trigger: str = TRACE_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Archive every message accepted on ingest as a typed 21-field record.

    All batches share one declared schema; rejected messages go with their
    reason to ``rejects_dir``.  A message sent twice is archived at each offset.
    """
    classified = codec.classify_messages(
        messages, "ingest", keep=["partition", "offset", "timestamp"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(F.col("reason").isNull())
                    .select("partition", "offset", *S.CASE_COLUMNS), archive_dir, batch_id)
        write_batch(batch.where(F.col("reason").isNotNull())
                    .select(*QUARANTINE_COLUMNS), rejects_dir, batch_id)
        batch.unpersist()

    return _start(classified, handle, checkpoint, trigger, available_now, "archive_cases")


def subscribe_to_folder(messages: DataFrame, out_dir: str, checkpoint: str,
                        trigger: str = TRACE_TRIGGER, available_now: bool = False
                        ) -> StreamingQuery:
    """Record each message's position, key and value as text."""
    writer = (messages.select("partition", "offset", "key", "value")
              .writeStream.queryName("subscribe_cases").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger)
    return writer.start()


def incremental_feed(registry: DataFrame, out_dir: str, checkpoint: str,
                     since: str | None = None, trigger: str = FEED_TRIGGER,
                     available_now: bool = False) -> StreamingQuery:
    """Forward newly registered cases, each exactly once.

    ``registry`` is the registry folder read as a stream of appended files:
    the checkpoint is the cursor, so newness is decided by arrival and late
    rows are still delivered.  Rows are also de-duplicated on caseId in
    streaming state, so rewriting or compacting old registry files (which
    the file source sees as new files) does not resend their rows.
    """
    feed = registry
    if since is not None:
        bound = F.to_timestamp_ntz(F.lit(since), F.lit(S.DATETIME_PATTERN))
        feed = feed.where(F.col("lastUpdatedDttm") > bound)
    feed = feed.dropDuplicates(["caseId"])
    writer = (feed.select(*S.CASE_COLUMNS).writeStream.queryName("incremental_feed")
              .format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger)
    return writer.start()


def publish_registry_feed(registry: DataFrame, checkpoint: str, *, topic: str = "case_feed",
                          bootstrap_servers: str | None = None, folder: str | None = None,
                          since: str | None = None, trigger: str = FEED_TRIGGER,
                          available_now: bool = False) -> StreamingQuery:
    """Stream new registry cases to the case topic as keyless JSON messages.

    On Kafka a crash can resend only the batch in flight.  With the folder
    stand-in each batch is written once to its own ``batch=<id>`` folder.
    Only counts are logged, never case contents.
    """
    feed = registry
    if since is not None:
        bound = F.to_timestamp_ntz(F.lit(since), F.lit(S.DATETIME_PATTERN))
        feed = feed.where(F.col("lastUpdatedDttm") > bound)
    messages = codec.encode_cases(feed.dropDuplicates(["caseId"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if bootstrap_servers:
            topic_io.publish(batch, topic=topic, bootstrap_servers=bootstrap_servers)
        else:
            if committed(spark, folder, batch_id):
                return
            batch.select(F.lit(topic).alias("topic"), "key", "value") \
                .write.mode("overwrite").parquet(batch_path(folder, batch_id))
        log_count("publish_registry_feed", batch_id, batch.count())

    return _start(messages, handle, checkpoint, trigger, available_now, "publish_registry_feed")


def messages_per_hour(messages: DataFrame, out_dir: str, checkpoint: str,
                      trigger: str = TRACE_TRIGGER, available_now: bool = False
                      ) -> StreamingQuery:
    """Messages and accepted messages per UTC hour of broker time.

    No watermark: a message arriving however late still counts in its hour.
    The per-hour state is small (one row per hour); each batch writes the
    complete table as a snapshot, and readers take the newest one.
    """
    classified = codec.classify_messages(messages, "trace", keep=["timestamp"], columns=[])
    counts = (classified.groupBy(F.window("timestamp", "1 hour"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"))
              .select(F.col("window.start").alias("windowStart"),
                      F.col("window.end").alias("windowEnd"),
                      F.col("messages").cast("bigint"), F.col("accepted").cast("bigint")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    writer = (counts.writeStream.queryName("messages_per_hour").outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger)
    return writer.start()


def isolation_breaches(contacts: DataFrame, cases: DataFrame, vertices: DataFrame, out_dir: str, checkpoint: str,
                       hot: dict | None = None, trigger: str = TRACE_TRIGGER, available_now: bool = False
                       ) -> StreamingQuery:
    """Raise an alert when someone met a person who should be isolated.

    ``contacts`` is the contact table as a stream.  A person is isolated after the day of diagnosis while
    their newest case is active.  Alerts (``caseId``, ``nric``, ``contactId``, ``seenDttm``) are
    remembered in the checkpoint without a time limit, so a report that comes again raises none, and a late one
    still does.  People with very many contacts (``hot``) are spread over several tasks.
    """
    isolated = latest_case_per_person(cases).where("active and diagnosedDt is not null").select(
        "caseId", "nric", F.date_add("diagnosedDt", 1).cast("timestamp_ntz").alias("_since"))
    ids = vertices.select(F.col("id").alias("_id")).where("_id is not null").distinct()
    isolated = materialize(isolated.join(ids, F.col("nric") == F.col("_id"), "left_semi"))
    met = contacts.select(F.col("src").alias("contactId"), "dst", "seenDttm").where("contactId != dst")
    alerts = skew_join(met, isolated, "dst", "nric", "inner", hot).where("seenDttm >= _since")
    alerts = alerts.join(materialize(ids), F.col("contactId") == F.col("_id"), "left_semi")
    writer = (alerts.select("caseId", "nric", "contactId", "seenDttm").dropDuplicates(["nric", "contactId", "seenDttm"])
              .writeStream.queryName("isolation_breaches").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


STATUS_COLUMNS = ["nric", "caseId", "active", "activeStatus", "deceased", "lastUpdatedDttm"]
# The status table is merged into one folder again after this many micro-batches.
FULL_EVERY = 64


def _status_order() -> F.Column:
    return F.struct(F.col("lastUpdatedDttm").isNotNull(), "lastUpdatedDttm", "caseId", "offset")


def newest_status(rows: DataFrame) -> DataFrame:
    """Per nric, the row with the newest time (null loses), then caseId, then offset."""
    best = (rows.groupBy("nric")
            .agg(F.max_by(F.struct(*STATUS_COLUMNS[1:], "offset"), _status_order()).alias("b")))
    return best.select("nric", *[F.col("b")[c].alias(c) for c in STATUS_COLUMNS[1:]],
                       F.col("b")["offset"].alias("offset"))


def upsert_person_status(messages: DataFrame, table_dir: str, checkpoint: str,
                         trigger: str = TRACE_TRIGGER, available_now: bool = False
                         ) -> StreamingQuery:
    """Merge accepted case messages into a status table keyed by nric; :func:`person_status` reads it.

    Each micro-batch writes one row for every person it mentions, so its work grows with the new messages.
    Every ``FULL_EVERY`` batches the whole table is merged into the batch's folder, which
    keeps the updates that a reader has to merge few.  The newest case wins in every merge, so late and
    replayed messages leave the table unchanged.
    """
    accepted = codec.decode_messages(messages, "ingest", keep=["offset"],
                                     columns=STATUS_COLUMNS[1:] + ["nric"])
    accepted = accepted.where(F.col("nric").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = newest_status(batch)
        if batch_id % FULL_EVERY == 0:
            current = person_status(batch.sparkSession, table_dir, before=batch_id)
            if current is not None:
                rows = newest_status(current.unionByName(rows))
        write_batch(rows, table_dir, batch_id)

    return _start(accepted, handle, checkpoint, trigger, available_now, "upsert_person_status")


def person_status(spark, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The status table with one row per person: its last full version and the updates since; None if there is none."""
    newest = latest_version(spark, table_dir, before)
    if newest is None:
        return None
    batches = range(newest - newest % FULL_EVERY, newest + 1)
    return newest_status(spark.read.parquet(*(batch_path(table_dir, b) for b in batches)))


def latest_version(spark, table_dir: str, before: int | None = None) -> int | None:
    """Highest committed ``batch=<id>`` version of a versioned table."""
    if not path_exists(spark, table_dir):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    versions = sorted((int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")), reverse=True)
    return next((v for v in versions if (before is None or v < before) and committed(spark, table_dir, v)), None)
