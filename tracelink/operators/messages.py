"""Reports over the case topic: quality, duplicates and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelink import schema as S
from tracelink.functions import codec
from tracelink.functions.times import wall_clock_micros


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Message texts delivered more than once, with how often and when."""
    return (messages.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("firstTimestamp"),
                 F.max("timestamp").alias("lastTimestamp"))
            .where(F.col("copies") >= 2)
            .select("value", F.col("copies").cast("bigint"), "firstTimestamp",
                    "lastTimestamp"))


def message_reject_summary(messages: DataFrame) -> DataFrame:
    """Messages per tracing outcome; the counts sum to all messages."""
    reasons = codec.validate_messages(messages)
    return (reasons.groupBy(F.coalesce("traceReason", F.lit("accepted")).alias("reason"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("messages")))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Every message tracing refuses, unchanged, with its reason."""
    classified = codec.classify_messages(
        messages, "trace", keep=["partition", "offset", "timestamp"], columns=[])
    return (classified.where(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "value", "reason"))


def carried_cases(messages: DataFrame, *keep: str) -> DataFrame:
    """``caseId`` and ``keep`` of messages that are objects with a text as caseId, whatever else is wrong with them."""
    parsed = codec.accept_repeated_keys(messages).select(
        "value", *keep, codec.parse_text(F.col("value")).alias("_parsed"),
        codec.strict_json(F.col("value")).alias("_json"))
    case_id = F.variant_get("_json", "$.caseId", "variant")
    return (parsed.where(~codec.is_malformed(F.col("value"), F.col("_parsed"), F.col("_json"))
                         & (codec.json_type(case_id) == "STRING"))
            .select(F.col("_parsed")["caseId"].alias("caseId"), *keep))


def publish_reconciliation(registry: DataFrame, messages: DataFrame) -> DataFrame:
    """Per registry case: copies on the topic, first publication and delay.

    Message statistics are aggregated per caseId (partial aggregation)
    before the join with the registry.
    """
    carried = (carried_cases(messages, "timestamp").groupBy("caseId")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.min("timestamp").alias("firstPublished")))
    joined = registry.select("caseId", "lastUpdatedDttm").join(carried, "caseId", "left")
    delay = ((F.unix_micros("firstPublished") - wall_clock_micros(F.col("lastUpdatedDttm")))
             / F.lit(1_000_000.0))
    return joined.select(
        "caseId",
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
        "firstPublished",
        delay.cast("double").alias("delaySeconds"))


def untraced_cases(registry: DataFrame, messages: DataFrame, topic: str) -> DataFrame:
    """Messages for the cases that tracing never accepted, though it would accept them as registered.

    ``caseId``; ``reason``, ``rejected`` if some message carried the case and ``missing`` if none did; and the
    message to send: ``topic``, ``key`` (null) and ``value``.  One accepted copy is enough for a case to be left alone.
    """
    delivered = codec.decode_messages(messages, "trace", keep=[], columns=["caseId"]).distinct()
    lost = registry.join(delivered, "caseId", "left_anti")
    encoded = lost.select(F.col("caseId").alias("id"), codec.encode_record(lost).alias("value"))
    sound = codec.classify_messages(encoded, "trace", keep=["id"], columns=[]).where("reason is null")
    carried = carried_cases(messages).distinct()
    return sound.join(carried, F.col("id") == F.col("caseId"), "left").select(
        F.col("id").alias("caseId"), F.when(F.col("caseId").isNull(), "missing").otherwise("rejected").alias("reason"),
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), "value")


def restored_cases(decoded: DataFrame) -> DataFrame:
    """The registry rows behind decoded messages: for each caseId the record with the newest update time.

    Of equal ones the message sent last counts.  Records without caseId or update time were never registered.
    """
    sent = F.struct("lastUpdatedDttm", "timestamp", "topic", "partition", "offset")
    newest = (decoded.where("caseId is not null and lastUpdatedDttm is not null").groupBy("caseId")
              .agg(F.max_by(F.struct(*S.CASE_COLUMNS), sent).alias("record")))
    return newest.select("record.*")
