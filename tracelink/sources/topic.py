"""The case topic: subscribe and publish.

With ``bootstrap_servers`` set, Spark's Kafka connector is used.  Without
it, a folder of Parquet files with the Kafka source's columns
(``key, value, topic, partition, offset, timestamp, timestampType``) stands
in for the topic, so the same jobs run where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink import schema as S
from tracelink.sources.tables import stream_table

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def subscribe_cases(spark: SparkSession, *, topic: str = "case_feed",
                    bootstrap_servers: str | None = None,
                    folder: str | None = None,
                    starting_offsets: str = "latest",
                    max_offsets_per_trigger: int | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of case messages with key and value as text.

    On Kafka a first start without a checkpoint begins at ``starting_offsets``
    (latest by default); later starts resume from the query's checkpoint.
    ``max_offsets_per_trigger`` bounds each micro-batch.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "false"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        raw = reader.load()
        return raw.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"),
                          "topic", "partition", "offset", "timestamp", "timestampType")
    if folder is None:
        raise ValueError("give bootstrap_servers for Kafka or a folder for the file stand-in")
    return stream_table(spark, folder, S.MESSAGE_SCHEMA, max_files_per_trigger).select(*MESSAGE_COLUMNS)


def publish(messages: DataFrame, *, topic: str, bootstrap_servers: str | None = None,
            folder: str | None = None) -> None:
    """Write ``(key, value)`` rows to the topic, or append them to a folder."""
    rows = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if bootstrap_servers:
        (rows.write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("give bootstrap_servers for Kafka or a folder for the file stand-in")
    rows.select(F.lit(topic).alias("topic"), "key", "value").write.mode("append").parquet(folder)
