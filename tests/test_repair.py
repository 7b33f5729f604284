"""Alerts on a stream, gaps in the topic that are closed once, and a registry rebuilt from the topic."""

import os

from pyspark.sql import functions as F

from tracelink import schema as S
from tracelink.functions import codec
from tracelink.operators.messages import restored_cases, untraced_cases
from tracelink.plans import registry_jobs, stream_jobs
from tracelink.plans.catalog import Catalog
from tracelink.sources.tables import stream_table
from tracelink.streaming import jobs


def test_alerts_do_not_depend_on_arrival_or_restarts(spark, small_dir, tmp_path):
    cat = Catalog(spark, small_dir)
    expected = sorted(stream_jobs.isolation_breach_alerts(spark, small_dir).collect(), key=repr)
    folder, out = str(tmp_path / "contacts"), str(tmp_path / "out")
    shuffled = cat.edges().withColumn("batch", F.pmod(F.xxhash64("src", "seenDttm"), F.lit(3))).orderBy(F.rand(1)).cache()
    for batch in (2, 0, 1, 0):
        # The last batch reports contacts that are known already.
        shuffled.where(F.col("batch") == batch).drop("batch").write.mode("append").parquet(folder)
        query = jobs.isolation_breaches(stream_table(spark, folder, S.EDGES_SCHEMA), cat.registry(), cat.people(),
                                        f"{out}/alerts", f"{out}/checkpoint", available_now=True)
        query.processAllAvailable()
        query.stop()
    alerts = spark.read.schema(stream_jobs.ALERT_SCHEMA).parquet(f"{out}/alerts").collect()
    assert sorted(alerts, key=repr) == expected != []
    shuffled.unpersist()


def as_messages(values, first_offset):
    """Messages as the topic delivers them."""
    return values.select(
        F.lit(None).cast("string").alias("key"), "value", F.lit("case_feed").alias("topic"), F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"),
        F.lit("2022-01-01").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))


def test_gaps_are_closed_once(spark, small_dir):
    cat = Catalog(spark, small_dir)
    sent = stream_jobs.republish_untraced_cases(spark, small_dir)
    assert {r.reason for r in sent.select("reason").distinct().collect()} <= {"missing", "rejected"}
    assert sent.count() == sent.select("caseId").distinct().count() > 0
    longer = cat.messages().unionByName(as_messages(sent, 10**9))
    assert untraced_cases(cat.registry(), longer, "case_feed").count() == 0


def test_reasons(spark, small_dir):
    some = Catalog(spark, small_dir).registry().where("nric is not null").limit(1)
    cases = some.select(F.explode(F.array(*map(F.lit, ["sent", "damaged", "never", "nobody"]))).alias("caseId"),
                        *S.CASE_COLUMNS[1:])
    cases = cases.withColumn("nric", F.when(F.col("caseId") != "nobody", F.col("nric")))
    # Made-up messages, one of them with a damaged age.
    values = spark.createDataFrame([('{"caseId":"sent","nric":"A"}',), ('{"caseId":"sent","age":"x"}',),
                                    ('{"caseId":"damaged","nric":"A","age":"x"}',), ("{",)], "value string")
    found = untraced_cases(cases, as_messages(values, 0), "feed").collect()
    assert sorted((r.caseId, r.reason, r.topic, r.key) for r in found) == [
        ("damaged", "rejected", "feed", None), ("never", "missing", "feed", None)]


def test_restored_registry(spark, small_dir, tmp_path):
    restored = stream_jobs.restore_registry(spark, small_dir)
    cases = {r.caseId: r for r in restored.collect()}
    registered = {r.caseId: r for r in Catalog(spark, small_dir).registry().collect()}
    assert len(cases) == restored.count() and cases.keys() <= registered.keys()
    same = sum(registered[i] == case for i, case in cases.items())
    assert same > 0.95 * len(registered)
    # Publishing the restored cases changes nothing, and registry jobs can read the new catalog.
    topic = Catalog(spark, small_dir).messages().unionByName(as_messages(codec.encode_cases(restored), 10**9))
    decoded = codec.decode_messages(topic, "ingest", keep=["topic", "partition", "offset", "timestamp"])
    assert {r.caseId: r for r in restored_cases(decoded).collect()} == cases
    folder = os.path.dirname(restored.inputFiles()[0].removeprefix("file:").replace("///", "/"))
    assert registry_jobs.cases_since(spark, os.path.dirname(folder)).count() > 0
