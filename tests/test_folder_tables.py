"""Jobs give the same rows whether a table is one file or a folder of files."""

import os

import pytest

from tracelink.plans import stream_jobs as J

# Registration draws new ids and times, so only what callers sent is compared.
GENERATED = {"caseId", "lastUpdatedDttm", "createdDttm"}


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp("folders")
    for name in ("people", "contact_edges", "case_registry", "case_messages", "case_posts"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(
            str(out / f"{name}.parquet"))
    return str(out)


@pytest.mark.parametrize("job", [
    J.subscribe_cases, J.incremental_feed, J.trace_stream, J.dedup_trace_stream, J.trace_stream_k_hops,
    J.message_quarantine, J.archive_cases, J.publish_registry_feed, J.messages_per_hour, J.upsert_person_status,
    J.register_cases, J.append_registry, J.posts_to_contacts], ids=lambda job: job.__name__)
def test_same_rows(spark, small_dir, folder_dir, job):
    one, many = job(spark, small_dir), job(spark, folder_dir)
    kept = [c for c in one.columns if c not in GENERATED or job.__name__ not in (
        "register_cases", "append_registry", "posts_to_contacts")]
    rows = sorted(map(repr, one.select(kept).collect()))
    assert rows and rows == sorted(map(repr, many.select(kept).collect()))
