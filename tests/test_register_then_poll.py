"""Cases registered from posts stay, and every later question finds them."""

import os

import pytest

from tracelink.plans import graph_jobs, registry_jobs, stream_jobs


@pytest.fixture(scope="module")
def catalog(spark, small_dir, tmp_path_factory):
    """A copy of the catalog, so that nothing was registered in it before."""
    out = tmp_path_factory.mktemp("catalog")
    for name in ("people", "contact_edges", "case_registry", "case_posts"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def test_posted_cases_stay(spark, catalog):
    old = registry_jobs.cases_since(spark, catalog)
    assert registry_jobs.cases_since(spark, catalog, live=True).count() == old.count()
    found = stream_jobs.register_then_poll(spark, catalog)
    first = sorted(found.collect(), key=lambda r: r.caseId)
    assert old.exceptAll(found).isEmpty()
    new = found.join(old, "caseId", "left_anti")
    ids = {r.caseId for r in new.collect()}
    assert len(ids) == len(first) - old.count() == stream_jobs.register_cases(spark, catalog).count() > 0
    assert new.select("lastUpdatedDttm").distinct().count() == 1

    # Asking again registers nothing again.
    assert sorted(stream_jobs.register_then_poll(spark, catalog).collect(), key=lambda r: r.caseId) == first
    assert ids <= {r.caseId for r in registry_jobs.cases_since(spark, catalog, live=True).collect()}
    assert ids <= {r.caseId for r in stream_jobs.incremental_feed(spark, catalog, live=True).collect()}
    traced = {r.caseId for r in graph_jobs.direct_contacts(spark, catalog, live=True).collect()}
    assert traced & ids == {r.caseId for r in stream_jobs.posts_to_contacts(spark, catalog).collect()} != set()
    assert stream_jobs.append_registry(spark, catalog).count() == registry_jobs.project_cases(
        spark, catalog).count() + len(ids)

    registered_at = str(new.first().lastUpdatedDttm.replace(microsecond=0))
    assert stream_jobs.register_then_poll(spark, catalog, registered_at).count() == len(ids)


def test_only_new_requests_register(spark, catalog):
    before = {r.caseId for r in stream_jobs.register_cases(spark, catalog).collect()}
    # A made-up request, logged together with one that is known.
    log = spark.read.parquet(f"{catalog}/case_posts.parquet")
    known = log.where("endpoint = '/case'").limit(1).collect()
    fresh = log.limit(1).selectExpr("999999999L AS requestId", "receivedDttm", "'/case' AS endpoint", "contentType",
                                    "'{\"nric\":\"NEW\"}' AS body")
    spark.createDataFrame(known, log.schema).unionByName(fresh).write.mode("append").parquet(f"{catalog}/case_posts.parquet")
    after = stream_jobs.register_cases(spark, catalog).collect()
    assert [r.nric for r in after if r.caseId not in before] == ["NEW"]
    assert len(after) == len(before) + 1
