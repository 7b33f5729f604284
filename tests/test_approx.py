"""Approximate jobs against exact counts."""

from pyspark.sql import functions as F

from tracelink.operators import paths, tracing
from tracelink.plans import graph_jobs as G
from tracelink.plans.catalog import Catalog


def test_approx_reach_within_10_percent(spark, small_dir):
    cat = Catalog(spark, small_dir)
    links = cat.links()
    approx = {r.nric: r.reach for r in G.approx_reach_within_k_hops(spark, small_dir, 3).collect()}
    targets = tracing.matched_cases(cat.registry(), cat.people())
    landmarks = paths.landmark_frame(cat.people(), targets.select(F.col("nric").alias("landmark")))
    exact = {r.landmark: r.n for r in paths.hop_distances(links, landmarks, max_hops=3)
             .where("distance > 0").groupBy("landmark").agg(F.count("*").alias("n")).collect()}
    assert set(approx) == {r.landmark for r in landmarks.collect()}
    for nric, estimate in approx.items():
        truth = exact.get(nric, 0)
        if truth == 0:
            assert estimate == 0
        else:
            assert abs(estimate - truth) <= 0.1 * truth, (nric, estimate, truth)


def test_approx_distinct_contacts_within_5_percent(spark, small_dir):
    got = {r.updatedDate: r.contacts for r in G.approx_distinct_contacts(spark, small_dir).collect()}
    contacts = G.direct_contacts(spark, small_dir)
    cat = Catalog(spark, small_dir)
    exact = {r.d: r.n for r in contacts.join(cat.registry().select("caseId", "lastUpdatedDttm"), "caseId")
             .groupBy(F.to_date("lastUpdatedDttm").alias("d"))
             .agg(F.countDistinct("contactId").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_are_values_of_the_data_within_rank_error(spark, small_dir):
    counts = sorted(r.contacts for r in G.case_contact_counts(spark, small_dir).collect())
    n = len(counts)
    for row in G.approx_contact_count_quantiles(spark, small_dir).collect():
        assert row.contacts in counts
        lo = counts.index(row.contacts)
        hi = n - 1 - counts[::-1].index(row.contacts)
        target = row.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_reach_makes_sketches_only_of_people_asked_for(spark, monkeypatch):
    written = []
    monkeypatch.setattr(paths, "materialize", lambda df: written.append(df) or df)
    people = spark.createDataFrame([(p,) for p in "ABCDEF"], "id string")
    links = spark.createDataFrame([("B", "A"), ("C", "B"), ("D", "C"), ("A", "C"), ("F", "E")], "src string, dst string")
    targets = spark.createDataFrame([("A",), ("E",), ("F",)], "nric string")
    found = paths.approx_reach_within_k_hops(targets, people, links, 2)
    assert {r.nric: r.reach for r in found.collect()} == {"A": 2, "E": 1, "F": 0}
    # Sketches are written once, and the second round reads only the two links into the targets, the first those before.
    assert sum("sketch" in df.columns for df in written) == 1
    assert [df.count() for df in written if "src" in df.columns] == [5, 2, 1]
