"""A small batch reads only the links it needs."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tracelink.operators import skew
from tracelink.operators.link_store import LinkStore
from tracelink.operators.paths import hop_distances, people_within
from tracelink.streaming.jobs import trace_accepted


def chain(spark, people=400):
    """Each person is a contact of the next one."""
    return spark.range(people).selectExpr("concat('P', id) AS src", "concat('P', id + 1) AS dst")


def test_one_message_reads_one_part(spark):
    store = LinkStore(chain(spark), parts=64)
    message = spark.createDataFrame([("c", "P7"), ("d", None)], "caseId string, nric string")
    found = trace_accepted(message, store)
    assert [tuple(r) for r in found.collect()] == [("c", "P7", "P6", 1)]
    read = store.into(message, "nric").select(F.input_file_name()).distinct().count()
    assert read == 1 < store.links.select("part").distinct().count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*part#\d+ = ", plan)


def test_hops_equal_those_over_all_links(spark):
    links = chain(spark, 60)
    starts = spark.createDataFrame([("P9",), ("P50",)], "landmark string")
    stored = hop_distances(LinkStore(links, parts=8), starts, max_hops=4)
    assert sorted(stored.collect()) == sorted(hop_distances(links, starts, max_hops=4).collect())
    assert stored.count() == 10


def test_the_last_hop_is_not_written_by_itself(spark):
    cases = spark.createDataFrame([("c1", "P9"), ("c2", "P9"), ("c3", None)], "caseId string, nric string")
    found = trace_accepted(cases, LinkStore(chain(spark), parts=8), k=2)
    tables = [spark.read.parquet(folder) for folder in {os.path.dirname(f) for f in found.inputFiles()}]
    hops = [t.agg(F.max("distance")).first()[0] for t in tables if "distance" in t.columns]
    assert sorted(hops) == [0, 1]
    assert sorted((r.caseId, r.distance) for r in found.collect()) == [("c1", 1), ("c1", 2), ("c2", 1), ("c2", 2)]


@pytest.mark.parametrize("k", [0, 1, 2, 3])
def test_people_within_k_hops_with_every_landmark_spread(spark, monkeypatch, k):
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 1)
    pairs = {(a, b) for a in range(12) for b in (a * a % 12, (a + 3) % 12, 5) if a != b}
    links = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "src string, dst string")
    cases = [(f"c{i}", str(i % 7)) for i in range(10)] + [("unknown", "99")]
    expected = []
    for case, person in cases:
        reached = {int(person): 0}
        for hop in range(1, k + 1):
            reached = {a: hop for a, b in pairs if b in reached} | reached
        expected += [(case, person, str(p), hop) for p, hop in reached.items() if hop]
    frame = spark.createDataFrame(cases, "caseId string, nric string")
    for stored in (links, LinkStore(links, parts=4)):
        assert sorted(map(tuple, people_within(frame, stored, k).collect())) == sorted(expected)
