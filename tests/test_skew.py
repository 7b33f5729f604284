"""Hot-key splitting gives exactly the rows of a plain join."""

import pytest

from tracelink.operators import skew
from tracelink.plans import graph_jobs as G
from tracelink.plans import outbreak_jobs as O
from tracelink.plans import stream_jobs as SJ

BIG = [("H", i) for i in range(50)] + [("c1", 1), ("c2", 2), (None, 3), ("H", 7)]
SMALL = [("H", "x"), ("H", "y"), ("c1", "z"), ("c3", "w"), (None, "n")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, how):
    big = spark.createDataFrame(BIG, "k string, v int")
    small = spark.createDataFrame(SMALL, "sk string, w string")
    plain = big.join(small, big["k"] == small["sk"], how)
    keys = skew.hot_keys(big, "k", min_rows=5)
    assert keys.keys() == {"H"} and keys["H"] > 1
    split = skew.skew_join(big, small, "k", "sk", how, keys)
    assert sorted(map(repr, split.collect())) == sorted(map(repr, plain.collect()))


@pytest.mark.parametrize("job", [G.direct_contacts, G.build_graph, G.dangling_edges,
                                 G.link_summary, G.exposure_window_contacts,
                                 G.secondary_cases, G.contact_channel_mix,
                                 G.linked_cases, G.contacts_to_notify,
                                 G.contacts_within_k_hops, G.case_clusters, SJ.trace_stream,
                                 O.transmission_trees, O.contact_window_reach, O.hidden_spreaders, O.missed_contacts,
                                 O.quarantine_periods, SJ.isolation_breach_alerts])
def test_jobs_unchanged_when_hot_keys_are_split(spark, small_dir, monkeypatch, job):
    plain = sorted(map(repr, job(spark, small_dir).collect()))
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 3)
    assert skew.hot_keys(G.build_graph(spark, small_dir), "dst")
    split = sorted(map(repr, job(spark, small_dir).collect()))
    assert split == plain
