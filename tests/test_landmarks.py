"""Distance jobs with the caller's landmarks, and the plan of the flagship trace."""

from tracelink.plans import graph_jobs as G


def test_chosen_landmarks(spark, small_dir):
    person, other = [r.dst for r in G.build_graph(spark, small_dir).groupBy("dst").count()
                     .orderBy("count", "dst", ascending=False).limit(2).collect()]
    landmarks = [person, other, person, "nobody"]
    pairs = {(r.id, r.landmark): r.distance for r in G.explode_distances(spark, small_dir, landmarks).collect()}
    assert {landmark for _, landmark in pairs} == {person, other}
    for k in (0, 1, 2):
        got = {(r.id, r.landmark) for r in G.filter_distance(spark, small_dir, k, landmarks).collect()}
        assert got == {pair for pair, distance in pairs.items() if distance == k}
    maps = {r.id: r.distances for r in G.shortest_paths(spark, small_dir, landmarks).collect()}
    assert {(i, landmark): d for i, own in maps.items() for landmark, d in own.items()} == pairs
    reach = sum(r[2] for r in G.reach_by_hop(spark, small_dir, landmarks).collect())
    assert reach == len(pairs)


def test_contacts_are_reduced_to_cases_before_duplicates_go(spark, small_dir):
    plan = G.direct_contacts(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # The tree prints the last step first, so the reduction stands below the de-duplication.
    assert plan.index("Aggregate [src") < plan.index("_wanted")
