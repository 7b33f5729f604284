"""Infection risk, against an exact solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelink.operators.risk import infection_risk
from tracelink.plans.catalog import Catalog
from tracelink.session import materialize_by, release


def exact(people, sources, links, reset=0.15):
    """The stationary distribution of the walk, by solving its equations."""
    at = {person: i for i, person in enumerate(people)}
    jump = np.array([person in sources for person in people], float) / len(sources)
    step = np.zeros((len(people), len(people)))
    for src, dst in links:
        step[at[dst], at[src]] += 1
    degrees = step.sum(1, keepdims=True)
    step = np.where(degrees > 0, step / np.maximum(degrees, 1), jump)
    return dict(zip(people, np.linalg.solve(np.eye(len(people)) - (1 - reset) * step.T, reset * jump)))


def check(found, want):
    assert found.keys() == want.keys()
    assert all(found[p] == pytest.approx(want[p], rel=0.01) for p in found)
    assert sum(found.values()) == pytest.approx(1)


def test_small_graph(spark):
    # A cycle, a person without contacts, and two people out of reach.
    links = [("B", "A"), ("C", "B"), ("A", "C"), ("D", "A"), ("F", "E"), ("A", "F")]
    cases = spark.createDataFrame([("A", True), ("A", True), ("C", True), ("E", False), (None, True), ("X", True)],
                                  "nric string, active boolean")
    people = spark.createDataFrame([(p,) for p in "AABCDEF"], "id string")
    table = spark.createDataFrame(links, "src string, dst string")
    found = {r.id: r.risk for r in infection_risk(cases, people, table).collect()}
    check(found, exact("ABCDEF", "AC", links))
    assert found["E"] == found["F"] == 0
    assert {r.risk for r in infection_risk(cases.where("nric = 'E'"), people, table).collect()} == {0}


def test_catalog(spark, small_dir):
    cat = Catalog(spark, small_dir)
    people = sorted({r.id for r in cat.people().collect()})
    sources = {r.nric for r in cat.registry().where("active").collect()} & {*people}
    found = infection_risk(cat.registry(), cat.people(), cat.links())
    check({r.id: r.risk for r in found.collect()}, exact(people, sources, cat.links().collect()))


def test_bucketed_table_is_not_shuffled_again(spark):
    table = materialize_by(spark.range(100).selectExpr("id as person", "id % 7 as v"), "person")
    joined = table.join(spark.range(50), F.col("person") == F.col("id"))
    assert joined.count() == 50
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("tracelink_")]
    release(table)
