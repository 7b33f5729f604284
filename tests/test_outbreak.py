"""Infections in time, quarantine, care and spelling, on small tables and by the laws that they keep."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tracelink.operators import quarantine, spelling, transmission
from tracelink.plans import outbreak_jobs, registry_jobs
from tracelink.plans.catalog import Catalog

DAY = dt.date(2021, 6, 1)
CASES = "caseId string, nric string, diagnosedDt date"
EDGES = "src string, dst string, seenDttm timestamp_ntz"


def day(n, hour=0):
    return dt.datetime(2021, 6, 1, hour) + dt.timedelta(days=n)


def test_chain_of_a_thousand_infections(spark):
    numbers = spark.range(1001)
    person = F.format_string("P%04d", "id")
    when = F.date_add(F.lit(DAY), F.col("id").cast("int"))
    cases = numbers.select(F.col("id").cast("string").alias("caseId"), person.alias("nric"), when.alias("diagnosedDt"))
    edges = numbers.where("id > 0").select(
        person.alias("src"), F.format_string("P%04d", F.col("id") - 1).alias("dst"), when.cast("timestamp_ntz").alias("seenDttm"))
    trees = transmission.transmission_trees(cases, numbers.select(person.alias("id")), edges).collect()
    assert {(r.nric, r.generation, r.rootNric, r.infected) for r in trees} == {
        (f"P{i:04}", i, "P0000", int(i < 1000)) for i in range(1001)}


def test_choice_of_infector(spark):
    cases = spark.createDataFrame([("1", "A", DAY), ("2", "B", DAY), ("3", "C", day(5).date()), ("4", "C", day(2).date()),
                                   ("5", "D", None), ("6", None, DAY), ("7", "X", DAY)], CASES)
    people = spark.createDataFrame([(p,) for p in "ABCD"], "id string")
    # B and A were met at the same time; X is no known person; the contact on day 3 came after C's first diagnosis.
    edges = spark.createDataFrame([("C", "B", day(2, 23)), ("C", "A", day(2, 23)), ("C", "A", day(3)), ("C", "X", day(2, 23)),
                                   ("C", "B", None), ("A", "B", day(0)), ("D", "A", day(1)), ("C", "C", day(1))], EDGES)
    trees = transmission.transmission_trees(cases, people, edges)
    assert sorted(map(str, ((r.nric, r.infectorNric, r.generation, r.infected) for r in trees.collect()))) == [
        "('A', None, 0, 1)", "('B', None, 0, 0)", "('C', 'A', 1, 0)"]
    assert transmission.transmission_trees(cases.limit(0), people, edges).count() == 0


def test_reach_follows_time(spark):
    people = spark.createDataFrame([(p,) for p in "NABCDE"], "id string")
    cases = spark.createDataFrame([("1", "N", day(14).date()), ("2", "N", day(15).date()), ("3", None, DAY), ("4", "N", None)], CASES)
    edges = spark.createDataFrame(
        [("A", "N", day(0)), ("B", "A", day(0)), ("C", "B", day(1)), ("A", "N", day(9)), ("D", "N", day(5)), ("E", "D", day(4)),
         ("E", "C", day(14, 23)), ("N", "A", day(9)), ("B", "N", day(15)), ("Z", "N", day(3))], EDGES)

    def reach(k, days=14):
        rows = transmission.contact_window_reach(cases, people, edges, k, days).collect()
        return {(r.caseId, r.contactId): r.distance for r in rows}

    # The second case's window begins a day later, after A first met N.
    assert reach(1) == {("1", "A"): 1, ("1", "D"): 1, ("2", "A"): 1, ("2", "D"): 1, ("2", "B"): 1}
    assert reach(4) == reach(1) | {("1", "B"): 2, ("1", "C"): 3, ("1", "E"): 4}
    for k, days in ((1, 14), (2, 3), (3, 10)):
        assert reach(k, days).keys() <= reach(k + 1, days).keys() & reach(k, days + 1).keys()
    assert transmission.contact_window_reach(cases.limit(0), people, edges).count() == 0


def test_periods_are_merged_unless_a_free_day_lies_between(spark):
    exposed = spark.createDataFrame([("a", day(n).date(), c) for n, c in (
        (0, "x"), (0, "y"), (3, "x"), (18, "z"), (34, "x"))] + [("b", DAY, "x")], "contactId string, seenDate date, caseId string")
    rows = sorted(tuple(r) for r in quarantine.quarantine_periods(exposed).collect())
    assert rows == [("a", DAY, day(32).date(), 3), ("a", day(34).date(), day(48).date(), 1), ("b", DAY, day(14).date(), 1)]


def test_laws_on_the_tables(spark, medium_dir):
    periods = outbreak_jobs.quarantine_periods(spark, medium_dir)
    following = F.lead("startDt").over(Window.partitionBy("contactId").orderBy("startDt"))
    assert periods.withColumn("following", following).where("datediff(following, endDt) < 2").isEmpty()
    load = outbreak_jobs.daily_care_load(spark, medium_dir).orderBy("day").collect()
    assert all(a.persons <= b.persons for a, b in zip(load, load[1:]))
    assert load[-1].persons == registry_jobs.latest_case_per_person(spark, medium_dir).count()
    trees = outbreak_jobs.transmission_trees(spark, medium_dir)
    assert trees.agg(F.sum("infected")).first()[0] == trees.where("infectorNric is not null").count() > 0


def test_nothing_is_missed_once_numbers_are_plain(spark, small_dir):
    cat = Catalog(spark, small_dir)

    def plain(df, *columns):
        return df.withColumns({c: spelling.plain_id(F.col(c)) for c in columns})

    tables = plain(cat.registry(), "nric"), plain(cat.people(), "id"), plain(cat.edges(), "src", "dst")
    assert spelling.missed_contacts(*tables).count() == 0
    assert spelling.missed_contacts(cat.registry(), cat.people(), cat.edges()).count() > 0


def test_window_reach_writes_no_copy_of_the_contacts(spark, small_dir, monkeypatch):
    def refuse(df):
        raise AssertionError(df.columns)

    monkeypatch.setattr(transmission, "materialize", refuse)
    assert outbreak_jobs.contact_window_reach(spark, small_dir).count() > 0
