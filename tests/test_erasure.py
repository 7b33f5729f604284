"""Erased people are gone from every text, and nothing else is.  All texts here are made up for the tests."""

import json

import pytest

from tracelink import schema as S
from tracelink.operators.erasure import mark_people, mentions, plain_numbers, without_elements
from tracelink.plans import stream_jobs
from tracelink.plans.catalog import Catalog
from tracelink.sources.tables import TABLE_SCHEMAS, read_table, stream_table, table_path
from tracelink.streaming import jobs

COLUMNS = "id int, endpoint string, body string"


def erased(table, persons):
    marked = mark_people(table, persons, "body").collect()
    return {r.id: "removed" if r._removed else r.body if r._changed else "same" for r in marked}


def test_rows_and_elements(spark):
    rows = [(1, "/case", '{"nric":"s1a"}'), (2, "/case", '{"nric":"S2B"}'), (3, "/cases", ' [{"n":"S1A"}, {"n": 1.50} ]'),
            (4, "/cases", '["xS1Ax"]'), (5, "/cases", '[{"n":"S1A"}'), (6, "/S1A", "[]"), (7, None, None),
            (8, "/cases", '[[1,"S1A"],2,{"k":[{"d":"s1A"}]}]'), (9, "", ""), (10, "/cases", '["S1A",NaN]')]
    assert erased(spark.createDataFrame(rows, COLUMNS), [" s1a\n", None, " "]) == {
        1: "removed", 2: "same", 3: ' [ {"n": 1.50} ]', 4: "[]", 5: "removed", 6: "removed", 7: "same", 8: "[2]",
        9: "same", 10: "removed"}
    assert set(erased(spark.createDataFrame(rows, COLUMNS), [None, "\t"]).values()) == {"same"}
    assert erased(spark.createDataFrame([], COLUMNS), ["S1A"]) == {}


def test_only_ascii_letters_change_case():
    assert plain_numbers(["é1", " a b "]) == ["A B", "é1"]
    assert not mentions(["É1"])("é1") and mentions(["K1"])("..k1") and not mentions(["K1"])("K1")


@pytest.mark.parametrize("text", ["[]", " [ ] ", "[1]", '[1, "a,]" ,{"b":[1,2]}]', "[1,]", "[,1]", "[1] 2", "[", "{}", "", "[1 2]"])
def test_arrays_against_a_json_parser(text):
    try:
        array = isinstance(json.loads(text), list)
    except ValueError:
        array = False
    assert without_elements(text, lambda element: False) == (text if array else None)
    if array:
        assert json.loads(without_elements(text, lambda element: True)) == []


def test_catalog_without_people(spark, small_dir, tmp_path, caplog):
    persons = [r.nric for r in Catalog(spark, small_dir).registry().where("nric is not null").orderBy("caseId").take(60)]
    with caplog.at_level("INFO", "tracelink"):
        report = {r.tableName: r for r in stream_jobs.erase_people(spark, small_dir, persons).collect()}
    folder = caplog.messages[-1].split(": ")[1]
    test = mentions(plain_numbers(persons))
    assert not any(map(test, caplog.messages))
    for name in TABLE_SCHEMAS:
        before, after = (read_table(spark, path, name) for path in (small_dir, folder))
        assert after.schema == before.schema
        texts = [[v for v in r if isinstance(v, str)] for r in after.collect()]
        assert not any(test(text) for row in texts for text in row)
        assert before.count() == report[name].rowsBefore == report[name].rowsRemoved + len(texts)
        if name != "case_posts":
            kept = [r for r in before.collect() if not any(test(v) for v in r)]
            assert sorted(map(repr, kept)) == sorted(map(repr, after.collect()))
            assert report[name].rowsChanged == 0 < report[name].rowsRemoved
    assert report["case_posts"].rowsChanged > 0
    again = stream_jobs.erase_people(spark, folder, persons).collect()
    assert [(r.rowsRemoved, r.rowsChanged) for r in again] == [(0, 0)] * 5

    # A feed that has sent the old registry has nothing to send from the new one.
    for base in (small_dir, folder):
        query = jobs.incremental_feed(stream_table(spark, table_path(base, "case_registry"), S.CASE_SCHEMA),
                                      str(tmp_path / "feed"), str(tmp_path / "checkpoint"), available_now=True)
        query.processAllAvailable()
        query.stop()
    assert spark.read.parquet(str(tmp_path / "feed")).count() == report["case_registry"].rowsBefore


def test_plans_show_no_numbers(spark, capsys):
    mark_people(spark.createDataFrame([(1, "a", "b")], COLUMNS), ["S7654321X"], "body").explain("extended")
    assert "S7654321X" not in capsys.readouterr().out
