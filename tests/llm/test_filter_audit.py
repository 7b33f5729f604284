"""The filter audit: against SQL, wide counts, and odd documents."""

import duckdb
import pytest

from tracelink.llm import filter_audit as A


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_documents_match_sql(spark, data_root, size):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{size}/{name}.parquet')")
    got = [tuple(r) for r in A.filter_interactions(spark, f"{data_root}/{size}").collect()]
    assert sorted(got) == sorted(con.execute(A.FILTER_INTERACTIONS_SQL).fetchall())


def test_counters_do_not_overflow():
    counters = A.Counters("AB")
    many = 2**62
    counts = counters.unpack(many * counters.packed(0b01) + 5 * counters.packed(0b11))
    assert counters.orders == ["AB", "BA"]
    # By step: kept, removed, redundant.
    assert counts.tolist() == [[[0, many + 5, 0], [0, 0, 5]], [[many, 5, 0], [0, many, 5]]]


def test_odd_documents(spark):
    long = " ".join(f"word{i}" for i in range(100_000))
    docs = spark.createDataFrame(
        [(1, None, None, "x"), (2, "", "", "x"), (3, long, "en", None), (4, long, "en", None), (4, long, "en", None),
         (5, "A B é", "en", None), (6, "# " * 300, None, None)],
        "doc_id long, text string, lang string, failed string")
    rows = {r.doc_id: (r.part, r.failed) for r in A.failed_filters(docs).collect()}
    assert rows == {1: ("", 0b00001), 2: ("", 0b10001), 3: ("en", 0), 4: ("en", 0b10000), 5: ("en", 0b00101),
                    6: ("", 0b01010)}
    assert A.failed_filters(docs).count() == 7


def test_parts_without_removals_have_rows(spark):
    judged = spark.createDataFrame([("a", 0, None, True), ("a", 0, True, None), ("b", 2, True, None)],
                                   "part string, failed int, good boolean, toxic boolean")
    rows = sorted(tuple(r) for r in A.audit_filters(judged, "AB").collect())
    assert rows[:4] == [("a", order, step, 2, 0, 0, 0, 0, 0, 0) for order in ("AB", "BA") for step in (1, 2)]
    assert rows[4:] == [("b", "AB", 1, 1, 0, 0, 0, 0, 0, 0), ("b", "AB", 2, 0, 1, 0, 1, 1, 0, 2),
                        ("b", "BA", 1, 0, 1, 0, 1, 1, 0, 2), ("b", "BA", 2, 0, 0, 0, 0, 0, 0, 0)]
    assert A.audit_filters(judged.limit(0), "AB").count() == 0
