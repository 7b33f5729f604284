"""Verdicts on urls: against SQL, against a plain search of all entries, and odd rows."""

import itertools

import duckdb
import pytest

from tracelink.llm import url_filters as U


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_pages_match_sql(spark, data_root, size):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{data_root}/{size}/pages.parquet')")
    got = [tuple(r) for r in U.page_verdicts(spark, f"{data_root}/{size}").collect()]
    assert sorted(got) == sorted(con.execute(U.PAGE_VERDICTS_SQL).fetchall())


def longest(entries, host, path):
    fits = [e for e in entries if (host == e.host or host.endswith("." + e.host)) and path.startswith(e.path)]
    return max(fits, key=lambda e: (e.host.count("."), len(e.path), e.verdict), default=None)


def test_trie_equals_search_of_all_entries():
    hosts = ["org", "a.org", "b.a.org", "com"]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy/", "/x//y"]
    every = [U.Entry(h, p, v) for h, p in itertools.product(hosts, paths) for v in (U.ALLOW, U.BLOCK)]
    for entries in (every[::3], every[1::4], every, every[::-1], []):
        trie = U.UrlTrie(entries)
        for host, path in itertools.product(["", "org", "a.org", "c.b.a.org", "ba.org", "x.com"],
                                            [*paths, "/xyz", "/x/yz/", "/x/y/z", "//x"]):
            assert trie.find(host, path) == longest(entries, host, path), (host, path)


ODD_URLS = [None, "", "org/x", "://", "http://A.ORG", "http://a.org/x?q=/y", "http://a.org?x://b/c", "http://a.org#/x",
            "http://a.org/x/" + "y" * 100_000, "http://a.org/x", "http://a.org/x"]


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(ODD_URLS)],
                                  "page_id long, url string, Verdict string")
    entries = [U.Entry("a.org", "/x", U.BLOCK), U.Entry("org", "", U.ALLOW), U.Entry("a.org", "/x", U.ALLOW)]
    for each in (10, 1):
        rows = sorted(U.judge_urls(pages, entries, otherwise="unknown", entries_each=each).collect())
        assert [r.host for r in rows] == [""] * 4 + ["a.org"] * 7
        assert [r.path[:4] for r in rows] == [""] * 5 + ["/x", "", "", "/x/y", "/x", "/x"]
        assert [r.rule for r in rows] == [None] * 4 + ["org", "a.org/x", "org", "org"] + ["a.org/x"] * 3
        assert [r.verdict for r in rows] == ["unknown"] * 4 + ["allow", "block", "allow", "allow"] + ["block"] * 3
    assert U.judge_urls(pages.limit(0), entries).count() == 0
    assert {r.verdict for r in U.judge_urls(pages, []).collect()} == {"allow"}
