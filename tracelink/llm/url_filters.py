"""Allowing and blocking web pages by their address.

An entry names a host and how a path begins, and says allow or block.  All entries form one trie:
first the labels of the host from the last to the first, then the segments of the path.  The trie goes to every
executor, where each url walks it and takes the longest entry that fits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.session import materialize
from tracelink.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


class Entry(NamedTuple):
    """``host`` with all its subdomains, where the path begins with ``path``."""

    host: str
    path: str
    verdict: str


# Which pages of the example sites may enter the corpus.
SITE_ENTRIES = [
    Entry("org", "/", ALLOW),
    Entry("example.org", "/es/", BLOCK),
    Entry("example.org", "/en/1", BLOCK),
    Entry("com", "/fr/", ALLOW),
    Entry("com", "/de/", BLOCK),
]


class Node:
    """A place in the trie: where it leads, and the entries that end here or within the next path segment."""

    __slots__ = ("children", "paths", "endings")

    def __init__(self):
        self.children: dict[str, Node] = {}
        self.paths: Node | None = None
        # Entries by the length and the text of what they ask of the next segment's beginning.
        self.endings: dict[int, dict[str, Entry]] = {}

    def child(self, key: str) -> Node:
        return self.children.setdefault(key, Node())


class UrlTrie:
    """Finds the longest entry for a host and path: most host labels first, then the longest path."""

    def __init__(self, entries: Iterable[Entry]):
        self.root = Node()
        for entry in entries:
            node = self.root
            for label in reversed(entry.host.split(".")):
                node = node.child(label)
            node.paths = node = node.paths or Node()
            *whole, beginning = entry.path.split("/")
            for segment in whole:
                node = node.child(segment)
            same = node.endings.setdefault(len(beginning), {})
            if beginning not in same or entry.verdict == BLOCK:
                same[beginning] = entry

    def find(self, host: str, path: str) -> Entry | None:
        node, hosts = self.root, []
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            if node.paths:
                hosts.append(node.paths)
        return next(filter(None, (self._longest(paths, path) for paths in reversed(hosts))), None)

    @staticmethod
    def _longest(node: Node, path: str) -> Entry | None:
        found = None
        for segment in path.split("/"):
            for size in sorted(node.endings, reverse=True):
                if entry := node.endings[size].get(segment[:size]):
                    found = entry
                    break
            node = node.children.get(segment)
            if node is None:
                break
        return found


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A to Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, entries: list[Entry], otherwise: str = ALLOW, entries_each: int = 500_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for the column ``url``.

    ``rule`` is the longest entry that fits, written as host and path; of two equal entries the
    blocking one counts.  Where none fits, ``rule`` is null and ``verdict`` is ``otherwise``.  An url that is null or
    has no ``://`` has an empty host and path.  Rows and other columns stay; columns of the new names are replaced.

    No executor holds more than ``entries_each`` entries at once: a longer list is cut into several
    tries, which read the pages one after the other.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    # Entries of one host stand together, those with more labels later, so a later trie's entry is never shorter.
    entries = sorted(entries, key=lambda e: (e.host.count("."), len(e.path), e.verdict))
    for start in range(0, len(entries), entries_each):
        if start:
            judged = materialize(judged)
        found = _matcher(pages.sparkSession, entries[start:start + entries_each])("host", "path")
        judged = judged.select(*kept, "host", "path", F.coalesce(found["rule"], "rule").alias("rule"),
                               F.coalesce(found["verdict"], "verdict").alias("verdict"))
    return judged


def _matcher(spark: SparkSession, entries: list[Entry]):
    trie = spark.sparkContext.broadcast(UrlTrie(entries))

    @F.pandas_udf("rule string, verdict string")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        find = trie.value.find
        for hosts, paths in batches:
            found = [find(host, path) for host, path in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [e and e.host + e.path for e in found],
                                "verdict": [e and e.verdict for e in found]})

    return match


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of the catalog by the site entries."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_ENTRIES).drop("url")


# DuckDB SQL that states what page_verdicts returns, for tests.
PAGE_VERDICTS_SQL = r"""
WITH entries(host, path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
split AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT s.page_id, any_value(s.host) AS host, any_value(s.path) AS path,
       arg_max(e.host || e.path, length(e.host || e.path)) AS rule,
       coalesce(arg_max(e.verdict, length(e.host || e.path)), 'allow') AS verdict
FROM split s LEFT JOIN entries e
  ON (s.host = e.host OR ends_with(s.host, '.' || e.host)) AND starts_with(s.path, e.path)
GROUP BY s.page_id
"""
