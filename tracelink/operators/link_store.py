"""Links stored so that a few people's links can be read without the rest.

A stream asks for the links of the few people in each small batch.  Links are written in parts by a
hash of ``dst``; a batch reads only the parts that its people fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelink.operators.skew import hot_keys
from tracelink.session import materialize


class LinkStore:
    """Links written once, in ``parts`` parts by ``dst``; ``hot`` holds the people with very many of them."""

    def __init__(self, links: DataFrame, parts: int = 256):
        self.parts = parts
        placed = links.select("src", "dst", self._part("dst").alias("part"))
        # The hint lets Spark write a very large part as several files, each by its own task.
        self.links = materialize(placed.hint("rebalance", "part"), "part")
        self.hot = hot_keys(self.links, "dst")

    def _part(self, person: str) -> Column:
        return F.pmod(F.xxhash64(person), F.lit(self.parts)).cast("int")

    def into(self, people: DataFrame, column: str) -> DataFrame:
        """Links among which are all into ``people``, read from no more parts than needed.

        Only the parts' numbers pass through the driver, ``parts`` at most.
        """
        needed = people.where(F.col(column).isNotNull()).select(self._part(column).alias("part")).distinct().collect()
        return self.links.where(F.col("part").isin([row.part for row in needed])).select("src", "dst")
