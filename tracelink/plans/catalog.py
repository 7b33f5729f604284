"""Access to the tables of one catalog folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink import schema as S
from tracelink.operators.graph import build_graph, hot_people, links_into
from tracelink.session import lasting_dir, path_exists
from tracelink.sources import tables


class Catalog:
    """The contact-tracing tables under ``base_dir``.

    With ``live=True`` the registry also holds the cases that were registered since
    its table was written (see :func:`tracelink.plans.stream_jobs.register_cases`).
    """

    def __init__(self, spark: SparkSession, base_dir: str, live: bool = False):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.live = live
        self._hot: dict | None = None
        self._hot_ends: dict | None = None

    def path(self, name: str) -> str:
        return tables.table_path(self.base_dir, name)

    def people(self) -> DataFrame:
        return tables.scan_vertices(self.spark, self.path("people"))

    def edges(self) -> DataFrame:
        return tables.scan_edges(self.spark, self.path("contact_edges"))

    def registration_dir(self, output: str) -> str:
        """Where registration keeps its outputs and state for this catalog."""
        return f"{lasting_dir(self.spark, 'registries', self.base_dir)}/{output}"

    def registry_paths(self) -> list[str]:
        appended = self.registration_dir("registry") if self.live else None
        more = [appended] if appended and path_exists(self.spark, appended) else []
        return [self.path("case_registry"), *more]

    def registry(self) -> DataFrame:
        return tables.read_registry(self.spark, *self.registry_paths())

    def registry_stream(self) -> DataFrame:
        """The registry's files as they are appended."""
        table, *appended = self.registry_paths()
        parts = [tables.stream_table(self.spark, table, S.CASE_SCHEMA),
                 *(tables.stream_table(self.spark, path, S.CASE_SCHEMA, batches=True) for path in appended)]
        return reduce(DataFrame.unionByName, parts)

    def messages(self) -> DataFrame:
        return self.spark.read.schema(S.MESSAGE_SCHEMA).parquet(self.path("case_messages"))

    def posts(self) -> DataFrame:
        return self.spark.read.schema(S.POSTS_SCHEMA).parquet(self.path("case_posts"))

    def hot_people(self) -> dict:
        """People at the ``dst`` end of very many contact rows, found once."""
        if self._hot is None:
            self._hot = hot_people(self.edges())
        return self._hot

    def hot_ends(self) -> dict:
        """People at either end of very many contact rows, found once."""
        if self._hot_ends is None:
            self._hot_ends = hot_people(self.edges(), ("src", "dst"))
        return self._hot_ends

    def case_links(self) -> DataFrame:
        """The links into persons of the registry: all that tracing its cases needs."""
        people = self.registry().select(F.col("nric").alias("id"))
        return links_into(people, self.people(), self.edges(), self.hot_people())

    def links(self) -> DataFrame:
        return build_graph(self.people(), self.edges(), hot=self.hot_people())
