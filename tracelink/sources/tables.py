"""Parquet tables of the contact-tracing catalog.

A catalog folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Batch readers use the declared schemas so that column
pruning and predicate pushdown reach the scan; stream readers need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracelink import schema as S

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "people": S.PEOPLE_SCHEMA,
    "contact_edges": S.EDGES_SCHEMA,
    "case_registry": S.CASE_SCHEMA,
    "case_messages": S.MESSAGE_SCHEMA,
    "case_posts": S.POSTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one catalog table (schema from the file, so extra columns pass)."""
    return spark.read.parquet(table_path(base_dir, name))


def _require(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(
            f"{what} table lacks required column(s) {missing}; found {df.columns}")
    return df


def scan_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Load people as graph vertices; the ``id`` column is required.

    Rows are returned as stored: repeated rows, padding and case are kept.
    """
    return _require(spark.read.parquet(path), ["id"], "vertex")


def scan_edges(spark: SparkSession, path: str) -> DataFrame:
    """Load contact rows as graph edges; ``src`` and ``dst`` are required.

    Repeated rows, self-loops, nulls and dangling ends are kept; cleaning is
    the job of :func:`tracelink.operators.graph.build_graph`.
    """
    return _require(spark.read.parquet(path), ["src", "dst"], "edge")


def write_edges(edges: DataFrame, path: str) -> None:
    """Write contact rows as a table that :func:`scan_edges` reads.

    Identity numbers are written out, not replaced by their places in a dictionary: where the same people follow each
    other again and again, compression finds the repeated runs only then.
    """
    edges.write.option("compression", "zstd").option("parquet.enable.dictionary", "false").parquet(path)


def read_registry(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the case registry: the union of its snapshot and appended folders.

    Each path is read on its own (a snapshot file and a folder of appended
    batches have different layouts) and the parts are unioned.
    """
    parts = [spark.read.schema(S.CASE_SCHEMA).parquet(p).select(*S.CASE_COLUMNS)
             for p in paths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, batches: bool = False) -> DataFrame:
    """Read a table, one Parquet file or a folder of them, as a stream of appended files.

    ``batches`` says that the folder holds a folder for each batch that was appended.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", str(batches).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A streaming source accepts a single file only as the match of a pattern.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
