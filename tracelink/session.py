"""Session settings and shared working folders.

Jobs that cut lineage or keep streaming state write under the folder that the
cluster names in ``spark.checkpoint.dir``.  A folder is created only when the
setting is absent and Spark runs in local mode (tests, laptops); on a cluster
an unset checkpoint directory is an error, because machine-local folders do
not survive executor loss.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Settings that every job relies on: adaptive execution (coalescing, skew-join
# splitting of hot contact keys), UTC session time so timestamp_ntz values are
# never shifted, and Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Folder of each table that materialize() wrote, for release().
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "tracelink",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (builder.config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only in local mode, and only when nothing is set, a fresh folder is made
    and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so checkpoints survive executor loss")
    root = tempfile.mkdtemp(prefix="tracelink-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder that every run of a job uses for the same source path, in any session."""
    return f"{checkpoint_root(spark)}/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def finer_partitions(spark: SparkSession, rows: int, each: int = 25_000) -> int:
    """The configured number of shuffle partitions, or one for ``each`` of ``rows`` if that is more, up to 16 times as many."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, min(rows // each, 16 * usual))


@contextmanager
def finer_shuffles(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within it, plans deal shuffled rows into :func:`finer_partitions`.

    For steps that find many rows for each one they start from, so that what one task holds does not grow with the tables.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(finer_partitions(spark, rows)))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame as a Parquet table in the checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()`` but computes the rows once (a reliable
    checkpoint recomputes them for the write), and the planner sees the
    table's true size.  The table lives in the shared folder, so it
    survives executor loss.  A filter on the columns ``partition_by`` reads only the
    files that it needs.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def materialize_by(df: DataFrame, key: str) -> DataFrame:
    """:func:`materialize` in buckets of ``key``, so that joins and groupings on it need no shuffle of the table."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    name = f"tracelink_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name, format="parquet")
    table = spark.table(name)
    # Forgets the name only: the files lie outside the warehouse, and the DataFrame knows them.
    spark.sql(f"DROP TABLE {name}")
    _written[table] = path
    return table


def materialize_counted(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """:func:`materialize`, also returning aggregate metrics observed during the write.

    ``metrics`` are aggregate expressions (for example a row count); they are
    computed while the table is written, so no second job reads it back.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    observation = Observation(f"materialize-{uuid.uuid4().hex[:8]}")
    exprs = [value.alias(name) for name, value in metrics.items()]
    df.observe(observation, *exprs).write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table, observation.get


def release(*tables: DataFrame) -> None:
    """Remove intermediate tables once nothing reads them any more.

    Only tables returned by :func:`materialize` or :func:`materialize_counted`
    in this process are removed; any other DataFrame is left alone.
    """
    for table in tables:
        path = _written.pop(table, None)
        if path:
            fs, hpath = _hadoop_path(table.sparkSession, path)
            fs.delete(hpath, True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported store."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))

