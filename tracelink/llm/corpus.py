"""Shared pieces of the text jobs: reading tables, slicing batches, shipping files."""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelink.session import checkpoint_root, materialize
from tracelink.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into slices, so that what a task holds at once stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a file that the submitting process can read to every executor; returns its name."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def ship_bytes(spark: SparkSession, data: bytes, kind: str) -> str:
    """Write ``data`` to the shared checkpoint folder and send it to every executor."""
    name = f"{kind}-{uuid.uuid4().hex}"
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/files/{name}")
    out = path.getFileSystem(conf).create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def shipped(name: str) -> str:
    """Where this process finds a file sent by :func:`ship_file` or :func:`ship_bytes`."""
    return SparkFiles.get(name)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A public vocabulary file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_kept: dict = {}


def kept_by_worker(make: Callable) -> Callable:
    """Keep what ``make`` returns from task to task, until the worker process needs something else.

    A worker serves one stage after another; what earlier ones remembered would only fill its memory.
    """
    @functools.wraps(make)
    def get(*args):
        key = make, args
        if key not in _kept:
            _kept.clear()
            _kept[key] = make(*args)
        return _kept[key]

    return get


# Distinct strings that a worker process remembers, tens of bytes each, before it starts anew.
REMEMBERED = 500_000


class Numbered(dict):
    """Numbers strings in the order of their first lookup and lists the new ones in ``fresh``."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.fresh.append(key)
        return number

    def take_fresh(self) -> list[str]:
        fresh, self.fresh = self.fresh, []
        return fresh

    def look_up(self, keys: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


class Growing:
    """An array that grows at its end.  ``data`` has room to spare, so that growing copies little."""

    def __init__(self, dtype: type, *width: int):
        self.data, self.size = np.zeros((0, *width), dtype), 0

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.data):
            # Room that is not used yet takes no memory.
            grown = np.empty((2 * end, *self.data.shape[1:]), self.data.dtype)
            grown[:self.size] = self.data[:self.size]
            self.data = grown
        self.data[self.size:end] = values
        self.size = end


def most_frequent(counts: DataFrame, limit: int, *keys: str) -> DataFrame:
    """The most frequent of the counted words, ``limit`` of each key at most.

    ``counts`` holds the keys, ``word`` and ``count``.  Words are not sorted: the lowest frequency that stays is found from the
    number of words of each frequency, and executors leave out the rest.  Words of one frequency are told
    apart in 4,096 groups by a hash, of which the last that would exceed the limit is left out whole.
    """
    counts = materialize(counts.withColumn("place", F.struct(-F.col("count"), F.pmod(F.xxhash64("word"), F.lit(4096)))))
    upto = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (counts.groupBy(*keys, "place").agg(F.count("*").alias("words")).withColumn("upto", F.sum("words").over(upto))
            .where(F.col("upto") <= limit).groupBy(*keys).agg(F.max("place").alias("last")))
    if keys:
        # Written first, so that the planner knows its size.
        found = counts.join(materialize(last), [*keys]).where(F.col("place") <= F.col("last"))
    else:
        end = last.first()["last"]
        found = counts.where(F.col("place") <= F.struct(*map(F.lit, end or (None, None))))
    return found.select(*keys, "word", "count")


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in a partition sorted by it, several whole runs at a time.

    Runs reach across batches; what is held at once is a batch and the longest run.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        cut = int(np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))[-1])
        begun_before = held and held[-1].column(key)[-1].as_py() == values[0]
        if cut or (held and not begun_before):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of several runs, one run after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
