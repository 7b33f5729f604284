"""Token-id files: whole corpora as compact binary shards, read back by table lookup.

A shard folder is a Parquet table whose rows are segments of consecutive
documents.  A segment holds

- ``doc_ids`` and ``sizes``: its documents and their numbers of ids;
- ``ranked_ids``: its distinct ids, the most frequent first (uint32);
- ``data``: the rank of every id in 1 to 4 little-endian bytes;
- ``control``: the byte counts less one, 2 bits each, four to a byte.

Spark's committer publishes a shard only when its task has succeeded, so a
lost executor leaves no partial files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelink.llm import corpus
from tracelink.llm.word_bpe import VOCABULARY, shipped_encoder
from tracelink.session import new_run_dir

SEGMENT_SCHEMA = """shard int, segment int, n_tokens long, doc_ids array<long>, sizes array<long>,
                    ranked_ids binary, control binary, data binary"""

# For each control byte, which of 4 x 4 bytes are stored.
STORED = np.arange(4) <= (np.arange(256)[:, None, None] >> np.array([[0], [2], [4], [6]]) & 3)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    control = (quads << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    stored = STORED[control].reshape(-1, 4)[:len(ranks)]
    return control.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[stored].tobytes()


def unpack(control: bytes, data: bytes, size: int) -> np.ndarray:
    stored = STORED[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:size]
    ranks = np.zeros((size, 4), np.uint8)
    ranks[stored] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").ravel()


def _segment(shard: int, number: int, doc_ids: list, sizes: list, ids: list) -> pa.RecordBatch:
    tokens = np.concatenate(ids)
    counts = np.bincount(tokens)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    control, data = pack(rank[tokens])
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([shard], pa.int32()), "segment": pa.array([number], pa.int32()),
        "n_tokens": [len(tokens)],
        "doc_ids": pa.array([np.concatenate(doc_ids)], pa.list_(pa.int64())),
        "sizes": pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
        "ranked_ids": [ranked.tobytes()], "control": [control], "data": [data]})


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                 segment_tokens: int = 2_000_000) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending ``doc_id`` order.

    A segment closes once it holds ``segment_tokens`` ids, at the end of a
    document.  A null or empty text is stored as ``end_id`` alone; documents
    that share a ``doc_id`` are all stored.
    """
    tokenizer = corpus.ship_file(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shipped_encoder(tokenizer, None)
        shard, number, held = TaskContext.get().partitionId(), 0, 0
        doc_ids, sizes, ids = [], [], []
        for rows in corpus.slices(batches):
            if held >= segment_tokens:
                yield _segment(shard, number, doc_ids, sizes, ids)
                number, held, doc_ids, sizes, ids = number + 1, 0, [], [], []
            tokens, ends = encoder.encode(rows.column("text").to_pylist())
            doc_ids.append(rows.column("doc_id").to_numpy())
            sizes.append(np.diff(ends, prepend=0) + 1)
            ids.append(np.insert(tokens, ends, end_id))
            held += len(ids[-1])
        if held:
            yield _segment(shard, number, doc_ids, sizes, ids)

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a shard folder: ``doc_id``, its ids, and where they start in their segment.

    ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in corpus.slices(batches, 1):
            row = segment.to_pylist()[0]
            ranks = unpack(row["control"], row["data"], row["n_tokens"])
            ids = np.frombuffer(row["ranked_ids"], "<u4")[ranks]
            ends = np.cumsum(row["sizes"])
            for start in range(0, len(ends), 1024):
                own = ends[start:start + 1024]
                begin = own - row["sizes"][start:start + 1024]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(own), pa.int32()),
                    "segment": pa.array([row["segment"]] * len(own), pa.int32()),
                    "doc_id": row["doc_ids"][start:start + 1024],
                    "segment_start": begin, "n_tokens": own - begin,
                    "token_ids": pa.array([ids[a:b].tobytes() for a, b in zip(begin, own)],
                                          pa.binary())})

    return spark.read.schema(SEGMENT_SCHEMA).parquet(path).mapInArrow(
        decode, "shard int, segment int, doc_id long, segment_start long, n_tokens long, token_ids binary")


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids stand before each segment; reads only the segments' sizes."""
    before = Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(SEGMENT_SCHEMA).parquet(path).select(
        "shard", "segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards and return what reading them back gives.

    One row per document: its position in the token stream, its length with the
    end token, and the checksum of its ids, to verify a copy of the shards.
    """
    path = new_run_dir(spark, "token-shards")
    write_shards(corpus.documents(spark, folder), path, corpus.tokenizer_file(VOCABULARY), end_id=2)
    read = read_shards(spark, path).select(
        "shard", "segment", "doc_id", "segment_start", "n_tokens",
        F.crc32("token_ids").alias("ids_crc32"))
    return read.join(segment_starts(spark, path), ["shard", "segment"]).select(
        "doc_id", (F.col("before") + F.col("segment_start")).alias("start"), "n_tokens", "ids_crc32")
