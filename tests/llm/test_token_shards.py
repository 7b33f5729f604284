"""Token shards give back every id in document order."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tracelink.llm import token_shards, word_bpe


def test_numbers_of_every_width():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for size in range(len(numbers) + 1):
        control, data = token_shards.pack(numbers[:size])
        assert token_shards.unpack(control, data, size).tolist() == numbers[:size].tolist()


def test_odd_documents(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)
    rows = [(5, "b b a", 1), (-3, None, 1), (2, "", 1), (9, "long text " * 9000, 1), (5, "b b a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    token_shards.write_shards(docs, str(tmp_path / "t"), path, end_id=2, segment_tokens=3)
    library = Tokenizer.from_file(path)
    got = sorted((r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist())
                 for r in token_shards.read_shards(spark, str(tmp_path / "t")).collect())
    assert got == sorted((i, [*library.encode(t or "", add_special_tokens=False).ids, 2])
                         for i, t, _ in rows)


def test_no_documents(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_shards.write_shards(docs, str(tmp_path / "t"), path, end_id=2)
    assert token_shards.read_shards(spark, str(tmp_path / "t")).count() == 0


def test_catalog_positions_and_checksums(spark, small_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY))
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    got = {r.doc_id: r for r in token_shards.stored_documents(spark, small_dir).collect()}
    start = 0
    for row in rows:
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
