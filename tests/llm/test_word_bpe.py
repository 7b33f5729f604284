"""Encoding by lexicon and merges equals the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracelink.llm import word_bpe
from tracelink.llm.lexicon import Lexicon, compile_lexicon

TEXTS = [
    "Hello world, it's 2024!", "", None, " ", "\n\n", "a\tb\x0bc\x1cd e f\x85g",
    "ΟΔΥΣΣΕΥΣ ΣΑΣ", "İstanbul ǅ ß ﬁ", "école café's", "don't WON'T we'Re",
    "<|endoftext|>", "x<|startoftext|>y <|endoftext|><|endoftext|> <|end", "日本語 текст ½ ٣ _a_b",
    "a" * 3000, "👩‍👩‍👧 ok", "x‍ý", "hello " * 500, "a\r\nb", " z",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)


def test_documents_match_the_library(spark, path):
    rows = [(i, text, "x") for i, text in enumerate([*TEXTS, *TEXTS[:2]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in word_bpe.encode_documents(docs, path, decode=True, lexicon_words=5)
           .collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids, text
        assert got[i].n_tokens == len(ids)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_no_documents(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_bpe.encode_documents(docs, path).count() == 0


def test_catalog_matches_the_library(spark, path, small_dir):
    import hashlib
    library = Tokenizer.from_file(path)
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    for row in word_bpe.document_tokens(spark, small_dir).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_lexicon_finds_exactly_its_words(tmp_path):
    entries = {b"a": [1], b"tap": [2, 3], b"taps": [4], b"top": [], b"tops": [5], "é".encode(): [6]}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries).tobytes())
    lexicon = Lexicon(tmp_path / "lexicon")
    asked = [*entries, b"", b"t", b"ta", b"tapss", b"z"]
    found = lexicon.find(asked).tolist()
    assert [lexicon.ids[lexicon.starts[n]:lexicon.starts[n + 1]].tolist() for n in found[:len(entries)]] == [*entries.values()]
    assert found[len(entries):] == [-1] * 5
    assert len(lexicon.final) < sum(map(len, entries))


def test_empty_lexicon(tmp_path):
    (tmp_path / "lexicon").write_bytes(compile_lexicon({}).tobytes())
    assert Lexicon(tmp_path / "lexicon").find([b"a", b""]).tolist() == [-1, -1]
