"""Count-only segmentation equals the tokenizers library's unigram model."""

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tracelink.llm import corpus, token_counts

TEXTS = ["Hello world", "", None, " ", "  two  spaces ", "a\nb\n\nc", "▁x▁▁y", "日本語 ☃☃ 𝔘𝔫", "<s> <0x0A> </s>",
         "déjà vu", "x" * 2000, "\t", "é"]


def library(pieces):
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.fixture(scope="module")
def pieces():
    return token_counts.unigram_vocabulary(corpus.tokenizer_file(token_counts.VOCABULARY))


def test_documents_match_the_library(spark, pieces):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, score int")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(
        docs, corpus.tokenizer_file(token_counts.VOCABULARY)).collect()}
    assert got == {i: len(library(pieces).encode(t or "").ids) for i, t in enumerate(TEXTS)}


def test_ties():
    # Made-up pieces with few distinct scores, so that many segmentations tie.
    rng = random.Random(5)
    letters = ["<unk>", *(f"<0x{i:02X}>" for i in range(256)), "▁"]
    for _ in range(20):
        words = {"".join(rng.choices("ab▁", k=rng.randint(1, 4))) for _ in range(9)} - {"▁"}
        made = [(p, -9.0) for p in letters] + [(w, -float(rng.randint(1, 3))) for w in sorted(words)]
        counter, tokenizer = token_counts.TokenCounter(made), library(made)
        for _ in range(50):
            text = "".join(rng.choices("abc ", k=rng.randint(0, 12)))
            assert counter.count([text])[0, 1] == len(tokenizer.encode(text).ids), (made[258:], text)


def test_catalog_matches_the_library(spark, small_dir, pieces):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    tokenizer = library(pieces)
    for row in token_counts.document_token_counts(spark, small_dir).collect():
        assert row.n_tokens == len(tokenizer.encode(texts[row.doc_id] or "").ids)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, corpus.tokenizer_file(token_counts.VOCABULARY)).count() == 0
