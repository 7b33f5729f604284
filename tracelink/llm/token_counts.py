"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming keeps the best score and its number of pieces.
Ties are decided as the tokenizers library decides them: of equally good segmentations of a
prefix the one with the longest last piece stays.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracelink.llm import corpus

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
# An unknown character scores this much less than the worst piece, in the tokenizers library.
UNKNOWN_PENALTY = 10.0


def unigram_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a public vocabulary, which lists frequent ones first, scored by Zipf's law."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), -math.log(i + 1)) for i in range(model.get_piece_size())]


class TokenCounter:
    """Counts tokens chunk by chunk, remembering chunks; characters without a piece count their bytes."""

    def __init__(self, pieces: list[tuple[str, float]], remember: int = corpus.REMEMBERED):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.chunks = corpus.Numbered()
        self.known = np.zeros((0, 2))

    def best(self, chunk: str) -> tuple[float, int]:
        """Score and number of pieces of the best segmentation."""
        ending: list[list] = [[] for _ in chunk]
        for end, piece in self.matches.iter(chunk):
            ending[end].append(piece)
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(ending):
            score, count, size = -math.inf, 0, 0
            for size, own in pieces:  # the longest first
                candidate = scores[end + 1 - size] + own
                if candidate > score:
                    score, count = candidate, counts[end + 1 - size] + 1
            if size != 1 and scores[end] + self.unknown > score:
                score, count = scores[end] + self.unknown, counts[end] + len(chunk[end].encode())
            scores.append(score)
            counts.append(count)
        return scores[-1], counts[-1]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """One row per text: the summed score and the number of tokens."""
        if len(self.chunks) > self.remember:
            self._forget()
        own = []
        for text in texts:
            text = (text or "").replace(WORD_START, " ")
            own.append(self.chunks.look_up(text.removeprefix(" ").split(" ") if text else []))
        fresh = [self.best(WORD_START + chunk) for chunk in self.chunks.take_fresh()]
        if fresh:
            self.known = np.concatenate([self.known, fresh])
        return np.array([self.known[numbers].sum(0) for numbers in own])


@functools.lru_cache(maxsize=1)
def shipped_counter(name: str) -> TokenCounter:
    return TokenCounter(unigram_vocabulary(corpus.shipped(name)))


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Every document's ``n_tokens`` and the log probability ``score`` of its best segmentation.

    A null or empty text has no tokens and scores 0; repeated rows count each; other columns are not read.
    """
    name = corpus.ship_file(docs.sparkSession, vocabulary_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shipped_counter(name)
        for rows in corpus.slices(batches):
            best = counter.count(rows.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_tokens": best[:, 1].astype(np.int64),
                "score": best[:, 0]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_tokens long, score double")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole corpus, to plan a training budget."""
    return count_tokens(corpus.documents(spark, folder), corpus.tokenizer_file(VOCABULARY))
