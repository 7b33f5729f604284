"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, which the forward algorithm gives; a text's is the product over its words.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracelink.llm import corpus

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
UNDETERMINED = "und"
# Longer words are read in runs of so many letters, so text without spaces takes no more steps than other text.
LONGEST_RUN = 32
# No piece is less likely in any language.  Even a run of unknown letters stays above the smallest number.
LEAST_PROBABILITY = 1e-8
# The automaton returns a piece's number and length as one integer.
LONGEST_PIECE = 64
# Learning holds about 3 KB for each of these words.
WORDS_AT_ONCE = 2_000
NOT_LETTERS = r"[^\p{L}]+"


class Lattice:
    """All pieces found in a batch of words, ordered so that words advance together."""

    def __init__(self, words: list[str], pieces: ahocorasick.Automaton, unknown: int):
        text = "\n".join([*words, ""])
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.word_starts = np.cumsum(size) - size
        self.word_ends = self.word_starts + size - 1
        found = np.fromiter(chain.from_iterable(pieces.iter(text)), np.int64).reshape(-1, 2)
        ends, lengths, piece = found[:, 0] + 1, found[:, 1] % LONGEST_PIECE, found[:, 1] // LONGEST_PIECE
        # A letter that is no piece by itself counts as the unknown piece.
        whole = np.zeros(len(text) + 1, bool)
        whole[ends[lengths == 1]] = whole[self.word_ends + 1] = whole[0] = True
        letters = np.flatnonzero(~whole)
        ends = np.concatenate([ends, letters])
        starts = np.concatenate([ends[:len(lengths)] - lengths, letters - 1])
        piece = np.concatenate([piece, np.full(len(letters), unknown)])
        self.word = np.searchsorted(self.word_starts, starts, "right") - 1
        self.starts, self.ends, self.piece, self.size = starts, ends, piece, len(text) + 1

    def _steps(self, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Edges by the offset of ``at`` in their word, with the first edge of every position."""
        offset = at - self.word_starts[self.word]
        order = np.lexsort((at, offset))
        for edges in np.split(order, np.flatnonzero(np.diff(offset[order])) + 1):
            if len(edges):
                yield edges, np.flatnonzero(np.diff(at[edges], prepend=-1))

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """For each position and language, the summed probability of what stands before it in its word."""
        reached = np.zeros((self.size, probabilities.shape[1]))
        reached[self.word_starts] = 1
        for edges, first in self._steps(self.ends):
            paths = reached[self.starts[edges]] * probabilities[self.piece[edges]]
            reached[self.ends[edges[first]]] = np.add.reduceat(paths, first)
        return reached

    def expected_counts(self, probabilities: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of the weighted words."""
        before = self.forward(probabilities)
        after = np.zeros_like(before)
        after[self.word_ends] = 1
        for edges, first in [*self._steps(self.starts)][::-1]:
            paths = after[self.ends[edges]] * probabilities[self.piece[edges]]
            after[self.starts[edges[first]]] = np.add.reduceat(paths, first)
        share = weights / before[self.word_ends]
        used = (before[self.starts] * probabilities[self.piece] * after[self.ends] * share[self.word])
        return np.stack([np.bincount(self.piece, own, len(probabilities)) for own in used.T], 1)


class PieceModel:
    """Piece probabilities of every language, learned from word counts."""

    def __init__(self, vocabulary_path: str, languages: list[str], probabilities: np.ndarray | None = None):
        model = SentencePieceProcessor(model_file=vocabulary_path)
        self.unknown = model.get_piece_size()
        self.pieces = ahocorasick.Automaton()
        for i in range(self.unknown):
            piece = model.id_to_piece(i)
            if piece.removeprefix(WORD_START).isalpha() or piece == WORD_START:
                self.pieces.add_word(piece, i * LONGEST_PIECE + len(piece))
        self.pieces.make_automaton()
        self.languages = languages
        self.probabilities = probabilities
        self._forget()

    def _forget(self) -> None:
        self.chunks, self.words = corpus.Numbered(), corpus.Numbered()
        self.chunk_scores, self.word_scores = (corpus.Growing(float, len(self.languages) + 1) for _ in range(2))

    def lattice(self, words: list[str]) -> Lattice:
        return Lattice(words, self.pieces, self.unknown)

    def learn(self, words: list[str], counts: np.ndarray, rounds: int = 3, prior: float = 0.01) -> None:
        """Expectation maximisation from equal piece probabilities; ``counts`` is words x languages."""
        self.probabilities = np.full((self.unknown + 1, len(self.languages)), 1e-4)
        for _ in range(rounds):
            used = np.full_like(self.probabilities, prior)
            for start in range(0, len(words), WORDS_AT_ONCE):
                part = slice(start, start + WORDS_AT_ONCE)
                used += self.lattice(words[part]).expected_counts(self.probabilities, counts[part])
            self.probabilities = np.maximum(used / used.sum(0), LEAST_PROBABILITY)

    def score(self, texts: list[str | None], remember: int = corpus.REMEMBERED) -> np.ndarray:
        """One row per text: its log probability in each language, then its number of words."""
        if len(self.chunks) > remember:
            self._forget()
        own = [self.chunks.look_up((text or "").replace("\n", " ").split(" ")) for text in texts]
        if fresh := self.chunks.take_fresh():
            runs = [runs_of_letters(chunk) for chunk in fresh]
            words = self.words.look_up([run for found in runs for run in found])
            self._learn_words(self.words.take_fresh())
            chunk = np.repeat(np.arange(len(fresh)), [*map(len, runs)])
            scores = [np.bincount(chunk, values, len(fresh)) for values in self.word_scores.data[words].T]
            self.chunk_scores.extend(np.stack(scores, 1))
        return np.array([self.chunk_scores.data[numbers].sum(0) for numbers in own])

    def _learn_words(self, words: list[str]) -> None:
        if words:
            lattice = self.lattice(words)
            scores = np.log(lattice.forward(self.probabilities)[lattice.word_ends])
            self.word_scores.extend(np.insert(scores, len(self.languages), 1, 1))


@corpus.kept_by_worker
def shipped_model(vocabulary_name: str, languages: tuple[str, ...], model_name: str) -> PieceModel:
    """The model of this worker process, kept from task to task."""
    return PieceModel(corpus.shipped(vocabulary_name), [*languages], np.load(corpus.shipped(model_name)))


def runs_of_letters(text: str) -> list[str]:
    """Lower-case words as the lattice reads them."""
    text = text.lower()
    words = [text] if text.isalpha() else "".join(c if c.isalpha() else " " for c in text).split()
    return [WORD_START * (i == 0) + word[i:i + LONGEST_RUN]
            for word in words for i in range(0, len(word), LONGEST_RUN)]


def learn_languages(labelled: DataFrame, vocabulary_path: str, words_each: int = 50_000) -> PieceModel:
    """Learn from ``text`` and ``lang``; rows without either are skipped.

    Words are counted over all rows; a language learns from its most frequent
    ones, ``words_each`` at most, so what reaches the submitting process is bounded.
    """
    words = (labelled.where("lang is not null")
             .select("lang", F.explode(F.split(F.lower("text"), NOT_LETTERS)).alias("word"))
             .where("word != ''").groupBy("lang", "word").count())
    # Arrow columns take a fraction of the memory of as many rows.
    found = corpus.most_frequent(words, words_each, "lang").toArrow()
    languages = sorted(found["lang"].unique().to_pylist())
    counts: dict[str, np.ndarray] = {}
    for rows in corpus.slices(found.to_batches()):
        for lang, word, count in zip(*(rows.column(c).to_pylist() for c in ("lang", "word", "count"))):
            for run in runs_of_letters(word):
                own = counts.setdefault(run, np.zeros(len(languages)))
                own[languages.index(lang)] += count
    model = PieceModel(vocabulary_path, languages)
    if counts:
        model.learn([*counts], np.array([*counts.values()]))
    return model


def identify(docs: DataFrame, model: PieceModel, vocabulary_path: str) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among those learned.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if no language was learned.  Rows and other columns are kept as they are; columns
    of these two names are replaced.
    """
    name = corpus.ship_file(docs.sparkSession, vocabulary_path)
    learned = io.BytesIO()
    np.save(learned, model.probabilities if model.languages else np.zeros((0, 0)))
    learned_name = corpus.ship_bytes(docs.sparkSession, learned.getvalue(), "languages")
    languages = tuple(model.languages)
    names = pa.array([*model.languages, UNDETERMINED])
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = shipped_model(name, languages, learned_name)
        for rows in corpus.slices(batches):
            scores = reader.score(rows.column("text").to_pylist()) if reader.languages else \
                np.zeros((rows.num_rows, 1))
            likelihood, letters = scores[:, :-1], scores[:, -1] > 0
            best, score = np.full(rows.num_rows, len(names) - 1), np.zeros(rows.num_rows)
            if letters.any():
                best[letters] = likelihood[letters].argmax(1)
                odds = np.exp(likelihood[letters] - likelihood[letters].max(1, keepdims=True))
                score[letters] = 1 / odds.sum(1)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), names.take(pa.array(best)), pa.array(score)],
                [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept).mapInArrow(predict, schema)


def held_out_fold(folds: int, fold: int):
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones.

    ``held_out`` marks the other quarter, on which accuracy can be measured.
    """
    vocabulary = corpus.tokenizer_file(VOCABULARY)
    docs = corpus.documents(spark, folder)
    model = learn_languages(docs.where(~held_out_fold(4, 2)), vocabulary)
    return identify(docs.select("doc_id", held_out_fold(4, 2).alias("held_out"), "text"),
                    model, vocabulary).drop("text")
