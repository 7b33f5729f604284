"""BPE encoding and decoding of whole documents with a word-end vocabulary.

Frequent words of the corpus are compiled, with their ids, into a shared-suffix
lexicon that every executor maps into memory; any other word is merged exactly
by the vocabulary's own merge table.  Ids and decoded text equal those of the
tokenizers library for the same file.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelink.llm import corpus
from tracelink.llm.lexicon import Lexicon, compile_lexicon

VOCABULARY = "word_bpe_49k.json"


# Byte-level vocabularies spell printable Latin-1 characters as themselves and the
# other bytes, in order, as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SPELLING = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class Runs:
    """A run of ids for each numbered string; new strings need :meth:`add` before they are read."""

    def __init__(self):
        self.numbers = corpus.Numbered()
        self.starts, self.sizes, self.ids = map(corpus.Growing, (np.int64, np.int64, np.uint32))

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts.extend(self.ids.size + np.cumsum(sizes) - sizes)
        self.sizes.extend(sizes)
        self.ids.extend(ids)

    def read(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each number has."""
        sizes = self.sizes.data[numbers]
        return corpus.take_runs(self.ids.data, self.starts.data[numbers], sizes), sizes


class WordEncoder:
    """Encodes texts chunk by chunk, remembering the ids of chunks and words seen before.

    A chunk is what stands between spaces; no token crosses one.  The memory
    is cleared when it holds ``remember`` chunks, so it stays bounded.
    """

    def __init__(self, tokenizer_path: str, lexicon_path: str | None = None,
                 remember: int = corpus.REMEMBERED):
        with open(tokenizer_path, encoding="utf-8") as file:
            settings = json.load(file)
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern + "| ")
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.lexicon = Lexicon(lexicon_path) if lexicon_path else None
        self.remember = remember
        self.chunks, self.words = Runs(), Runs()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end."""
        if len(self.chunks.numbers) > self.remember:
            self.chunks, self.words = Runs(), Runs()
        own = [self.chunks.numbers.look_up((text or "").replace("\n", " ").split(" ")) for text in texts]
        self._learn_chunks(self.chunks.numbers.take_fresh())
        ids, sizes = self.chunks.read(np.concatenate(own))
        return ids, np.cumsum(sizes)[np.cumsum([len(x) for x in own]) - 1]

    def _learn_chunks(self, chunks: list[str]) -> None:
        if not chunks:
            return
        words = [word for part in self.at_special.split(" ".join(chunks))
                 for word in ([part] if part in self.special else self._words(part))]
        numbers = self.words.numbers.look_up([*words, " "])
        self._learn_words(self.words.numbers.take_fresh())
        ids, sizes = self.words.read(numbers)
        chunk_ends = np.cumsum(sizes)[numbers == self.words.numbers[" "]]
        self.chunks.add(ids, np.diff(chunk_ends, prepend=0))

    def _words(self, text: str) -> list[str]:
        """The words, digits and signs that are encoded one by one, and the spaces between."""
        if not text.isascii():
            # Letters are lowered one by one, so a final sigma gets no form of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.split.findall(text.lower())

    def _learn_words(self, words: list[str]) -> None:
        if not words:
            return
        raw = [word.encode() for word in words]
        found = self.lexicon.find(raw) if self.lexicon else np.full(len(raw), -1)
        unseen = np.flatnonzero(found < 0)
        merged = [self._merge_unseen(words[i], raw[i]) for i in unseen.tolist()]
        sizes, starts = np.zeros((2, len(words)), np.int64)
        sizes[unseen] = [*map(len, merged)]
        starts[unseen] = np.cumsum(sizes[unseen]) - sizes[unseen]
        ids = np.fromiter((i for own in merged for i in own), np.uint32)
        if self.lexicon:
            known = np.flatnonzero(found >= 0)
            starts[known] = len(ids) + self.lexicon.starts[found[known]]
            sizes[known] = np.diff(self.lexicon.starts)[found[known]]
            ids = np.concatenate([ids, self.lexicon.ids.astype(np.uint32)])
        self.words.add(corpus.take_runs(ids, starts, sizes), sizes)

    def _merge_unseen(self, word: str, raw: bytes) -> list[int]:
        if word == " ":
            return []
        return [self.special[word]] if word in self.special else self.merge(raw)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one lower-case word by the merge table."""
        spelled = word.decode("latin-1").translate(BYTE_SPELLING)
        return [token.id for token in self.tokenizer.model.tokenize(spelled)]

    @functools.cached_property
    def tokens(self) -> np.ndarray:
        size = self.tokenizer.get_vocab_size()
        return np.array([self.tokenizer.id_to_token(i) for i in range(size)], object)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary names no decoder, so tokens are joined with spaces."""
        return " ".join(self.tokens[ids].tolist())


@corpus.kept_by_worker
def shipped_encoder(tokenizer_name: str, lexicon_name: str | None) -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    return WordEncoder(corpus.shipped(tokenizer_name),
                       lexicon_name and corpus.shipped(lexicon_name))


def frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """The most frequent lower-case words of all documents, ``limit`` at most."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    top = corpus.most_frequent(words.where("word != ''").groupBy("word").count(), limit)
    return [row.word for row in top.select("word").toLocalIterator()]


def ship_lexicon(docs: DataFrame, tokenizer_path: str, words: int = 200_000) -> str:
    """Compile the ``words`` most frequent words of ``docs`` and send them to the executors."""
    encoder = WordEncoder(tokenizer_path)
    entries = {word.encode(): encoder.merge(word.encode()) for word in frequent_words(docs, words)}
    return corpus.ship_bytes(docs.sparkSession, compile_lexicon(entries).tobytes(), "lexicon")


def encode_documents(docs: DataFrame, tokenizer_path: str, decode: bool = False,
                     lexicon_words: int = 200_000) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens``, ``token_ids`` and perhaps ``decoded``.

    ``token_ids`` holds little-endian unsigned 32-bit integers.  ``decoded`` is
    the text that the ids decode to, special tokens included.  A null or empty text has no ids and
    decodes to empty text; repeated rows are encoded each; other columns are not read.
    """
    spark = docs.sparkSession
    tokenizer = corpus.ship_file(spark, tokenizer_path)
    lexicon = ship_lexicon(docs, tokenizer_path, lexicon_words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shipped_encoder(tokenizer, lexicon)
        for rows in corpus.slices(batches):
            ids, ends = encoder.encode(rows.column("text").to_pylist())
            own = np.split(ids, ends[:-1])
            columns = {"doc_id": rows.column("doc_id"),
                       "n_tokens": pa.array(np.diff(ends, prepend=0)),
                       "token_ids": pa.array([x.astype("<u4").tobytes() for x in own], pa.binary())}
            if decode:
                columns["decoded"] = pa.array([encoder.decode(x) for x in own], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, token_ids binary" + ", decoded string" * decode
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    Equal digests prove that two runs, or another encoder, produced the same tokens.
    """
    encoded = encode_documents(corpus.documents(spark, folder),
                               corpus.tokenizer_file(VOCABULARY), decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
