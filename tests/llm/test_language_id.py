"""Language identification: the forward sum, odd texts and held-out accuracy."""

import math
import tracemalloc

import numpy as np
import pytest

from tracelink.llm import corpus, language_id


@pytest.fixture(scope="module")
def path():
    return corpus.tokenizer_file(language_id.VOCABULARY)


def summed(word, pieces, unknown):
    """Probability of a word by plain recursion over its first piece."""
    if not word:
        return 1.0
    first = {size: pieces[word[:size]] for size in range(1, len(word) + 1) if word[:size] in pieces}
    first.setdefault(1, unknown)
    return sum(p * summed(word[size:], pieces, unknown) for size, p in first.items())


def test_forward_sums_all_segmentations(path):
    model = language_id.PieceModel(path, ["x"])
    rng = np.random.default_rng(1)
    model.probabilities = rng.random((model.unknown + 1, 1))
    pieces = {piece: model.probabilities[i // language_id.LONGEST_PIECE, 0] for piece, i in model.pieces.items()}
    for word in ["the", "straße", "x", "ꙮab", "internation"]:
        want = math.log(summed("▁" + word, pieces, model.probabilities[-1, 0]))
        assert model.score([word])[0, 0] == pytest.approx(want)


def test_expected_counts_cover_every_letter(path):
    model = language_id.PieceModel(path, ["x", "y"])
    model.probabilities = np.full((model.unknown + 1, 2), 0.01)
    words = ["▁the", "▁ꙮ", "ab"]
    used = model.lattice(words).expected_counts(model.probabilities, np.array([[2, 1], [1, 0], [0, 3]]))
    sizes = np.ones(model.unknown + 1)
    for piece, i in model.pieces.items():
        sizes[i // language_id.LONGEST_PIECE] = len(piece)
    assert (used * sizes[:, None]).sum(0) == pytest.approx([2 * 4 + 2, 4 + 3 * 2])


def test_no_count_makes_a_text_impossible(path):
    # Made-up counts: one language has seen next to everything, the other has long words of letters unknown to the first.
    model = language_id.PieceModel(path, ["common", "rare"])
    runs = language_id.runs_of_letters("the") + language_id.runs_of_letters("ꙮ" * 500)
    model.learn(runs, np.array([[1e11, 0], *([0, 1e11] for _ in runs[1:])]))
    scores = model.score(["the", "ꙮ" * 500, "ꙮ the ꙮꙮ" * 100])
    assert np.isfinite(scores).all()
    assert scores[:2, :2].argmax(1).tolist() == [0, 1]


def test_odd_documents(spark, path):
    # Made-up training lines in two languages.
    labelled = spark.createDataFrame(
        [("the house and the tree", "en"), ("das haus und der baum", "de"), (None, "en"), ("x", None)],
        "text string, lang string")
    model = language_id.learn_languages(labelled, path)
    assert model.languages == ["de", "en"]
    rows = [(1, None, 9), (2, "", 9), (3, "12 !?", 9), (4, "The TREE", 9), (5, "und der " * 9000, 9),
            (5, "haus", 9), (6, "q" * 5000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = [(r.doc_id, r.lang_pred, r.score) for r in language_id.identify(docs, model, path).collect()]
    assert [(i, lang) for i, lang, _ in got[:6]] == [
        (1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    assert all(0 <= score <= 1 for *_, score in got)
    nothing = language_id.learn_languages(labelled.limit(0), path)
    assert {r.lang_pred for r in language_id.identify(docs, nothing, path).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), model, path).count() == 0


def test_held_out_accuracy(spark, medium_dir):
    got = language_id.document_languages(spark, medium_dir).where("held_out")
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in got.join(truth, "doc_id").where("lang is not null").collect()]
    assert len(right) > 100 and sum(right) / len(right) >= 0.95


def test_learning_holds_a_few_words_at_once(path):
    letters = np.random.default_rng(1).choice(list("etaoinshrdlu"), (20_000, 9))
    words = ["".join(word) for word in letters]
    model = language_id.PieceModel(path, ["a", "b", "c", "d"])
    tracemalloc.start()
    try:
        model.learn(words, np.ones((len(words), 4)), rounds=1)
        assert tracemalloc.get_traced_memory()[1] < 25e6
    finally:
        tracemalloc.stop()
