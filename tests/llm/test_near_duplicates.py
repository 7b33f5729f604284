"""Near-duplicate groups equal those of comparing every pair."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tracelink.llm import near_duplicates


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(texts, words):
    sets = {i: shingles(t, words) for i, t in texts.items()}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, i in enumerate(ids):
        for j in ids[:n]:
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i in sets)


def made_up_texts():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for size in (6, 30, 200):
        for _ in range(6):
            text = rng.choices(vocabulary, k=size)
            texts.append(text)
            for _ in range(8):  # a chain of edits, so that its ends are no longer alike
                text = list(texts[-1])
                text[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(text)
    texts = [" ".join(t) for t in texts] + [None, "", " \t", "one", "ONE", "Éa b", "éa b", "w1 " * 30_000]
    return dict(enumerate(texts + texts[:20]))


@pytest.mark.parametrize("node_rows,tile_rows", [(1024, 512), (4, 3)])
def test_against_all_pairs(spark, node_rows, tile_rows):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, label string")
    got = near_duplicates.near_duplicates(docs, 5, 80, node_rows, tile_rows).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, 5)


def test_long_chain_across_tiles(spark):
    rng = random.Random(3)
    chain = [[f"w{rng.randrange(500)}" for _ in range(200)]]
    for _ in range(59):  # only neighbours are alike, and most of them lie in different tiles
        chain.append([*chain[-1]])
        for at in rng.sample(range(10, 190, 10), 3):
            chain[-1][at] = f"x{rng.randrange(10**6)}"
    texts = {i: " ".join(words) for i, words in enumerate(chain)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, tile_rows=5).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, 5)


def test_large_nodes_tie_all_documents(spark, monkeypatch):
    # The second text resembles only the third, which is beyond the limit of the one node that holds all three.
    texts = {1: "a b c d e f g", 2: " ".join(map(str, range(100))), 3: " ".join(map(str, range(101)))}
    signed = near_duplicates.signatures

    def same_node(docs, words):
        sketch = F.when(F.col("doc_id") == 2, F.lit("x")).otherwise(F.lit("y"))
        return signed(docs, words).withColumn("minwise", F.repeat(F.lit("m"), 256).cast("binary")).withColumn(
            "sketch", F.repeat(sketch, 64).cast("binary"))

    monkeypatch.setattr(near_duplicates, "signatures", same_node)
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").coalesce(1)
    got = near_duplicates.near_duplicates(docs, node_rows=2).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, 5)


def test_large_groups_are_copied_few_times(spark):
    size, tile_rows, loose = 3000, 50, 40
    gathered = spark.range(size).select("id", F.lit(0).cast("long").alias("label")).localCheckpoint()
    first = near_duplicates.first_tiles(gathered, tile_rows).collect()
    assert sum(len(r.tiles) for r in first) < 2 * size
    # All but the last few documents turned out to be connected.
    rest = near_duplicates.remaining_tiles(gathered, gathered.where(F.col("id") < size - loose), tile_rows).collect()
    assert sum(len(r.tiles) for r in rest) < 2 * size
    tiles = {r.id: set(r.tiles) for r in rest}
    assert all(tiles[a] & tiles[b] for a in range(size - loose, size) for b in range(size))
    assert near_duplicates.remaining_tiles(gathered, gathered, tile_rows).isEmpty()


def test_catalog(spark, medium_dir):
    texts = dict(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect())
    got = near_duplicates.document_groups(spark, medium_dir).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, 4)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0
