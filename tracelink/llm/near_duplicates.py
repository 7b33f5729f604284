"""Near-duplicate documents by a chosen-path set similarity join.

Every document is a set of word shingles.  Independent trees branch the documents by their minwise
shingles: documents of a node share the chosen ones so far, and a node that is still large branches
again.  Small nodes are compared exhaustively by short sketches; what no branch can part counts as
alike.  What looks alike is gathered, and links are confirmed on the full sets.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm import corpus
from tracelink.operators.components import component_labels
from tracelink.session import materialize, release

TREES, DEPTH = 16, 4
# Minwise shingles that a tree takes at its four levels; all 64 together sketch a document.
_rng = np.random.default_rng(20)
MULTIPLY = _rng.integers(0, 2**63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
ADD = _rng.integers(0, 2**63, TREES * DEPTH, np.uint64)
# Sketches of documents at the threshold agree less than this far below it once in 10,000 times.
MARGIN = 0.2
# About how many documents of a large group all others are compared with first.
REPRESENTATIVES = 8
# Of 64 bits each; 16 bytes a row with its number.
FILTER_WORDS = 2**20


class Shingles:
    """Turns texts into sorted sets of 64-bit shingle hashes, remembering word hashes."""

    def __init__(self, words: int, remember: int = corpus.REMEMBERED):
        self.width, self.remember = words, remember
        self.words, self.hashes = corpus.Numbered(), np.zeros(0, np.uint64)

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.words) > self.remember:
            self.words, self.hashes = corpus.Numbered(), self.hashes[:0]
        # On bytes, lower() changes A to Z only and split() cuts at ASCII white space only.
        own = [self.words.look_up((text or "").encode().lower().split()) for text in texts]
        fresh = self.words.take_fresh()
        self.hashes = np.concatenate([self.hashes, np.fromiter(map(xxhash.xxh3_64_intdigest, fresh), np.uint64)])
        return [self._shingles(self.hashes[numbers]) for numbers in own]

    def _shingles(self, words: np.ndarray) -> np.ndarray:
        runs = max(1, len(words) - self.width + 1) if len(words) else 0
        mixed = np.zeros(runs, np.uint64)
        for i in range(min(self.width, len(words))):
            mixed = (mixed ^ words[i:i + runs]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


@corpus.kept_by_worker
def remembered_shingles(words: int) -> Shingles:
    """The word hashes of this worker process, kept from task to task."""
    return Shingles(words)


def minwise(shingles: np.ndarray) -> np.ndarray:
    """For each of the hash functions, the smallest value over the set."""
    least = np.full(len(MULTIPLY), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), 2048):
        hashed = shingles[start:start + 2048, None] * MULTIPLY + ADD
        least = np.minimum(least, (hashed >> np.uint64(32)).min(0).astype(np.uint32))
    return least


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the whole set, its minwise shingles and its sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = remembered_shingles(words)
        for rows in corpus.slices(batches):
            sets = shingles.sets(rows.column("text").to_pylist())
            least = [minwise(s) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_shingles": [*map(len, sets)],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "minwise": [x.tobytes() for x in least],
                "sketch": [x.astype(np.uint8).tobytes() for x in least]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, minwise binary, sketch binary")


def tree_nodes(distinct: DataFrame, node_rows: int) -> DataFrame:
    """``node``, ``doc_id``, ``sketch`` and ``first``: the node of each tree where each document ends.

    A node with more than ``node_rows`` documents branches by the tree's next minwise shingle, down to
    the fourth level; documents of a larger node there agree in four random shingles.  ``first`` is the
    smallest ``doc_id`` of such a node, and null in all others.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    rows = distinct.select("doc_id", "minwise", "sketch", trees).withColumn(
        "minwise", F.substring("minwise", F.lit(1) + F.col("tree") * 4 * DEPTH, F.lit(4 * DEPTH)))
    finished = []
    for level in range(1, DEPTH + 1):
        rows = rows.withColumn("node", F.xxhash64("tree", F.substring("minwise", 1, 4 * level)))
        large = materialize(rows.groupBy("node").agg(F.count("*").alias("rows"), F.min("doc_id").alias("first"))
                            .where(F.col("rows") > node_rows).select(F.col("node").alias("large"), "first"))
        small = rows.join(large, F.col("node") == F.col("large"), "left_anti")
        finished.append(small.select("node", "doc_id", "sketch", F.lit(None).cast("long").alias("first")))
        if large.isEmpty():
            break
        # Only documents of large nodes go on, and they are written, so that no level repeats those before it.
        rows = materialize(rows.join(large, F.col("node") == F.col("large")).drop("large"))
        if level == DEPTH:
            finished.append(rows.select("node", "doc_id", "sketch", "first"))
        rows = rows.drop("first")
    return functools.reduce(DataFrame.unionByName, finished)


def likely_links(ids: np.ndarray, sketches: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs that connect everything in a node whose sketches agree in a share of ``least``."""
    links, group = [], np.arange(len(ids))
    for i in range(1, len(group)):
        alike = np.flatnonzero((sketches[:i] == sketches[i]).mean(1) >= least)
        if len(alike):
            joined, first = np.unique(group[alike], return_index=True)
            links += [(ids[i], ids[j]) for j in alike[first]]
            group[:i][np.isin(group[:i], joined)] = i
            group[i] = i
    return links


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], percent: int, connected: int = 0) -> list[tuple[int, int]]:
    """Pairs that connect exactly the sets whose resemblance reaches ``percent``, by counting what they share.

    The first ``connected`` sets are known to be connected and not compared with each other.
    """
    sizes = np.fromiter(map(len, sets), np.int64)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = np.flatnonzero(np.diff(values[order], prepend=~values[order[:1]]))
    lengths = np.diff(starts, append=len(values))
    number = np.empty(len(values), np.int64)
    number[order] = np.repeat(np.arange(len(starts)), lengths)
    links, group, ends = [], np.arange(len(sets)), np.cumsum(sizes)
    group[:connected] = 0
    for i in range(max(1, connected), len(sets)):
        own = number[ends[i] - sizes[i]:ends[i]]
        own = own[lengths[own] > 1]
        shared = np.bincount(corpus.take_runs(owner, starts[own], lengths[own]), minlength=len(sets))[:i]
        alike = np.flatnonzero(100 * shared >= percent * (sizes[:i] + sizes[i] - shared))
        if len(alike):
            joined, first = np.unique(group[alike], return_index=True)
            links += [(ids[i], ids[j]) for j in alike[first]]
            group[:i][np.isin(group[:i], joined)] = i
            group[i] = i
    return links


def _link_table(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})


def _by_group(rows: DataFrame, key: str, find) -> DataFrame:
    """Bring the rows of each key together and return the links that ``find`` sees in them."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in corpus.groups(batches, key):
            keys = table.column(key).to_numpy()
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            ends = np.append(starts[1:], len(keys))
            links = [pair for start, end in zip(starts, ends) if end - start > 1
                     for pair in find(table.slice(start, end - start))]
            yield _link_table(links)

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, node_rows: int = 1024,
                    tile_rows: int = 512) -> DataFrame:
    """Group documents that near-duplicate links connect.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group)
    and ``kept``, true for that document alone.  Words are lower-cased from A to Z and end at ASCII white space;
    a text with fewer than ``words`` is one shingle.  A text that is null or has no word is linked with nothing.
    Equal sets are joined first, so only one of any number of copies is compared.  ``doc_id`` must be unique.
    """
    signed = materialize(signatures(docs, words))
    equal = materialize(signed.where("digest is not null").groupBy("digest").agg(
        F.min_by(F.struct("doc_id", "minwise", "sketch"), "doc_id").alias("one")))
    distinct = equal.select("one.*")

    def compare_sketches(node: pa.Table) -> list[tuple[int, int]]:
        sketches = np.frombuffer(b"".join(node.column("sketch").to_pylist()), np.uint8)
        return likely_links(node.column("doc_id").to_numpy(), sketches.reshape(node.num_rows, -1),
                            percent / 100 - MARGIN)

    def compare_sets(tile: pa.Table) -> list[tuple[int, int]]:
        connected = tile.column("connected").to_numpy()
        order = np.argsort(~connected, kind="stable")
        sets = [np.frombuffer(s, np.uint64) for s in tile.column("shingles").to_pylist()]
        return confirmed_links(tile.column("doc_id").to_numpy()[order], [sets[i] for i in order], percent,
                               int(connected.sum()))

    def confirm(tiles: DataFrame) -> DataFrame:
        return materialize(_by_group(tile_shingles(docs, tiles, words), "tile", compare_sets).distinct())

    nodes = tree_nodes(distinct, node_rows)
    small = nodes.where("first is null").select("node", "doc_id", "sketch")
    tied = nodes.where("first != doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    likely = materialize(_by_group(small, "node", compare_sketches).unionByName(tied).distinct())
    gathered = materialize(component_labels(likely))
    links = confirm(first_tiles(gathered, tile_rows))
    labels = materialize(component_labels(links))
    apart = materialize(remaining_tiles(gathered, labels, tile_rows))
    if not apart.isEmpty():
        labels = joined_labels(labels, confirm(apart))
    classes = equal.select("digest", F.col("one.doc_id").alias("id")).join(labels, "id", "left").select(
        F.col("digest").alias("same"), F.coalesce("label", "id").alias("label"))
    found = materialize(signed.join(classes, F.col("digest") == F.col("same"), "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")))
    release(signed, equal, likely, gathered, links, apart)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def joined_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links: only the components that a link joins are searched again."""
    def label_of(end: str) -> DataFrame:
        return labels.select(F.col("id").alias(end), F.col("label").alias(f"label_{end}"))

    between = links.join(label_of("a"), "a", "left").join(label_of("b"), "b", "left").select(
        F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b")).where("a != b").distinct()
    joined = materialize(component_labels(materialize(between)))
    known = labels.join(joined.select(F.col("id").alias("old"), F.col("label").alias("new")), F.col("label") == F.col("old"),
                        "left").select("id", F.coalesce("new", "label").alias("label"))
    return known.unionByName(joined.join(labels, "id", "left_anti"))


def first_tiles(gathered: DataFrame, tile_rows: int) -> DataFrame:
    """``id``, ``tiles`` and ``connected``: where gathered documents are compared first.

    A group of more than ``tile_rows`` documents is cut into parts, each a tile.  A few
    representatives stand in every part of their group, and so connect what resembles them anywhere.
    """
    sizes = gathered.groupBy("label").agg(F.count("*").alias("rows"))
    parts = F.ceil(F.col("rows") / tile_rows)
    everywhere = F.pmod(F.xxhash64("label", "id"), "rows") < REPRESENTATIVES
    chosen = F.when(everywhere, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), parts)))
    return gathered.join(sizes, "label").select(
        "id", F.transform(chosen, lambda part: F.xxhash64("label", part)).alias("tiles"), F.lit(False).alias("connected"))


def remaining_tiles(gathered: DataFrame, labels: DataFrame, tile_rows: int) -> DataFrame:
    """Like :func:`first_tiles`, for pairs of large groups that no tile has held and no links connect.

    ``labels`` are the components confirmed so far.  Documents outside the largest component of their group
    meet each other and that component; its own documents, marked ``connected``, need not meet again.
    """
    large = gathered.groupBy("label").count().where(F.col("count") > tile_rows).select("label")
    members = gathered.join(large, "label").join(labels.select("id", F.col("label").alias("found")), "id", "left").select(
        "id", "label", F.coalesce("found", "id").alias("found"))
    main = (members.groupBy("label", "found").count().groupBy("label")
            .agg(F.max_by("found", F.struct("count", "found")).alias("main"), F.max("count").alias("rows"),
                 F.sum("count").alias("all"))
            .where("all > rows").select("label", "main", F.ceil(F.col("rows") / tile_rows).alias("main_parts"),
                                        F.ceil((F.col("all") - F.col("rows")) / tile_rows).alias("other_parts")))
    connected = F.col("found") == F.col("main")
    part = F.pmod(F.xxhash64("id"), F.when(connected, F.col("main_parts")).otherwise(F.col("other_parts")))

    def up_to(parts: str):
        return F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)

    with_main = F.when(connected, F.transform(up_to("other_parts"), lambda p: F.xxhash64("label", p, "part"))).otherwise(
        F.transform(up_to("main_parts"), lambda p: F.xxhash64("label", "part", p)))
    # Documents of one part meet beside the main component already.
    others = F.transform(F.filter(up_to("other_parts"), lambda p: ~connected & (p != F.col("part"))),
                         lambda p: F.xxhash64("label", F.least("part", p), F.greatest("part", p), F.lit("others")))
    return members.join(main, "label").withColumn("part", part).select(
        "id", F.concat(with_main, others).alias("tiles"), connected.alias("connected"))


def tile_shingles(docs: DataFrame, placed: DataFrame, words: int) -> DataFrame:
    """Full shingle sets of the placed documents, once for each of their tiles.

    Most documents have no place.  A table of ``FILTER_WORDS`` rows at most, whose bits tell which ids may have one, goes to
    every executor first, so the texts of the others are not shuffled.
    """
    placed = materialize(placed)

    def word_and_bit(doc_id: str):
        return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_WORDS)), F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(doc_id, F.lit("bit")), F.lit(64)).cast("int"))

    word, bit = word_and_bit("id")
    bits = materialize(placed.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")))
    word, bit = word_and_bit("doc_id")
    own = docs.select(F.col("doc_id").cast("long"), "text")
    likely = own.join(F.broadcast(bits), (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0)).select("doc_id", "text")
    chosen = likely.join(placed, F.col("doc_id") == F.col("id"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = remembered_shingles(words)
        for rows in corpus.slices(batches):
            sets = shingles.sets(rows.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "tiles": rows.column("tiles"), "connected": rows.column("connected"),
                "shingles": [s.tobytes() for s in sets]})

    return (chosen.select("doc_id", "text", "tiles", "connected")
            .mapInArrow(shingle, "doc_id long, tiles array<long>, connected boolean, shingles binary")
            .select("doc_id", "shingles", "connected", F.explode("tiles").alias("tile")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus on runs of four words."""
    return near_duplicates(corpus.documents(spark, folder), words=4)
