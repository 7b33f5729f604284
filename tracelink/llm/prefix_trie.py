"""The trie of conversation openings: which conversations begin alike, and what storing each opening once saves.

Conversations are sorted by their turns, so those with a common opening stand in a row.  How many turns each shares
with the one before it goes into a sparse table of range minima.  Every opening then finds, by binary search
to the left and to the right, how far the conversations that have it reach.  Spark sorts the conversations into
parts; an opening's members add up over the parts they reach into.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelink.llm import corpus
from tracelink.operators.skew import hot_keys, skew_join
from tracelink.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Bytes of the digest that stands for an opening; no turns at all are zeros.
DIGEST = 16
NO_TURNS = bytes(DIGEST)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` and ``words`` of every conversation.

    ``path`` holds one digest for each opening of the conversation, from its first turn alone to all turns;
    ``words`` the number of words in each.  Turns are ordered by ``turn``, null first, and equal ones by
    their contents.  A conversation's digests are held together: 40 bytes a turn, never its texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    ordered = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"),
                       F.regexp_count(text, F.lit(WORD)).alias("words"))
    found = turns.groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(ordered)).alias("turns"))
    if conversations is not None:
        found = conversations.select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "full")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in corpus.slices(batches):
            paths = []
            for digests in rows.column("digests").to_pylist():
                last, path = NO_TURNS, []
                for own in digests or ():
                    last = xxhash.xxh3_128_digest(last + own)
                    path.append(last)
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([rows.column("conv_id"), pa.array(paths, pa.binary()), rows.column("words")],
                                             ["conv_id", "path", "words"])

    return found.select("conv_id", F.col("turns.digest").alias("digests"),
                        F.coalesce("turns.words", F.array().cast("array<int>")).alias("words")).mapInArrow(
        chain, "conv_id long, path binary, words array<int>")


class RangeMinimum:
    """A sparse table: the minimum of every stretch whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << len(self.levels) - 1) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minima from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] + 1 - (1 << k)])
        return found

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far from each place the values behind it, and its own and those before it, stay at ``least``.

        The values say what neighbours share: value i is shared by i - 1 and i.
        """
        left, right = at.copy(), at.copy()
        for k in reversed(range(len(self.levels))):
            minima, step = self.levels[k], 1 << k
            start = right + 1
            right += step * ((start < len(minima)) & (minima[np.minimum(start, len(minima) - 1)] >= least))
            start = left + 1 - step
            left -= step * ((start > 0) & (minima[np.maximum(start, 0)] >= least))
        return left, right


def openings_of(ids: np.ndarray, paths: list[bytes], words: list[np.ndarray], sums: list[np.ndarray]) -> pa.RecordBatch:
    """Every opening among sorted conversations, with its members' number, smallest id and sums."""
    sizes = np.fromiter(map(len, paths), np.int64, len(paths)) // DIGEST
    starts = np.cumsum(sizes) - sizes
    digests = np.frombuffer(b"".join([*paths, NO_TURNS]), np.uint64).reshape(-1, 2)
    common = np.minimum(sizes[1:], sizes[:-1])
    every = np.arange(len(digests))
    same = (digests[corpus.take_runs(every, starts[1:], common)]
            == digests[corpus.take_runs(every, starts[:-1], common)]).all(1)
    # Turns shared with the conversation before; the first one brings even the opening without turns.
    shared = np.concatenate([[-1], np.bincount(np.repeat(np.arange(len(common)), common), same, len(common))]).astype(int)
    fresh = sizes - shared
    at = np.repeat(np.arange(len(ids)), fresh)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(fresh) - fresh, fresh) + shared[at] + 1
    left, right = RangeMinimum(shared).extents(at, depth)

    last = np.where(depth > 0, starts[at] + depth - 1, len(digests) - 1)
    above = np.where(depth > 1, last - 1, len(digests) - 1)
    per_turn = np.concatenate([*words, [0]]).astype(np.int64)
    upto = np.cumsum(per_turn) - per_turn
    running = [np.concatenate([[0], np.cumsum(values)]) for values in sums]
    return pa.RecordBatch.from_arrays(
        [_binary(digests[last]), _binary(digests[above]), pa.array(depth), pa.array(RangeMinimum(ids).between(left, right)),
         pa.array(right - left + 1), pa.array(per_turn[last]), pa.array(np.where(depth > 0, upto[last] - upto[starts[at]], 0)),
         *(pa.array(total[right + 1] - total[left]) for total in running)],
        ["node", "parent", "depth", "conv_id", "n_convs", "words", "before", *(f"sum{i}" for i in range(len(sums)))])


def _binary(digests: np.ndarray) -> pa.Array:
    ends = np.arange(len(digests) + 1, dtype=np.int32) * DIGEST
    return pa.Array.from_buffers(pa.binary(), len(digests), [None, pa.py_buffer(ends), pa.py_buffer(digests.tobytes())])


def openings(paths: DataFrame, *sums: str) -> DataFrame:
    """One row for each distinct opening of the conversations in ``paths``.

    ``node`` and ``parent`` are the digests of the opening and of the one a turn shorter, ``depth`` its turns,
    ``conv_id`` its smallest member, ``n_convs`` its members, ``words`` those of its last turn, ``before`` those of
    all turns before that; each of the columns ``sums`` is summed over the members.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in corpus.slices(batches, 4096):
            yield openings_of(rows.column("conv_id").to_numpy(), rows.column("path").to_pylist(),
                              [np.asarray(own, np.int64) for own in rows.column("words").to_pylist()],
                              [rows.column(c).to_numpy() for c in sums])

    summed = "".join(f", sum{i} long" for i in range(len(sums)))
    parts = (paths.select("conv_id", "path", "words", *sums).repartitionByRange("path", "conv_id")
             .sortWithinPartitions("path", "conv_id").mapInArrow(
        search, "node binary, parent binary, depth long, conv_id long, n_convs long, words long, before long" + summed))
    return parts.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.min("words").alias("words"), F.min("before").alias("before"),
        *(F.sum(f"sum{i}").alias(name) for i, name in enumerate(sums)))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all openings: one row for each distinct sequence of first turns (role and text).

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as empty, other columns are
    not read.  A conversation without turns is known only if ``conversations`` lists its ``conv_id``; it
    belongs to the root, the opening without turns.  Repeated turns are turns of their own.  Without conversations
    there is no row.

    Columns: ``conv_id``, the smallest member, which names the opening together with ``depth``; ``parent_conv_id``
    (null for the root); ``n_convs``; ``n_children``; ``n_leaves``, the openings below it, itself included, that no
    conversation continues; ``saved_tokens``, the words not stored again from its last turn on, as its members
    share them; ``ends_sha256``, a digest of the members that end with it (see :func:`id_digests`).
    """
    paths = materialize(conversation_paths(turns, conversations))
    nodes = openings(paths)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("_parent")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, F.col("node") == F.col("_parent"), "left")
                        .withColumn("n_children", F.coalesce("n_children", F.lit(0))).drop("_parent"))

    # An opening is stored for its smallest member.  What smaller ids stored already, a conversation saves.
    stored = nodes.groupBy(F.col("conv_id").alias("_owner")).agg(
        F.min("before").alias("_before"), F.max((F.col("n_children") == 0).cast("long")).alias("_leaf"))
    everything = F.aggregate("words", F.lit(0).cast("long"), lambda total, n: total + n)
    credited = paths.join(stored, F.col("conv_id") == F.col("_owner"), "left").select(
        "conv_id", "path", "words", F.coalesce("_before", everything).alias("saved"),
        F.coalesce("_leaf", F.lit(0).cast("long")).alias("leaves"))
    below = openings(credited, "saved", "leaves").select(F.col("node").alias("_node"), "saved", "leaves")

    ends = id_digests(paths.select(_end_of("path").alias("_end"), "conv_id"), "_end")
    own = stored.select("_owner", F.col("_before").alias("_own"))
    full = (nodes.join(below, F.col("node") == F.col("_node"))
            .join(ends, F.col("node") == F.col("_end"), "left"))
    full = skew_join(full, own, "conv_id", "_owner", "inner", hot_keys(nodes, "conv_id"))
    # Members save nothing of the turns above the opening; its owner stored the opening itself.
    saved = F.col("saved") - F.col("_own") - (F.col("n_convs") - 1) * F.col("before")
    upper = nodes.select(F.col("node").alias("_upper"), F.col("conv_id").alias("_upper_id"))
    placed = skew_join(full, upper, "parent", "_upper", "inner", hot_keys(nodes, "parent"))
    return placed.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("_upper_id")).alias("parent_conv_id"), "n_convs",
        "n_children", F.col("leaves").alias("n_leaves"), saved.alias("saved_tokens"),
        F.coalesce("ids_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _end_of(path: str):
    return F.when(F.length(path) > 0, F.substring(path, -DIGEST, DIGEST)).otherwise(F.lit(NO_TURNS))


def id_digests(members: DataFrame, key: str) -> DataFrame:
    """``ids_sha256`` for each ``key``: the digest of its ``conv_id`` values, ascending and joined by commas.

    A digest needs its input in order.  So ids are sorted and joined piece by piece all over the cluster, and one
    task per key only reads the joined pieces, one after the other.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in corpus.slices(batches, 4096):
            keys = rows.column("key").to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
            ids = rows.column("conv_id").to_numpy()
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(keys[starts], pa.binary()), "first": ids[starts],
                "ids": [",".join(map(str, piece.tolist())) for piece in np.split(ids, starts[1:])]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if own == last:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((last, state.hexdigest()))
                last, state = own, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(last, state.hexdigest())])

    pieces = (members.select(F.col(key).alias("key"), "conv_id")
              .repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
              .mapInArrow(join, "key binary, first long, ids string"))
    return (pieces.repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(digest, "key binary, ids_sha256 string").withColumnRenamed("key", key))


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([key for key, _ in rows], pa.binary()),
                                       pa.array([found for _, found in rows], pa.string())], ["key", "ids_sha256"])
