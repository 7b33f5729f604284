"""The trie of openings: range minima, intervals cut into parts, and odd conversations."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from tracelink.llm import prefix_trie as P


def test_extents_by_range_minimum():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 17, 64):
        shared = np.concatenate([[-1], rng.integers(0, 4, size - 1)])
        at, depth = (x.ravel() for x in np.meshgrid(np.arange(size), np.arange(5)))
        left, right = P.RangeMinimum(shared).extents(at, depth)
        for i, d, found in zip(at.tolist(), depth.tolist(), zip(left.tolist(), right.tolist())):
            first, last = i, i
            while first > 0 and shared[first] >= d:
                first -= 1
            while last + 1 < size and shared[last + 1] >= d:
                last += 1
            assert found == (first, last)
        table = P.RangeMinimum(shared)
        assert table.between(left, right).tolist() == [shared[a:b + 1].min() for a, b in zip(left, right)]


def plain_trie(conversations):
    """Every opening with its members, children, leaves and savings, by looking at all of them."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        yield (own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), len(leaves), saved,
               digest)


def rows_of(trie):
    return sorted((tuple(r) for r in trie.collect()), key=repr)


def test_trie_equals_plain_search(spark):
    # Made-up turns, few enough that many conversations share openings.
    rng = random.Random(3)
    turns = [("user", "a b"), ("user", "a  b c"), ("assistant", "a b"), ("", "")]
    conversations = {i * 7: [rng.choice(turns) for _ in range(rng.choice([1, 2, 3, 5]))] for i in range(300)}
    conversations |= {5000 + i: [turns[0]] * 4 for i in range(200)}
    rows = [(c, i, *turn) for c, own in conversations.items() for i, turn in enumerate(own)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert rows_of(P.conversation_trie(table)) == sorted(plain_trie(conversations), key=repr)


def test_odd_conversations(spark):
    table = spark.createDataFrame(
        [(1, None, None, None, "x"), (1, 3, "user", "é " * 50_000, "x"), (2, 1, "", "", "y"), (2, 1, "", "", "y"),
         (3, 9, "u", "ser", None), (4, 9, "us", "er", None)],
        "conv_id long, turn long, role string, text string, path string")
    known = spark.createDataFrame([(0,), (1,), (9,), (9,)], "conv_id long")
    expected = {0: [], 9: [], 1: [("", ""), ("user", "é " * 50_000)], 2: [("", "")] * 2, 3: [("u", "ser")], 4: [("us", "er")]}
    assert rows_of(P.conversation_trie(table, known)) == sorted(plain_trie(expected), key=repr)
    assert P.conversation_trie(table.limit(0)).count() == 0
    assert [r.n_convs for r in P.conversation_trie(table.limit(0), known).collect()] == [3]
