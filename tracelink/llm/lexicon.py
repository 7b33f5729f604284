"""A word lexicon as a minimal acyclic transducer in one memory-mapped integer array.

Words share prefixes and suffixes: equal sub-automata are stored once.  Every
transition carries how many words sort before those behind it, so the sum
along a path numbers the word, and the number selects its output ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Compile words and their output ids; the result may be written to a file as it is."""
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    open_states: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(open_states) > depth:
            final, edges = open_states.pop()
            shape = (final, tuple(edges))
            number = known.setdefault(shape, len(states))
            if number == len(states):
                states.append(shape)
            if open_states:
                open_states[-1][1][-1] = (open_states[-1][1][-1][0], number)

    words = sorted(entries)
    last = b""
    for word in words:
        shared = next((i for i, (x, y) in enumerate(zip(last, word)) if x != y),
                      min(len(last), len(word)))
        close(shared + 1)
        for byte in word[shared:]:
            open_states[-1][1].append((byte, -1))
            open_states.append([False, []])
        open_states[-1][0] = True
        last = word
    close(0)

    below: list[int] = []
    keys, targets, skips = [], [], []
    for number, (final, edges) in enumerate(states):
        passed = int(final)
        for byte, target in edges:
            keys.append(number * 256 + byte)
            targets.append(target)
            skips.append(passed)
            passed += below[target]
        below.append(passed)
    keys.append(len(states) * 256)  # above every key that is looked up
    targets.append(0)
    skips.append(0)
    outputs = [entries[word] for word in words]
    starts = np.cumsum([0, *map(len, outputs)])
    parts = [keys, targets, skips, [final for final, _ in states], starts,
             [i for ids in outputs for i in ids]]
    return np.concatenate([np.asarray(x, np.int32) for x in ([len(x) for x in parts], *parts)])


class Lexicon:
    """Looks up words in a compiled lexicon without loading it."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int32, "r")
        ends = 6 + np.cumsum(data[:6])
        (self.keys, self.targets, self.skips, self.final, self.starts,
         self.ids) = (data[end - size:end] for end, size in zip(ends, data[:6]))

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """The number of each word, or -1; word n has the ids from starts[n] to starts[n + 1].

        All words advance one byte at a time together.
        """
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        state = np.full(len(words), len(self.final) - 1)
        number = np.zeros(len(words), np.int64)
        going = np.flatnonzero(sizes > 0)
        step = 0
        while len(going):
            key = state[going] * 256 + text[starts[going] + step]
            at = np.searchsorted(self.keys, key)
            hit = self.keys[at] == key
            state[going[~hit]] = -1
            going, at = going[hit], at[hit]
            state[going] = self.targets[at]
            number[going] += self.skips[at]
            step += 1
            going = going[sizes[going] > step]
        return np.where((state >= 0) & (self.final[state] == 1), number, -1)
