"""A minimal acyclic transducer from words to token ids.

Words that share an ending share its states, so the automaton stays small.
Every transition knows how many words sort before those that follow it; the
sum along a path is the word's number, which points to its ids.  The whole
lexicon is one block of bytes that tasks map into memory and read in place; only
the places of its transitions are kept beside it, to find them at once.
"""

from __future__ import annotations

import mmap
import struct
import tempfile


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """Compile words with their ids (word -> ids) into a lexicon."""
    states: dict[tuple, int] = {}
    made: list[tuple] = []  # of each state: (final, ((byte, target), ...))
    counts: list[int] = []  # words that can follow from it

    def close(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in states:
            states[key] = len(made)
            made.append(key)
            counts.append(node[0] + sum(counts[t] for _, t in node[1]))
        return states[key]

    words = sorted(entries)
    path: list[list] = [[False, []]]  # the open states of the last word
    last = b""

    def fold(depth: int) -> None:
        while len(path) > depth + 1:
            target = close(path.pop())
            path[-1][1].append((last[len(path) - 1], target))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        fold(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    fold(0)
    root = close(path[0])

    keys, targets, before = [], [], []
    for state, (final, moves) in enumerate(made):
        n = int(final)
        for byte, target in moves:
            keys.append(state << 8 | byte)
            targets.append(target)
            before.append(n)
            n += counts[target]
    ids, starts = [], [0]
    for word in words:
        ids += entries[word]
        starts.append(len(ids))
    finals = [int(f) for f, _ in made]
    parts = [[root, len(keys), len(finals), len(starts), len(ids)], keys, targets, before, finals, starts, ids]
    return b"".join(struct.pack(f"<{len(p)}I", *p) for p in parts)


class Lexicon:
    """Look up words in a compiled lexicon."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as f:
            f.write(compiled)
            f.flush()
            view = memoryview(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)).cast("I")
        self._root, *sizes = view[:5]
        moves, states, starts, ids = sizes
        at, parts = 5, []
        for size in (moves, moves, moves, states, starts, ids):
            parts.append(view[at:at + size])
            at += size
        keys, self._targets, self._before, self._final, self._starts, self._ids = parts
        self._moves = {key: at for at, key in enumerate(keys)}

    def get(self, word: bytes) -> list[int] | None:
        """The word's ids, or None if the lexicon lacks it."""
        state, number, move = self._root, 0, self._moves.get
        for byte in word:
            at = move(state << 8 | byte)
            if at is None:
                return None
            number += self._before[at]
            state = self._targets[at]
        return self._ids[self._starts[number]:self._starts[number + 1]].tolist() if self._final[state] else None
