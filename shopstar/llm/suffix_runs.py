"""Sorted runs of byte strings: front coding, and merging many runs with loser trees.

A run is a sorted matrix of equally long strings. Front coding keeps of each
string only what follows the prefix it shares with the one before. Runs are
merged by loser trees that remember how much every waiting string shares with
the last one taken: of two strings the one that shares more comes first, and
only if they share the same are they read, from there on. Many trees, each over
a slice of the alphabet, take their next strings in the same numpy step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Strings that one loser tree puts in order; as many as there are runs, if these are more.
STRINGS_PER_TREE = 100


def shared_prefixes(strings: np.ndarray) -> np.ndarray:
    """Bytes that each string of a sorted run shares with the one before; 0 for the first."""
    out = np.zeros(len(strings), np.uint8)
    if len(strings) > 1:
        differ = strings[1:] != strings[:-1]
        out[1:] = np.where(differ.any(1), differ.argmax(1), strings.shape[1])
    return out


def front_code(strings: np.ndarray, shared: np.ndarray) -> bytes:
    """What a run holds besides ``shared``, compressed."""
    rest = strings[np.arange(strings.shape[1]) >= shared[:, None]]
    return pa.compress(rest.tobytes(), codec="zstd", asbytes=True)


def front_decode(rest: bytes, shared: np.ndarray, width: int) -> np.ndarray:
    """The strings of a run."""
    own = np.arange(width) >= shared[:, None]
    out = np.zeros(own.shape, np.uint8)
    out[own] = np.frombuffer(pa.decompress(rest, int(own.sum()), codec="zstd"), np.uint8)
    rows = np.arange(len(shared))
    for k in range(width):  # a byte that is left out is that of the last string which has it
        out[:, k] = out[np.maximum.accumulate(np.where(own[:, k], rows, 0)), k]
    return out


class _LoserTrees:
    """One tree for each row of ``at``, the places of its runs' first strings; all trees take a string at a time.

    ``words`` holds the strings as big-endian numbers, so what two strings share is counted in whole words.
    """

    def __init__(self, words: np.ndarray, shared: np.ndarray, at: np.ndarray, ends: np.ndarray):
        self.words, self.shared, self.at, self.ends = words, shared, at, ends
        n, runs = at.shape
        self.leaves = 1 << max(0, runs - 1).bit_length()
        self.loser = np.full((n, self.leaves), -1)  # a string's place, at the node where it lost
        self.known = np.full((n, self.leaves), -1)  # words it shares with the string that won there; -1 after a run's end
        self.run = np.zeros((n, self.leaves), np.int64)
        best = np.full((n, self.leaves), -1)
        best[:, :runs] = np.where(at < ends, at, -1)
        know = np.where(best >= 0, 0, -1)
        run = np.broadcast_to(np.arange(self.leaves), best.shape)
        while best.shape[1] > 1:
            node = slice(best.shape[1] // 2, best.shape[1])
            left, right = (best[:, 0::2], know[:, 0::2], run[:, 0::2]), (best[:, 1::2], know[:, 1::2], run[:, 1::2])
            first, common = self._first(*(x.ravel() for x in (left[0], left[1], right[0], right[1])))
            first, common = first.reshape(left[0].shape), common.reshape(left[0].shape)
            self.loser[:, node], self.run[:, node] = np.where(first, right[0], left[0]), np.where(first, right[2], left[2])
            self.known[:, node] = np.where(self.loser[:, node] >= 0, common, -1)
            best, know, run = (np.where(first, a, b) for a, b in zip(left, right, strict=True))
        self.top, self.top_run, self.top_known = best[:, 0], run[:, 0].copy(), know[:, 0]

    def _first(self, a: np.ndarray, know_a: np.ndarray, b: np.ndarray, know_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each ``a`` comes before its ``b``, and the words that the two share."""
        first, common = know_a > know_b, np.minimum(know_a, know_b)
        open_ = np.flatnonzero((know_a == know_b) & (know_a >= 0))
        first[know_a == know_b] = True
        while len(open_):
            open_ = open_[common[open_] < self.words.shape[1]]
            x, y = self.words[a[open_], common[open_]], self.words[b[open_], common[open_]]
            first[open_[x > y]] = False
            open_ = open_[x == y]
            common[open_] += 1
        return first, common

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The next string of every tree that has one left: trees and places."""
        trees = np.flatnonzero(self.top >= 0)
        taken, run = self.top[trees], self.top_run[trees]
        after = taken + 1
        more = after < self.ends[trees, run]
        now, know = np.where(more, after, -1), np.where(more, self.shared[np.minimum(after, len(self.shared) - 1)], -1)
        node = (run + self.leaves) >> 1
        while node[:1].any():  # all paths up to the root are equally long
            other, other_know, other_run = self.loser[trees, node], self.known[trees, node], self.run[trees, node]
            first, common = self._first(now, know, other, other_know)
            self.loser[trees, node], self.run[trees, node] = np.where(first, other, now), np.where(first, other_run, run)
            self.known[trees, node] = np.where(self.loser[trees, node] >= 0, common, -1)
            now, know, run = np.where(first, now, other), np.where(first, know, other_know), np.where(first, run, other_run)
            node >>= 1
        self.top[trees], self.top_known[trees], self.top_run[trees] = now, know, run
        return trees, taken


def merge_runs(runs: list[np.ndarray], shared: list[np.ndarray]) -> np.ndarray:
    """The order that sorts the strings of all sorted ``runs``, as places in their concatenation.

    ``shared`` has what each string shares with the one before in its run.
    """
    strings, known = np.concatenate(runs), np.concatenate(shared).astype(np.int64)
    if len(runs) == 1 or not len(strings):
        return np.arange(len(strings))
    begin = np.r_[0, np.cumsum([len(r) for r in runs])]
    # Strings that repeat within a run follow the first of them.
    heads = np.flatnonzero(known < strings.shape[1])
    sizes, begin = np.diff(heads, append=len(strings)), np.searchsorted(heads, begin)
    strings, known = strings[heads], known[heads]
    words = np.pad(strings, [(0, 0), (0, -strings.shape[1] % 8)]).view(">u8").astype(np.uint64)
    # Equal strings stay in one tree.
    plain, per_tree = strings.view(f"S{strings.shape[1]}").ravel(), max(STRINGS_PER_TREE, len(runs))
    cuts = np.unique(np.sort(plain[:: per_tree // 8])[8::8])
    bounds = np.stack([np.r_[a, a + np.searchsorted(plain[a:b], cuts), b] for a, b in zip(begin[:-1], begin[1:], strict=True)], 1)
    trees = _LoserTrees(words, known // 8, bounds[:-1], bounds[1:])
    place = np.r_[0, np.cumsum((bounds[1:] - bounds[:-1]).sum(1))[:-1]]
    order = np.empty(len(strings), np.int64)
    while (trees.top >= 0).any():
        own, taken = trees.take()
        order[place[own]] = taken
        place[own] += 1
    first, sizes = heads[order], sizes[order]
    return np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
