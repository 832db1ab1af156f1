"""Joining near duplicates by the Jaccard similarity of their word n-grams.

Equal n-gram sets are joined first. Among the different ones, two sets that are
similar share one of their smallest hashes, so those hashes say which sets meet
in a task. There, sets are points: n-grams are hashed into groups, and a set's
coordinates are the numbers of its n-grams by group. The sum of coordinate
minima bounds the overlap of two sets, and with the upper corner of a node of
an R-tree, the overlap with all sets below it. The tree groups sets with similar
coordinates and is searched from the root. Sets that pass are verified.

Only links that connect two clusters are kept, so a group of a thousand near
copies yields a thousand links and not half a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.components import connected_components
from shopstar.llm.text import SPACED, chunks, lower_ascii, mix, span_hashes, utf8, word_spans
from shopstar.sources.lake import use_checkpoint_dir

#: Smallest hashes by which a set is found. Two sets of similarity 0.75 share none of them with a chance of 0.25 to this power.
KEYS = 16
#: N-grams of a set of middling size for each of its coordinates, and the fewest coordinates. With more n-grams to a
#: coordinate, unrelated sets look alike.
GRAMS_A_GROUP = 4
MIN_GROUPS = 64
#: Sets below a leaf of the tree, and nodes below each other node; powers of two.
LEAF = 8
FAN = 8
#: N-grams that meet in one task because of one shared hash; larger gatherings are split into pairs of blocks.
MAX_GRAMS = 2_000_000

_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD,
                    0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values of at least one. ``np.unique`` hashes them before it sorts, which takes several times as long."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams of ``words`` words (at most 8)."""
    every, at = utf8(texts)
    for i, j in chunks(at):
        data = lower_ascii(every[at[i] : at[j]])
        starts, ends, first = word_spans(data, at[i : j + 1] - at[i], SPACED)
        word = span_hashes(data, starts, ends)
        full = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for k in range(words):
            full += word[k : k + len(full)] * _PLACES[k]
        full = mix(full)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                yield _distinct(full[a : b - words + 1])
            elif b > a:
                yield mix((word[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield word[:0]


def _by_coordinates(points: np.ndarray) -> np.ndarray:
    """An order of the points in which those below a node are neighbours: halved where they differ most until leaves remain."""
    parts, out = [np.arange(len(points))], []
    while parts:
        rows = parts.pop()
        if len(rows) <= LEAF:
            out.append(rows)
            continue
        # The first half fills whole nodes, so every node but the last of its level is full.
        half = LEAF << (((len(rows) - 1) // LEAF).bit_length() - 1)
        own = points[rows]
        rows = rows[np.argpartition(own[:, np.ptp(own, axis=0).argmax()], half)]
        parts += [rows[half:], rows[:half]]
    return np.concatenate(out)


class PointTree:
    """An R-tree over points in the order of ``_by_coordinates``: upper corner and smallest set of each node, by level from the leaves up."""

    def __init__(self, points: np.ndarray, n: np.ndarray):
        self.points, self.n = points, n
        self.levels, width = [(points, n)], LEAF
        while len(self.levels[-1][1]) > 1:
            corner, smallest = self.levels[-1]
            first = np.arange(0, len(smallest), width)
            self.levels.append((np.maximum.reduceat(corner, first), np.minimum.reduceat(smallest, first)))
            width = FAN

    def near(self, pivot: int, percent: int) -> np.ndarray:
        """Rows of the sets that may share ``percent`` in 100 of their union with that of ``pivot``."""
        rows = np.zeros(1, np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            corner, smallest = self.levels[k]
            need = percent * (self.n[pivot] + smallest[rows]) / (100 + percent)
            rows = rows[np.minimum(corner[rows], self.points[pivot]).sum(1) >= need]
            if k:
                width = FAN if k > 1 else LEAF
                rows = (rows[:, None] * width + np.arange(width)).ravel()
                rows = rows[rows < len(self.levels[k - 1][1])]
        return rows


def count_vectors(sets: list[np.ndarray]) -> np.ndarray:
    """A point for each set: its numbers of n-grams by group. There are more groups for larger sets."""
    mean = sum(map(len, sets)) // len(sets)
    groups = max(MIN_GROUPS, 1 << (mean // GRAMS_A_GROUP).bit_length())
    return np.array([np.bincount((s % np.uint64(groups)).astype(np.int64), minlength=groups) for s in sets], np.int32)


def _links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between the given sets that join all sets which similar pairs connect."""
    n = np.array([len(s) for s in sets])
    begin = np.r_[0, np.cumsum(n)]
    gram = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    # A set that shares too few of its n-grams with all others together is similar to none of them.
    shared = np.r_[0, np.cumsum(np.bincount(gram)[gram] > 1)][begin]
    kept = np.flatnonzero(100 * np.diff(shared) >= percent * n)
    if len(kept) < 2:
        return
    points = count_vectors([sets[i] for i in kept])
    order = _by_coordinates(points)
    points, kept = points[order], kept[order]
    gram = np.concatenate([gram[begin[i] : begin[i + 1]] for i in kept])
    ids, n = ids[kept], n[kept]
    begin = np.r_[0, np.cumsum(n)]
    tree = PointTree(points, n)
    cluster = np.arange(len(n))
    size = np.ones(len(n), np.int64)
    marked = np.zeros(int(gram.max()) + 1, bool)
    # A pair is settled once one of the two has been compared with all others, so the largest cluster needs no turn.
    waiting = np.ones(len(n), bool)
    pivot = int(np.minimum(points, points.mean(0)).sum(1).argmax()) if len(n) > 2 else 0
    while True:
        waiting[pivot] = False
        rows = tree.near(pivot, percent)
        rows = rows[cluster[rows] != cluster[pivot]]
        if len(rows):
            marked[gram[begin[pivot] : begin[pivot + 1]]] = True
            spans = n[rows]
            at = np.repeat(begin[rows] - np.r_[0, np.cumsum(spans)[:-1]], spans) + np.arange(spans.sum())
            shared = np.add.reduceat(marked[gram[at]].astype(np.int64), np.r_[0, np.cumsum(spans)[:-1]])
            marked[gram[begin[pivot] : begin[pivot + 1]]] = False
            for other in rows[100 * shared >= percent * (n[pivot] + spans - shared)].tolist():
                a, b = int(cluster[pivot]), int(cluster[other])
                if a != b:
                    yield int(ids[pivot]), int(ids[other])
                    cluster[cluster == b] = a
                    size[a] += size[b]
                    size[b] = 0
        left = np.flatnonzero(waiting & (cluster != size.argmax()))
        if not len(left):
            return
        pivot = int(left[0])


def _linked_sets(percent: int):
    """Over rows sorted by ``key`` and ``pair``: the links of each gathering."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[int, np.ndarray]] = []
        now, out = None, []

        def settle() -> None:
            if len(kept) > 1:
                out.extend(_links(np.array([i for i, _ in kept]), [s for _, s in kept], percent))

        for batch in batches:
            key, pair, ids, sets = (batch.column(c) for c in range(4))
            for row in zip(key.to_pylist(), pair.to_pylist(), ids.to_pylist(), sets, strict=True):
                if row[:2] != now:
                    settle()
                    now, kept = row[:2], []
                kept.append((row[2], np.frombuffer(row[3].as_buffer(), np.uint64).copy()))
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])
                out.clear()
        settle()
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def join_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5, percent: int = 75, exact: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    A document's set holds the distinct n-grams of its whole text: ``words``
    white-space separated words each, A-Z in lower case; a shorter text is one
    n-gram. Two documents are linked if their sets share at least ``percent`` in
    100 of their union (75 or more: the shared hashes are chosen for that).
    ``component_id`` is the smallest id reachable by links, itself included.
    Null, empty and blank texts have no n-grams and no links. Rows without an id
    are returned unlinked, with a null component; ids are whole numbers, and rows
    that repeat an id are linked as one document.

    Sets meet by ``KEYS`` of their hashes, which misses a similar pair of large sets
    with a chance of 0.25 to that power. With ``exact`` they meet by the smallest quarter of
    their hashes and one more, of which similar sets always share one; that moves
    several times as much data.
    """
    if percent < 75:
        raise ValueError("below 75 percent the shared hashes would miss links")
    spark = docs.sparkSession
    use_checkpoint_dir(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))

    @F.arrow_udf("struct<n:long,sign:long,keys:array<long>>")
    def profile(texts: pa.Array) -> pa.Array:
        n, sign, keys = [], [], []
        for s in shingle_sets(texts, words):
            n.append(len(s))
            sign.append(int(mix(s + np.uint64(1)).sum().view(np.int64)) if len(s) else 0)
            keys.append(s[: len(s) // 4 + 1 if exact else KEYS].view(np.int64))
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(sign, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["n", "sign", "keys"])

    @F.arrow_udf("binary")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array((s.tobytes() for s in shingle_sets(texts, words)), pa.binary())

    profiles = docs.select("id", profile("text").alias("p")).select("id", "p.*").checkpoint()
    sets = profiles.where("n > 0 and id is not null").groupBy("n", "sign").agg(F.min("id").alias("first"), F.any_value("keys").alias("keys"))
    found = sets.select("first", "n", F.explode("keys").alias("key"))
    # Hashes that bring the same documents together are needed once.
    who = F.xxhash64("first")
    shared = found.groupBy("key").agg(F.count("*").alias("c"), F.bit_xor(who).alias("x"), F.min(who).alias("m"), F.sum("n").alias("grams")).where("c > 1")
    shared = shared.groupBy("c", "x", "m", "grams").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("grams") / MAX_GRAMS).cast("int")
    own = F.pmod(who, "blocks").cast("int")
    # A set in block i of a large gathering takes part in the pairs (0, i) to (i, last).
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own))
    meetings = found.join(shared.select("key", blocks.alias("blocks")), "key").select("first", F.struct("key", pairs.alias("pairs")).alias("at"))
    meetings = meetings.groupBy("first").agg(F.collect_list("at").alias("at"))
    rows = (
        docs.join(meetings, F.col("id") == F.col("first")).select("id", "at", grams("text").alias("grams"))
        .select("id", "grams", F.explode("at").alias("at")).select("id", "grams", "at.key", F.explode("at.pairs").alias("pair"))
    )
    links = (
        rows.select("key", "pair", "id", "grams").repartition("key", "pair").sortWithinPartitions("key", "pair", "id")
        .mapInArrow(_linked_sets(percent), "a long, b long")
    )
    clusters = connected_components(links)
    classes = sets.select("n", "sign", "first").join(clusters, F.col("first") == F.col("node"), "left")
    classes = classes.select("n", "sign", F.coalesce("component", "first").alias("component_id"))
    out = profiles.select("id", "n", "sign").join(classes, ["n", "sign"], "left")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), own.alias("component_id"))
