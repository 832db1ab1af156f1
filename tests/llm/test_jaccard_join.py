"""The near-duplicate join against all pairs on small texts that the test builds."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from shopstar.llm import jaccard_join
from shopstar.llm.components import connected_components


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _plain(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of each document, by comparing all pairs."""
    sets = {i: _shingles(t) for i, t in rows}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(s), least[i]) for i, s in sets.items()}


def _texts(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    rows: list[tuple[int, str | None]] = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 30, 200, 600]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 3, len(base) // 40])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_components_match_all_pairs(spark):
    rows = _texts(3)
    n = len(rows)
    rows += [(n, None), (n + 1, ""), (n + 2, " \t\n"), (n + 3, "ONE two"), (n + 4, "one\u000btwo"), (n + 5, "two one"), (n + 6, "é à b"), (n + 7, "same " * 5000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n long").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_near_duplicates(docs).collect()}
    assert got == _plain(rows)


def test_rows_without_an_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(7, text), (7, text), (9, text), (None, text)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in jaccard_join.join_near_duplicates(docs).collect()), key=str)
    assert got == [(7, 7), (7, 7), (9, 7), (None, None)]
    assert jaccard_join.join_near_duplicates(docs.limit(0)).collect() == []


def test_a_gathering_split_into_blocks_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_GRAMS", 500)
    rows = _texts(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_near_duplicates(docs).collect()}
    assert got == _plain(rows)


def test_ngrams_whose_hashes_agree_in_half_their_bits_are_not_shared(spark):
    # Two texts of four n-grams, three of them shared: 60 percent, but 100 if the last ones counted as equal.
    ends = [f"d e f g x{i}" for i in range(300_000)]
    low = np.concatenate(list(jaccard_join.shingle_sets(pa.array(ends), 5))).astype(np.uint32)
    order = np.argsort(low, kind="stable")
    at = np.flatnonzero(low[order][1:] == low[order][:-1])
    assert len(at)
    rows = [(2 * k + side, f"a{k} b c {ends[order[i + side]]}") for k, i in enumerate(at.tolist()) for side in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r.component_id == r.doc_id for r in jaccard_join.join_near_duplicates(docs).collect())


def test_the_tree_rules_out_sets_of_equal_size_by_their_coordinates():
    rng = np.random.default_rng(1)
    # Twenty kinds of sets, all with 640 n-grams, of which each kind has most in coordinates of its own.
    kinds = [rng.permutation(np.r_[np.full(16, 30), np.full(32, 5), np.zeros(16, int)]) for _ in range(20)]
    points = np.array([kinds[i % 20] for i in range(3000)], np.int32)
    order = jaccard_join._by_coordinates(points)
    assert sorted(order.tolist()) == list(range(3000))
    tree = jaccard_join.PointTree(points[order], points[order].sum(1))
    assert len(tree.levels) > 3
    for pivot in (0, 1234, 2999):
        bound = np.minimum(tree.points, tree.points[pivot]).sum(1)
        assert tree.near(pivot, 75).tolist() == np.flatnonzero(175 * bound >= 150 * tree.n).tolist()
    corner = tree.levels[1][0]
    passed = np.minimum(corner, tree.points[0]).sum(1) * 175 >= 150 * tree.n[0]
    assert passed.mean() < 0.3


def test_the_tree_rules_out_unrelated_long_texts():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 2**63, 3000, np.uint64)) for _ in range(666)]
    sets.append(np.sort(np.r_[sets[5][:2800], sets[6][:100]]))
    points = jaccard_join.count_vectors(sets)
    order = jaccard_join._by_coordinates(points)
    tree = jaccard_join.PointTree(points[order], np.array([len(sets[i]) for i in order]))
    found = [set(order[tree.near(int(np.flatnonzero(order == pivot)[0]), 75)].tolist()) for pivot in range(60)]
    assert 666 in found[5] and sum(map(len, found)) < 60 * 6.66


def test_sets_that_share_only_a_phrase_are_not_compared(monkeypatch):
    rng = np.random.default_rng(4)
    phrase = rng.integers(0, 2**63, 20, np.uint64)
    sets = [np.unique(np.r_[phrase, rng.integers(0, 2**63, 180, np.uint64)]) for _ in range(60)]
    copy = np.unique(np.r_[sets[7][:190], rng.integers(0, 2**63, 10, np.uint64)])
    compared = []
    monkeypatch.setattr(jaccard_join, "count_vectors", lambda own, f=jaccard_join.count_vectors: compared.append(len(own)) or f(own))
    empty = np.zeros(0, np.uint64)
    assert {frozenset(x) for x in jaccard_join._links(np.arange(62), [*sets, copy, empty], 75)} == {frozenset((7, 60))}
    assert compared == [3]
    assert not list(jaccard_join._links(np.arange(60), sets, 75))
    assert compared == [3]


def test_sets_can_meet_by_as_many_hashes_as_an_exact_join_needs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "KEYS", 0)
    rows = _texts(8)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_near_duplicates(docs, exact=True).collect()}
    assert got == _plain(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100)}
    assert len(found) == 101
