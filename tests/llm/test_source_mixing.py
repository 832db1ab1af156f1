"""Budgets against a plain division among siblings, and the documents that fill them."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from shopstar.llm import queries, source_mixing

WEIGHTS = {"level_0": {"a": 3.0, "none": 0.0}, "level_1": {"x": 2.0, "off": 0.0}, "level_2": {}}


def _divide(budget: float, rooms: dict[str, float], weights: dict[str, float]) -> dict[str, float]:
    """Fill whoever has less room than its share, then divide the rest among the others."""
    given: dict[str, float] = {}
    while True:
        left = {k: weights.get(k, 1.0) for k in rooms if k not in given and weights.get(k, 1.0) > 0}
        rest = budget - sum(given.values())
        full = [k for k, w in left.items() if rooms[k] <= rest * w / sum(left.values())]
        if not full:
            return given | {k: rest * w / sum(left.values()) for k, w in left.items()}
        given |= {k: rooms[k] for k in full}


def _plain(leaves: dict[tuple[str, ...], float], budget: float, depth: int = 0) -> dict[tuple[str, ...], float]:
    if depth == 3:
        return {path: budget for path in leaves}
    families = defaultdict(dict)
    for path, room in leaves.items():
        families[path[depth]][path] = room
    shares = _divide(budget, {k: sum(f.values()) for k, f in families.items()}, WEIGHTS[f"level_{depth}"])
    out = {}
    for k, share in shares.items():
        out |= _plain(families[k], share, depth + 1)
    return out


def test_budgets_match_a_plain_division(spark):
    rng = random.Random(8)
    for budget in (10, 3_000, 12_000, 10**9):
        leaves = {(a, b, c): rng.choice([1, 50, 900]) for a in ("a", "b", "none") for b in ("x", "y", "off") for c in "pqrs" if rng.random() < 0.8}
        table = spark.createDataFrame([(*k, n) for k, n in leaves.items()], "level_0 string, level_1 string, level_2 string, tokens long")
        found = source_mixing.leaf_budgets(table, ["level_0", "level_1", "level_2"], WEIGHTS, budget, 3).collect()
        want = _plain({k: 3 * n for k, n in leaves.items() if k[0] != "none" and k[1] != "off"}, budget)
        got = {tuple(r[:3]): r.budget for r in found}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-6 * max(1, want[k]) for k in want), budget


def test_documents_fill_their_budgets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["big", "big", "big", "small", None]), rng.randrange(1, 40), "kept") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, "big", 0, "kept")], "doc_id long, source string, n long, epochs string")
    levels = {"source": F.col("source")}
    mixed = source_mixing.mix_sources(docs, levels, {"source": {"big": 1.0, "small": 4.0}}, tokens=F.col("n"), budget=24_000, max_epochs=2)
    taken = mixed.collect()
    assert mixed.columns == ["doc_id", "source", "n", "n_tokens", "epochs"]
    given, there = defaultdict(int), defaultdict(int)
    for _, source, n, _ in rows:
        there[source] += n
    for r in taken:
        given[r.source] += r.n_tokens * r.epochs
    want = _divide(24_000, {k: 2 * n for k, n in there.items()}, {"small": 4.0})
    assert all(0 <= given[k] - want[k] < 40 or given[k] == 2 * there[k] for k in want)
    assert len({r.doc_id for r in taken}) == len(taken)
    again = source_mixing.mix_sources(docs.repartition(7), levels, {"source": {"big": 1.0, "small": 4.0}}, tokens=F.col("n"), budget=24_000, max_epochs=2)
    assert {(r.doc_id, r.epochs) for r in again.collect()} == {(r.doc_id, r.epochs) for r in taken}


def test_empty_and_textless_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "two words")], "doc_id long, text string")
    assert [r.n_tokens for r in source_mixing.mix_sources(docs, {"all": F.lit("x")}, {}).collect()] == [2]
    assert source_mixing.mix_sources(docs.limit(0), {"all": F.lit("x")}, {}).collect() == []


def test_the_job_goes_on_from_counts_and_not_from_texts(spark, sf0001):
    mixture = queries.mix_training_sources(spark, sf0001)
    assert "FileScan" not in mixture._jdf.queryExecution().toString()
    assert mixture.count() > 0
