"""Reusable operators against brute-force answers on small hand-built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopstar.operators.hierarchy import walk_tree
from shopstar.operators.latest import latest_per_key
from shopstar.operators.ordered import latest_before
from shopstar.operators.ranking import consecutive_keys, global_ranks


def brute_ranks(rows):
    """rows: (id, value); value None ranks last. Returns id -> (row_number, rank, dense_rank)."""
    def key(r):
        return (r[1] is None, -(r[1] or 0))
    ordered = sorted(rows, key=lambda r: (key(r), r[0]))
    values = sorted({key(r) for r in rows})
    out = {}
    for i, r in enumerate(ordered, 1):
        rank = 1 + sum(1 for s in rows if key(s) < key(r))
        out[r[0]] = (i, rank, values.index(key(r)) + 1)
    return out


def test_global_ranks_match_brute_force_with_ties_and_nulls(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 5, 7, 7, 9, 9, 9, 12, 100, 1])) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, v int")
    got = {r["id"]: (r["row_number"], r["rank"], r["dense_rank"]) for r in global_ranks(df, "v", "id", buckets=5).collect()}
    assert got == brute_ranks(rows)


def test_consecutive_keys_are_gap_free_in_binary_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("a",), (None,), ("é",)], "name string")
    got = [tuple(r) for r in consecutive_keys(df, "name", start=10, key_name="k", buckets=3).orderBy("k").collect()]
    assert got == [(10, "B"), (11, "a"), (12, "b"), (13, "é")]


def test_walk_tree_skips_missing_parents_and_cycles(spark):
    # made-up category tree: two roots, siblings 2 and 10, a missing parent, a two-node cycle
    nodes = spark.createDataFrame(
        [(1, None), (5, None), (2, 1), (10, 1), (100, 10), (7, 99), (8, 9), (9, 8)], "category_id bigint, parent bigint"
    )
    got = sorted(tuple(r) for r in walk_tree(nodes, "category_id", "parent").collect())
    assert got == [(1, "1", 1), (2, "1>2", 2), (5, "5", 1), (10, "1>10", 2), (100, "1>10>100", 3)]


def test_walk_tree_reaches_any_depth(spark):
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 151)] + [(200, 202), (201, 200), (202, 201), (203, 200)]
    got = {r["category_id"]: r for r in walk_tree(spark.createDataFrame(chain, "category_id bigint, parent bigint"), "category_id", "parent").collect()}
    assert sorted(got) == list(range(1, 151))
    assert all(r["category_level"] == i and r["category_path"] == ">".join(map(str, range(1, i + 1))) for i, r in got.items())


def test_latest_per_key_is_idempotent_and_order_free(spark):
    rows = [(1, 3, "c"), (1, 5, "e"), (2, 1, "x"), (1, 5, "d"), (3, None, "n")]
    df = spark.createDataFrame(rows, "k bigint, t int, v string")
    once = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect())
    assert once == [(1, 5, "e"), (2, 1, "x"), (3, None, "n")]
    first, second = df.limit(2), df.subtract(df.limit(2))
    step = latest_per_key(latest_per_key(first, ["k"], ["t"]).unionByName(second), ["k"], ["t"])
    again = latest_per_key(step.unionByName(df), ["k"], ["t"])
    assert sorted(tuple(r) for r in again.collect()) == once


def test_one_value_on_all_rows_spreads_over_tasks(spark):
    df = spark.range(4000).select("id", F.when(F.col("id") < 3990, 5).otherwise(F.col("id")).alias("v"))
    ranked = global_ranks(df, "v", "id", buckets=6)
    assert ranked.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1500
    got = {r["id"]: (r["row_number"], r["rank"], r["dense_rank"]) for r in ranked.collect()}
    assert got == {i: (i + 11, 11, 11) if i < 3990 else (4000 - i, 4000 - i, 4000 - i) for i in range(4000)}


def test_latest_version_before_each_row(spark):
    rnd = random.Random(9)
    versions = sorted({(rnd.choice([1, 1, 1, 2, 3]), rnd.randrange(100)) for _ in range(150)})
    rows = [(i, rnd.choice([1, 1, 1, 1, 2, 4, None]), rnd.choice([None, *range(100)])) for i in range(3000)]
    found = latest_before(
        spark.createDataFrame(rows, "id long, k long, day int"), spark.createDataFrame([(*v, "x") for v in versions], "k long, since int, id string"), "k", "day", "since"
    ).collect()
    assert len(found) == 3000
    for r in found:
        own = [s for k, s in versions if k == r.k and r.day is not None and s <= r.day]
        assert (r.version.since if r.version else None) == max(own, default=None)
