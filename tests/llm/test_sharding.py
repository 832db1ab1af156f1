"""Shards against running sums over the sorted rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopstar.llm import sharding


def _expected(rows: list[tuple], shards: int) -> dict[int, int]:
    total, at, out = sum(s for _, s in rows), 0, {}
    for key, size in sorted(rows):
        out[key] = min(shards - 1, int((at + size / 2) * shards / total))
        at += size
    return out


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_are_cut_at_equal_sums_of_sizes(spark, shards):
    rng = random.Random(shards)
    rows = [(k, rng.choice([16, 20, 500, 3000])) for k in rng.sample(range(10**6), 2000)]
    docs = spark.createDataFrame(rows, "id long, bytes long").repartition(5)
    found = sharding.assign_shards(docs, ["id"], F.col("bytes"), shards).collect()
    assert {r.id: r.shard for r in found} == _expected(rows, shards)
    sizes = [sum(r.bytes for r in found if r.shard == k) for k in range(shards)]
    assert max(sizes) - min(sizes) <= 2 * 3000
    for k in range(shards):
        own = sorted((r.slot, r.id) for r in found if r.shard == k)
        assert [s for s, _ in own] == list(range(len(own)))
        assert [i for _, i in own] == sorted(i for _, i in own)


def test_one_repeated_row_fills_all_shards(spark):
    docs = spark.range(900).select(F.lit(5).alias("id"), F.lit("x").alias("shard"), F.lit(10).alias("size"), F.lit(1).alias("part"))
    found = sharding.assign_shards(docs.repartition(4), ["id"], F.col("size"), 9)
    assert found.columns == ["id", "size", "part", "shard", "slot"]
    counts = {r.shard: (r.n, r.last) for r in found.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()}
    assert counts == {k: (100, 99) for k in range(9)}


def test_odd_rows_keep_a_place(spark):
    rows = [(None, None), (None, 5), (3, None), (1, 10**6), (2, 0)]
    docs = spark.createDataFrame(rows, "id long, size long")
    found = sharding.assign_shards(docs, ["id"], F.col("size"), 3).collect()
    assert sorted(((r.id, r.size) for r in found), key=str) == sorted(rows, key=str)
    assert all(0 <= r.shard < 3 for r in found) and len({(r.shard, r.slot) for r in found}) == 5
    nothing = sharding.assign_shards(docs.where("false"), ["id"], F.col("size"), 3)
    assert nothing.columns == ["id", "size", "shard", "slot"] and nothing.count() == 0
    unsized = sharding.assign_shards(docs, ["id"], F.lit(None), 3)
    assert sorted(r.slot for r in unsized.collect()) == [0, 1, 2, 3, 4]


def test_written_shards_hold_their_rows_in_order(spark, tmp_path):
    docs = spark.range(200).withColumn("text", F.repeat(F.lit("ab"), F.col("id").cast("int") % 9))
    sharding.write_shards(sharding.assign_shards(docs, ["id"], F.length("text"), 4), f"{tmp_path}/out")
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.count() == 200 and {r[0] for r in back.select("shard").distinct().collect()} == {0, 1, 2, 3}
    one = [r.slot for r in spark.read.parquet(f"{tmp_path}/out/shard=2").collect()]
    assert sorted(one) == list(range(len(one)))
