"""Rows in one global order, spread over the cluster, and what each partition needs to know of those before it.

A window with an ORDER BY but no PARTITION BY runs in a single task. Here rows are
range-partitioned and sorted, work happens inside partitions, and a table with one
row for each partition carries counts, ranks or values from one to the next. Rows
that tie may lie in several partitions, so no key is too frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopstar.sources.lake import use_checkpoint_dir

#: ``monotonically_increasing_id`` holds the partition above these bits and the place in it below them.
_PLACE_BITS = 33


def parts_before() -> WindowSpec:
    """All partitions before one, over a table with one row for each."""
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def in_order(df: DataFrame, order: list[Column], buckets: int | None = None) -> DataFrame:
    """``df`` sorted over the cluster, with ``_part``, its partition, and ``_place``, the row's place in that from 0 on.

    The rows are stored once in the shared checkpoint folder, so every use of them
    sees the same places. The result is partitioned by ``_part``.
    """
    use_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(buckets, *order) if buckets else df.repartitionByRange(*order)
    placed = ranged.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    parts = (placed.agg(F.max(F.shiftright("_at", _PLACE_BITS))).first()[0] or 0) + 1
    placed = placed.select(*df.columns, F.shiftright("_at", _PLACE_BITS).cast("int").alias("_part"), F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1).alias("_place"))
    return placed.repartitionById(parts, "_part")


def latest_before(rows: DataFrame, versions: DataFrame, key: str, day: str, since: str, name: str = "version") -> DataFrame:
    """``rows`` with ``name``: of the versions of the same ``key``, the one with the latest ``since`` not after ``day``; NULL without one.

    Rows and versions are sorted into one sequence, and each row takes the last version
    before it. So rows never meet all versions of their key, and a key with many of
    both is spread over tasks. ``versions`` has one row for each ``key`` and ``since``.
    """
    version = F.struct(*[F.col(c) for c in versions.columns])
    row = F.struct(*[F.col(c) for c in rows.columns])
    both = versions.select(F.col(key).alias("key"), F.col(since).alias("day"), F.lit(0).alias("tie"), version.alias("version")).unionByName(
        rows.select(F.col(key).alias("key"), F.col(day).alias("day"), F.xxhash64(*rows.columns).bitwiseOR(1).alias("tie"), row.alias("row")), allowMissingColumns=True
    )
    is_row = F.col("row").isNotNull()
    placed = in_order(both, [F.col("key"), F.col("day"), is_row, F.col("tie")])
    last = F.struct("key", "version")
    seen = F.when(F.col("version").isNotNull(), last)
    ends = placed.groupBy("_part").agg(F.max_by(seen, F.when(F.col("version").isNotNull(), F.col("_place"))).alias("end"))
    carried = F.broadcast(ends.select("_part", F.last("end", ignorenulls=True).over(parts_before()).alias("carried")))
    here = F.last(seen, ignorenulls=True).over(Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    found = placed.withColumn("found", here).where(is_row).join(carried, "_part").withColumn("found", F.coalesce("found", "carried"))
    return found.select("row.*", F.when(F.col("found.key") == F.col("key"), F.col("found.version")).alias(name))
