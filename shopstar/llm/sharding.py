"""Cutting a table into contiguous shards of nearly equal size.

The rows are put in order over the cluster. One total for each partition and the
sums of the totals before it tell where in the whole every row lies, and cutting
the whole at equal distances gives the shards. So a shard may span partitions
and a partition shards, and no task sees more than one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.sources.lake import use_checkpoint_dir

#: ``monotonically_increasing_id`` holds the partition above these bits and the place in it below them.
_PLACE_BITS = 33


def assign_shards(rows: DataFrame, order_by: Sequence[str], size: Column, shards: int) -> DataFrame:
    """``rows`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, the place in the shard from 0 on.

    Shards follow each other in the order of ``order_by``, nulls first, and each is as
    large as the others up to one row at either end. A null ``size`` counts as 0; rows
    that tie may change places. Large columns are better left out of ``rows`` and
    joined later, as every row is moved. Columns ``shard`` and ``slot`` of ``rows``
    are replaced. An empty table gives an empty one.
    """
    use_checkpoint_dir(rows.sparkSession)
    # The row travels as one value, so its columns may have any names. A random number spreads rows that repeat.
    keys = [F.col(c).alias(f"key_{k}") for k, c in enumerate(order_by)] + [F.rand(11).alias("tie")]
    row = F.struct(*[F.col(c) for c in rows.columns if c not in ("shard", "slot")] or [F.lit(None).alias("none")]).alias("row")
    names = [f"key_{k}" for k in range(len(order_by))] + ["tie"]
    sized = rows.select(row, F.coalesce(size.cast("long"), F.lit(0)).alias("size"), *keys)
    at = F.monotonically_increasing_id()
    placed = sized.repartitionByRange(*names).sortWithinPartitions(*names).select("row", "size", at.alias("at")).checkpoint()
    placed = placed.withColumn("part", F.shiftright("at", _PLACE_BITS).cast("int"))

    # One row for each partition.
    totals = placed.groupBy("part").agg(F.sum("size").alias("sizes"), F.count("*").alias("n")).checkpoint()
    parts, whole = totals.agg(F.max("part") + 1, F.sum("sizes")).first()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "part", F.coalesce(F.sum("sizes").over(earlier), F.lit(0)).alias("size_before"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before")
    )
    inner = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("size_before") + F.coalesce(F.sum("size").over(inner), F.lit(0))
    place = F.col("rows_before") + F.col("at").bitwiseAND((1 << _PLACE_BITS) - 1)
    # A row belongs to the shard in which its middle lies.
    cut = F.floor((start + F.col("size") / 2) * shards / max(whole or 0, 1))
    cut_rows = placed.repartitionById(parts or 1, "part").join(F.broadcast(before), "part").select(
        "row", F.least(cut, F.lit(shards - 1)).cast("int").alias("shard"), place.alias("place")
    ).checkpoint()
    first = cut_rows.groupBy("shard").agg(F.min("place").alias("first"))
    return cut_rows.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` as Parquet, one folder for each shard; its files hold its rows in order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
