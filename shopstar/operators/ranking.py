"""Global rankings and consecutive keys computed across the cluster.

Rows are numbered by their place in the global order (see
:mod:`shopstar.operators.ordered`). Ranks of ties are found inside each partition;
where a group of ties goes on from one partition to the next, the table with one row
for each partition says where it began. So one value on all rows spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.ordered import in_order, parts_before


def global_ranks(
    df: DataFrame,
    value_col: str,
    id_col: str,
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Adds ``row_number``, ``rank`` and ``dense_rank`` over all rows.

    Rows are ordered by ``value_col`` (descending by default); ``row_number``
    breaks ties by ascending ``id_col``, while ``rank`` and ``dense_rank`` let
    ties share a rank (with and without gaps). NULL values rank last.
    """
    value = F.col(value_col)
    order = value.desc_nulls_last() if descending else value.asc_nulls_last()
    placed = in_order(df, [order, F.col(id_col).asc()], buckets)
    ties = Window.partitionBy("_part").orderBy(order)
    ranked = placed.select("*", F.rank().over(ties).alias("_rank"), F.dense_rank().over(ties).alias("_dense"))

    boxed = F.struct(value.alias("v"))
    parts = ranked.groupBy("_part").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_dense").alias("values"), F.max("_rank").alias("last_rank"),
        F.min_by(boxed, "_place").alias("first"), F.max_by(boxed, "_place").alias("last"),
    )
    by_part = Window.orderBy("_part")
    so_far = by_part.rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("rows_before", F.coalesce(F.sum("rows").over(parts_before()), F.lit(0)))
    parts = parts.withColumn("goes_on", F.coalesce(F.col("first").eqNullSafe(F.lag("last").over(by_part)), F.lit(False)))
    # Where the last group of ties began, unless it fills the partition and began before it.
    began = F.when(F.col("values") > 1, F.col("rows_before") + F.col("last_rank")).when(~F.col("goes_on"), F.col("rows_before") + 1)
    parts = parts.withColumn("began", F.last(began, ignorenulls=True).over(so_far))
    parts = F.broadcast(parts.select(
        "_part", "rows_before",
        F.when(F.col("goes_on"), F.lag("began").over(by_part)).otherwise(F.col("rows_before") + 1).alias("first_rank"),
        (F.coalesce(F.sum("values").over(parts_before()), F.lit(0)) - F.sum(F.col("goes_on").cast("int")).over(so_far)).alias("values_before"),
    ))
    return ranked.join(parts, "_part").select(
        *df.columns,
        (F.col("rows_before") + F.col("_place") + 1).cast("bigint").alias("row_number"),
        F.when(F.col("_rank") == 1, F.col("first_rank")).otherwise(F.col("rows_before") + F.col("_rank")).cast("bigint").alias("rank"),
        (F.col("values_before") + F.col("_dense")).cast("bigint").alias("dense_rank"),
    )


def consecutive_keys(df: DataFrame, col: str, start: int = 1, key_name: str = "key",
                     buckets: int | None = None) -> DataFrame:
    """Numbers the distinct values of ``col`` start, start + 1, ... in ascending order.

    Gap-free and deterministic for the same set of values, so reruns give the
    same keys; computed in range buckets like :func:`global_ranks`.
    """
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = global_ranks(distinct, col, col, descending=False, buckets=buckets)
    return ranked.select((F.col("row_number") + (start - 1)).cast("bigint").alias(key_name), col)
