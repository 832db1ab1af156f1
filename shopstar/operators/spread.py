"""Tasks of a bounded size for steps that hold their rows in memory.

Spark sizes the tasks after a shuffle by compressed bytes and by the number of
cores. Narrow, repetitive rows compress to a few bytes each, so one task may have
to sort and group many millions of them. Dealing rows out by their number keeps
the memory of a task the same, however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task sorts and groups at a time, in some tens of MB.
ROWS_PER_TASK = 500_000
#: Rows of a looked-up table that every task gets whole.
ROWS_FOR_ALL_TASKS = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``df`` out by ``keys`` so that a task gets about ``per_task`` of ``rows`` rows; what fits one task is left to Spark."""
    if rows <= per_task:
        return df
    return df.repartition(max(-(-rows // per_task), df.sparkSession.sparkContext.defaultParallelism), *keys)


def looked_up(parents: DataFrame, rows: int, per_task: int = ROWS_PER_TASK, for_all: int = ROWS_FOR_ALL_TASKS, size: int | None = None) -> DataFrame:
    """``parents`` for a join in which ``rows`` rows look them up without being sorted.

    Parents are sent to every task or, if there are more than ``for_all``, hashed in parts that the
    rows stream past. So a parent that many rows share takes no memory for them.
    ``size`` is the number of parents, if it is known.
    """
    if rows <= per_task:
        return parents
    size = parents.count() if size is None else size
    return F.broadcast(parents) if size <= for_all else parents.hint("shuffle_hash")


def look_up(
    df: DataFrame, parents: DataFrame, key: str, rows: int, row_id: str, how: str = "inner",
    per_task: int = ROWS_PER_TASK, for_all: int = ROWS_FOR_ALL_TASKS,
) -> DataFrame:
    """``df`` joined with ``parents`` on ``key``, for ``rows`` rows or fewer, in tasks that a common key doesn't fill.

    Parents too many for every task are hashed in parts. The rows of a key with more than ``per_task``
    are then dealt out by ``row_id``, and its parent is copied to each share. How common a key is
    may be an estimate: it decides only on the number of shares.
    """
    size = parents.count() if rows > per_task else 0
    if size <= for_all:
        return df.join(looked_up(parents, rows, per_task, for_all, size), key, how)
    top = df.agg(F.expr(f"approx_top_k({key}, 1000)").alias("top")).select(F.inline("top"))
    common = F.broadcast(top.where(F.col("count") > per_task).select(F.col("item").alias(key), F.ceil(F.col("count") / per_task).cast("int").alias("shares")))
    shares = F.coalesce("shares", F.lit(1))
    dealt = df.join(common, key, "left").withColumn("share", F.pmod(F.xxhash64(row_id), shares).cast("int")).drop("shares")
    copied = parents.join(common, key, "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares")
    return dealt.join(looked_up(copied, rows, per_task, for_all, size), [key, "share"], how).drop("share")
