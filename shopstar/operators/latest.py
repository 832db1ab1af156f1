"""Newest version per business key, as a mergeable aggregate.

``max`` over a struct whose leading fields are the ordering columns picks the
newest row of each key. Unlike a ranking window it aggregates partially in
every task before the shuffle, so a key with millions of versions costs one
row per task, and it is idempotent and order-free: merging a batch twice, or
batches in any order, gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Ties on ``order_by`` go to the greatest remaining column values, so the
    choice is deterministic. NULL ordering values count as oldest.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_v")
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in order_by + rest]).select(*df.columns)

