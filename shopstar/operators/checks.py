"""Generic data checks: each returns the offending rows, never a bare verdict.

They re-express constraints that Parquet tables do not enforce (NOT NULL,
UNIQUE, FOREIGN KEY, CHECK, VARCHAR widths) as distributed queries, so one
run finds every offender instead of failing on the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table_name: str, columns) -> DataFrame:
    """``table_name, column_name, null_count`` for columns holding NULLs, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (
        counts.unpivot([], list(columns), "column_name", "null_count")
        .where(F.col("null_count") > 0)
        .select(F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"))
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")


def missing_parents(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row (NULL passes)."""
    keys = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull())
    return child.where(F.col(child_col).isNotNull()).join(keys, child_col, "left_anti")


def unmatched(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose reference matches no parent row; a NULL reference is unmatched."""
    keys = parent.select(F.col(parent_col).alias(child_col))
    return child.join(keys, child_col, "left_anti")


def rule_breaks(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which ``predicate`` is false; a NULL outcome passes, as in CHECK."""
    return df.where(~F.coalesce(F.expr(predicate), F.lit(True)))


def too_long(df: DataFrame, column: str, width: int) -> DataFrame:
    """Rows whose text is longer than ``width`` characters, with the length."""
    return df.where(F.length(column) > width).withColumn("length", F.length(column).cast("int"))
