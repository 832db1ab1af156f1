"""Walks of parent-child trees stored as adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.sources.lake import use_checkpoint_dir


def walk_tree(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Every node reachable from a root, with its id path and depth.

    Roots are nodes with a NULL parent (level 1, path = the id). A child of a
    node on level k is on level k + 1 with path ``parent path > id``. Nodes
    with a missing parent, or on a cycle, are never reached.

    Each round puts the path of the node above in front of a node's own, which
    doubles what every path covers, so a tree of any depth takes as many rounds
    as its depth has binary digits. The walk ends when no node is left, or when
    a round completes none: those that remain hang on cycles.

    Returns ``<id_col>, category_path, category_level``.
    """
    use_checkpoint_dir(nodes.sparkSession)
    paths = nodes.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("node"), F.col(parent_col).cast("bigint").alias("above"),
        F.col(id_col).cast("bigint").cast("string").alias("path"), F.lit(1).alias("level"),
    ).checkpoint()
    before = None
    while True:
        begun = paths.where(F.col("above").isNotNull())
        left = begun.count()
        if left in (0, before):
            break
        before = left
        heads = paths.select(
            F.col("node").alias("above"), F.col("above").alias("next"), F.col("path").alias("head"), F.col("level").alias("more")
        )
        longer = begun.join(heads, "above").select(
            "node", F.col("next").alias("above"), F.concat("head", F.lit(">"), "path").alias("path"),
            (F.col("level") + F.col("more")).alias("level"),
        )
        paths = paths.where(F.col("above").isNull()).unionByName(longer).checkpoint()
    return paths.where(F.col("above").isNull()).select(
        F.col("node").alias(id_col), F.col("path").alias("category_path"), F.col("level").alias("category_level")
    )
