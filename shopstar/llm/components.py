"""Connected components of a large graph, without bringing any component together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.sources.lake import use_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to by any path.

    ``links`` has the columns ``a`` and ``b`` of one orderable type. Links with a
    null, or of a node with itself, are ignored, and nodes without links are not
    returned. In turns, every node points its larger and then its smaller
    neighbours to the smallest one it sees, until each component is a star.
    """
    use_checkpoint_dir(links.sparkSession)
    up, down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.where("a != b").select(up, down).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        near = large.join(small, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = near.union(small.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
