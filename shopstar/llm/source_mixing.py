"""Mixing documents to target weights over a tree of domains, languages and sources.

A token budget flows from the root to the leaves. At each node it is split by
the children's weights; a child that cannot fill its share gives the rest back
to its siblings, and only what the whole family cannot use goes up to the
parent's siblings. Each leaf then takes a prefix of its documents in a seeded
order, and goes through them again in a new order when its budget exceeds them.

Only tokens per leaf and slot are summed up for this. Documents never meet in
one task because they share a leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.sources.lake import use_checkpoint_dir

#: Parts of a leaf's order; one part of each leaf is sorted row by row.
SLOTS = 4096
#: A leaf's plan takes about 100 bytes; more leaves than this are joined by a shuffle.
MAX_BROADCAST_LEAVES = 50_000


def word_count(text: str | Column) -> Column:
    """White-space separated words of the whole text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """Configured weight of a node's name at its level; 1 where none is given."""
    known = [F.when(F.col(level) == name, F.lit(float(w))) for name, w in weights.items()]
    return F.coalesce(*known, F.lit(1.0))


def _shared_out(nodes: DataFrame, parent: Sequence[str], weight: Column) -> DataFrame:
    """Split ``budget`` of each parent among its children, none above its ``room``.

    Sorted by room per weight, the children up to some place are filled and the
    others share the rest by weight; the first place where the next child has
    room for its share of the rest gives that share.
    """
    rank = F.col("room") / F.col("weight")
    family = Window.partitionBy(*parent)
    before = family.orderBy(rank, *[c for c in nodes.columns if c.startswith("level_")])
    nodes = nodes.withColumn("weight", weight).where("weight > 0 and room > 0")
    nodes = nodes.withColumns({
        "filled": F.sum("room").over(before.rowsBetween(Window.unboundedPreceding, -1)),
        "open": F.sum("weight").over(before.rowsBetween(0, Window.unboundedFollowing)),
    })
    level = (F.col("budget") - F.coalesce("filled", F.lit(0))) / F.col("open")
    nodes = nodes.withColumn("share", F.max(F.when(level <= rank, level)).over(family))
    out = F.when(F.col("share").isNull(), F.col("room").cast("double")).otherwise(F.least(F.col("room").cast("double"), F.col("share") * F.col("weight")))
    return nodes.withColumn("budget", out).drop("weight", "filled", "open", "share")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: int, max_epochs: int) -> DataFrame:
    """Tokens that each leaf shall give, from ``leaves`` (levels and ``tokens``)."""
    for level in levels:  # what is left out gives its parents no room
        leaves = leaves.where(_weight(level, weights.get(level, {})) > 0)
    leaves = leaves.withColumn("room", F.col("tokens") * max_epochs)
    budgets = None
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        nodes = leaves.groupBy(*path).agg(F.sum("room").alias("room"))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(budgets, list(path[:-1]))
        parent = path[:-1] or [F.lit(0)]
        budgets = _shared_out(nodes, parent, _weight(level, weights.get(level, {}))).select(*path, "budget")
    return leaves.join(budgets, list(levels)).drop("room")


def mix_sources(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], *, tokens: Column | None = None,
    text: str = "text", doc_id: str = "doc_id", budget: int | None = None, max_epochs: int = 4, seed: int = 17,
) -> DataFrame:
    """The documents that the mixture takes, with ``n_tokens`` and ``epochs``, how often each is taken.

    ``levels`` names the tree's levels from the root down and says how a row's
    node is found; null is a node of its own. ``weights`` has the weight of node
    names by level, 1 where it has none and 0 to leave a node out. ``budget``
    defaults to all tokens there are. A leaf's last document is the one in which
    its budget ends, so it is overshot by less than one document; rows that
    repeat a document are taken or left together. Documents without tokens are
    not taken. Columns ``n_tokens`` and ``epochs`` of ``docs`` are replaced.
    """
    use_checkpoint_dir(docs.sparkSession)
    names = [f"level_{k}" for k in range(len(levels))]
    n = (tokens if tokens is not None else word_count(text)).alias("tokens")
    nodes = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in zip(names, levels.values(), strict=True)]
    place = F.xxhash64(F.lit(seed), F.col(doc_id)).alias("place")
    # The row travels as one value, so its columns may have any names.
    row = F.struct(*[F.col(c) for c in docs.columns if c not in ("n_tokens", "epochs")]).alias("row")
    rows = docs.select(row, n, *nodes, place).where("tokens > 0").withColumn("slot", F.pmod("place", F.lit(SLOTS)))

    slots = rows.groupBy(*names, "slot").agg(F.sum("tokens").alias("tokens")).checkpoint()
    leaves = slots.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    by_level = {name: weights.get(level, {}) for name, level in zip(names, levels, strict=True)}
    budgets = leaf_budgets(leaves, names, by_level, budget, max_epochs)
    # Whole epochs take every row. The rest of the budget is a prefix of the next epoch, which has an order of its own.
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")
    budgets = budgets.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
    turn = F.xxhash64(F.lit(seed), "whole", "slot")
    order = Window.partitionBy(*names).orderBy("turn", "slot")
    ends = (
        slots.join(budgets.drop("tokens", "budget"), names).withColumn("turn", turn)
        .withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
        .where("before < rest or before = 0")
        .groupBy(*names, "whole", "rest").agg(F.max(F.struct("before", "turn", "slot")).alias("end")).checkpoint()
    )
    small = ends.count() <= MAX_BROADCAST_LEAVES
    # In the slot where a leaf's budget ends, the last place that it still reaches.
    last = rows.drop("row").join(F.broadcast(ends) if small else ends, names).where("slot = end.slot")
    last = last.groupBy(*names, "place", "rest", "end").agg(F.sum("tokens").alias("tokens"))
    inner = Window.partitionBy(*names).orderBy("place")
    last = last.withColumn("before", F.col("end.before") + F.sum("tokens").over(inner) - F.col("tokens"))
    last = last.where("before < rest").groupBy(*names).agg(F.max("place").alias("last_place"))
    cuts = ends.join(last, names, "left").checkpoint()

    taken = rows.join(F.broadcast(cuts) if small else cuts, names).withColumn("turn", turn)
    within = (F.col("slot") != F.col("end.slot")) & (F.struct("turn", "slot") < F.struct("end.turn", "end.slot"))
    reached = (F.col("slot") == F.col("end.slot")) & (F.col("place") <= F.col("last_place"))
    epochs = F.col("whole") + F.coalesce((within | reached).cast("int"), F.lit(0))
    return taken.withColumn("epochs", epochs).where("epochs > 0").select("row.*", F.col("tokens").alias("n_tokens"), "epochs")
