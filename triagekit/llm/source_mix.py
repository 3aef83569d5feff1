"""Mixing sources to target weights under a token budget, with DataFrame operations only.

Sources form a tree, such as domain, language, source.  The budget flows down by
weight.  A node that has too few tokens gives what it cannot use to its siblings;
only what a whole branch cannot use goes to the branch's siblings.  Each leaf then
takes its documents in a seeded order, epoch by epoch, until its share is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.session import cut_lineage

ORDER_RANGES = 4096
BROADCAST_LEAVES = 10_000


def _weight(level: str, weights: dict[str, float]) -> Column:
    """Relative weight among siblings; 1 for values that the table doesn't name."""
    out = F.lit(1.0)
    for value, weight in weights.items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: Column, max_epochs: int) -> DataFrame:
    """``leaves`` (levels, ``tokens``) with ``share``, the tokens that each may take.

    At each node the children get ``min(capacity, weight * rate)``.  The rate that uses
    the budget up is the largest that any prefix of the children, in order of how soon
    they run dry, leaves for the rest.
    """
    out = leaves.withColumn("__room", F.col("tokens") * F.lit(float(max_epochs))).withColumn("share", budget.cast("double"))
    for depth, level in enumerate(levels):
        parent, node = levels[:depth], levels[: depth + 1]
        nodes = out.groupBy(*node).agg(F.sum("__room").alias("__cap"), F.first("share").alias("__given")).withColumn("__w", _weight(level, weights.get(level, {})))
        nodes = nodes.withColumn("__cap", F.when(F.col("__w") > 0, F.col("__cap")).otherwise(0.0))
        dry = Window.partitionBy(*parent).orderBy(F.when(F.col("__w") > 0, F.col("__cap") / F.nullif("__w", F.lit(0.0))).otherwise(0.0), level)
        spent = F.coalesce(F.sum("__cap").over(dry.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("__w").over(dry.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("__rate", F.when(left > 0, (F.col("__given") - spent) / F.nullif(left, F.lit(0.0))))
        nodes = nodes.withColumn("__share", F.least("__cap", F.col("__w") * F.greatest(F.max("__rate").over(Window.partitionBy(*parent)), F.lit(0.0))))
        out = out.drop("share").join(nodes.select(*node, F.coalesce("__share", F.lit(0.0)).alias("share")), node)
    return out.drop("__room")


def mixed(
    docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], tokens: Column, doc_id: str = "doc_id", budget_ratio: float = 0.5, max_epochs: int = 1, seed: int = 17
) -> DataFrame:
    """The documents of the mix, with ``epochs``: how often each is taken.

    ``tokens``: expression of a document's token count.  The budget is ``budget_ratio``
    of all tokens.  ``weights``: relative weight among siblings, by level and value; a
    leaf never gives more than ``max_epochs`` times its tokens.  The last epoch of a leaf
    passes over documents that alone exceed what is left of its share, and ends with the
    document before the one that would exceed it.  Documents
    without tokens are taken whenever their place is reached.  Null level values form
    groups of their own, next to those of an empty string.  Rows with equal ids share
    their fate.  An existing column ``epochs`` is replaced.
    """
    names = [f"__level{i}" for i in range(len(levels))]
    # The order of a document in its leaf: a seeded hash, cut into ranges of equal width.
    keys = {n: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for n, c in zip(names, levels)}
    keys |= {"__rank": F.xxhash64(F.col(doc_id), F.lit(seed)), "__id": F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))}
    keyed = docs.withColumns(keys)
    small = cut_lineage(keyed.select(*names, "__rank", "__id", F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens")))
    ranged = small.withColumn("range", F.shiftright("__rank", 52))
    ranges = ranged.groupBy(*names, "range").agg(F.sum("tokens").alias("tokens"))
    leaves = ranges.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    named = {n: {f"={v}": w for v, w in weights.get(c, {}).items()} for n, c in zip(names, levels)}
    shares = leaf_budgets(leaves, names, named, F.lit(total * budget_ratio), max_epochs)
    full = F.when(F.col("tokens") > 0, F.floor((F.col("share") + 1e-6) / F.col("tokens"))).otherwise(0)
    shares = cut_lineage(shares.withColumn("full", full.cast("int")).withColumn("rest", F.col("share") + 1e-6 - F.col("full") * F.col("tokens")).drop("tokens", "share"))
    if shares.count() <= BROADCAST_LEAVES:
        shares = F.broadcast(shares)
    fits = (F.col("rest") < 1) | (F.col("tokens") <= F.col("rest"))
    ranged = ranged.join(shares.select(*names, "rest"), names).where(fits).drop("rest")
    ranges = ranged.groupBy(*names, "range").agg(F.sum("tokens").alias("tokens"))
    # Whole ranges fit until one doesn't; only that one is looked at document by document.
    upto = Window.partitionBy(*names).orderBy("range")
    before = ranges.withColumn("before", F.sum("tokens").over(upto) - F.col("tokens")).join(shares, names)
    cut = before.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest"))).select(*names, "range", "before", "rest")
    order = Window.partitionBy(*names).orderBy("__rank", "__id")
    edge = ranged.join(cut, [*names, "range"]).withColumn("over", F.col("before") + F.sum("tokens").over(order) > F.col("rest"))
    stop = edge.where("over").groupBy(*names).agg(F.min(F.struct("__rank", "__id")).alias("__stop"))
    limits = cut_lineage(shares.join(stop, names, "left").select(*names, F.col("full").alias("__full"), F.col("rest").alias("__rest"), "__stop"))
    if limits.count() <= BROADCAST_LEAVES:
        limits = F.broadcast(limits)
    # Without a stop, all documents that fit are taken.
    reached = F.coalesce(F.struct("__rank", "__id") < F.col("__stop"), F.col("__rest") >= 1)
    extra = reached & ((F.col("__rest") < 1) | (F.coalesce(tokens, F.lit(0)) <= F.col("__rest")))
    taken = keyed.join(limits, names).withColumn("__epochs", F.col("__full") + F.when(extra, 1).otherwise(0)).where("__epochs > 0")
    return taken.select(*(F.col(f"`{c}`") for c in docs.columns if c != "epochs"), F.col("__epochs").alias("epochs"))
