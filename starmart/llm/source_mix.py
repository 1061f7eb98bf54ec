"""Mixing sources to target weights with hierarchical token budgets.

Documents form a tree of domain, language and source.  A total token budget is
split down the tree by weight.  A branch can supply at most its own tokens times
the allowed epochs; what it can't supply goes to its siblings by their weights,
and only what all siblings together can't supply goes to the parent's siblings.

Each leaf then takes a prefix of its seeded order: whole epochs first, each in an
order of its own, then the part of the last epoch that fills the budget.  The
order is a hash of seed, epoch and document, cut into ranges.  Ranges that lie
wholly inside the budget are taken by a comparison; only the one range that the
budget ends in is sorted, so a source with a third of all documents needs no
large sort in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import keep_on_disk

LEVELS = ("domain", "lang", "source")
RANGES = 4096  # parts of a leaf's order; a leaf's last range is the only one that is sorted
FEW_LEAVES = 100_000  # rows of about 150 bytes
MISSING = "(none)"  # branch of documents whose level value is NULL


def budget_children(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    Children fill up in the order of capacity per weight.  A child is full if
    sharing what is left by weight would give it more than its capacity.  Adds
    ``share``.  A weight of 0 gets a share only where its siblings can't supply all.
    """
    # A tiny weight keeps unweighted children last in line instead of excluding them.
    weight = F.greatest(F.col("weight").cast("double"), F.lit(1e-12))
    ratio = F.col("capacity") / weight
    order = Window.partitionBy(*parent).orderBy(ratio, "child")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    level = left / F.sum(weight).over(later)
    filled = nodes.withColumns({"_level": level, "_full": ratio <= level, "_weight": weight})
    # Once a child isn't full, none after it is: all share the level of the first such child, the highest.
    first_open = F.max(F.when(~F.col("_full"), F.col("_level"))).over(Window.partitionBy(*parent))
    share = F.when(F.col("_full"), F.col("capacity")).otherwise(F.least("capacity", first_open * F.col("_weight")))
    return filled.withColumn("share", share).drop("_level", "_full", "_weight")


def leaf_budgets(
    leaves: DataFrame, weights: dict[str, dict[str, float]], total: float, max_epochs: int, levels: tuple[str, ...]
) -> DataFrame:
    """``budget`` in tokens for each leaf, a row of ``levels`` and ``tokens``.

    ``weights`` holds a weight per value for each level.  A value that a level's weights
    leave out weighs 0, so that the listed shares hold: it gets only what the listed
    values can't supply.  ``MISSING`` names the NULL values.  Without weights all weigh 1.
    """
    capacity = (F.col("tokens") * max_epochs).cast("double")
    budgets = None
    for depth, level in enumerate(levels):
        parent = list(levels[:depth])
        given = weights.get(level, {})
        weight = F.lit(1.0)
        if given:
            table = F.create_map(*[F.lit(x) for pair in given.items() for x in (pair[0], float(pair[1]))])
            weight = F.coalesce(F.try_element_at(table, F.col(level)), F.lit(0.0))
        nodes = leaves.groupBy(*parent, level).agg(F.sum(capacity).alias("capacity"))
        nodes = nodes.withColumns({"weight": weight, "child": F.col(level)})
        nodes = nodes.join(budgets, parent) if parent else nodes.withColumn("budget", F.lit(float(total)))
        # Without a parent all nodes are siblings: one group, as large as the number of top-level values.
        shares = budget_children(nodes, parent or ["budget"])
        budgets = shares.select(*parent, level, F.col("share").alias("budget"))
    return budgets


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    weights: dict[str, dict[str, float]],
    total_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 17,
    levels: tuple[str, ...] = LEVELS,
    doc_id: str = "doc_id",
) -> DataFrame:
    """``docs`` sampled to the weights, with an ``epoch`` column; a document appears once per epoch that takes it.

    The budget is ``total_share`` times the tokens of all documents.  A leaf's
    last document is taken if at least half of it fits, so a leaf misses its
    budget by at most half a document.  Documents without tokens are taken with
    their range's prefix and cost nothing.  NULL level values form a branch of
    their own; rows that repeat an id follow each other in the order.  Columns
    named like the operator's own (starting ``_mix``) would clash; ``epoch`` is replaced.
    """
    place = {f"_mix_{level}": F.coalesce(F.col(level).cast("string"), F.lit(MISSING)) for level in levels}
    leaf = [*place]
    sized = docs.drop("epoch").withColumns({**place, "_mix_tokens": F.coalesce(tokens.cast("long"), F.lit(0))})
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    copies = sized.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
    order = F.xxhash64(F.lit(seed), "epoch", key)
    part = F.shiftrightunsigned(order, 64 - (RANGES.bit_length() - 1)).cast("int")
    ranged = copies.withColumns({"_mix_order": order, "_mix_part": part})

    # One small row per leaf, epoch and range decides how far each leaf's prefix goes.
    slim = ranged.select(*leaf, "epoch", "_mix_part", "_mix_tokens")
    sums = keep_on_disk(slim.groupBy(*leaf, "epoch", "_mix_part").agg(F.sum("_mix_tokens").alias("held")))
    leaves = sums.where("epoch = 1").groupBy(*leaf).agg(F.sum("held").alias("tokens"))
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * total_share
    named = leaves.select(*[F.col(f"_mix_{x}").alias(x) for x in levels], "tokens")
    budgets = leaf_budgets(named, weights, total, max_epochs, levels).toDF(*leaf, "budget")
    before = Window.partitionBy(*leaf).orderBy("epoch", "_mix_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_mix_start", F.coalesce(F.sum("held").over(before), F.lit(0)))
    starts = starts.join(budgets, leaf).where("_mix_start <= budget")
    whole = F.col("_mix_start") + F.col("held") <= F.col("budget")
    last = F.max(F.when(whole, F.struct("epoch", F.col("_mix_part").alias("part"))))
    cut = F.min(F.when(~whole, F.struct("epoch", F.col("_mix_part").alias("part"), "_mix_start", "budget")))
    limits = keep_on_disk(starts.groupBy(*leaf).agg(last.alias("_mix_last"), cut.alias("_mix_cut")))

    # One row per leaf: sent to every task while they are few, so that no text moves; joined by a shuffle beyond.
    if limits.count() <= FEW_LEAVES:
        limits = F.broadcast(limits)
    placed = ranged.join(limits, leaf)
    position = F.struct("epoch", F.col("_mix_part").alias("part"))
    inside = placed.where(position <= F.col("_mix_last"))
    edge = placed.where((F.col("epoch") == F.col("_mix_cut.epoch")) & (F.col("_mix_part") == F.col("_mix_cut.part")))
    so_far = Window.partitionBy(*leaf).orderBy("_mix_order", key).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_mix_cut._mix_start") + F.coalesce(F.sum("_mix_tokens").over(so_far), F.lit(0))
    edge = edge.withColumn("_mix_at", 2 * start + F.col("_mix_tokens")).where(
        F.col("_mix_at") <= 2 * F.col("_mix_cut.budget")
    )
    columns = [c for c in docs.columns if c != "epoch"] + ["epoch"]
    return inside.select(*columns).unionByName(edge.select(*columns))


def word_count(text: Column) -> Column:
    """Words split at white space, a stand-in for tokens that needs no tokenizer; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))
