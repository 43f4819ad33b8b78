"""Mixing sources to target weights over a tree such as domain, language, source.

A budget of tokens flows down the tree. Siblings share it by weight; what one of
them can't supply goes to its siblings, and only what they all can't supply goes
back to the level above. A leaf then takes whole epochs of its documents and a
prefix of one more, in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

# Slices of a leaf's seeded order. The prefix's end is searched in one of them alone.
SLICE_BITS = 12


def _share(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's `budget` among its children by weight, none above its `cap`.

    Children are filled in order of cap per weight, so those that reach their cap
    come first; the others share the rest by weight.
    """
    group = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = group.orderBy(F.col("cap") / F.col("weight"), name)
    upto, onward = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    return (
        nodes.withColumn("before", F.sum("cap").over(upto) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(onward))
        .withColumn("level", (F.col("budget") - F.col("before")) / F.col("open"))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
        # All that are not full have the level of the first of them.
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct("before", "level"))).over(group)["level"])
        .withColumn("budget", F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")))
        .drop("before", "open", "level", "full")
    )


def leaf_budgets(
    supply: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], total: float | None, epochs: int
) -> DataFrame:
    """Tokens for every leaf of `supply` (levels, tokens); see `mix`."""

    def weight(level: str):
        if not (own := weights.get(level, {})):
            return F.lit(1.0)
        table = F.create_map(*[F.lit(x) for x in chain(*((str(k), float(v)) for k, v in own.items()))])
        return F.coalesce(table[F.coalesce(F.col(level).cast("string"), F.lit(""))], F.lit(1.0))

    leaves = supply.withColumn("cap", F.col("tokens").cast("double") * epochs)
    # What is excluded below a parent can't supply it.
    for level in levels:
        leaves = leaves.where(weight(level) > 0)
    budgets = None
    for depth, level in enumerate(levels):
        parent = levels[:depth]
        nodes = leaves.groupBy(*levels[: depth + 1]).agg(F.sum("cap").alias("cap"))
        nodes = nodes.withColumn("weight", weight(level))
        if budgets is None:
            if total is None:
                total = supply.agg(F.sum("tokens")).first()[0] or 0
            nodes = nodes.withColumn("budget", F.lit(float(total)))
        else:
            upper = budgets.select(*[F.col(c).alias(f"_{c}") for c in parent], "budget")
            match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parent]
            nodes = nodes.join(upper, match).drop(*[f"_{c}" for c in parent])
        budgets = _share(nodes, parent, level).select(*levels[: depth + 1], "budget")
    return budgets


def mix(
    documents: DataFrame,
    tokens,
    levels: list[str],
    weights: Mapping[str, Mapping[str, float]],
    total: float | None = None,
    epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """`documents` with `copies`: how often each occurs in the mix. Rows that don't are left out.

    `tokens` is a column with a document's tokens; null counts as none. `levels`
    names the tree's columns, root first; nulls are a branch of their own.
    `weights` has, for a level, the weight of each value beside its siblings (1 if
    unnamed, 0 to exclude). `total` tokens are shared out, by default as many as
    there are; a leaf gives at most `epochs` times its own. The document in which
    a leaf's budget ends is taken whole. Rows with equal doc_id stand together.
    An existing column `copies` is replaced.
    """
    shared_dir(documents.sparkSession)
    leaf = F.struct(*levels)
    at = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    part = F.shiftrightunsigned(at, 64 - SLICE_BITS)
    sized = documents.select(
        leaf.alias("leaf"), part.alias("part"), at.alias("at"), F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens")
    ).checkpoint()
    # Sums per slice are at most 4,096 rows for each leaf, whatever its size.
    slices = sized.groupBy("leaf", "part").agg(F.sum("tokens").alias("tokens")).checkpoint()
    supply = slices.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    budgets = leaf_budgets(supply.select("leaf.*", "tokens"), levels, weights, total, epochs)
    plan = (
        supply.join(budgets.select(leaf.alias("leaf"), "budget"), "leaf")
        .withColumn("epochs", F.floor(F.col("budget") / F.col("tokens")).cast("int"))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
        .select("leaf", "epochs", "rest")
    )
    running = Window.partitionBy("leaf").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        slices.withColumn("before", F.sum("tokens").over(running) - F.col("tokens"))
        .join(plan, "leaf")
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
        .select("leaf", "part", "before", "rest")
    )
    inside = Window.partitionBy("leaf").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        sized.join(last, ["leaf", "part"])
        .groupBy("leaf", "at", "before", "rest").agg(F.sum("tokens").alias("tokens"))
        .withColumn("start", F.col("before") + F.sum("tokens").over(inside) - F.col("tokens"))
        .where("start < rest")
        .groupBy("leaf")
        .agg(F.max("at").alias("end"), F.max(F.shiftrightunsigned("at", 64 - SLICE_BITS)).alias("end_part"))
    )
    plan = plan.join(ends, "leaf", "left").select(F.col("leaf").alias("_leaf"), "epochs", "end", "end_part")
    within = (part < F.col("end_part")) | ((part == F.col("end_part")) & (at <= F.col("end")))
    own = documents.columns
    return (
        documents.drop("copies")
        .join(plan.checkpoint(), leaf == F.col("_leaf"))
        .withColumn("copies", F.col("epochs") + F.coalesce(within, F.lit(False)).cast("int"))
        .where("copies > 0")
        .select(*[c for c in own if c != "copies"], "copies")
    )
