"""Item pair affinity: how many orders hold each pair of items together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import loaders


def item_pair_affinity(order_lines: DataFrame) -> DataFrame:
    """Pairs of different items sharing an order: orders holding both, and each.

    `order_lines` has order_id and item_name (every repeat allowed). Names
    compare verbatim; item_a sorts before item_b by code point. Each order is
    reduced to its distinct items before they are paired.
    """
    pairs = order_lines.where(F.col("order_id").isNotNull() & F.col("item_name").isNotNull()).select(
        "order_id", "item_name"
    ).distinct()
    per_item = pairs.groupBy("item_name").agg(F.count(F.lit(1)).alias("orders"))
    a, b = pairs.alias("a"), pairs.alias("b")
    joined = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.item_name") < F.col("b.item_name")))
    both = joined.groupBy(F.col("a.item_name").alias("item_a"), F.col("b.item_name").alias("item_b")).agg(
        F.count(F.lit(1)).alias("orders_both")
    )
    pa = per_item.select(F.col("item_name").alias("item_a"), F.col("orders").alias("orders_a"))
    pb = per_item.select(F.col("item_name").alias("item_b"), F.col("orders").alias("orders_b"))
    return both.join(pa, "item_a").join(pb, "item_b").select("item_a", "item_b", "orders_both", "orders_a", "orders_b")


def warehouse_item_pair_affinity(wh) -> DataFrame:
    """Item pair affinity over all loaded order lines, whether or not the order exists."""
    return item_pair_affinity(loaders.kept_lines(wh.feeds.order_items).select("order_id", "item_name"))
