"""Upkeep of the menu: items that are one dish become one item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.quality import dish_key
from starmart.sources import sinks


def merge_item_variants(items: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Merge items whose names differ only in case or white space, and re-point their order lines.

    `items` and `lines` have the columns of dim_items and fact_order_items. Of a dish's
    items the one on most lines stays, the one with the smallest id on a tie. The merged
    tables are written under root with these names. Returns one row per dish: item_id and
    item_name, merged_items, and the dish's lines and revenue (null without any price).
    """
    sold = lines.groupBy("item_id").agg(F.count("*").alias("lines"), F.sum("price").alias("revenue"))
    sold = items.select("item_id", "item_name", dish_key(F.col("item_name")).alias("dish")).join(sold, "item_id", "left").fillna(0, "lines")
    dishes = sold.groupBy("dish").agg(
        F.max_by(F.struct("item_id", "item_name"), F.struct("lines", -F.col("item_id"))).alias("kept"),
        F.count("*").alias("merged_items"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    dishes = sinks.replace(dishes.select("dish", "kept.*", "merged_items", "lines", "revenue"), f"{root}/dishes")

    sinks.replace(items.join(dishes.select("item_id"), "item_id", "left_semi"), f"{root}/dim_items")
    kept = dishes.where("merged_items > 1").select("dish", F.col("item_id").alias("_kept"))
    moved = items.select("item_id", dish_key(F.col("item_name")).alias("dish")).join(kept, "dish").where("item_id <> _kept").drop("dish")
    # Stored, its size is known before lines meet it: they stay where they are, however many name one item.
    moved = sinks.replace(moved, f"{root}/moved_items")
    merged = lines.join(moved, "item_id", "left").withColumn("item_id", F.coalesce("_kept", "item_id"))
    sinks.replace(merged.select(*lines.columns), f"{root}/fact_order_items")
    return dishes.drop("dish")
