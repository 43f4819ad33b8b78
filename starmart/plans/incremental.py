"""Incremental loads into stored fact tables: insert-if-absent and append with continued ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ordered import dense_ids
from starmart.plans import loaders
from starmart.schema import SCHEMAS, conform
from starmart.sources import sinks

ORDER_COLUMNS = ["order_id", "member_id", "store_id", "campaign_id", "order_date", "subtotal", "total"]
STATUS_COLUMNS = ["status_id", "order_id", "status", "status_timestamp"]


def insert_new_orders(spark: SparkSession, target_path: str, batch_feed: DataFrame, loaded_at) -> DataFrame:
    """Merge order feed rows into a stored fact_orders, inserting only new order ids.

    The batch is validated and reduced to its first valid row per order id
    by the same rules as the full load; rows whose id is already stored are
    dropped by an anti join, and the rest are appended. Stored rows are
    never rewritten, and merging the same batch again adds nothing.
    Returns the merged table as stored.
    """
    batch = conform(loaders.build_fact_orders(batch_feed, loaded_at), "fact_orders")
    sinks.insert_if_absent(spark, target_path, batch, ["order_id"])
    return spark.read.schema(SCHEMAS["fact_orders"]).parquet(target_path)


def append_status_batch(spark: SparkSession, target_path: str, batch_feed: DataFrame, loaded_at) -> DataFrame:
    """Append status feed rows to a stored fact_order_status, continuing the status ids.

    Kept rows get ids from the stored maximum plus one, without gaps, in
    feed_row order. Nothing is deduplicated. Returns the table as stored.
    """
    target = spark.read.schema(SCHEMAS["fact_order_status"]).parquet(target_path)
    top = target.agg(F.max("status_id").alias("m")).first()["m"] or 0
    kept = loaders.kept_statuses(batch_feed)
    numbered = dense_ids(kept, "feed_row", "status_id", start=top + 1)
    sinks.append(numbered.select(*STATUS_COLUMNS, loaded_at.alias("created_at")), target_path)
    return spark.read.schema(SCHEMAS["fact_order_status"]).parquet(target_path)
