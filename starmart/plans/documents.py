"""Order documents, built from fact tables that are stored by order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources import sinks

ROWS_PER_BUCKET = 1_000_000


def store_by_order(stored, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> dict[str, DataFrame]:
    """Store a warehouse's fact tables in equal buckets of order ids, sorted by order.

    Joins and groupings by order_id then read an order's rows where they lie, without a
    shuffle. Rows stay as they are; lines also carry their `item_name`. The tables are
    named in the session's catalog, since that is where Spark keeps their bucketing.
    """
    items = stored.table("dim_items").select("item_id", "item_name")
    tables = {
        "fact_orders": stored.table("fact_orders"),
        "fact_order_items": stored.table("fact_order_items").join(items, "item_id", "left"),
        "fact_order_status": stored.table("fact_order_status"),
    }
    rows = max(stored.table(t).count() for t in tables)
    buckets = max(stored.spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_bucket))
    run = sinks.new_run_id()
    found = {}
    for table, df in tables.items():
        name = f"{table}_{run}".replace("-", "_")
        by_order = df.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
        by_order.option("path", f"{root}/{run}/{table}").option("compression", sinks.COMPRESSION).saveAsTable(name)
        found[table] = stored.spark.table(name)
    return found


def order_documents(orders: DataFrame, lines: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per order with its `lines` by order_item_id and `statuses` by time, then status_id.

    Repeated rows and null prices stay. Orders without lines or statuses have an empty list;
    lines and statuses of other orders are left out.
    """

    def listed(df: DataFrame, name: str, order: list[str], fields: list[str]) -> DataFrame:
        rows = F.array_sort(F.collect_list(F.struct(*order, *[f for f in fields if f not in order])))
        return df.groupBy("order_id").agg(F.transform(rows, lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias(name))

    both = orders.join(listed(lines, "lines", ["order_item_id"], ["item_name", "price"]), "order_id", "left").join(
        listed(statuses, "statuses", ["status_timestamp", "status_id"], ["status", "status_timestamp"]), "order_id", "left"
    )
    filled = [F.coalesce(c, F.array().cast(both.schema[c].dataType)).alias(c) for c in ("lines", "statuses")]
    return both.select("order_id", "member_id", "store_id", "campaign_id", "order_date", "subtotal", "total", *filled)


def build_order_documents(stored, root: str) -> DataFrame:
    """Store a loaded warehouse's fact tables by order under root, and write its order documents from them."""
    facts = store_by_order(stored, f"{root}/facts")
    return sinks.replace(order_documents(*facts.values()), f"{root}/documents")
