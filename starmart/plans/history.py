"""What later deliveries change: versions of a member's record, corrected orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.history import versions
from starmart.plans import loaders

MEMBER_VALUES = ["member_name", "membership_type", "join_date", "expiration_date"]
ORDER_VALUES = ["member_id", "store_id", "campaign_id", "order_date", "subtotal", "total"]


def member_history(members: DataFrame) -> DataFrame:
    """Every version of each member's record, from the valid rows of the member feed.

    Version 1 has the values that the member dimension keeps. A return to older
    values is a new version; a repeated delivery is none.
    """
    valid = loaders.stage_rows_dim_members(members)
    found = versions(valid, "member_id", "feed_row", MEMBER_VALUES, domain=members.select("feed_row"))
    return found.select(
        "member_id", F.col("version").cast("bigint").alias("version"), *MEMBER_VALUES, "from_feed_row", "to_feed_row"
    )


def corrected_orders(orders: DataFrame) -> DataFrame:
    """The order table with each order's latest valid delivery instead of its first.

    A delivery replaces the whole row, so a cell that it lacks is missing. `first_total`
    is the total that came first, and `deliveries` counts the order's valid rows.
    """
    rows = loaders.stage_rows_fact_orders(orders)
    latest = [F.max_by(c, "feed_row").alias(c) for c in ORDER_VALUES]
    return rows.groupBy("order_id").agg(
        *latest, F.min_by("total", "feed_row").alias("first_total"), F.count("*").alias("deliveries")
    )
