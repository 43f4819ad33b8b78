"""The standard warehouse reports.

All reports read a warehouse (any object with the nine table attributes and
a `calendar`). Aggregation runs before joins to dimensions wherever the join
key is a group key and the dimension key is unique, so joins see one row per
group instead of one per fact row. Calendar membership is a range filter,
which returns the same rows as an inner join to the generated calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import elapsed_seconds, iso_date_text, month_name
from starmart.operators.joins import join_dimension
from starmart.operators.ranking import labelled_union, top_k_with_ties

MILESTONES = {"submitted": "Submitted", "in_progress": "In Progress", "delivered": "Delivered"}


def revenue_measures(amount: str = "total") -> list:
    """Gross revenue (exact decimal sum, null when all null) and order count."""
    return [
        F.sum(amount).cast("decimal(20,2)").alias("gross_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
    ]


def average_order_value() -> F.Column:
    return (F.col("gross_revenue").cast("double") / F.col("total_orders")).alias("average_order_value")


def revenue_by_store_campaign(wh, sort: bool = True) -> DataFrame:
    """Gross revenue, order count and average order value per store and campaign.

    Orders join their store and campaign on exact id; the campaign's own
    store, dates and audience are not checked. 'NONE' forms its own groups and
    guest orders count. Sorted by store, then revenue descending (nulls first).
    """
    per_group = wh.fact_orders.groupBy("store_id", "campaign_id").agg(*revenue_measures())
    return store_campaign_report(per_group, wh.dim_stores, wh.dim_campaigns, sort)


def store_campaign_report(per_group: DataFrame, dim_stores: DataFrame, dim_campaigns: DataFrame, sort: bool = True) -> DataFrame:
    """Finish the store and campaign report from per (store_id, campaign_id) revenue and order counts."""
    stores = dim_stores.select("store_id", "store_name")
    campaigns = dim_campaigns.select(
        "campaign_id",
        "target_audience",
        iso_date_text("campaign_start_date").alias("campaign_start"),
        iso_date_text("campaign_end_date").alias("campaign_end"),
    )
    joined = join_dimension(join_dimension(per_group, stores, "store_id"), campaigns, "campaign_id")
    out = joined.select(
        "store_id", "store_name", "campaign_id", "target_audience", "campaign_start", "campaign_end",
        "gross_revenue", "total_orders", average_order_value(),
    )
    if not sort:
        return out
    return out.orderBy(F.col("store_id").asc(), F.col("gross_revenue").desc_nulls_first(), F.col("campaign_id").asc())


def member_orders(wh, in_calendar: bool = False) -> DataFrame:
    """Orders whose member_id matches a member; optionally only calendar days."""
    orders = wh.fact_orders.where(F.col("member_id").isNotNull())
    if in_calendar:
        orders = orders.where(wh.calendar.contains("order_date"))
    return orders.join(wh.dim_members.select("member_id"), "member_id", "left_semi")


def monthly_spender_extremes(wh, k: int = 1) -> DataFrame:
    """Per calendar month, the members who spent most and least, all ties included."""
    orders = wh.fact_orders.where(F.col("member_id").isNotNull() & wh.calendar.contains("order_date"))
    spend = orders.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "member_id"
    ).agg(F.sum("total").cast("decimal(20,2)").alias("total_spent"))
    members = wh.dim_members.select("member_id", "member_name", "membership_type")
    if not wh.references_hold:
        # Members that are not known take no rank.
        spend = spend.join(members, "member_id")
    by = ["year", "month"]
    high = top_k_with_ties(spend, by, "total_spent", k, descending=True).drop("rank")
    low = top_k_with_ties(spend, by, "total_spent", k, descending=False).drop("rank")
    both = labelled_union({"Highest Spender": high, "Lowest Spender": low}, "spending_category")
    if wh.references_hold:
        both = both.join(members, "member_id")
    return both.select(
        F.col("year").cast("int"), F.col("month").cast("int"), month_name("month").alias("month_name"),
        "spending_category", "member_id", "member_name", "membership_type", "total_spent",
    ).orderBy("year", "month", "spending_category", "member_id")


def calendar_lines(wh, parts: int | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Order lines joined to their order (calendar days only): order_id, item_name, price, year, month.

    With `parts` they are joined in that many parts, by order. `lines` may give them with other columns.
    """
    lines = wh.lines if lines is None else lines
    orders = wh.fact_orders.where(wh.calendar.contains("order_date")).select(
        "order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    if parts is None:
        return lines.join(orders, "order_id")
    return lines.repartition(parts, "order_id").join(orders.repartition(parts, "order_id"), "order_id")


def monthly_item_popularity(wh, k: int = 2) -> DataFrame:
    """Per calendar month, the k most and k least sold items by line count, ties included."""
    counts = calendar_lines(wh, lines=wh.item_lines).groupBy("year", "month", "item").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("price").cast("decimal(20,2)").alias("total_revenue"),
    )
    counts = wh.name_items(counts)
    by = ["year", "month"]
    most = top_k_with_ties(counts, by, "order_count", k, descending=True)
    least = top_k_with_ties(counts, by, "order_count", k, descending=False)
    both = labelled_union({"Most Popular": most, "Least Popular": least}, "popularity_category")
    return both.select(
        F.col("year").cast("int"), F.col("month").cast("int"), month_name("month").alias("month_name"),
        "popularity_category", F.col("rank").cast("int"), "item_name", "order_count", "total_revenue",
    ).orderBy("year", "month", "popularity_category", "rank", "item_name")


def status_milestones(status: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """One row per order_id: the earliest time of each named status (exact text), in one aggregate."""
    names = names or MILESTONES
    return status.groupBy("order_id").agg(
        *[F.min(F.when(F.col("status") == F.lit(s), F.col("status_timestamp"))).alias(f"{k}_at") for k, s in names.items()]
    )


def fulfilled_orders(wh) -> DataFrame:
    """Orders of fact_orders with all three milestones: store_id, milestone times and durations in seconds."""
    ms = status_milestones(wh.statuses)
    ms = ms.where(F.col("submitted_at").isNotNull() & F.col("in_progress_at").isNotNull() & F.col("delivered_at").isNotNull())
    timed = ms.join(wh.fact_orders.select("order_id", "store_id"), "order_id")
    return timed.select(
        "order_id", "store_id", "submitted_at", "in_progress_at", "delivered_at",
        elapsed_seconds("submitted_at", "in_progress_at").alias("processing_seconds"),
        elapsed_seconds("in_progress_at", "delivered_at").alias("delivery_seconds"),
        elapsed_seconds("submitted_at", "delivered_at").alias("total_seconds"),
    )


def fulfilment_measures() -> list:
    """Average minutes as exact second sums over 60 × count, and the order count."""
    n = F.count(F.lit(1))
    return [
        (F.sum("processing_seconds") / (F.lit(60.0) * n)).alias("avg_processing_time_minutes"),
        (F.sum("delivery_seconds") / (F.lit(60.0) * n)).alias("avg_delivery_time_minutes"),
        (F.sum("total_seconds") / (F.lit(60.0) * n)).alias("avg_total_time_minutes"),
        n.alias("total_orders"),
    ]


def store_fulfilment_times(wh, sort: bool = True) -> DataFrame:
    """Average processing, delivery and total minutes per store, over orders with all three milestones."""
    per_store = fulfilled_orders(wh).groupBy("store_id").agg(*fulfilment_measures())
    out = join_dimension(per_store, wh.dim_stores.select("store_id", "store_name"), "store_id").select(
        "store_id", "store_name", "avg_processing_time_minutes", "avg_delivery_time_minutes",
        "avg_total_time_minutes", "total_orders",
    )
    return out.orderBy("avg_total_time_minutes", "store_id") if sort else out


def revenue_by_member(wh) -> DataFrame:
    """Gross revenue, order count and average order value per member (guests and unknown members excluded)."""
    per_member = wh.fact_orders.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(*revenue_measures())
    members = wh.dim_members.select("member_id", "member_name", "membership_type")
    return per_member.join(members, "member_id").select(
        "member_id", "member_name", "membership_type", "gross_revenue", "total_orders", average_order_value()
    )


def revenue_by_membership_type(wh) -> DataFrame:
    """Gross revenue, order count and average order value per membership tier, taken verbatim."""
    per_member = wh.fact_orders.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.sum("total").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    tiers = per_member.join(wh.dim_members.select("member_id", "membership_type"), "member_id")
    per_tier = tiers.groupBy("membership_type").agg(
        F.sum("_rev").cast("decimal(20,2)").alias("gross_revenue"), F.sum("_n").cast("bigint").alias("total_orders")
    )
    return per_tier.select("membership_type", "gross_revenue", "total_orders", average_order_value())
