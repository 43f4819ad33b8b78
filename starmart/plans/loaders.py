"""Loaders: raw feeds to the nine warehouse tables.

Each loader is a pure function from a null-normalized feed (see
starmart.sources.feeds) to a DataFrame in the table's schema. Rules:

* Row-wise loaders keep a row only when its required cells are present and
  its dates or times parse (REQUIRED below).
* Keyed tables keep the first valid row per key in feed order; later rows,
  including corrections, lose (first_per_key).
* Tables without a natural key keep every repeat and are numbered 1, 2, 3
  in feed order (dense_ids).
* Audit columns carry one load time for the whole run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date, parse_timestamp
from starmart.functions.money import invalid_amount, money_amount
from starmart.operators.joins import join_dimension
from starmart.operators.keys import first_per_key, first_seen
from starmart.operators.ordered import dense_ids

UNKNOWN = "NONE"
UNKNOWN_STORE_NAME = "No Store"
# The unknown campaign: audience, store, start and end.
UNKNOWN_CAMPAIGN = ("No Campaign", "NONE", dt.date(2020, 1, 1), dt.date(2099, 12, 31))

# Required cells per feed, in header order: (column, kind) where kind is
# "present" (not missing), "date" (parses as a date) or "time" (parses as a time).
REQUIRED: dict[str, tuple[tuple[str, str], ...]] = {
    "raw_members": (("Id", "present"), ("JoinDate", "date"), ("ExpirationDate", "date")),
    "raw_preferences": (("MemberID", "present"), ("Preference", "present")),
    "raw_marketing": (("CampaignID", "present"), ("CampaignStartDate", "date"), ("CampaignEndDate", "date")),
    "raw_orders": (("OrderID", "present"), ("OrderDate", "date")),
    "raw_order_items": (("OrderID", "present"), ("ItemName", "present")),
    "raw_order_status": (("OrderID", "present"), ("Status", "present"), ("StatusTimestamp", "time")),
}


def load_time_literal(at: dt.datetime) -> Column:
    """A wall-clock load time as a timestamp_ntz literal (time-zone independent)."""
    return F.lit(at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def _parsed(kind: str, c: str) -> Column:
    if kind == "date":
        return parse_date(c)
    if kind == "time":
        return parse_timestamp(c)
    return F.col(c)


def valid_row(feed: str) -> Column:
    """True when every required cell of the feed row is present and parses."""
    cond = F.lit(True)
    for c, kind in REQUIRED[feed]:
        cond = cond & _parsed(kind, c).isNotNull()
    return cond


def reject_reason(feed: str) -> tuple[Column, Column]:
    """(reason, raw_value) for the first required cell that is missing or does not parse."""
    reason = None
    value = None
    for c, kind in reversed(REQUIRED[feed]):
        missing = F.col(c).isNull()
        bad = missing if kind == "present" else _parsed(kind, c).isNull()
        text = F.when(missing, F.lit(f"missing {c}")).otherwise(F.lit(f"unparseable {c}"))
        reason = F.when(bad, text) if reason is None else F.when(bad, text).otherwise(reason)
        value = F.when(bad, F.col(c)) if value is None else F.when(bad, F.col(c)).otherwise(value)
    return reason, value


def _audit(loaded_at: Column, updated: bool = True) -> list[Column]:
    cols = [loaded_at.alias("created_at")]
    if updated:
        cols.append(loaded_at.alias("updated_at"))
    return cols


def build_dim_stores(orders: DataFrame, loaded_at: Column) -> DataFrame:
    """Distinct StoreIDs of the whole order feed, named 'Store <id>', plus ('NONE', 'No Store').

    The unknown store is folded into the same aggregation with a lower
    priority, so a feed store 'NONE' keeps 'Store NONE' and no extra shuffle runs.
    """
    seen = orders.where(F.col("StoreID").isNotNull()).select(
        F.col("StoreID").alias("store_id"),
        F.concat(F.lit("Store "), F.col("StoreID")).alias("store_name"),
        F.lit(0).alias("_priority"),
    )
    unknown = orders.sparkSession.range(1).select(
        F.lit(UNKNOWN).alias("store_id"), F.lit(UNKNOWN_STORE_NAME).alias("store_name"), F.lit(1).alias("_priority")
    )
    stores = seen.unionByName(unknown).groupBy("store_id").agg(
        F.min_by("store_name", "_priority").alias("store_name")
    )
    return stores.select("store_id", "store_name", *_audit(loaded_at))


def stage_rows_dim_members(members: DataFrame) -> DataFrame:
    """Every valid member row with parsed columns and feed_row, before first-row-wins."""
    return members.where(valid_row("raw_members")).select(
        "feed_row",
        F.col("Id").alias("member_id"),
        F.col("Name").alias("member_name"),
        F.col("MembershipType").alias("membership_type"),
        parse_date("JoinDate").alias("join_date"),
        parse_date("ExpirationDate").alias("expiration_date"),
    )


def stage_dim_members(members: DataFrame) -> DataFrame:
    """First valid row per member Id with its feed_row (unique per member)."""
    return first_per_key(stage_rows_dim_members(members), ["member_id"], "feed_row")


def build_dim_members(members: DataFrame, loaded_at: Column) -> DataFrame:
    """First valid row per member Id; both dates must parse."""
    return stage_dim_members(members).select(
        "member_id", "member_name", "membership_type", "join_date", "expiration_date", *_audit(loaded_at)
    )


def build_dim_member_preferences(preferences: DataFrame, loaded_at: Column) -> DataFrame:
    """Every preference row with a member and a preference, repeats kept, numbered in feed order."""
    kept = preferences.where(valid_row("raw_preferences")).select(
        "feed_row",
        F.col("MemberID").alias("member_id"),
        F.col("Preference").alias("preference_description"),
    )
    numbered = dense_ids(kept, "feed_row", "preference_id", domain=preferences.select("feed_row"))
    return numbered.select("preference_id", "member_id", "preference_description", *_audit(loaded_at))


def build_dim_campaigns(marketing: DataFrame, loaded_at: Column) -> DataFrame:
    """First valid row per CampaignID, plus the unknown campaign unless the feed has a valid 'NONE'."""
    valid = marketing.where(valid_row("raw_marketing")).select(
        F.struct(F.lit(0).alias("p"), F.col("feed_row").alias("r")).alias("_order"),
        F.col("CampaignID").alias("campaign_id"),
        F.col("TargetAudience").alias("target_audience"),
        F.col("StoreID").alias("store_id"),
        parse_date("CampaignStartDate").alias("campaign_start_date"),
        parse_date("CampaignEndDate").alias("campaign_end_date"),
    )
    audience, store, start, end = UNKNOWN_CAMPAIGN
    unknown = marketing.sparkSession.range(1).select(
        F.struct(F.lit(1).alias("p"), F.lit(0).cast("bigint").alias("r")).alias("_order"),
        F.lit(UNKNOWN).alias("campaign_id"),
        F.lit(audience).alias("target_audience"),
        F.lit(store).alias("store_id"),
        F.lit(start).alias("campaign_start_date"),
        F.lit(end).alias("campaign_end_date"),
    )
    first = first_per_key(valid.unionByName(unknown), ["campaign_id"], "_order")
    return first.select(
        "campaign_id", "target_audience", "store_id", "campaign_start_date", "campaign_end_date",
        *_audit(loaded_at),
    )


def build_dim_items(order_items: DataFrame, loaded_at: Column) -> DataFrame:
    """Distinct item names of the whole line feed, numbered by first appearance."""
    names = first_seen(order_items, "ItemName", "feed_row").withColumnRenamed("ItemName", "item_name")
    numbered = dense_ids(names, "first_row", "item_id", domain=order_items.select(F.col("feed_row").alias("first_row")))
    return numbered.select("item_id", "item_name", *_audit(loaded_at))


def stage_rows_fact_orders(orders: DataFrame) -> DataFrame:
    """Every valid order row with parsed columns and feed_row, before first-row-wins."""
    return orders.where(valid_row("raw_orders")).select(
        "feed_row",
        F.col("OrderID").alias("order_id"),
        F.col("MemberID").alias("member_id"),
        F.coalesce(F.col("StoreID"), F.lit(UNKNOWN)).alias("store_id"),
        F.coalesce(F.col("CampaignID"), F.lit(UNKNOWN)).alias("campaign_id"),
        parse_date("OrderDate").alias("order_date"),
        money_amount("SubTotal").alias("subtotal"),
        money_amount("Total").alias("total"),
    )


def stage_fact_orders(orders: DataFrame, whole: bool = False) -> DataFrame:
    """First valid row per OrderID with parsed columns, keeping the text of amounts that are not valid for domain checks.

    `whole` is for consumers of all columns, as in `first_per_key`.
    """
    valid = orders.where(valid_row("raw_orders")).select(
        "feed_row",
        F.col("OrderID").alias("order_id"),
        F.col("MemberID").alias("member_id"),
        F.coalesce(F.col("StoreID"), F.lit(UNKNOWN)).alias("store_id"),
        F.coalesce(F.col("CampaignID"), F.lit(UNKNOWN)).alias("campaign_id"),
        parse_date("OrderDate").alias("order_date"),
        money_amount("SubTotal").alias("subtotal"),
        money_amount("Total").alias("total"),
        invalid_amount("SubTotal").alias("subtotal_text"),
        invalid_amount("Total").alias("total_text"),
    )
    return first_per_key(valid, ["order_id"], "feed_row", whole)


def build_fact_orders(orders: DataFrame, loaded_at: Column) -> DataFrame:
    """First valid row per OrderID; missing store and campaign become 'NONE'; guests kept."""
    return stage_fact_orders(orders).select(
        "order_id", "member_id", "store_id", "campaign_id", "order_date", "subtotal", "total",
        loaded_at.alias("created_at"),
    )


def number_lines(kept: DataFrame, order_items: DataFrame, items: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Lines as `kept_lines` gives them from the feed `order_items`, with item_id, numbered in feed order.

    Other columns of `kept`, and of `items` than its audit times, come along. With the order ids of
    `orders`, `_has_order_id` tells which lines belong to one (see `dense_ids`).
    """
    resolved = join_dimension(kept, items.drop("created_at", "updated_at"), "item_name").drop("item_name")
    return dense_ids(resolved, "feed_row", "order_item_id", domain=order_items.select("feed_row"), parents=orders)


def stage_fact_order_items(order_items: DataFrame, items: DataFrame) -> DataFrame:
    """Kept lines with item_id, price and the text of a price that is not valid, numbered in feed order."""
    return number_lines(kept_lines(order_items), order_items, items)


def build_fact_order_items(order_items: DataFrame, items: DataFrame, loaded_at: Column) -> DataFrame:
    """Every line with an order id and item name, item resolved by exact name, numbered in feed order."""
    return stage_fact_order_items(order_items, items).select(
        "order_item_id", "order_id", "item_id", "price", loaded_at.alias("created_at")
    )


def kept_lines(order_items: DataFrame) -> DataFrame:
    """Order lines a load keeps, before numbering: feed_row, order_id, item_name, price and, where it is not valid, price_text."""
    return order_items.where(valid_row("raw_order_items")).select(
        "feed_row",
        F.col("OrderID").alias("order_id"),
        F.col("ItemName").alias("item_name"),
        invalid_amount("Price").alias("price_text"),
        money_amount("Price").alias("price"),
    )


def kept_statuses(order_status: DataFrame) -> DataFrame:
    """Status rows a load keeps, before numbering: feed_row, order_id, status, status_timestamp."""
    return order_status.where(valid_row("raw_order_status")).select(
        "feed_row",
        F.col("OrderID").alias("order_id"),
        F.col("Status").alias("status"),
        parse_timestamp("StatusTimestamp").alias("status_timestamp"),
    )


def number_statuses(kept: DataFrame, order_status: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Status rows as `kept_statuses` gives them from the feed `order_status`, numbered; `orders` is as in `number_lines`."""
    return dense_ids(kept, "feed_row", "status_id", domain=order_status.select("feed_row"), parents=orders)


def build_fact_order_status(order_status: DataFrame, loaded_at: Column) -> DataFrame:
    """Every status change with an order id, a status and a parseable time, numbered in feed order."""
    return number_statuses(kept_statuses(order_status), order_status).select("status_id", "order_id", "status", "status_timestamp", loaded_at.alias("created_at"))
