"""The nine warehouse tables: columns, keys, references and text limits."""

from __future__ import annotations

from pyspark.sql import types as T

AUDIT = ("created_at", "updated_at")

SCHEMAS: dict[str, T.StructType] = {
    "dim_dates": T.StructType([
        T.StructField("date_id", T.DateType(), False),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]),
    "dim_stores": T.StructType([
        T.StructField("store_id", T.StringType(), False),
        T.StructField("store_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "dim_members": T.StructType([
        T.StructField("member_id", T.StringType(), False),
        T.StructField("member_name", T.StringType()),
        T.StructField("membership_type", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("expiration_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "dim_member_preferences": T.StructType([
        T.StructField("preference_id", T.LongType(), False),
        T.StructField("member_id", T.StringType()),
        T.StructField("preference_description", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "dim_campaigns": T.StructType([
        T.StructField("campaign_id", T.StringType(), False),
        T.StructField("target_audience", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("campaign_start_date", T.DateType()),
        T.StructField("campaign_end_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "dim_items": T.StructType([
        T.StructField("item_id", T.LongType(), False),
        T.StructField("item_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "fact_orders": T.StructType([
        T.StructField("order_id", T.StringType(), False),
        T.StructField("member_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("subtotal", T.DecimalType(10, 2)),
        T.StructField("total", T.DecimalType(10, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "fact_order_items": T.StructType([
        T.StructField("order_item_id", T.LongType(), False),
        T.StructField("order_id", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "fact_order_status": T.StructType([
        T.StructField("status_id", T.LongType(), False),
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_timestamp", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
}

# Load order: parents before children.
TABLES = (
    "dim_dates",
    "dim_stores",
    "dim_members",
    "dim_campaigns",
    "dim_items",
    "fact_orders",
    "dim_member_preferences",
    "fact_order_items",
    "fact_order_status",
)

PRIMARY_KEYS: dict[str, str] = {
    "dim_dates": "date_id",
    "dim_stores": "store_id",
    "dim_members": "member_id",
    "dim_member_preferences": "preference_id",
    "dim_campaigns": "campaign_id",
    "dim_items": "item_id",
    "fact_orders": "order_id",
    "fact_order_items": "order_item_id",
    "fact_order_status": "status_id",
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_member_preferences", "member_id", "dim_members", "member_id"),
    ("fact_orders", "member_id", "dim_members", "member_id"),
    ("dim_campaigns", "store_id", "dim_stores", "store_id"),
    ("fact_orders", "store_id", "dim_stores", "store_id"),
    ("fact_orders", "campaign_id", "dim_campaigns", "campaign_id"),
    ("fact_orders", "order_date", "dim_dates", "date_id"),
    ("fact_order_items", "order_id", "fact_orders", "order_id"),
    ("fact_order_status", "order_id", "fact_orders", "order_id"),
    ("fact_order_items", "item_id", "dim_items", "item_id"),
)

# Declared text limits, VARCHAR(n), in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "dim_stores": {"store_id": 50, "store_name": 100},
    "dim_members": {"member_id": 50, "member_name": 100, "membership_type": 50},
    "dim_member_preferences": {"member_id": 50, "preference_description": 255},
    "dim_campaigns": {"campaign_id": 50, "target_audience": 100, "store_id": 50},
    "dim_items": {"item_name": 100},
    "fact_orders": {"order_id": 50, "member_id": 50, "store_id": 50, "campaign_id": 50},
    "fact_order_items": {"order_id": 50},
    "fact_order_status": {"order_id": 50, "status": 50},
}

# Money columns and the feed cell each is parsed from.
MONEY_COLUMNS: dict[str, dict[str, str]] = {
    "fact_orders": {"subtotal": "SubTotal", "total": "Total"},
    "fact_order_items": {"price": "Price"},
}


def conform(df, table: str):
    """Select and cast df's columns to the table's declared schema, in declared order."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])
