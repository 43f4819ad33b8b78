"""Loading a new delivery into a stored warehouse, without reading the earlier feeds again.

Rows loaded before stay where they are: the new run names the runs that hold them and
writes only what it adds. The delivery's rows are checked as in a full load, and so are
rows that earlier loads quarantined for want of a parent. All tables, quarantines and
ids end as a full load of all deliveries would leave them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import first_seen
from starmart.operators.ordered import dense_ids
from starmart.plans import loaders
from starmart.plans.calendar import DEFAULT_CALENDAR, Calendar
from starmart.plans.load import LOADED, QUARANTINED, REASON, STATE, StoredWarehouse, check_rows
from starmart.schema import FOREIGN_KEYS, MONEY_COLUMNS, PRIMARY_KEYS, SCHEMAS, TABLES
from starmart.sources import sinks
from starmart.sources.feeds import Feeds

NUMBERED = ("dim_member_preferences", "fact_order_items", "fact_order_status")


def _is_placeholder(table: str):
    """Whether a row is the unknown store or campaign that a load adds by itself."""
    if table == "dim_stores":
        return (F.col("store_id") == loaders.UNKNOWN) & (F.col("store_name") == loaders.UNKNOWN_STORE_NAME)
    if table == "dim_campaigns":
        audience, store, start, end = loaders.UNKNOWN_CAMPAIGN
        return (
            (F.col("campaign_id") == loaders.UNKNOWN) & F.col("target_audience").eqNullSafe(F.lit(audience))
            & F.col("store_id").eqNullSafe(F.lit(store)) & (F.col("campaign_start_date") == F.lit(start)) & (F.col("campaign_end_date") == F.lit(end))
        )
    return F.lit(False)


def _delivered(table: str, batch: Feeds, at, last_id: int, known: DataFrame, items: DataFrame | None) -> DataFrame:
    """The delivery's rows of a table, numbered after `last_id`; keyed tables leave out keys of `known` rows."""
    if table == "dim_member_preferences":
        rows = loaders.build_dim_member_preferences(batch.preferences, at)
    elif table == "fact_order_status":
        rows = loaders.build_fact_order_status(batch.order_status, at)
    elif table == "fact_order_items":
        rows = loaders.stage_fact_order_items(batch.order_items, items).withColumn("created_at", at)
    if table in NUMBERED:
        return rows.withColumn(PRIMARY_KEYS[table], F.col(PRIMARY_KEYS[table]) + last_id)
    if table == "dim_items":
        names = first_seen(batch.order_items, "ItemName", "feed_row").withColumnRenamed("ItemName", "item_name")
        new = dense_ids(names.join(known, "item_name", "left_anti"), "first_row", "item_id", start=last_id + 1)
        return new.select("item_id", "item_name", at.alias("created_at"), at.alias("updated_at"))
    if table == "dim_stores":
        rows = loaders.build_dim_stores(batch.orders, at)
    elif table == "dim_members":
        rows = loaders.build_dim_members(batch.members, at)
    elif table == "dim_campaigns":
        rows = loaders.build_dim_campaigns(batch.marketing, at)
    else:
        rows = loaders.stage_fact_orders(batch.orders).withColumn("created_at", at)
    return rows.join(known, PRIMARY_KEYS[table], "left_anti")


def refresh_warehouse(spark: SparkSession, root: str, batch: Feeds, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Load a later delivery of the feeds into the newest run under root, as a new run.

    `batch` holds rows that follow all earlier ones in feed order; feeds may be empty.
    The run is published when all nine tables are written. Returns one row per table:
    table_name, rows_before, rows_released (from quarantine), rows_loaded and rows_quarantined.

    A delivered store or campaign named like the unknown one takes its place. If that
    campaign can't be loaded, the orders that named it are checked anew.
    """
    old = StoredWarehouse(spark, root, calendar)
    run_id = sinks.new_run_id()
    at = loaders.load_time_literal(dt.datetime.now().replace(microsecond=0))
    loaded: dict[str, DataFrame] = {}
    parts: dict[str, list[str]] = {}
    lost: set[str] = set()
    counts, items = [], None
    for table in TABLES:
        key, columns = PRIMARY_KEYS[table], [f.name for f in SCHEMAS[table].fields]
        before, held = old.table(table), old.quarantine(table)
        every = before.unionByName(held.drop(REASON))
        if table == "dim_dates":
            fresh, replaced = every.where(F.lit(False)), False
        else:
            last_id = every.agg(F.max(key)).first()[0] or 0 if table in (*NUMBERED, "dim_items") else 0
            known = every.where(~F.coalesce(_is_placeholder(table), F.lit(False)))
            known = known.select("item_name" if table == "dim_items" else key)
            fresh = _delivered(table, batch, at, last_id, known, items)
            # The placeholder is built with every delivery; only a feed's own row may replace it.
            fresh = fresh.where(~F.coalesce(_is_placeholder(table), F.lit(False)))
            replaced = table in ("dim_stores", "dim_campaigns") and not fresh.where(F.col(key) == loaders.UNKNOWN).isEmpty()
        amounts = {c: f"{c}_text" for c in MONEY_COLUMNS.get(table, {})}

        # A row held for another reason than a missing parent stays held; a loaded one stays loaded
        # unless it was replaced or a parent's table lost a row.
        again = held.where(F.col(REASON).startswith("orphan ")).drop(REASON)
        settled = held.where(~F.col(REASON).startswith("orphan "))
        recheck = replaced or any(parent in lost for child, _, parent, _ in FOREIGN_KEYS if child == table)
        if recheck:
            again = again.unionByName(before)
        if replaced:
            again, settled = again.where(F.col(key) != loaders.UNKNOWN), settled.where(F.col(key) != loaders.UNKNOWN)
        checked = [
            check_rows(table, fresh, loaded, calendar, amounts).select(*columns, REASON),
            check_rows(table, again, loaded, calendar, {}).select(*columns, REASON),
            settled.select(*columns, REASON),
        ]
        rows = checked[0].unionByName(checked[1]).unionByName(checked[2])
        state = F.when(F.col(REASON).isNull(), F.lit(LOADED)).otherwise(F.lit(QUARANTINED))
        rows.withColumn(STATE, state).write.partitionBy(STATE).parquet(f"{sinks.run_dir(root, run_id)}/{table}")

        parts[table] = [] if recheck else [*old.parts(table), old.run_id]
        new = StoredWarehouse(spark, root, calendar, run_id, {table: parts[table]})
        loaded[table] = new.table(table)
        if table == "dim_items":
            items = loaded[table].unionByName(new.quarantine(table).drop(REASON))
        if recheck and not before.join(loaded[table], key, "left_anti").isEmpty():
            lost.add(table)
        released = held.select(key).join(loaded[table].select(key), key, "left_semi").count()
        counts.append((table, before.count(), released, loaded[table].count(), new.quarantine(table).count()))
    sinks.write_parts(spark, root, run_id, parts)
    summary = spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_released bigint, rows_loaded bigint, rows_quarantined bigint"
    )
    sinks.write_manifest(spark, root, run_id, summary.select("table_name", "rows_loaded", "rows_quarantined"))
    return summary
