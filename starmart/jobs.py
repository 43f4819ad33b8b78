"""Runnable jobs: each takes a SparkSession and the folder holding the raw feeds.

The folder holds one Parquet table per feed (`raw_members.parquet`, ...).
Every job reads the feeds, builds what it needs and returns a DataFrame
without collecting it; jobs that write take their output folder from the
session (see starmart.session).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import (
    affinity,
    analytics,
    documents,
    estimates,
    faults,
    history,
    incremental,
    load,
    loaders,
    menu,
    models,
    profile,
    publish,
    quality,
    refresh,
    reports,
)
from starmart.plans.warehouse import Warehouse
from starmart.session import job_dir
from starmart.sources import sinks
from starmart.sources.feeds import Feeds
from starmart.streaming import jobs as streams


def _wh(spark: SparkSession, feed_dir: str) -> Warehouse:
    return Warehouse.from_parquet(spark, feed_dir)


def _write(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """Build a warehouse table, store it as the current version and return it as stored."""
    return sinks.replace(_wh(spark, feed_dir).table(table), job_dir(spark, table, feed_dir))


# Loaders -----------------------------------------------------------------

def build_dim_stores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The store dimension: distinct store ids of the whole order feed, plus the unknown store."""
    return _write(spark, feed_dir, "dim_stores")


def build_dim_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The member dimension: the first valid row per member id."""
    return _write(spark, feed_dir, "dim_members")


def build_dim_member_preferences(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Member preferences: every row with a member and a preference, numbered in feed order."""
    return _write(spark, feed_dir, "dim_member_preferences")


def build_dim_campaigns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The campaign dimension: the first valid row per campaign id, plus the unknown campaign."""
    return _write(spark, feed_dir, "dim_campaigns")


def build_dim_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The item dimension: distinct item names numbered by first appearance."""
    return _write(spark, feed_dir, "dim_items")


def build_dim_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The calendar dimension for the default date range."""
    return _write(spark, feed_dir, "dim_dates")


def build_fact_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The order fact table: first valid row per order id, unknown store and campaign defaulted."""
    return _write(spark, feed_dir, "fact_orders")


def build_fact_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The order line fact table: every line with an order and item, item resolved, repeats kept."""
    return _write(spark, feed_dir, "fact_order_items")


def build_fact_order_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The order status fact table: every status change with a parseable time, repeats kept."""
    return _write(spark, feed_dir, "fact_order_status")


def build_member_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every version of each member's record, stored as the current member history."""
    found = history.member_history(Feeds.from_parquet(spark, feed_dir).members)
    return sinks.replace(found, job_dir(spark, "member_history", feed_dir))


def apply_order_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The order table with each order's latest valid delivery, stored in place of the current one."""
    found = history.corrected_orders(Feeds.from_parquet(spark, feed_dir).orders)
    return sinks.replace(found, job_dir(spark, "corrected_orders", feed_dir))


# Standard reports ----------------------------------------------------------

def revenue_by_store_campaign(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gross revenue, order count and average order value per store and campaign."""
    return reports.revenue_by_store_campaign(_wh(spark, feed_dir))


def monthly_spender_extremes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per calendar month, the members who spent most and least, all ties included."""
    return reports.monthly_spender_extremes(_wh(spark, feed_dir))


def monthly_item_popularity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per calendar month, the k most and k least sold items by line count, ties included."""
    return reports.monthly_item_popularity(_wh(spark, feed_dir))


def store_fulfilment_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average processing, delivery and total minutes per store, over orders with all three milestones."""
    return reports.store_fulfilment_times(_wh(spark, feed_dir))


def revenue_by_member(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gross revenue, order count and average order value per member (guests and unknown members excluded)."""
    return reports.revenue_by_member(_wh(spark, feed_dir))


def revenue_by_membership_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gross revenue, order count and average order value per membership tier, taken verbatim."""
    return reports.revenue_by_membership_type(_wh(spark, feed_dir))


# Feed views and integrity checks --------------------------------------------------

def _raw(spark: SparkSession, feed_dir: str) -> Feeds:
    return Feeds.from_parquet(spark, feed_dir, normalize=False)


def normalize_feed_nulls(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The order feed bound by header name with missing cells as nulls."""
    return Feeds.from_parquet(spark, feed_dir).orders


def parse_feed_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every date cell of the member, campaign and order feeds with its parsed date or null."""
    return quality.parse_feed_dates(_raw(spark, feed_dir))


def parse_status_timestamps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every status time with its parsed wall-clock timestamp or null."""
    return quality.parse_status_timestamps(_raw(spark, feed_dir))


def parse_money_amounts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every amount cell of the order and line feeds as money, flagged when not valid."""
    return quality.parse_money_amounts(_raw(spark, feed_dir))


def feed_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every feed row a loader drops, with the first required cell that is missing or unparseable."""
    rejects = quality.feed_rejects(Feeds.from_parquet(spark, feed_dir))
    return sinks.replace(rejects, job_dir(spark, "feed_rejects", feed_dir), partition_by="feed").select(rejects.columns)


def check_unique_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Missing or repeated keys among rows offered to the first-row-wins loaders."""
    return quality.check_unique_keys(_raw(spark, feed_dir))


def check_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orphan values on the nine foreign keys, with the number of child rows holding each."""
    return quality.check_foreign_keys(_wh(spark, feed_dir))


def check_column_domains(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Text longer than its declared limit and amounts that are not valid money, per warehouse row."""
    return quality.check_column_domains(_wh(spark, feed_dir))


def load_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per row-wise loader: rows read, rejected, superseded by an earlier row with the same key, and loaded."""
    return quality.load_row_counts(Feeds.from_parquet(spark, feed_dir))


def recover_orphan_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orphan keys that differ from a parent's key only in letter case or outer white space."""
    return quality.recover_orphan_keys(_wh(spark, feed_dir))


def item_name_variants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Item names that differ only in case or white space, and so load as separate items."""
    return quality.item_name_variants(Feeds.from_parquet(spark, feed_dir))


# Analytic reports ---------------------------------------------------------------------

def member_lifetime_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per member: first and last order date, orders, revenue and active months."""
    return analytics.member_lifetime_value(_wh(spark, feed_dir))


def member_cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly retention of members grouped by the month of their first order."""
    return analytics.member_cohort_retention(_wh(spark, feed_dir))


def repeat_customer_rate_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per month: ordering members, those who ordered in an earlier month, and new ones."""
    return analytics.repeat_customer_rate_by_month(_wh(spark, feed_dir))


def active_members_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Members holding a valid membership in each calendar month, by tier."""
    return analytics.active_members_by_month(_wh(spark, feed_dir))


def orders_outside_membership(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Member orders placed before joining or after the membership expired."""
    return analytics.orders_outside_membership(_wh(spark, feed_dir))


def preference_counts_by_tier(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many members of each tier hold each preference, and how many rows."""
    return analytics.preference_counts_by_tier(_wh(spark, feed_dir))


def campaign_window_compliance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per campaign: orders, those inside its dates, at its store, both, and revenue."""
    return analytics.campaign_window_compliance(_wh(spark, feed_dir))


def campaign_uplift_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue per order inside and outside each campaign's dates, at the campaign's store."""
    return analytics.campaign_uplift_by_store(_wh(spark, feed_dir))


def membership_tier_monthly_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue, orders and ordering members per tier and calendar month."""
    return analytics.membership_tier_monthly_revenue(_wh(spark, feed_dir))


def top_members_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The k biggest-spending members of each store, ties included."""
    return analytics.top_members_by_store(_wh(spark, feed_dir))


def dormant_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Members with a live membership and no order in the last `days` days of order history."""
    return analytics.dormant_members(_wh(spark, feed_dir))


def order_status_milestones(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per order in the status table with the first time of each lifecycle status."""
    return analytics.order_status_milestones(_wh(spark, feed_dir))


def status_funnel_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per store: orders, orders reaching each status, cancelled, and with no status row."""
    return analytics.status_funnel_by_store(_wh(spark, feed_dir))


def status_sequence_anomalies(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders whose milestones are out of order, or that were both delivered and cancelled."""
    return analytics.status_sequence_anomalies(_wh(spark, feed_dir))


def store_monthly_fulfilment_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average processing, delivery and total minutes per store and month of submission."""
    return analytics.store_monthly_fulfilment_times(_wh(spark, feed_dir))


def basket_size_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per store: orders with lines, lines, average lines and average line value per order."""
    return analytics.basket_size_by_store(_wh(spark, feed_dir))


def order_amount_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each order's subtotal against the sum of its line prices."""
    return analytics.order_amount_reconciliation(_wh(spark, feed_dir))


def item_revenue_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Units, distinct orders and revenue for every item in every calendar month."""
    return analytics.item_revenue_by_month(_wh(spark, feed_dir))


def hourly_order_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders per store by weekday (Monday 0) and hour of their first 'Submitted' time."""
    return analytics.hourly_order_profile(_wh(spark, feed_dir))


def weekday_revenue_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders and revenue per store by day of week (Monday 0), with day name and weekend flag."""
    return analytics.weekday_revenue_by_store(_wh(spark, feed_dir))


def monthly_revenue_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gross revenue and order count per store and calendar month."""
    return analytics.monthly_revenue_by_store(_wh(spark, feed_dir))


def store_revenue_rank_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stores ranked by gross revenue within each month (nulls first, ties share a rank)."""
    return analytics.store_revenue_rank_by_month(_wh(spark, feed_dir))


def revenue_by_campaign_audience(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gross revenue, orders and average order value per campaign audience string."""
    return analytics.revenue_by_campaign_audience(_wh(spark, feed_dir))


def guest_revenue_share_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per month: orders and revenue from guests against member accounts."""
    return analytics.guest_revenue_share_by_month(_wh(spark, feed_dir))


# Percentiles, sketches and samples ------------------------------------------------------

def fulfilment_time_percentiles_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of total fulfilment minutes per store."""
    return estimates.fulfilment_time_percentiles_by_store(_wh(spark, feed_dir))


def approx_fulfilment_quantiles_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sketch estimates of the median and 90th percentile of total fulfilment minutes per store."""
    return estimates.approx_fulfilment_quantiles_by_store(_wh(spark, feed_dir))


def approx_order_value_quantiles_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sketch estimates of the 50th, 90th and 99th percentile of order total per store."""
    return estimates.approx_order_value_quantiles_by_store(_wh(spark, feed_dir))


def approx_distinct_members_by_store_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct ordering members per store and month, with order counts."""
    return estimates.approx_distinct_members_by_store_month(_wh(spark, feed_dir))


def approx_top_items_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Items on at least `share` of a month's lines, with their line counts."""
    return estimates.approx_top_items_by_month(_wh(spark, feed_dir))


def order_audit_sample(spark: SparkSession, feed_dir: str) -> DataFrame:
    """A uniform random sample of up to k orders per store for manual audit."""
    return estimates.order_audit_sample(_wh(spark, feed_dir))


# Loads and publishing -------------------------------------------------------------------

def build_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the warehouse into a new run under the session's shared folder."""
    root = job_dir(spark, "warehouse", feed_dir)
    return load.build_warehouse(spark, Feeds.from_parquet(spark, feed_dir), root)


def load_warehouse_or_stop(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all nine tables, or report the violations per table and leave the last run as it is."""
    return load.load_or_stop(spark, Feeds.from_parquet(spark, feed_dir), job_dir(spark, "strict_warehouse", feed_dir))


def load_repaired_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the warehouse with its recoverable orphan keys mended."""
    return load.load_repaired(spark, Feeds.from_parquet(spark, feed_dir), job_dir(spark, "repaired_warehouse", feed_dir))


def quarantine_root_causes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The faults behind all quarantined rows, with the rows that each blocks."""
    return faults.quarantine_root_causes(_wh(spark, feed_dir))


def refresh_warehouse_with_batch(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all but the latest tenth of each feed, then refresh that warehouse with the rest."""
    earlier, latest = Feeds.from_parquet(spark, feed_dir).split_latest(10)
    root = f"{job_dir(spark, 'refreshed_warehouse', feed_dir)}/{sinks.new_run_id()}"
    load.build_warehouse(spark, earlier, root)
    return refresh.refresh_warehouse(spark, root, latest)


def insert_new_orders(spark: SparkSession, feed_dir: str, since: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Store the orders dated before `since`, then merge all other order rows into them."""
    feed = Feeds.from_parquet(spark, feed_dir).orders
    early = F.coalesce(loaders.parse_date("OrderDate") < F.lit(since), F.lit(False))
    at = loaders.load_time_literal(dt.datetime.now().replace(microsecond=0))
    path = f"{job_dir(spark, 'insert_new_orders', feed_dir)}/{sinks.new_run_id()}/fact_orders"
    sinks.overwrite(loaders.build_fact_orders(feed.where(early), at), path)
    return incremental.insert_new_orders(spark, path, feed.where(~early), at).drop("created_at")


def append_status_batch(spark: SparkSession, feed_dir: str, since: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Store the status rows timed before `since`, then append all others with continued ids."""
    feed = Feeds.from_parquet(spark, feed_dir).order_status
    early = F.coalesce(loaders.parse_timestamp("StatusTimestamp") < loaders.load_time_literal(since), F.lit(False))
    at = loaders.load_time_literal(dt.datetime.now().replace(microsecond=0))
    path = f"{job_dir(spark, 'append_status_batch', feed_dir)}/{sinks.new_run_id()}/fact_order_status"
    sinks.overwrite(loaders.build_fact_order_status(feed.where(early), at), path)
    return incremental.append_status_batch(spark, path, feed.where(~early), at).drop("created_at")


def _stored(spark: SparkSession, feed_dir: str) -> load.StoredWarehouse:
    """Load the feeds' warehouse and open it as stored."""
    build_warehouse(spark, feed_dir)
    return load.StoredWarehouse(spark, job_dir(spark, "warehouse", feed_dir))


def report_loaded_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The four standard reports over the stored warehouse, each written, with rows and total of each."""
    return publish.report_totals(spark, _stored(spark, feed_dir), job_dir(spark, "loaded_reports", feed_dir))


def warehouse_row_counts_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fact rows loaded and quarantined, by the month of their order."""
    return quality.row_counts_by_month(_stored(spark, feed_dir))


def build_order_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One record per loaded order with its lines and status history."""
    return documents.build_order_documents(_stored(spark, feed_dir), job_dir(spark, "order_documents", feed_dir))


def merge_item_variants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge items whose names differ only in case or white space, and re-point their lines."""
    wh = _wh(spark, feed_dir)
    wh.dim_items = items = build_dim_items(spark, feed_dir)
    lines = sinks.replace(wh.fact_order_items, job_dir(spark, "fact_order_items", feed_dir))
    return menu.merge_item_variants(items, lines, job_dir(spark, "merged_items", feed_dir))


def profile_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gaps, lengths, frequent values and formats of every column of the feeds."""
    return profile.profile_feeds(Feeds.from_parquet(spark, feed_dir))


def store_peak_open_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The most orders each store had open at one moment of each day."""
    return analytics.store_peak_open_orders(_wh(spark, feed_dir))


def publish_reports(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the four standard reports under the session's shared folder."""
    return publish.publish_reports(spark, _wh(spark, feed_dir), job_dir(spark, "reports", feed_dir))


# Streams ------------------------------------------------------------------------------------

def stream_order_status_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream the status feed into fact_order_status with rejects set aside."""
    out = job_dir(spark, "stream_order_status_ingest", feed_dir)
    return streams.ingest_order_status(spark, f"{feed_dir}/raw_order_status.parquet", out)


def stream_orders_first_wins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream the order feed into fact_orders; the first valid row per order id wins across batches."""
    out = job_dir(spark, "stream_orders_first_wins", feed_dir)
    return streams.ingest_orders_first_wins(spark, f"{feed_dir}/raw_orders.parquet", out)


def stream_store_fulfilment_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per-store fulfilment times, kept current as order and status rows stream in."""
    out = job_dir(spark, "stream_store_fulfilment_times", feed_dir)
    return streams.live_store_fulfilment_times(spark, f"{feed_dir}/raw_orders.parquet", f"{feed_dir}/raw_order_status.parquet", out)


def stream_revenue_by_store_campaign(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue per store and campaign, kept current as the order feed streams in."""
    out = job_dir(spark, "stream_revenue_by_store_campaign", feed_dir)
    return streams.live_revenue_by_store_campaign(spark, f"{feed_dir}/raw_orders.parquet", f"{feed_dir}/raw_marketing.parquet", out)


def stream_hourly_store_submissions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders submitted per store and clock hour, from the status stream, late rows included."""
    out = job_dir(spark, "stream_hourly_store_submissions", feed_dir)
    return streams.live_hourly_store_submissions(spark, f"{feed_dir}/raw_orders.parquet", f"{feed_dir}/raw_order_status.parquet", out)


def stream_late_status_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Flag status rows more than `lateness_seconds` behind the latest event time seen before them."""
    out = job_dir(spark, "stream_late_status_rows", feed_dir)
    return streams.late_status_rows(spark, f"{feed_dir}/raw_order_status.parquet", out)


def item_pair_affinity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Item pair affinity over all loaded order lines, whether or not the order exists."""
    return affinity.warehouse_item_pair_affinity(_wh(spark, feed_dir))


# Models -----------------------------------------------------------------------------------------

def member_spend_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Segments of members by recency, frequency and monetary value (k-means on scaled logs)."""
    return models.member_spend_segments(_wh(spark, feed_dir))


def delivery_time_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predict an order's total fulfilment minutes; scores every submitted order."""
    return models.delivery_time_model(_wh(spark, feed_dir))


def cancellation_risk_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Probability that an order is cancelled; scores every order."""
    return models.cancellation_risk_model(_wh(spark, feed_dir))


def store_revenue_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Next month's gross revenue per store from a least-squares trend over its monthly revenue."""
    return models.store_revenue_forecast(_wh(spark, feed_dir))


def item_recommendations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Up to n items per member that the member has not bought, from implicit-feedback ALS."""
    return models.item_recommendations(_wh(spark, feed_dir))
