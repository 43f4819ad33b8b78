"""The warehouse: nine tables built lazily from the feeds, or read back from storage."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import loaders
from starmart.plans.calendar import DEFAULT_CALENDAR, Calendar, build_dim_dates
from starmart.schema import TABLES
from starmart.sources.feeds import Feeds


class Warehouse:
    """The nine tables as their loaders define them, before any quarantine.

    Tables are built on first use, so a report touches only the feeds it needs.
    Numbered tables run a small counting job when first built.
    """

    # Orders may name members that are not there, as nothing is quarantined.
    references_hold = False

    def __init__(self, feeds: Feeds, calendar: Calendar = DEFAULT_CALENDAR, loaded_at: dt.datetime | None = None):
        self.feeds = feeds
        self.calendar = calendar
        self.loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
        self._at = loaders.load_time_literal(self.loaded_at)

    @classmethod
    def from_parquet(cls, spark: SparkSession, feed_dir: str, calendar: Calendar = DEFAULT_CALENDAR) -> "Warehouse":
        return cls(Feeds.from_parquet(spark, feed_dir), calendar)

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession()

    @cached_property
    def dim_dates(self) -> DataFrame:
        return build_dim_dates(self.spark, self.calendar)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return loaders.build_dim_stores(self.feeds.orders, self._at)

    @cached_property
    def dim_members(self) -> DataFrame:
        return loaders.build_dim_members(self.feeds.members, self._at)

    @cached_property
    def dim_member_preferences(self) -> DataFrame:
        return loaders.build_dim_member_preferences(self.feeds.preferences, self._at)

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return loaders.build_dim_campaigns(self.feeds.marketing, self._at)

    @cached_property
    def dim_items(self) -> DataFrame:
        return loaders.build_dim_items(self.feeds.order_items, self._at)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return loaders.build_fact_orders(self.feeds.orders, self._at)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return loaders.build_fact_order_items(self.feeds.order_items, self.dim_items, self._at)

    @cached_property
    def fact_order_status(self) -> DataFrame:
        return loaders.build_fact_order_status(self.feeds.order_status, self._at)

    @cached_property
    def lines(self) -> DataFrame:
        """Loaded order lines without surrogate ids: order_id, item_name, price.

        Every kept line's name is in dim_items, so reports group by name
        directly instead of joining the item dimension.
        """
        return loaders.kept_lines(self.feeds.order_items).select("order_id", "item_name", "price")

    @property
    def item_lines(self) -> DataFrame:
        """Loaded order lines by item: order_id, item (see `name_items`), price."""
        return self.lines.withColumnRenamed("item_name", "item")

    def name_items(self, df: DataFrame) -> DataFrame:
        """df with item_name in place of the `item` of `item_lines`."""
        return df.withColumnRenamed("item", "item_name")

    @cached_property
    def statuses(self) -> DataFrame:
        """Loaded status rows without surrogate ids: order_id, status, status_timestamp."""
        return loaders.kept_statuses(self.feeds.order_status).select("order_id", "status", "status_timestamp")

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}
