"""Publishing the four standard reports, each to its own output in its sort order."""

from __future__ import annotations

from copy import copy
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.session import shared_dir
from starmart.sources import sinks

STANDARD_REPORTS = {
    "revenue_by_store_campaign": reports.revenue_by_store_campaign,
    "monthly_spender_extremes": reports.monthly_spender_extremes,
    "monthly_item_popularity": reports.monthly_item_popularity,
    "store_fulfilment_times": reports.store_fulfilment_times,
}


# What each report adds up to: the column whose sum is its total.
REPORT_AMOUNTS = {
    "revenue_by_store_campaign": "gross_revenue",
    "monthly_spender_extremes": "total_spent",
    "monthly_item_popularity": "total_revenue",
    "store_fulfilment_times": "total_orders",
}


def write_reports(spark: SparkSession, wh, out_root: str) -> dict[str, DataFrame]:
    """Compute the standard reports, write each as the current version of `<out_root>/<report>`, and return them as stored.

    A sorted DataFrame is written as range-partitioned part files in order,
    so reading the parts in name order gives the report's sort order.
    """
    return {name: sinks.replace(build(wh), f"{out_root.rstrip('/')}/{name}") for name, build in STANDARD_REPORTS.items()}


def publish_reports(spark: SparkSession, wh, out_root: str) -> DataFrame:
    """Write the standard reports from feeds. Returns one row per report: report_name, report_rows.

    All four reports read the orders, which are built once and kept in the shared folder.
    """
    shared_dir(spark)
    orders = wh.fact_orders.select("order_id", "member_id", "store_id", "campaign_id", "order_date", "total").checkpoint()
    wh = copy(wh)
    wh.fact_orders = orders
    counts = [(name, report.count()) for name, report in write_reports(spark, wh, out_root).items()]
    return spark.createDataFrame(counts, "report_name string, report_rows bigint")


def report_totals(spark: SparkSession, wh, out_root: str) -> DataFrame:
    """Write the standard reports of a stored warehouse. Returns one row per report: report_name, report_rows, report_total.

    Its tables are read where they are stored, so none is copied first.
    """
    totals = [
        report.agg(F.count("*").alias("report_rows"), F.sum(REPORT_AMOUNTS[name]).cast("decimal(20,2)").alias("report_total"))
        .select(F.lit(name).alias("report_name"), "*")
        for name, report in write_reports(spark, wh, out_root).items()
    ]
    return reduce(DataFrame.unionAll, totals)
