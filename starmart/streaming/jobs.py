"""Streaming loads and live reports.

Every job reads its feed with readStream in delivery order, handles each
micro-batch in foreachBatch with ordinary DataFrame code, and keeps its
progress in a checkpoint folder under its output root, so stopping and
re-running a job with the same root resumes where it left off. Outputs are
BatchOutput folders (see batches.py): exactly one committed copy per batch.

Live reports keep per-batch partial results (first order rows, per-order
status minimums, revenue increments) rather than raw rows, and compute the
current report from them on demand; minimums and first-row-wins merge in
any order, so rows may arrive late or out of order without a cut-off.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_timestamp
from starmart.functions.nulls import normalize_nulls
from starmart.operators.keys import first_per_key
from starmart.operators.ordered import dense_ids, running_max_before
from starmart.plans import loaders, reports
from starmart.plans.quality import feed_rejects_of
from starmart.sources.feeds import read_feed
from starmart.streaming.batches import BatchOutput
from starmart.streaming.feeds import read_feed_stream

STATUS_TABLE = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_timestamp", T.TimestampNTZType()),
])
ORDER_TABLE = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("subtotal", T.DecimalType(10, 2)),
    T.StructField("total", T.DecimalType(10, 2)),
])
REJECTS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("feed_row", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_value", T.StringType()),
])
ORDER_STORES = T.StructType([
    T.StructField("feed_row", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
])
STATUS_MINIMUMS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_timestamp", T.TimestampNTZType()),
])
STORE_IDS = T.StructType([T.StructField("StoreID", T.StringType())])
ROW_TOTALS = T.StructType([T.StructField("rows", T.LongType())])
REVENUE_INCREMENTS = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("revenue", T.DecimalType(20, 2)),
    T.StructField("orders", T.LongType()),
])
LATE_ROWS = T.StructType([
    T.StructField("feed_row", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_timestamp", T.TimestampNTZType()),
    T.StructField("lag_seconds", T.LongType()),
])
HIGH_MARKS = T.StructType([T.StructField("high_mark", T.TimestampNTZType())])


def _run(stream: DataFrame, handle, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, in as many micro-batches as the source gives, then stop."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            handle(df, batch_id)
        finally:
            df.unpersist()

    q = (
        stream.writeStream.outputMode(mode).foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def _new_orders(feed: DataFrame) -> DataFrame:
    """The first valid row of each order id, in the micro-batch that brings the id. Run in update mode.

    The keyed state has an id's first row, by batch time and then feed_row, and
    the time of its latest batch. The two times are equal only in its first batch.
    """
    columns = [f.name for f in ORDER_TABLE.fields if f.name != "order_id"]
    valid = loaders.stage_rows_fact_orders(feed).withColumn("batch_time", F.current_timestamp())
    seen = valid.groupBy("order_id").agg(
        F.min(F.struct("batch_time", "feed_row", *columns)).alias("first"), F.max("batch_time").alias("latest")
    )
    return seen.where("first.batch_time = latest").select("order_id", *[f"first.{c}" for c in columns])


def _load_time() -> F.Column:
    return loaders.load_time_literal(dt.datetime.now().replace(microsecond=0))


# Loads ------------------------------------------------------------------------------

def ingest_order_status(spark: SparkSession, status_path: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the status feed into fact_order_status with rejects set aside.

    status_id continues across batches, so the ids equal those of one batch
    load. Each batch leaves the number of rows so far for the next one.
    """
    table = BatchOutput(spark, f"{out_root}/fact_order_status", STATUS_TABLE)
    rejects = BatchOutput(spark, f"{out_root}/rejects", REJECTS)
    totals = BatchOutput(spark, f"{out_root}/row_totals", ROW_TOTALS)

    def handle(df: DataFrame, batch_id: int) -> None:
        rejects.write(feed_rejects_of("raw_order_status", df), batch_id)
        last = totals.read_batch(batch_id - 1).first()
        before = last["rows"] if last else 0
        table.write(dense_ids(loaders.kept_statuses(df), "feed_row", "status_id", start=before + 1), batch_id)
        rows = before + table.read_batch(batch_id).count()
        totals.write(spark.createDataFrame([(rows,)], ROW_TOTALS), batch_id)

    _run(read_feed_stream(spark, status_path, "raw_order_status", max_files_per_trigger), handle, f"{out_root}/_checkpoint")
    return table.read()


def ingest_orders_first_wins(spark: SparkSession, orders_path: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the order feed into fact_orders; the first valid row per order id wins across batches.

    Ids already written are remembered in the checkpointed keyed state, so a
    restart resumes it. Rejected rows go to a reject output from a second
    query over the same feed.
    """
    table = BatchOutput(spark, f"{out_root}/fact_orders", ORDER_TABLE)
    rejects = BatchOutput(spark, f"{out_root}/rejects", REJECTS)
    feed = read_feed_stream(spark, orders_path, "raw_orders", max_files_per_trigger)
    _run(
        feed,
        lambda df, batch_id: rejects.write(feed_rejects_of("raw_orders", df), batch_id),
        f"{out_root}/_checkpoint_rejects",
    )
    _run(_new_orders(feed), table.write, f"{out_root}/_checkpoint_orders", "update")
    return table.read()


# Live reports -----------------------------------------------------------------------------

def _order_partials(spark: SparkSession, orders_path: str, out_root: str, max_files_per_trigger: int | None) -> tuple[BatchOutput, BatchOutput]:
    """Stream orders into per-batch first rows (order_id, store_id) and seen store ids."""
    firsts = BatchOutput(spark, f"{out_root}/order_firsts", ORDER_STORES)
    stores = BatchOutput(spark, f"{out_root}/store_ids", STORE_IDS)

    def handle(df: DataFrame, batch_id: int) -> None:
        stores.write(df.where(F.col("StoreID").isNotNull()).select("StoreID").distinct(), batch_id)
        staged = loaders.stage_fact_orders(df).select("feed_row", "order_id", "store_id")
        firsts.write(staged, batch_id)

    _run(read_feed_stream(spark, orders_path, "raw_orders", max_files_per_trigger), handle, f"{out_root}/_checkpoint_orders")
    return firsts, stores


def _status_minimums(spark: SparkSession, status_path: str, out_root: str, statuses: dict[str, str], max_files_per_trigger: int | None) -> BatchOutput:
    """Stream statuses into per-batch earliest times per order and milestone status."""
    mins = BatchOutput(spark, f"{out_root}/status_minimums", STATUS_MINIMUMS)

    def handle(df: DataFrame, batch_id: int) -> None:
        kept = loaders.kept_statuses(df).where(F.col("status").isin(*statuses.values()))
        mins.write(kept.groupBy("order_id", "status").agg(F.min("status_timestamp").alias("status_timestamp")), batch_id)

    _run(read_feed_stream(spark, status_path, "raw_order_status", max_files_per_trigger), handle, f"{out_root}/_checkpoint_status")
    return mins


def _orders_from(firsts: BatchOutput) -> DataFrame:
    return first_per_key(firsts.read(), ["order_id"], "feed_row").select("order_id", "store_id")


def live_store_fulfilment_times(
    spark: SparkSession, orders_path: str, status_path: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-store fulfilment times, kept current as order and status rows stream in."""
    firsts, stores = _order_partials(spark, orders_path, out_root, max_files_per_trigger)
    mins = _status_minimums(spark, status_path, out_root, reports.MILESTONES, max_files_per_trigger)
    wh = SimpleNamespace(
        statuses=mins.read(),
        fact_orders=_orders_from(firsts),
        dim_stores=loaders.build_dim_stores(stores.read(), _load_time()),
    )
    return reports.store_fulfilment_times(wh, sort=False)


def live_revenue_by_store_campaign(
    spark: SparkSession, orders_path: str, marketing_path: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Revenue per store and campaign, kept current as the order feed streams in.

    Each batch adds only orders whose id is new, so a later row for a counted
    order changes nothing; the report sums the increments.
    """
    increments = BatchOutput(spark, f"{out_root}/revenue_increments", REVENUE_INCREMENTS)
    stores = BatchOutput(spark, f"{out_root}/store_ids", STORE_IDS)
    feed = read_feed_stream(spark, orders_path, "raw_orders", max_files_per_trigger)

    def add(new: DataFrame, batch_id: int) -> None:
        revenue = [F.sum("total").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("orders")]
        increments.write(new.groupBy("store_id", "campaign_id").agg(*revenue), batch_id)

    _run(
        feed,
        lambda df, batch_id: stores.write(df.where(F.col("StoreID").isNotNull()).select("StoreID").distinct(), batch_id),
        f"{out_root}/_checkpoint_stores",
    )
    _run(_new_orders(feed), add, f"{out_root}/_checkpoint_orders", "update")
    per_group = increments.read().groupBy("store_id", "campaign_id").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("gross_revenue"), F.sum("orders").cast("bigint").alias("total_orders")
    )
    at = _load_time()
    campaigns = loaders.build_dim_campaigns(read_feed(spark, marketing_path, "raw_marketing"), at)
    return reports.store_campaign_report(per_group, loaders.build_dim_stores(stores.read(), at), campaigns, sort=False)


def live_hourly_store_submissions(
    spark: SparkSession, orders_path: str, status_path: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Orders submitted per store and clock hour, from the status stream, late rows included."""
    mins = _status_minimums(spark, status_path, out_root, {"submitted": "Submitted"}, max_files_per_trigger)
    submitted = mins.read().groupBy("order_id").agg(F.min("status_timestamp").alias("t"))
    orders = loaders.build_fact_orders(read_feed(spark, orders_path, "raw_orders"), _load_time()).select("order_id", "store_id")
    hour = F.make_timestamp_ntz(F.year("t"), F.month("t"), F.dayofmonth("t"), F.hour("t"), F.lit(0), F.lit(0))
    return submitted.join(orders, "order_id").groupBy("store_id", hour.alias("window_start")).agg(F.count(F.lit(1)).alias("orders"))


def late_status_rows(
    spark: SparkSession, status_path: str, out_root: str, max_files_per_trigger: int | None = None, lateness_seconds: int = 3600
) -> DataFrame:
    """Flag status rows more than `lateness_seconds` behind the latest event time seen before them.

    Each batch leaves the latest time so far for the next one; inside a batch
    it is a bucketed running maximum over feed_row.
    """
    late = BatchOutput(spark, f"{out_root}/late_rows", LATE_ROWS)
    marks = BatchOutput(spark, f"{out_root}/high_marks", HIGH_MARKS)

    def handle(df: DataFrame, batch_id: int) -> None:
        last = marks.read_batch(batch_id - 1).first()
        # As text: a Python datetime literal would be shifted by the session's time zone.
        prior = F.lit(last["high_mark"].isoformat(sep=" ") if last and last["high_mark"] else None).cast("timestamp_ntz")
        parsed = df.select(
            "feed_row", F.col("OrderID").alias("order_id"), F.col("Status").alias("status"),
            parse_timestamp(normalize_nulls("StatusTimestamp")).alias("status_timestamp"),
        ).where(F.col("status_timestamp").isNotNull())
        within = running_max_before(parsed, "feed_row", "status_timestamp", "_within")
        high = F.greatest(prior, F.col("_within"))
        lag = F.timestamp_diff("SECOND", F.col("status_timestamp"), high)
        late.write(within.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > lateness_seconds), batch_id)
        marks.write(parsed.agg(F.greatest(prior, F.max("status_timestamp")).alias("high_mark")), batch_id)

    stream = read_feed_stream(spark, status_path, "raw_order_status", max_files_per_trigger, normalize=False)
    _run(stream, handle, f"{out_root}/_checkpoint")
    return late.read()
