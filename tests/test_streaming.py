"""Streaming jobs fed in several files, stopped and restarted, against the batch answers."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.functions.nulls import normalize_nulls
from starmart.plans import loaders, reports
from starmart.plans.quality import feed_rejects_of
from starmart.plans.warehouse import Warehouse
from starmart.sources.feeds import Feeds
from starmart.streaming import jobs as streams
from starmart.streaming.batches import BatchOutput

PARTS = 4


def _split(src: str, out_dir: str) -> list[str]:
    """Cut a feed into PARTS files by feed_row range, oldest first."""
    t = pq.read_table(src)
    rows = t.column("feed_row").to_pylist()
    lo, hi = min(rows), max(rows)
    width = (hi - lo) // PARTS + 1
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(PARTS):
        a, b = lo + i * width, lo + (i + 1) * width
        part = t.filter(pc.and_(pc.greater_equal(t["feed_row"], a), pc.less(t["feed_row"], b)))
        p = os.path.join(out_dir, f"part-{i}.parquet")
        pq.write_table(part, p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def _feed_in_two_stops(staging: str, parts: list[str], run):
    """Deliver half the files, run, deliver the rest, run again (a stop and restart)."""
    os.makedirs(staging, exist_ok=True)
    for p in parts[: PARTS // 2]:
        shutil.copy2(p, staging)
    run()
    for p in parts[PARTS // 2:]:
        shutil.copy2(p, staging)
    return run()


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def parts(small_dir, tmp_path_factory):
    d = tmp_path_factory.mktemp("parts")
    return {
        feed: _split(os.path.join(small_dir, f"{feed}.parquet"), str(d / feed))
        for feed in ("raw_orders", "raw_order_status")
    }


def test_status_ingest_exactly_once_across_restart(spark, small_dir, parts, tmp_path):
    out, staging = str(tmp_path / "out"), str(tmp_path / "in")
    got = _feed_in_two_stops(staging, parts["raw_order_status"], lambda: streams.ingest_order_status(spark, staging, out, 1))
    want = Warehouse.from_parquet(spark, small_dir).fact_order_status
    cols = ["status_id", "order_id", "status", "status_timestamp"]
    assert _rows(got, cols) == _rows(want, cols)
    rejects = BatchOutput(spark, f"{out}/rejects", streams.REJECTS).read()
    feed = Feeds.from_parquet(spark, small_dir).order_status
    assert _rows(rejects, ["feed_row", "reason"]) == _rows(feed_rejects_of("raw_order_status", feed), ["feed_row", "reason"])


def test_orders_first_wins_across_restart(spark, small_dir, parts, tmp_path):
    out, staging = str(tmp_path / "out"), str(tmp_path / "in")
    got = _feed_in_two_stops(staging, parts["raw_orders"], lambda: streams.ingest_orders_first_wins(spark, staging, out, 1))
    want = Warehouse.from_parquet(spark, small_dir).fact_orders
    cols = [f.name for f in streams.ORDER_TABLE.fields]
    assert _rows(got, cols) == _rows(want, cols)


def test_live_reports_equal_batch_reports(spark, small_dir, parts, tmp_path):
    wh = Warehouse.from_parquet(spark, small_dir)
    o_stage, s_stage = str(tmp_path / "orders"), str(tmp_path / "status")
    os.makedirs(o_stage)
    # Statuses arrive first, their orders afterwards.
    os.makedirs(s_stage)
    for p in parts["raw_order_status"]:
        shutil.copy2(p, s_stage)
    out = str(tmp_path / "fulfil")
    streams.live_store_fulfilment_times(spark, o_stage, s_stage, out, 1)
    for p in parts["raw_orders"]:
        shutil.copy2(p, o_stage)
    got = streams.live_store_fulfilment_times(spark, o_stage, s_stage, out, 1)
    cols = [c for c in got.columns]
    assert _rows(got, cols) == _rows(reports.store_fulfilment_times(wh, sort=False), cols)

    out2 = str(tmp_path / "revenue")
    marketing = os.path.join(small_dir, "raw_marketing.parquet")
    got2 = _feed_in_two_stops(
        str(tmp_path / "orders2"), parts["raw_orders"],
        lambda: streams.live_revenue_by_store_campaign(spark, str(tmp_path / "orders2"), marketing, out2, 1),
    )
    cols2 = got2.columns
    assert _rows(got2, cols2) == _rows(reports.revenue_by_store_campaign(wh, sort=False), cols2)


def test_hourly_submissions_and_late_rows(spark, small_dir, parts, tmp_path):
    orders = os.path.join(small_dir, "raw_orders.parquet")
    staging = str(tmp_path / "in")
    got = _feed_in_two_stops(
        staging, parts["raw_order_status"],
        lambda: streams.live_hourly_store_submissions(spark, orders, staging, str(tmp_path / "hourly"), 1),
    )
    wh = Warehouse.from_parquet(spark, small_dir)
    sub = reports.status_milestones(wh.statuses, {"s": "Submitted"}).where("s_at IS NOT NULL")
    want = sub.join(wh.fact_orders, "order_id").groupBy("store_id", F.date_trunc("hour", "s_at").cast("timestamp_ntz").alias("w")).count()
    assert _rows(got, ["store_id", "window_start", "orders"]) == _rows(want, ["store_id", "w", "count"])

    staging2 = str(tmp_path / "in2")
    late = _feed_in_two_stops(staging2, parts["raw_order_status"], lambda: streams.late_status_rows(spark, staging2, str(tmp_path / "late"), 1))
    raw = sorted(Feeds.from_parquet(spark, small_dir, normalize=False).order_status.select(
        "feed_row", "OrderID", "Status", loaders.parse_timestamp(normalize_nulls("StatusTimestamp")).alias("t")
    ).collect())
    high, want_late = None, []
    for r in raw:
        if r.t is None:
            continue
        if high is not None and (high - r.t).total_seconds() > 3600:
            want_late.append((r.feed_row, int((high - r.t).total_seconds())))
        high = r.t if high is None else max(high, r.t)
    assert _rows(late, ["feed_row", "lag_seconds"]) == sorted(want_late)


def test_batch_output_reads_one_attempt_per_batch(spark, tmp_path):
    out = BatchOutput(spark, str(tmp_path / "o"), streams.STORE_IDS)
    df = spark.createDataFrame([("a",), ("b",)], streams.STORE_IDS)
    out.write(df, 0)
    out.write(df, 0)
    out.write(df.limit(1), 1)
    assert out.read().count() == 3
    assert out.read_batch(0).count() == 2
    assert out.read_batch(-1).count() == 0
    with pytest.raises(FileNotFoundError):
        out.read_batch(2)
