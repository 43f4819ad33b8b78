"""The full load: quarantine cascade, atomic publish, rerun after a stop, incremental merges."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import load, loaders
from starmart.plans.incremental import append_status_batch, insert_new_orders
from starmart.plans.warehouse import Warehouse
from starmart.schema import FOREIGN_KEYS, TABLES
from starmart.sources import sinks
from starmart.sources.feeds import Feeds

from test_golden import CSV

# Made-up rows planted to break one rule each.
PLANTED = {
    "members.csv": "M5," + "N" * 101 + ",Gold,01/01/2023,01/01/2025\n",
    "marketing.csv": "C9,Gold,S9,01/01/2023,31/12/2023\n",
    "order.csv": (
        "O7,M4,S1,C1,10/05/2023,1.00,1.00\n"
        "O8,M1,S1,C9,11/05/2023,1.00,1.00\n"
        "O9,M1,S1,C1,01/01/2026,1.00,1.00\n"
        "O10,M1,S1,C1,12/05/2023,1.00,100000000\n"
        "O11,M5,S2,,13/05/2023,1.00,1.00\n"
    ),
    "order_items.csv": "O7,Burger,5.00\nO8,Fries,1.00\nO1,Burger,$5\n",
    "order_status.csv": "O7,Submitted,10/05/2023 10:00:00\nO9,Submitted,01/01/2026 10:00:00\n",
}


def _feeds(spark, d, planted):
    for name, text in CSV.items():
        (d / name).write_text(text + (PLANTED.get(name, "") if planted else ""), encoding="utf-8")
    return Feeds.from_csv(spark, str(d))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("planted")
    feeds = _feeds(spark, d, planted=True)
    root = str(tmp_path_factory.mktemp("wh"))
    summary = {r.table_name: (r.rows_loaded, r.rows_quarantined) for r in load.build_warehouse(spark, feeds, root).collect()}
    return feeds, root, summary


def test_quarantine_cascade(spark, loaded):
    feeds, root, summary = loaded
    assert summary == {
        "dim_dates": (2192, 0),
        "dim_stores": (4, 0),
        "dim_members": (3, 1),
        "dim_campaigns": (3, 1),
        "dim_items": (6, 0),
        "fact_orders": (5, 5),
        "dim_member_preferences": (3, 0),
        "fact_order_items": (9, 3),
        "fact_order_status": (12, 2),
    }
    wh = load.StoredWarehouse(spark, root)
    reasons = {r.order_id: r.quarantine_reason for r in wh.quarantine("fact_orders").collect()}
    assert reasons == {
        "O7": "orphan member_id",
        "O8": "orphan campaign_id",
        "O9": "orphan order_date",
        "O10": "bad amount total",
        "O11": "orphan member_id",
    }
    assert wh.quarantine("dim_campaigns").first().campaign_id == "C9"
    assert wh.quarantine("dim_members").first().quarantine_reason == "too long member_name"


def test_loaded_tables_have_no_orphans(spark, loaded):
    _, root, _ = loaded
    wh = load.StoredWarehouse(spark, root)
    for child, col, parent, pcol in FOREIGN_KEYS:
        rows = wh.table(child).where(F.col(col).isNotNull())
        orphans = rows.join(wh.table(parent).select(F.col(pcol).alias(col)), col, "left_anti")
        assert orphans.count() == 0, (child, col)


def test_loaded_plus_quarantined_is_the_built_table(spark, loaded):
    feeds, _, summary = loaded
    wh = Warehouse(feeds)
    for t in TABLES:
        assert sum(summary[t]) == wh.table(t).count(), t


def test_a_violation_can_stop_the_load(spark, loaded, tmp_path):
    feeds, _, _ = loaded
    root = str(tmp_path / "wh")
    with pytest.raises(ValueError, match="dim_members"):
        load.build_warehouse(spark, feeds, root, on_violation="fail")
    assert sinks.latest_complete_run(spark, root) is None


def test_rerun_after_stop_publishes_only_complete_runs(spark, tmp_path):
    feeds = _feeds(spark, tmp_path, planted=False)
    root = str(tmp_path / "wh")
    first = sorted(load.build_warehouse(spark, feeds, root).collect())
    done = sinks.latest_complete_run(spark, root)
    # A run that stopped after writing two tables and part of nothing else.
    stopped = sinks.new_run_id()
    wh = Warehouse(feeds)
    sinks.overwrite(wh.dim_stores, f"{sinks.run_dir(root, stopped)}/dim_stores/state=loaded")
    sinks.overwrite(wh.dim_members, f"{sinks.run_dir(root, stopped)}/dim_members/state=loaded")
    assert sinks.unfinished_runs(spark, root) == [stopped]
    assert load.StoredWarehouse(spark, root).run_id == done
    again = sorted(load.rerun_after_stop(spark, feeds, root).collect())
    assert again == first
    new = load.StoredWarehouse(spark, root)
    assert new.run_id not in (done, stopped)
    old = load.StoredWarehouse(spark, root, run_id=done)
    for t in TABLES:
        cols = [c for c in new.table(t).columns if c not in ("created_at", "updated_at")]
        assert sorted(new.table(t).select(cols).collect()) == sorted(old.table(t).select(cols).collect()), t


def test_insert_new_orders_laws(spark, small_dir, tmp_path):
    feed = Feeds.from_parquet(spark, small_dir).orders
    early = loaders.parse_date("OrderDate") < F.lit(dt.date(2025, 1, 1))
    at = loaders.load_time_literal(dt.datetime(2026, 1, 1))
    target = loaders.build_fact_orders(feed.where(F.coalesce(early, F.lit(False))), at)
    path = str(tmp_path / "fact_orders")
    sinks.overwrite(target, path)
    before = sorted(spark.read.parquet(path).collect())
    batch = feed.where(~F.coalesce(early, F.lit(False)))
    merged = insert_new_orders(spark, path, batch, at)
    ids = [r.order_id for r in merged.select("order_id").collect()]
    assert len(ids) == len(set(ids))
    after = {r.order_id: r for r in merged.collect()}
    assert all(after[r.order_id] == r for r in before)
    assert set(ids) == {r.order_id for r in loaders.build_fact_orders(feed, at).select("order_id").collect()}
    again = insert_new_orders(spark, path, batch, at)
    assert again.count() == len(ids)


def test_append_status_batch_laws(spark, small_dir, tmp_path):
    feed = Feeds.from_parquet(spark, small_dir).order_status
    early = F.coalesce(loaders.parse_timestamp("StatusTimestamp") < F.lit(dt.datetime(2025, 1, 1)), F.lit(False))
    at = loaders.load_time_literal(dt.datetime(2026, 1, 1))
    path = str(tmp_path / "fact_order_status")
    sinks.overwrite(loaders.build_fact_order_status(feed.where(early), at), path)
    n0 = spark.read.parquet(path).count()
    batch = feed.where(~early)
    n_batch = loaders.kept_statuses(batch).count()
    out = append_status_batch(spark, path, batch, at)
    assert sorted(r.status_id for r in out.collect()) == list(range(1, n0 + n_batch + 1))
    out = append_status_batch(spark, path, batch, at)
    assert sorted(r.status_id for r in out.collect()) == list(range(1, n0 + 2 * n_batch + 1))


def test_insert_if_absent_and_conform(spark, tmp_path):
    from starmart.schema import conform

    path = str(tmp_path / "t")
    sinks.overwrite(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path)
    batch = spark.createDataFrame([("b", 20), ("c", 3), (None, 4)], "k string, v int")
    assert sinks.insert_if_absent(spark, path, batch, ["k"]) == 1
    assert sinks.insert_if_absent(spark, path, batch, ["k"]) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", 1), ("b", 2), ("c", 3)]
    df = spark.createDataFrame([("O1", "9.5", "x")], "order_id string, total string, junk string")
    out = conform(df.selectExpr("order_id", "null as member_id", "null as store_id", "null as campaign_id",
                                "null as order_date", "null as subtotal", "total", "null as created_at"), "fact_orders")
    assert out.schema["total"].dataType.simpleString() == "decimal(10,2)" and out.columns[0] == "order_id"


def test_reports_on_stored_warehouse_match_the_built_one(spark, tmp_path):
    from starmart.plans import publish

    feeds = _feeds(spark, tmp_path, planted=False)
    root = str(tmp_path / "wh")
    load.build_warehouse(spark, feeds, root).collect()
    stored, built = load.StoredWarehouse(spark, root), Warehouse(feeds)
    for name, report in publish.STANDARD_REPORTS.items():
        a, b = report(stored).collect(), report(built).collect()
        assert a == b, name
    out = publish.publish_reports(spark, stored, str(tmp_path / "reports"))
    assert {r.report_name: r.report_rows for r in out.collect()} == {
        "revenue_by_store_campaign": 4, "monthly_spender_extremes": 5, "monthly_item_popularity": 8, "store_fulfilment_times": 2,
    }


def test_stored_reports_and_months_add_up(spark, loaded, tmp_path):
    from starmart.plans import publish, quality

    _, root, summary = loaded
    wh = load.StoredWarehouse(spark, root)
    totals = {r.report_name: r for r in publish.report_totals(spark, wh, str(tmp_path)).collect()}
    assert len(totals) == 4
    assert totals["revenue_by_store_campaign"].report_total == wh.fact_orders.agg(F.sum("total")).first()[0]
    months = quality.row_counts_by_month(wh).collect()
    for table in ("fact_orders", "fact_order_items", "fact_order_status"):
        own = [r for r in months if r.table_name == table]
        assert (sum(r.rows_loaded for r in own), sum(r.rows_quarantined for r in own)) == summary[table]
    # O9, quarantined for its date, and its status row.
    late = {r.table_name: (r.rows_loaded, r.rows_quarantined) for r in months if r.year == 2026}
    assert late == {"fact_orders": (0, 1), "fact_order_status": (0, 1)}


def test_stored_orders_are_not_copied_for_reports(spark, loaded, tmp_path, monkeypatch):
    from starmart.plans import publish

    wh = load.StoredWarehouse(spark, loaded[1])

    def copied(self, *args):
        raise AssertionError("stored orders are copied")

    monkeypatch.setattr(type(wh.fact_orders), "checkpoint", copied)
    assert publish.report_totals(spark, wh, str(tmp_path)).count() == 4


def test_texts_of_valid_amounts_stay_behind(spark):
    feed = "feed_row bigint, OrderID string, MemberID string, StoreID string, CampaignID string, OrderDate string, SubTotal string, Total string"
    # Made-up amounts, valid and not.
    orders = spark.createDataFrame([(1, "O1", None, "S1", None, "01/05/2023", "1.5", "$5"), (2, "O2", None, "S1", None, "01/05/2023", None, "100000000")], feed)
    got = {r.order_id: (r.subtotal, r.subtotal_text, r.total, r.total_text) for r in loaders.stage_fact_orders(orders, whole=True).collect()}
    assert got == {"O1": (Decimal("1.50"), None, None, "$5"), "O2": (None, None, None, "100000000")}


def test_only_ids_of_orders_move_to_their_members(spark):
    feed = "feed_row bigint, OrderID string, MemberID string, StoreID string, CampaignID string, OrderDate string, SubTotal string, Total string"
    rows = [(1, "O1", "M1"), (2, "O2", None), (3, "O3", "gone"), (4, "O1", "gone")]
    orders = spark.createDataFrame([(*r, "S1", None, "01/05/2023", "1", "1") for r in rows], feed)
    members = spark.createDataFrame([("M1",), ("M2",)], "member_id string")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        out = load._with_member_known(loaders.stage_fact_orders(orders, whole=True), members)
        plan = out._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert {r.order_id: r._has_member_id for r in out.collect()} == {"O1": True, "O2": None, "O3": None}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    moved = re.findall(r"Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning\(member_id", plan)
    assert moved and max(map(int, moved)) <= 2
