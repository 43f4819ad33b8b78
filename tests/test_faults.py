"""Root causes of quarantined rows and the all-or-nothing load, on the planted rows of the load tests."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import faults, load
from starmart.plans.warehouse import Warehouse
from starmart.schema import PRIMARY_KEYS, TABLES
from starmart.sources import sinks
from starmart.sources.feeds import Feeds

from test_load import _feeds


def test_causes_spread_to_all_rows_that_depend_on_them(spark, tmp_path):
    found = faults.quarantine_root_causes(Warehouse(_feeds(spark, tmp_path, planted=True)))
    assert {tuple(r) for r in found.collect()} == {
        # M5's name keeps out the member and order O11.
        ("dim_members", "member_name", "too long", "M5", 2, 2),
        # C9's store keeps out the campaign, order O8 and its line.
        ("dim_campaigns", "store_id", "no parent", "S9", 3, 3),
        # O7's member keeps out the order, its line and its status row; O9's date the order and its status row.
        ("fact_orders", "member_id", "no parent", "M4", 3, 3),
        ("fact_orders", "order_date", "no parent", "2026-01-01", 2, 2),
        ("fact_orders", "total", "bad amount", "O10", 1, 1),
        ("fact_order_items", "price", "bad amount", "12", 1, 1),
    }


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_quarantined_rows_are_those_with_a_cause(spark, data_root, tmp_path, name):
    feeds = Feeds.from_parquet(spark, f"{data_root}/{name}")
    load.build_warehouse(spark, feeds, str(tmp_path)).collect()
    stored, rows = load.StoredWarehouse(spark, str(tmp_path)), faults.row_faults(Warehouse(feeds))
    for table in TABLES:
        held = {str(r[0]) for r in stored.quarantine(table).select(PRIMARY_KEYS[table]).collect()}
        assert held == {r.key for r in rows[table].where(F.size("faults") > 0).collect()}, table


def test_a_violation_leaves_the_stored_tables(spark, tmp_path):
    for name in ("good", "bad"):
        (tmp_path / name).mkdir()
    root = str(tmp_path / "wh")
    found = load.load_or_stop(spark, _feeds(spark, tmp_path / "good", planted=False), root).collect()
    assert all(r.rows_loaded == r.rows_checked and r.bad_references == r.bad_domains == 0 for r in found) and len(found) == 9
    before = sinks.runs(spark, root)
    found = {r.table_name: tuple(r)[1:] for r in load.load_or_stop(spark, _feeds(spark, tmp_path / "bad", planted=True), root).collect()}
    assert sinks.runs(spark, root) == before
    assert found["dim_members"] == (4, 0, 1, 0)
    assert found["dim_campaigns"] == (4, 1, 0, 0)
    # The lines and status rows of quarantined orders do have a parent.
    assert found["fact_orders"] == (10, 2, 1, 0)
    assert found["fact_order_items"][1:] == (0, 1, 0) and found["fact_order_status"][1:] == (0, 0, 0)
