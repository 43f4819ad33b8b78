"""Loads with mended keys: what they add, and that nothing else changes."""

import pytest

from starmart.plans import load
from starmart.schema import PRIMARY_KEYS, TABLES
from starmart.sources.feeds import Feeds

from test_refresh import FIRST, _feeds

# Made-up rows with untidy keys: O5 means member M1; O7 could mean store S3 or s3.
UNTIDY = {
    "raw_members": [],
    "raw_preferences": [(" m1", "Vegan")],
    "raw_marketing": [("C3", "Gold", "s1 ", "01/01/2023", "31/12/2023"), ("C4", "Gold", " S3", "01/01/2023", "31/12/2023")],
    "raw_orders": [
        ("O5", "m1 ", "S1", "c3", "14/05/2023", "1.00", "1.00"),
        ("O6", "M8", "S3", None, "14/05/2023", "1.00", "1.00"),
        ("O7", None, "s3", "C4", "14/05/2023", "1.00", "1.00"),
    ],
    "raw_order_items": [("o5", "Salad", "2.00")],
    "raw_order_status": [("o6", "Submitted", "14/05/2023 10:00:00")],
}


def test_only_keys_with_one_meaning_are_mended(spark, tmp_path):
    root = str(tmp_path)
    found = {r.table_name: tuple(r)[1:] for r in load.load_repaired(spark, _feeds(spark, FIRST, UNTIDY), root).collect()}
    wh = load.StoredWarehouse(spark, root)
    order = wh.fact_orders.where("order_id = 'O5'").first()
    assert (order.member_id, order.campaign_id) == ("M1", "C3")
    assert {r.campaign_id for r in wh.dim_campaigns.collect()} == {"C1", "C3", "NONE"}
    assert {r.order_id: r.quarantine_reason for r in wh.quarantine("fact_orders").collect()} == {
        "O2": "orphan member_id", "O3": "bad amount total", "O6": "orphan member_id", "O7": "orphan campaign_id",
    }
    # The status row names O6 after mending, which is itself held back.
    assert wh.quarantine("fact_order_status").where("order_id = 'O6'").count() == 1
    assert found["fact_orders"][0] == 1 and found["dim_campaigns"][0] == 1 and found["dim_member_preferences"][0] == 1
    assert found["fact_order_items"][0] == 1 and found["fact_order_status"][0] == 1 and found["dim_members"][0] == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_what_loads_unmended_loads_unchanged(spark, data_root, tmp_path, name):
    feeds = Feeds.from_parquet(spark, f"{data_root}/{name}")
    plain = {r.table_name: r for r in load.build_warehouse(spark, feeds, str(tmp_path / "plain")).collect()}
    mended = {r.table_name: r for r in load.load_repaired(spark, feeds, str(tmp_path / "mended")).collect()}
    a, b = (load.StoredWarehouse(spark, str(tmp_path / n)) for n in ("plain", "mended"))
    assert mended.keys() == set(TABLES)
    for table in TABLES:
        assert plain[table].rows_loaded + plain[table].rows_quarantined == mended[table].rows_loaded + mended[table].rows_quarantined
        assert a.table(table).drop("created_at", "updated_at").exceptAll(b.table(table).drop("created_at", "updated_at")).isEmpty(), table
        assert b.table(table).count() == b.table(table).select(PRIMARY_KEYS[table]).distinct().count()


def test_mended_rows_know_their_order_before_they_are_checked(spark, tmp_path, monkeypatch):
    seen, check = {}, load.check_rows
    monkeypatch.setattr(load, "check_rows", lambda table, df, *rest: seen.update({table: df.columns}) or check(table, df, *rest))
    load.load_repaired(spark, _feeds(spark, FIRST, UNTIDY), str(tmp_path))
    assert "_has_order_id" in seen["fact_order_items"] and "_has_order_id" in seen["fact_order_status"]
