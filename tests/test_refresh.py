"""A refreshed warehouse equals a full load of all deliveries, ids and quarantines included."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import load, refresh
from starmart.schema import TABLES
from starmart.sources import sinks
from starmart.sources.feeds import FEED_COLUMNS, Feeds

# Made-up feed rows, in feed order: an order waits for its member, whose record comes later.
FIRST = {
    "raw_members": [("M1", "Ann", "Gold", "01/01/2023", "01/01/2026")],
    "raw_preferences": [("M1", "Vegan"), ("M2", "Spicy")],
    "raw_marketing": [("C1", "Gold", "S1", "01/01/2023", "31/12/2023")],
    "raw_orders": [
        ("O1", "M1", "S1", "C1", "10/05/2023", "1.00", "1.00"),
        ("O2", "M2", "S1", None, "11/05/2023", "1.00", "1.00"),
        ("O3", None, "S1", "C2", "12/05/2023", "1.00", "$1"),
        ("O4", None, None, None, "13/05/2023", "1.00", "1.00"),
    ],
    "raw_order_items": [("O1", "Fries", "1.00"), ("O2", "Burger", "1.00"), ("O5", "Burger", "1.00")],
    "raw_order_status": [("O2", "Submitted", "11/05/2023 10:00:00"), ("O4", "Submitted", "13/05/2023 10:00:00")],
}
LATER = {
    "raw_members": [("M1", "Ann", "Platinum", "01/01/2023", "01/01/2027"), ("M2", "Bo", "Gold", "01/01/2023", "01/01/2026")],
    "raw_preferences": [("M2", "No nuts")],
    "raw_marketing": [("C2", "Gold", "S1", "01/01/2023", "31/12/2023")],
    "raw_orders": [("O1", "M9", "S2", None, "10/05/2023", "9.00", "9.00"), ("O5", "M1", "S2", "C2", "14/05/2023", "1.00", "1.00")],
    "raw_order_items": [("O5", "Salad", "2.00"), ("O6", "Fries", "2.00")],
    "raw_order_status": [],
}
# A campaign that is named like the unknown one and lies at a store without orders.
REPLACED = {**LATER, "raw_marketing": [("NONE", "All", "S9", "01/01/2023", "31/12/2023")]}


def _feeds(spark, *deliveries):
    frames = []
    for name in (f"raw_{n}" for n in Feeds.NAMES):
        rows = [row for d in deliveries for row in d[name]]
        skipped = 0 if deliveries[0] is FIRST else len(FIRST[name])
        kind = ", ".join(f"{c} string" for c in FEED_COLUMNS[name])
        frames.append(spark.createDataFrame([(skipped + i, *row) for i, row in enumerate(rows, 1)], f"feed_row bigint, {kind}"))
    return Feeds(*frames)


def _contents(spark, root):
    wh = load.StoredWarehouse(spark, root)
    drop = ("created_at", "updated_at")
    return {
        (table, state): sorted(map(repr, (tuple(r) for r in df.drop(*drop).collect())))
        for table in TABLES
        for state, df in (("loaded", wh.table(table)), ("held", wh.quarantine(table)))
    }


@pytest.mark.parametrize("later", [LATER, REPLACED], ids=["parents arrive", "unknown campaign replaced"])
def test_refresh_equals_a_full_load(spark, tmp_path, later):
    parts, whole = str(tmp_path / "parts"), str(tmp_path / "whole")
    load.build_warehouse(spark, _feeds(spark, FIRST), parts)
    found = {r.table_name: r for r in refresh.refresh_warehouse(spark, parts, _feeds(spark, later)).collect()}
    load.build_warehouse(spark, _feeds(spark, FIRST, later), whole)
    assert _contents(spark, parts) == _contents(spark, whole)
    if later is LATER:
        assert (found["fact_orders"].rows_before, found["fact_orders"].rows_released) == (2, 1)
        assert found["fact_order_items"].rows_released == 2 and found["fact_order_status"].rows_released == 1
        # Nothing new: the refreshed warehouse can be refreshed again, and stays as it is.
        refresh.refresh_warehouse(spark, parts, _feeds(spark, {n: [] for n in LATER}))
        assert _contents(spark, parts) == _contents(spark, whole)
        assert len(sinks.runs(spark, parts)) == 3


def test_refresh_with_the_latest_tenth(spark, small_dir, tmp_path):
    feeds = Feeds.from_parquet(spark, small_dir)
    earlier, latest = feeds.split_latest(10)
    n = feeds.orders.count()
    assert latest.orders.count() == n // 10 and earlier.orders.agg(F.max("feed_row")).first()[0] < latest.orders.agg(F.min("feed_row")).first()[0]
    parts, whole = str(tmp_path / "parts"), str(tmp_path / "whole")
    load.build_warehouse(spark, earlier, parts)
    refresh.refresh_warehouse(spark, parts, latest)
    load.build_warehouse(spark, feeds, whole)
    assert _contents(spark, parts) == _contents(spark, whole)


def test_splitting_feeds_moves_no_rows(spark, small_dir):
    feeds = Feeds.from_parquet(spark, small_dir)
    earlier, latest = feeds.split_latest(10)
    for name, feed in feeds.by_name().items():
        first, last = earlier.by_name()[name], latest.by_name()[name]
        assert last.count() == feed.count() // 10 and first.count() + last.count() == feed.count()
        assert first.isEmpty() or last.isEmpty() or first.agg(F.max("feed_row")).first()[0] < last.agg(F.min("feed_row")).first()[0]
        for part in (first, last):
            assert "Exchange" not in part._jdf.queryExecution().executedPlan().toString()
