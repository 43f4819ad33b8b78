"""Merged menu items, feed profiles and open orders on small made-up rows."""

import datetime as dt
import re
from decimal import Decimal as D
from types import SimpleNamespace

from pyspark.sql import functions as F

from starmart.plans import analytics, menu, profile
from starmart.plans.calendar import DEFAULT_CALENDAR
from starmart.sources import sinks
from starmart.sources.feeds import FEED_COLUMNS, Feeds


def test_items_of_one_dish_become_one(spark, tmp_path):
    items = spark.createDataFrame(
        [(1, "Fries"), (2, " fries"), (3, "FRIES"), (4, "Café"), (5, "Cafe"), (6, "Big  Mac"), (7, "big mac")], "item_id bigint, item_name string"
    )
    lines = spark.createDataFrame(
        [(1, 1, D(2)), (2, 2, D(3)), (3, 2, None), (4, 3, D(1)), (5, 3, D(1)), (6, 5, None)], "order_item_id bigint, item_id bigint, price decimal(10,2)"
    )
    root = str(tmp_path)
    found = {tuple(r) for r in menu.merge_item_variants(items, lines, root).collect()}
    assert found == {(2, " fries", 3, 5, D(7)), (4, "Café", 1, 0, None), (5, "Cafe", 1, 1, None), (6, "Big  Mac", 2, 0, None)}
    kept, moved = sinks.current(spark, f"{root}/dim_items"), sinks.current(spark, f"{root}/fact_order_items")
    assert {r.item_id for r in kept.collect()} == {2, 4, 5, 6}
    assert {(r.order_item_id, r.item_id, r.price) for r in moved.collect()} == {(1, 2, D(2)), (2, 2, D(3)), (3, 2, None), (4, 2, D(1)), (5, 2, D(1)), (6, 5, None)}
    assert {tuple(r) for r in sinks.current(spark, f"{root}/moved_items").collect()} == {(1, 2), (3, 2), (7, 6)}
    again = menu.merge_item_variants(kept, moved, str(tmp_path / "again"))
    assert {(r.item_id, r.lines, r.revenue) for r in again.collect()} == {(i, n, v) for i, _, _, n, v in found}


def test_item_revenue_is_cut_into_parts_by_its_lines(spark, monkeypatch):
    monkeypatch.setattr(analytics, "LINES_PER_PART", 10)
    lines = [(f"O{i % 40}", f"I{i % 3}", D(i % 7)) for i in range(125)]
    wh = SimpleNamespace(
        calendar=DEFAULT_CALENDAR,
        lines=spark.createDataFrame(lines, "order_id string, item_name string, price decimal(10,2)"),
        fact_orders=spark.createDataFrame([(f"O{i}", dt.date(2024, 1 + i % 2, 1)) for i in range(39)], "order_id string, order_date date"),
    )
    out = analytics.item_revenue_by_month(wh)
    want = {}
    for order, item, price in lines:
        if order != "O39":
            want.setdefault((2024, 1 + int(order[1:]) % 2, item), []).append((order, price))
    assert {tuple(r) for r in out.collect()} == {(*k, len(v), len({o for o, _ in v}), sum(p for _, p in v)) for k, v in want.items()}
    assert re.search(r"hashpartitioning\(order_id#\d+, 13\)", out._jdf.queryExecution().toString())


def test_profile_of_a_feed(spark):
    frames = {f: spark.createDataFrame([], "feed_row bigint, " + ", ".join(f"{c} string" for c in cs)) for f, cs in FEED_COLUMNS.items()}
    frames["raw_preferences"] = spark.createDataFrame(
        [(1, "M1", None), (2, "M2", None), (3, "m-\U0001f600", None), (4, "M1", None), (5, "M2", None), (6, None, None)],
        "feed_row bigint, MemberID string, Preference string",
    )
    found = {(r.feed, r.column_name): tuple(r)[2:] for r in profile.profile_feeds(Feeds(*frames.values())).collect()}
    assert len(found) == sum(map(len, FEED_COLUMNS.values()))
    assert found["raw_preferences", "MemberID"] == (6, 1, 3, 2, 3, "M1", 2, 2, "A9", 4)
    assert found["raw_preferences", "Preference"] == (6, 6, 0, None, None, None, 0, 0, None, 0)
    assert found["raw_orders", "Total"] == (0, 0, 0, None, None, None, 0, 0, None, 0)


def test_cells_are_counted_in_more_tasks_for_more_rows(spark):
    rows = 40 * spark.sparkContext.defaultParallelism
    frames = {f: spark.createDataFrame([], ", ".join(["feed_row bigint", *[f"{c} string" for c in cs]])) for f, cs in FEED_COLUMNS.items()}
    frames["raw_preferences"] = spark.range(rows).select(F.col("id").alias("feed_row"), F.col("id").cast("string").alias("MemberID"), F.lit("Tea").alias("Preference"))
    found = profile.count_cells(Feeds(*frames.values()), rows_per_task=10)
    assert found.rdd.getNumPartitions() == rows // 10
    assert found.count() == rows + 1 and found.where("value = 'Tea'").first().cells == rows


def test_open_orders_carry_over_midnight(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 3, day, hour, minute)
    spans = {
        "long": ("S1", at(1, 22), at(4, 0)),  # open on three days; the last midnight is its end
        "a": ("S1", at(2, 10), at(2, 12)),
        "b": ("S1", at(2, 12), at(2, 13)),  # starts as a ends
        "c": ("S1", at(1, 23), at(1, 23, 30)),
        "never": ("S1", at(6, 9), at(6, 9)),
        "other": ("S2", at(4, 8), at(4, 9)),
    }
    rows = [(o, s, t) for o, (_, start, end) in spans.items() for s, t in (("Submitted", start), ("Delivered", end), ("Cancelled", at(9, 9)))]
    rows += [("unknown", "Submitted", at(1, 1)), ("unknown", "Delivered", at(1, 2)), ("open", "Submitted", at(1, 1))]
    wh = SimpleNamespace(
        fact_orders=spark.createDataFrame([(o, s) for o, (s, _, _) in spans.items()] + [("open", "S1")], "order_id string, store_id string"),
        statuses=spark.createDataFrame(rows, "order_id string, status string, status_timestamp timestamp_ntz"),
    )
    found = {(r.store_id, r.day.day): (r.peak_open_orders, r.peak_at) for r in analytics.store_peak_open_orders(wh).collect()}
    assert found == {
        ("S1", 1): (2, at(1, 23)), ("S1", 2): (2, at(2, 10)), ("S1", 3): (1, at(3, 0)), ("S2", 4): (1, at(4, 8)),
    }
