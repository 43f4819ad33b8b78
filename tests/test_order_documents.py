"""Order documents: contents on the hand-made warehouse, and joins without a shuffle."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.plans import documents, load

from test_load import _feeds


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("wh"))
    load.build_warehouse(spark, _feeds(spark, tmp_path_factory.mktemp("feeds"), planted=True), root)
    return load.StoredWarehouse(spark, root)


def test_documents_hold_all_loaded_rows(stored, tmp_path):
    found = {r.order_id: r for r in documents.build_order_documents(stored, str(tmp_path)).collect()}
    assert found.keys() == {"O1", "O2", "O3", "O4", "O5"}
    assert [tuple(x) for x in found["O1"].lines] == [("Burger", D("5.00"))] * 2
    assert [tuple(x) for x in found["O2"].lines] == [("Burger", D("5.00")), ("Fries", D("2.50")), ("Soda", D("2.50"))]
    # By time, not in feed order: O2 was delivered before it was in progress.
    assert [x.status for x in found["O2"].statuses] == ["Submitted", "Delivered", "In Progress"]
    assert found["O2"].statuses[1].status_timestamp == dt.datetime(2023, 5, 6, 0, 5)
    assert found["O5"].statuses == [] and found["O5"].store_id == "NONE"
    assert sum(len(r.lines) for r in found.values()) == stored.fact_order_items.count()
    assert sum(len(r.statuses) for r in found.values()) == stored.fact_order_status.count()


def test_tables_stored_by_order_join_without_a_shuffle(spark, stored, tmp_path):
    facts = documents.store_by_order(stored, str(tmp_path), rows_per_bucket=5)
    for table, df in facts.items():
        own = stored.table(table)
        assert df.select(own.columns).exceptAll(own).isEmpty() and own.exceptAll(df.select(own.columns)).isEmpty()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = documents.order_documents(*facts.values())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_orders_without_rows_have_empty_lists(spark):
    orders = spark.createDataFrame([("O1",)], "order_id string").select(
        "order_id", *[F.lit(None).alias(c) for c in ("member_id", "store_id", "campaign_id", "order_date", "subtotal", "total")]
    )
    lines = spark.createDataFrame([], "order_id string, order_item_id bigint, item_name string, price decimal(10,2)")
    statuses = spark.createDataFrame([], "order_id string, status_id bigint, status string, status_timestamp timestamp_ntz")
    found = documents.order_documents(orders, lines, statuses)
    assert found.first().lines == [] and found.first().statuses == []
    assert found.schema["lines"].dataType.simpleString() == "array<struct<item_name:string,price:decimal(10,2)>>"
