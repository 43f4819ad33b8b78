"""Plan shapes: no Python per row in reports, no cartesian products, pruned scans, partial limits."""

import pytest

from starmart import jobs
from starmart.plans.export import create_table_ddl

REPORTS = [
    "revenue_by_store_campaign", "monthly_spender_extremes", "monthly_item_popularity", "store_fulfilment_times",
    "revenue_by_member", "check_foreign_keys", "fulfilment_time_percentiles_by_store", "top_members_by_store",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_no_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, small_dir):
    df = jobs.revenue_by_member(spark, small_dir)
    schemas = [line for line in _plan(df).splitlines() if "raw_orders" in line and "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: ")[1]
        assert "Total" in read and "SubTotal" not in read and "StoreID" not in read and "CampaignID" not in read


def test_top_k_has_partial_group_limit(spark, small_dir):
    df = jobs.top_members_by_store(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_ddl_declares_types_and_keys():
    ddl = create_table_ddl("fact_orders")
    assert "order_id VARCHAR(50) NOT NULL" in ddl and "total NUMERIC(10,2)" in ddl
    assert "FOREIGN KEY (member_id) REFERENCES dim_members (member_id)" in ddl
    assert "PRIMARY KEY (order_id)" in ddl
    assert "status_timestamp TIMESTAMP" in create_table_ddl("fact_order_status")
