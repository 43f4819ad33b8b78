"""Results do not depend on the session time zone or the number of shuffle partitions."""

import pytest

from starmart import jobs

QUERIES = ["revenue_by_store_campaign", "store_fulfilment_times", "monthly_item_popularity", "build_fact_order_status", "hourly_order_profile"]


def _rows(df):
    return sorted(tuple(r) for r in df.drop("created_at", "updated_at").collect())


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_under_other_settings(spark, small_dir, name):
    base = _rows(getattr(jobs, name)(spark, small_dir))
    old_tz, old_parts = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = _rows(getattr(jobs, name)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert base == other
