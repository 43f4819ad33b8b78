"""Every query with reference SQL agrees with it, on the smallest tables and on the odd-row copy."""

import os

import pytest

from starmart import jobs
from starmart.plans import reference_sql

from frames import diff, duck, rows_of_duck, rows_of_spark

NAMES = sorted(k[: -len("_SQL")].lower() for k in dir(reference_sql) if k.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"{d} missing")
    return d


@pytest.fixture(scope="module")
def con(feed_dir):
    return duck(feed_dir)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, feed_dir, con, name):
    df = getattr(jobs, name)(spark, feed_dir)
    cols = [c for c in df.columns if c not in ("created_at", "updated_at")]
    a = rows_of_spark(df, cols)
    b = rows_of_duck(con, getattr(reference_sql, name.upper() + "_SQL"), cols)
    assert a == b, diff(a, b)
