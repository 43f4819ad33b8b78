"""Operators against brute-force answers on small inputs built here, including odd rows."""

import math
import random

import pytest

from starmart.operators.keys import first_per_key
from starmart.operators.ordered import dense_ids, running_max_before, value_at_rank
from starmart.operators.sampling import sample_per_group


def test_dense_ids_dense_and_sparse_orders(spark):
    rng = random.Random(3)
    dense = list(range(1, 2001))
    sparse = sorted(rng.sample(range(10**12), 1500)) + [2**62]
    for keys in (dense, sparse):
        rows = [(k, f"v{k}") for k in keys]
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "feed_row long, v string").repartition(7)
        out = dense_ids(df, "feed_row", "id", start=10, rows_per_bucket=97).collect()
        got = sorted((r.feed_row, r.id) for r in out)
        assert got == [(k, 10 + i) for i, k in enumerate(keys)]


def test_dense_ids_tell_which_rows_have_a_parent(spark):
    rng = random.Random(4)
    # Half of the rows name one order; some name none, or one that isn't there.
    refs = [rng.choice(["hot", "hot", None, f"O{rng.randrange(300)}"]) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(refs)), "feed_row long, order_id string").repartition(5)
    there = {"hot", *(f"O{i}" for i in range(0, 300, 2))}
    parents = spark.createDataFrame([(o,) for o in there], "order_id string")
    out = dense_ids(df, "feed_row", "id", rows_per_bucket=97, parents=parents)
    got = sorted((r.feed_row, r.id, r.order_id, r._has_order_id) for r in out.collect())
    assert got == [(i, i + 1, o, True if o in there else None) for i, o in enumerate(refs)]


def test_values_move_once_to_be_looked_up(spark):
    df = spark.createDataFrame([(i, f"O{i // 3}") for i in range(300)], "feed_row long, order_id string")
    parents = spark.createDataFrame([("O1",)], "order_id string")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        out = dense_ids(df, "feed_row", "id", rows_per_bucket=50, parents=parents)
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "order_id" in line.split("hashpartitioning")[1]]
    # The values of the rows and those of the parents.
    assert len(moves) == 2


def test_first_row_picked_whole(spark):
    rows = [(3, "a", None, "x"), (1, "a", "p", None), (2, "a", "q", "y"), (5, "b", None, None), (6, None, "z", "z")]
    df = spark.createDataFrame(rows, "feed_row long, k string, u string, v string")
    got = {(r.k, r.feed_row, r.u, r.v) for r in first_per_key(df, ["k"], "feed_row", whole=True).collect()}
    assert got == {("a", 1, "p", None), ("b", 5, None, None), (None, 6, "z", "z")}


def test_running_max_before(spark):
    rng = random.Random(5)
    vals = [rng.choice([None, rng.randint(0, 1000)]) for _ in range(800)]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(vals)], "r long, v long").repartition(5)
    got = {r.r: r.m for r in running_max_before(df, "r", "v", "m", rows_per_bucket=50).collect()}
    best = None
    for i, v in enumerate(vals):
        assert got[i + 1] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_first_per_key_picks_smallest_order_with_a_hot_key(spark):
    rows = [(i, "hot" if i % 3 else f"k{i % 17}", i * 10) for i in range(1, 3001)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "o long, k string, payload long").repartition(9)
    got = {r.k: (r.o, r.payload) for r in first_per_key(df, ["k"], "o").collect()}
    want = {}
    for o, k, p in sorted(rows):
        want.setdefault(k, (o, p))
    assert got == want


def _nearest_rank(values, p):
    s = sorted(values)
    r = math.ceil(p * len(s) - 1e-12)
    return s[max(r, 1) - 1]


def test_sample_per_group_laws(spark):
    rows = [(f"s{i % 7 if i % 4 else 0}", f"o{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "store string, order_id string").repartition(5)
    a = sample_per_group(df, ["store"], "order_id", 20, seed=42).collect()
    b = sample_per_group(df.repartition(3), ["store"], "order_id", 20, seed=42).collect()
    assert sorted(r.order_id for r in a) == sorted(r.order_id for r in b)
    ids = [r.order_id for r in a]
    assert len(ids) == len(set(ids))
    sizes = {}
    for s, _ in rows:
        sizes[s] = sizes.get(s, 0) + 1
    got = {}
    for r in a:
        got[r.store] = got.get(r.store, 0) + 1
    assert got == {s: min(20, n) for s, n in sizes.items()}
    c = sample_per_group(df, ["store"], "order_id", 20, seed=43).collect()
    assert sorted(r.order_id for r in c) != sorted(ids)


@pytest.mark.parametrize("values", [list(range(10, 40)), [v**4 for v in range(30)]])
def test_value_at_rank_over_several_buckets(spark, values):
    df = spark.createDataFrame([(v,) for v in reversed(values)], "v bigint")
    assert [value_at_rank(df, "v", r, rows_per_bucket=7) for r in (1, 7, 8, 30)] == [values[0], values[6], values[7], values[29]]
    assert value_at_rank(df, "v", 31, rows_per_bucket=7) is None
