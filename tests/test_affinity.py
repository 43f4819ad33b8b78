"""Item pair affinity against a brute-force count, on orders built here with odd rows."""

import itertools
import random

from starmart.plans.affinity import item_pair_affinity


def _brute(rows):
    baskets = {}
    for o, i in rows:
        if o is not None and i is not None:
            baskets.setdefault(o, set()).add(i)
    single, both = {}, {}
    for items in baskets.values():
        for i in items:
            single[i] = single.get(i, 0) + 1
        for a, b in itertools.combinations(sorted(items), 2):
            both[(a, b)] = both.get((a, b), 0) + 1
    return sorted((a, b, n, single[a], single[b]) for (a, b), n in both.items())


def test_matches_brute_force(spark):
    rng = random.Random(7)
    menu = ["Burger", "burger", "Fries ", "Jalapeño Bites", "Soda", "Salad", "Wrap", "Cola"]
    rows = [(f"O{rng.randint(1, 300)}", rng.choice(menu)) for _ in range(2500)]
    rows += [("HOT", m) for m in menu for _ in range(200)]  # one order holding many repeated lines
    rows += [(None, "Burger"), ("O1", None), ("LONE", "Soda")]
    df = spark.createDataFrame(rows, "order_id string, item_name string").repartition(6)
    want = _brute(rows)
    got = sorted(tuple(r) for r in item_pair_affinity(df).collect())
    assert got == want
