"""Uniform per-group samples without gathering a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, by: list[str], key: str, k: int, seed: int) -> DataFrame:
    """Exactly min(k, n) rows per group, every subset of that size equally likely.

    Rows are ordered by a seeded 64-bit hash of their unique key, which acts
    as a random permutation that is the same for the same seed and input; the
    first k per group are kept. The row_number filter lets each task keep only
    its own k best rows per group before the shuffle.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    w = Window.partitionBy(*by).orderBy(order, F.col(key))
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") <= k).drop("_pick")
