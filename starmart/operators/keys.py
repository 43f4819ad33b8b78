"""Key operators: first row per key, first-seen distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order_col: str, whole: bool = False) -> DataFrame:
    """Keep, per key, the row with the smallest `order_col` (unique).

    Runs as one aggregation with map-side partial aggregation, so a key that
    holds a large share of the rows is reduced inside each task before the
    shuffle. Rows with a null key form one group, as in GROUP BY. Each column
    is its own min_by (the order is unique, so all pick the same row), which
    lets the optimizer drop columns no consumer reads, down to the scan. With
    `whole` the columns are picked together: a consumer of all of them then
    shuffles the order once a row instead of once a column.
    """
    rest = [c for c in df.columns if c not in keys]
    order = F.col(order_col)
    if whole:
        # The order comes first and is unique, so the smallest struct is the first row's.
        return df.groupBy(*keys).agg(F.min(F.struct(order, *[c for c in rest if c != order_col])).alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in rest])
    picks = [(order if c == order_col else F.min_by(F.col(c), order)) for c in rest]
    aggs = [F.min(order).alias(c) if c == order_col else p.alias(c) for c, p in zip(rest, picks)]
    return df.groupBy(*keys).agg(*aggs)


def first_seen(df: DataFrame, col: str, order_col: str, out_order: str = "first_row") -> DataFrame:
    """Distinct non-null values of `col` with the smallest `order_col` where each occurs."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(order_col).alias(out_order))
