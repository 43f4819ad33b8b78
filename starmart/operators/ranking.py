"""Ranking operators: competition rank within groups and top/bottom k with ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, by: list[str], measure: str, descending: bool = True, out: str = "rank") -> DataFrame:
    """Standard competition rank of `measure` within `by`.

    Descending ranks nulls first, ascending ranks nulls last, as SQL
    databases that sort nulls as the largest value do.
    """
    m = F.col(measure)
    order: Column = m.desc_nulls_first() if descending else m.asc_nulls_last()
    return df.withColumn(out, F.rank().over(Window.partitionBy(*by).orderBy(order)))


def top_k_with_ties(
    df: DataFrame, by: list[str], measure: str, k: int, descending: bool = True, out: str = "rank"
) -> DataFrame:
    """Rows whose competition rank is at most k; ties can give more than k rows.

    A rank filter with a literal k lets the optimizer insert a partial
    per-task group limit before the shuffle, so each task sends at most
    about k rows (plus ties) per group.
    """
    return rank_within(df, by, measure, descending, out).where(F.col(out) <= k)


def labelled_union(parts: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Stack DataFrames by column name, each tagged with its label."""
    frames = [df.withColumn(label_col, F.lit(label)) for label, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
