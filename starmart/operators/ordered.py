"""Operators over a total order given by a unique numeric column.

A global `row_number()` or running aggregate without a partition puts a
whole table in one task. These operators split the order into contiguous
buckets instead, work inside each bucket in parallel, and stitch buckets
together with a summary of one row per bucket.

Bucket bounds are equal-width when the order column is dense (a unique
integer column then holds at most `width` rows per bucket), and sampled
quantiles otherwise, so a hot range cannot overload one bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 250_000
BUCKET = "_bucket"


@dataclass(frozen=True)
class Buckets:
    """Contiguous ranges of the order column; `column` maps a row to its bucket."""

    column: Column
    count: int
    cuts: list[float] | None = None


def plan_buckets(
    df: DataFrame,
    order_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> Buckets:
    """Choose bucket bounds for `order_col` (unique, not null) with one small aggregate."""
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(order_col).alias("lo"),
        F.max(order_col).alias("hi"),
    ).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if n == 0:
        return Buckets(F.lit(0), 1)
    nb = math.ceil(n / rows_per_bucket)
    span = hi - lo + 1
    if span <= 4 * n:
        # Dense: a bucket of `width` consecutive values holds at most `width` rows.
        width = math.ceil(span / nb)
        col = F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("int")
        return Buckets(col, math.ceil(span / width))
    # Sparse or skewed: sampled quantile bounds (nb - 1 values on the driver),
    # applied by a JVM-side binary search.
    probs = [i / nb for i in range(1, nb)]
    cuts = sorted(set(df.approxQuantile(order_col, probs or [0.5], 1.0 / (4 * nb))))
    return Buckets(F.col(order_col).cast("double"), len(cuts) + 1, cuts)


def _with_bucket(df: DataFrame, b: Buckets) -> DataFrame:
    if b.cuts is None:
        return df.withColumn(BUCKET, b.column)
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *b.cuts, float("inf")]
    staged = df.withColumn("_order_value", b.column)
    out = Bucketizer(splits=splits, inputCol="_order_value", outputCol="_bucket_d").transform(staged)
    return out.withColumn(BUCKET, F.col("_bucket_d").cast("int")).drop("_order_value", "_bucket_d")


def dense_ids(
    df: DataFrame,
    order_col: str,
    id_col: str,
    start: int | Column = 1,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    domain: DataFrame | None = None,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... without gaps in `order_col` order.

    `order_col` must be unique and not null. `domain`, when given, is a
    cheaper DataFrame whose `order_col` values include all of df's (such as
    the raw feed a filtered table came from); buckets are planned on it,
    and a bucket of the superset holds at least as many rows as the subset.

    `parents`, when given, has one column, named like one of df's: `_has_<column>`
    then tells whether a row's value is among them (true) or not (null). Only the
    distinct values of each bucket are looked up, and those without a parent are sent
    to their bucket, so the rows themselves move once, to be numbered.
    """
    b = plan_buckets(domain if domain is not None else df, order_col, rows_per_bucket)
    staged = _with_bucket(df, b)
    within = Window.partitionBy(BUCKET).orderBy(F.col(order_col).asc_nulls_last())
    start_col = start if isinstance(start, Column) else F.lit(start)
    counts = staged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per bucket, so this window sees one row for every `rows_per_bucket`.
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(BUCKET, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    rows = staged
    if parents is not None:
        ref = parents.columns[0]
        # Grouped by the value alone, so that they need not move again to be looked up.
        values = staged.where(F.col(ref).isNotNull()).groupBy(ref).agg(F.collect_set(BUCKET).alias("_buckets"))
        orphans = values.join(parents, ref, "left_anti").select(ref, F.explode("_buckets").alias(BUCKET))
        rows = staged.unionByName(orphans.withColumn("_orphan", F.lit(True)), allowMissingColumns=True)
    numbered = rows.join(offsets, BUCKET).withColumn(
        id_col, (start_col + F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    )
    if parents is not None:
        # Numbering comes first: its partitions hold whole buckets, so this needs no other shuffle.
        orphan = F.max("_orphan").over(Window.partitionBy(BUCKET, ref))
        numbered = numbered.withColumn(f"_has_{ref}", F.when(F.col(ref).isNotNull() & orphan.isNull(), F.lit(True)))
        numbered = numbered.where(F.col(order_col).isNotNull()).drop("_orphan")
    return numbered.drop(BUCKET, "_offset")


def value_at_rank(df: DataFrame, order_col: str, rank: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int | None:
    """The value of `order_col` (unique, not null) that `rank` rows reach up to; null if df has fewer.

    Rows are counted by bucket where they lie, and only the bucket that holds the rank is sorted.
    """
    values = df.select(order_col)
    staged = _with_bucket(values, plan_buckets(values, order_col, rows_per_bucket))
    counts = staged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    reached = F.sum("_rows").over(Window.orderBy(BUCKET))
    holding = counts.withColumn("_reached", reached).where(F.col("_reached") >= rank).orderBy(BUCKET).first()
    if holding is None:
        return None
    within = F.row_number().over(Window.partitionBy(BUCKET).orderBy(order_col))
    ranked = staged.where(F.col(BUCKET) == holding[BUCKET]).withColumn("_rank", within + holding["_reached"] - holding["_rows"])
    found = ranked.where(F.col("_rank") == rank).first()
    return found[order_col] if found else None


def running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add `out_col`: the greatest non-null `value_col` over rows with a smaller `order_col`.

    Null when no earlier row has a value. `order_col` must be unique.
    """
    b = plan_buckets(df, order_col, rows_per_bucket)
    staged = _with_bucket(df, b)
    per_bucket = staged.groupBy(BUCKET).agg(F.max(value_col).alias("_bmax"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(BUCKET, F.max("_bmax").over(before).alias("_carry"))
    within = Window.partitionBy(BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        staged.join(carried, BUCKET)
        .withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(within)))
        .drop(BUCKET, "_carry")
    )
