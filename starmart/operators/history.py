"""Versions of a record: runs of equal values within each key, in a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ordered import BUCKET, ROWS_PER_BUCKET, Buckets, _with_bucket, plan_buckets


def versions(
    df: DataFrame,
    key: str,
    order_col: str,
    values: list[str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
    domain: DataFrame | None = None,
) -> DataFrame:
    """One row per version of each key: key, values, version, from_<order>, to_<order>.

    A version starts at a key's first row and at each row whose values differ from the
    row before; nulls are equal. `to_` is where the next version starts, null for the last.
    `order_col` must be unique and not null. The order is cut into buckets, and one
    row for each key and bucket carries what the next bucket has to know, so a key
    with most of the rows is spread over tasks. `domain` is as in `dense_ids`.
    """
    buckets: Buckets = plan_buckets(domain if domain is not None else df, order_col, rows_per_bucket)
    rows = _with_bucket(df.select(key, order_col, F.struct(*values).alias("_values")), buckets)
    part, of_key = [key, BUCKET], Window.partitionBy(key).orderBy(BUCKET)
    inside = Window.partitionBy(*part).orderBy(order_col)

    last = rows.groupBy(*part).agg(F.max_by("_values", order_col).alias("_last"))
    carried = last.select(*part, F.lag("_last").over(of_key).alias("_carried"))
    starts = (
        rows.join(carried, part)
        .withColumn("_before", F.coalesce(F.lag("_values").over(inside), F.col("_carried")))
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("_values")))
        .drop("_before", "_carried")
    )

    counts = starts.groupBy(*part).agg(F.count("*").alias("_starts"), F.min(order_col).alias("_first"))
    earlier = of_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *part, F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_offset"), F.lead("_first").over(of_key).alias("_next")
    )
    return starts.join(offsets, part).select(
        key,
        "_values.*",
        (F.col("_offset") + F.row_number().over(inside)).alias("version"),
        F.col(order_col).alias(f"from_{order_col}"),
        F.coalesce(F.lead(order_col).over(inside), F.col("_next")).alias(f"to_{order_col}"),
    )
