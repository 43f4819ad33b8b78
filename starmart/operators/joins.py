"""Join helper for a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "inner") -> DataFrame:
    """Join a fact to a dimension on its unique key.

    The strategy is Spark's: adaptive execution broadcasts a side that it has
    measured as small, and otherwise splits the fact's skewed partitions.
    """
    return fact.join(dim, on, how)
