"""The calendar dimension: one generated row per day."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_columns


@dataclass(frozen=True)
class Calendar:
    """An inclusive day range; the default is 2020-01-01 to 2025-12-31 (2,192 days)."""

    start: dt.date = dt.date(2020, 1, 1)
    end: dt.date = dt.date(2025, 12, 31)

    @property
    def days(self) -> int:
        return max(0, (self.end - self.start).days + 1)

    def contains(self, d: Column | str) -> Column:
        """True when the date lies in the range; the same rows as an inner join to dim_dates."""
        c = F.col(d) if isinstance(d, str) else d
        return c.between(F.lit(self.start), F.lit(self.end))


DEFAULT_CALENDAR = Calendar()


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from start to end, both included; empty when start is after end."""
    if start > end:
        return spark.range(0).select(F.lit(None).cast("date").alias("date_id")).where(F.lit(False))
    n = (end - start).days + 1
    # Generated in parallel from a range, never collected.
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_id"))


def build_dim_dates(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """dim_dates: date_id plus weekday (Monday 0), names, month, quarter, year, weekend flag."""
    spine = date_spine(spark, calendar.start, calendar.end)
    cols = calendar_columns("date_id")
    return spine.select(
        "date_id",
        cols["day_of_week"].cast("int").alias("day_of_week"),
        cols["day_name"].alias("day_name"),
        cols["month"].cast("int").alias("month"),
        cols["month_name"].alias("month_name"),
        cols["quarter"].cast("int").alias("quarter"),
        cols["year"].cast("int").alias("year"),
        cols["is_weekend"].alias("is_weekend"),
    )
