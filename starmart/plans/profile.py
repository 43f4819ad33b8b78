"""Profiles of raw feeds: what each column holds before it is loaded."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.feeds import FEED_COLUMNS, Feeds

ROWS_PER_TASK = 250_000


def text_format(text: Column) -> Column:
    """The text with 9 for every digit, A for every capital and a for every small letter of ASCII."""
    return F.translate(text, string.digits + string.ascii_uppercase + string.ascii_lowercase, "9" * 10 + "A" * 26 + "a" * 26)


def _most(value: str, cells: str) -> Column:
    """The value that most cells have; the smallest of several."""
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(-F.col(cells), F.col(value))))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different cells of each column of a batch, with the number of rows that hold them."""
    for batch in batches:
        for name in batch.schema.names:
            found = pc.value_counts(batch.column(name))
            names = pa.repeat(pa.scalar(name), len(found))
            yield pa.RecordBatch.from_arrays([names, found.field("values"), found.field("counts")], ["column_name", "value", "cells"])


def count_cells(feeds: Feeds, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """How many cells hold each value: feed, column_name, value, cells. Missing cells have a null value.

    Most order ids and times are hardly repeated, so a task that gathered the values of all it
    reads would hold nearly all of it. Cells are counted a batch at a time instead, and then
    by value in as many tasks as the number of rows asks for.
    """
    counted = [
        df.select(*FEED_COLUMNS[feed]).mapInArrow(_counted, "column_name string, value string, cells bigint").select(F.lit(feed).alias("feed"), "*")
        for feed, df in feeds.by_name().items()
    ]
    rows = sum(df.count() for df in feeds.by_name().values())
    key = ["feed", "column_name", "value"]
    tasks = max(feeds.members.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))
    return reduce(DataFrame.unionAll, counted).repartition(tasks, *key).groupBy(*key).agg(F.sum("cells").alias("cells"))


def profile_feeds(feeds: Feeds) -> DataFrame:
    """One row per feed and column: its gaps, distinct values, lengths, and most frequent value and format.

    Cells are counted by value, then by format, then by column, each step combined inside
    its tasks first, so neither a frequent value nor a long feed meets in one task.
    Columns without cells have counts of 0 and no lengths, value or format.
    """
    spark = feeds.members.sparkSession
    columns = spark.createDataFrame([(f, c) for f, cs in FEED_COLUMNS.items() for c in cs], "feed string, column_name string")
    none = columns.select("*", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("cells"))

    by = ["feed", "column_name"]
    formats = count_cells(feeds).unionAll(none).groupBy(*by, text_format(F.col("value")).alias("format")).agg(
        F.sum("cells").alias("format_cells"),
        F.count("value").alias("values"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
        _most("value", "cells").alias("value"),
        F.max("cells").alias("cells"),
    )
    present = F.col("format").isNotNull()
    top = lambda cells: F.coalesce(F.max(F.when(present, F.col(cells))), F.lit(0))
    return formats.groupBy(*by).agg(
        F.sum("format_cells").alias("row_count"),
        F.coalesce(F.sum(F.when(~present, F.col("format_cells"))), F.lit(0)).alias("missing_cells"),
        F.sum("values").alias("distinct_values"),
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"),
        _most("value", "cells").alias("top_value"),
        top("cells").alias("top_value_cells"),
        F.count("format").alias("formats"),
        _most("format", "format_cells").alias("top_format"),
        top("format_cells").alias("top_format_cells"),
    )
