"""Reading a raw feed as a stream, in delivery order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.feeds import bind_feed, feed_schema


def read_feed_stream(
    spark: SparkSession,
    path: str,
    feed: str,
    max_files_per_trigger: int | None = None,
    normalize: bool = True,
) -> DataFrame:
    """A streaming DataFrame over a feed landed as Parquet.

    `path` is a folder of Parquet files (new files are picked up as they
    land, oldest first) or a single Parquet file. Columns are bound by name
    and missing cells become nulls, as for batch reads.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(feed_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.isFile(p):
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return bind_feed(reader.parquet(path), feed, normalize)
