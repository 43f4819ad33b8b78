"""Raw feeds: six text tables bound by header name.

A feed is a DataFrame of string columns plus `feed_row`, the row's position
in delivery order (unique, never null). Cells that are empty or NA tokens are
turned into nulls on read, so every loader sees the same notion of missing.

Feeds can come from Parquet (already landed, one table per feed) or from
the original CSV exports (header row, quoted fields, `""` as a literal quote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.nulls import normalize_nulls
from starmart.operators.ordered import value_at_rank

# Feed name -> columns the warehouse reads from it, in header order.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_members": ("Id", "Name", "MembershipType", "JoinDate", "ExpirationDate"),
    "raw_preferences": ("MemberID", "Preference"),
    "raw_marketing": ("CampaignID", "TargetAudience", "StoreID", "CampaignStartDate", "CampaignEndDate"),
    "raw_orders": ("OrderID", "MemberID", "StoreID", "CampaignID", "OrderDate", "SubTotal", "Total"),
    "raw_order_items": ("OrderID", "ItemName", "Price"),
    "raw_order_status": ("OrderID", "Status", "StatusTimestamp"),
}

# Feed name -> file name of the original CSV export.
CSV_FILES = {
    "raw_members": "members.csv",
    "raw_preferences": "preferences.csv",
    "raw_marketing": "marketing.csv",
    "raw_orders": "order.csv",
    "raw_order_items": "order_items.csv",
    "raw_order_status": "order_status.csv",
}


def bind_feed(df: DataFrame, feed: str, normalize: bool = True) -> DataFrame:
    """Select feed_row and the feed's columns by name, as strings.

    Extra columns are dropped and column order in the source does not matter.
    With normalize, missing cells become nulls.
    """
    cols = FEED_COLUMNS[feed]
    missing = [c for c in ("feed_row", *cols) if c not in df.columns]
    if missing:
        raise ValueError(f"{feed} lacks columns {missing}")
    out = [F.col("feed_row").cast("bigint").alias("feed_row")]
    for c in cols:
        text = F.col(c).cast("string")
        out.append((normalize_nulls(text) if normalize else text).alias(c))
    return df.select(*out)


def feed_schema(feed: str) -> T.StructType:
    """feed_row and the feed's text columns, as landed."""
    return T.StructType(
        [T.StructField("feed_row", T.LongType())] + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[feed]]
    )


def read_feed(spark: SparkSession, path: str, feed: str, normalize: bool = True) -> DataFrame:
    """Read one landed Parquet feed with its known schema (no footer scan to infer it)."""
    return bind_feed(spark.read.schema(feed_schema(feed)).parquet(path), feed, normalize)


def read_csv_feed(spark: SparkSession, path: str, feed: str, normalize: bool = True, multiline: bool = False) -> DataFrame:
    """Read one CSV export, binding columns by header name.

    Every column is read as text (no inference). feed_row is the line's
    position in delivery order: files by path, splits by offset, rows by their
    place in the split. Only a per-split count table (one row per file split)
    is combined on the driver side of the plan, never the rows themselves.

    multiline allows line breaks inside quoted cells; a file is then read by
    one task instead of being split, so it is off unless a feed needs it.
    """
    from pyspark.sql import Window

    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("multiLine", multiline)
        .csv(path)
    )
    staged = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # Rows of one split are contiguous in one task, so their ids are consecutive.
    splits = staged.groupBy("_file", "_block").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    numbered = staged.join(F.broadcast(splits), ["_file", "_block"]).withColumn(
        "feed_row", F.col("_offset") + F.col("_mono") - F.col("_first") + 1
    )
    return bind_feed(numbered, feed, normalize)


class Feeds:
    """The six raw feeds, each bound by name and null-normalized.

    Each feed is a DataFrame or a zero-argument function returning one; the
    function runs on first use, so a job opens only the feeds it reads.
    """

    NAMES = ("members", "preferences", "marketing", "orders", "order_items", "order_status")

    def __init__(self, members, preferences, marketing, orders, order_items, order_status):
        self._sources = dict(zip(self.NAMES, (members, preferences, marketing, orders, order_items, order_status)))
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            src = self._sources[name]
            self._frames[name] = src if isinstance(src, DataFrame) else src()
        return self._frames[name]

    members = property(lambda self: self._get("members"))
    preferences = property(lambda self: self._get("preferences"))
    marketing = property(lambda self: self._get("marketing"))
    orders = property(lambda self: self._get("orders"))
    order_items = property(lambda self: self._get("order_items"))
    order_status = property(lambda self: self._get("order_status"))

    @classmethod
    def from_parquet(cls, spark: SparkSession, directory: str, normalize: bool = True) -> "Feeds":
        """Feeds landed as `<directory>/raw_<feed>.parquet`."""
        d = directory.rstrip("/")

        def r(name: str):
            return lambda: read_feed(spark, f"{d}/{name}.parquet", name, normalize)

        return cls(*(r(f"raw_{n}") for n in cls.NAMES))

    @classmethod
    def from_csv(cls, spark: SparkSession, directory: str, normalize: bool = True, multiline: bool = False) -> "Feeds":
        """The CSV exports (`members.csv`, `order.csv`, ...) of a directory."""
        d = directory.rstrip("/")

        def r(name: str):
            return lambda: read_csv_feed(spark, f"{d}/{CSV_FILES[name]}", name, normalize, multiline)

        return cls(*(r(f"raw_{n}") for n in cls.NAMES))

    def by_name(self) -> dict[str, DataFrame]:
        return {f"raw_{n}": self._get(n) for n in self.NAMES}

    def split_latest(self, share: int) -> tuple["Feeds", "Feeds"]:
        """Each feed in two: the earlier rows, and the latest floor(n / share) of its n rows by feed_row.

        Both parts are ranges of feed_row, so reading one moves no rows.
        """
        earlier, latest = [], []
        for name in self.NAMES:
            feed = self._get(name)
            rows = feed.count()
            last = F.lit(value_at_rank(feed, "feed_row", rows - rows // share)).cast("bigint")
            earlier.append(feed.where(F.col("feed_row") <= last))
            latest.append(feed.where(F.col("feed_row") > last))
        return Feeds(*earlier), Feeds(*latest)
