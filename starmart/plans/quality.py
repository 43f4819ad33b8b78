"""Feed parsing views and integrity checks, run as Spark jobs before loading.

The database the warehouse was first designed for enforced keys, references
and column limits on insert. Here each rule is a job that returns the
offending rows, so a load can report or quarantine them instead of aborting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import iso_date_text, parse_date, parse_timestamp
from starmart.functions.money import money_amount, money_valid
from starmart.functions.nulls import normalize_nulls
from starmart.plans import loaders
from starmart.schema import FOREIGN_KEYS, PRIMARY_KEYS, TEXT_LIMITS
from starmart.sources.feeds import FEED_COLUMNS, Feeds


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _cells(df: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """One row per feed row and listed column: feed, feed_row, column_name, raw_text (one scan)."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in columns]))
    return df.select(F.lit(feed).alias("feed"), "feed_row", cells.alias("_c")).select(
        "feed", "feed_row", "_c.column_name", "_c.raw_text"
    )


# Parsing views --------------------------------------------------------------

def parse_feed_dates(raw: Feeds) -> DataFrame:
    """Every date cell of the member, campaign and order feeds with its parsed date or null.

    `raw` holds the feeds with cells verbatim (not null-normalized).
    """
    parts = [
        _cells(raw.members, "raw_members", ["JoinDate", "ExpirationDate"]),
        _cells(raw.marketing, "raw_marketing", ["CampaignStartDate", "CampaignEndDate"]),
        _cells(raw.orders, "raw_orders", ["OrderDate"]),
    ]
    return _union(parts).withColumn("parsed_date", parse_date(normalize_nulls("raw_text")))


def parse_status_timestamps(raw: Feeds) -> DataFrame:
    """Every status time with its parsed wall-clock timestamp or null."""
    return raw.order_status.select(
        "feed_row",
        F.col("StatusTimestamp").alias("raw_text"),
        parse_timestamp(normalize_nulls("StatusTimestamp")).alias("status_timestamp"),
    )


def parse_money_amounts(raw: Feeds) -> DataFrame:
    """Every amount cell of the order and line feeds as money, flagged when not valid."""
    parts = [
        _cells(raw.orders, "raw_orders", ["SubTotal", "Total"]),
        _cells(raw.order_items, "raw_order_items", ["Price"]),
    ]
    cell = normalize_nulls("raw_text")
    return _union(parts).select(
        "feed", "feed_row", "column_name", "raw_text",
        money_amount(cell).alias("amount"), money_valid(cell).alias("valid"),
    )


# Rejects and counts -----------------------------------------------------------

def feed_rejects_of(feed: str, df: DataFrame) -> DataFrame:
    reason, value = loaders.reject_reason(feed)
    return df.where(~loaders.valid_row(feed)).select(
        F.lit(feed).alias("feed"), "feed_row", reason.alias("reason"), value.alias("raw_value")
    )


def feed_rejects(feeds: Feeds) -> DataFrame:
    """Every feed row a loader drops, with the first required cell that is missing or unparseable."""
    return _union([feed_rejects_of(name, df) for name, df in feeds.by_name().items()])


# table, feed, key column (None for numbered tables)
ROW_LOADERS = (
    ("dim_members", "raw_members", "Id"),
    ("dim_member_preferences", "raw_preferences", None),
    ("dim_campaigns", "raw_marketing", "CampaignID"),
    ("fact_orders", "raw_orders", "OrderID"),
    ("fact_order_items", "raw_order_items", None),
    ("fact_order_status", "raw_order_status", None),
)


def load_row_counts(feeds: Feeds) -> DataFrame:
    """Per row-wise loader: rows read, rejected, superseded by an earlier row with the same key, and loaded.

    One aggregation pass per feed; rows_read = rejected + superseded + loaded.
    """
    by_name = feeds.by_name()
    parts = []
    for table, feed, key in ROW_LOADERS:
        valid = loaders.valid_row(feed)
        loaded = F.count_distinct(F.when(valid, F.col(key))) if key else F.count_if(valid)
        parts.append(
            by_name[feed].agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(~valid).alias("rows_rejected"),
                loaded.alias("rows_loaded"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(feed).alias("source_feed"),
                "rows_read",
                "rows_rejected",
                (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_loaded")).alias("rows_superseded"),
                "rows_loaded",
            )
        )
    return _union(parts)


def row_counts_by_month(stored) -> DataFrame:
    """Fact rows of a stored warehouse, loaded and quarantined, by the year and month of their order.

    Lines and status rows are counted per order before they meet it. Those whose order is
    neither loaded nor quarantined have no month.
    """
    both = lambda table: stored.table(table).select("order_id", F.lit(1).alias("loaded")).unionByName(
        stored.quarantine(table).select("order_id", F.lit(0).alias("loaded"))
    )
    per_order = lambda table: both(table).groupBy("order_id").agg(F.sum("loaded").alias("loaded"), F.count("*").alias("rows"))
    dated = stored.fact_orders.unionByName(stored.quarantine("fact_orders").drop("quarantine_reason")).select(
        "order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    parts = [
        per_order(table).join(dated, "order_id", "left").groupBy("year", "month").agg(
            F.sum("loaded").alias("rows_loaded"), F.sum(F.col("rows") - F.col("loaded")).alias("rows_quarantined")
        ).select(F.lit(table).alias("table_name"), "*")
        for table in ("fact_orders", "fact_order_items", "fact_order_status")
    ]
    return _union(parts)


# Keys -------------------------------------------------------------------------

FIRST_WINS = (("dim_members", "raw_members", "Id"), ("dim_campaigns", "raw_marketing", "CampaignID"), ("fact_orders", "raw_orders", "OrderID"))


def check_unique_keys(raw: Feeds) -> DataFrame:
    """Missing or repeated keys among rows offered to the first-row-wins loaders.

    Rows offered are those whose dates parse. versions counts distinct rows
    (all feed columns but feed_row, verbatim, nulls equal). Two aggregation
    levels keep a hot key combined inside each task before any shuffle.
    """
    by_name = raw.by_name()
    parts = []
    for table, feed, key in FIRST_WINS:
        df = by_name[feed]
        dates = [c for c, kind in loaders.REQUIRED[feed] if kind == "date"]
        offered = df.where(reduce(lambda a, b: a & b, [parse_date(normalize_nulls(c)).isNotNull() for c in dates]))
        cols = list(FEED_COLUMNS[feed])
        versions = offered.groupBy(normalize_nulls(key).alias("key_value"), *[F.col(c).alias(f"_v{i}") for i, c in enumerate(cols)]).agg(
            F.count(F.lit(1)).alias("_rows")
        )
        per_key = versions.groupBy("key_value").agg(
            F.sum("_rows").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("versions")
        )
        parts.append(
            per_key.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
                F.lit(table).alias("table_name"), "key_value", "row_count", "versions"
            )
        )
    return _union(parts)


def _key_text(table: str, df: DataFrame) -> Column:
    return F.col(PRIMARY_KEYS[table]).cast("string")


def _fk_sources(wh) -> dict[str, DataFrame]:
    """Child tables with their reference columns. Lines lack item_id: they name items that their own feed defines."""
    return {
        "dim_member_preferences": wh.feeds.preferences.where(loaders.valid_row("raw_preferences")).select(
            F.col("MemberID").alias("member_id")
        ),
        "dim_campaigns": wh.dim_campaigns,
        "fact_orders": wh.fact_orders,
        "fact_order_items": wh.lines,
        "fact_order_status": wh.statuses,
    }


def _parent_keys(wh) -> DataFrame:
    """(parent, v): the keys of every table that others refer to, but for the calendar."""
    parents = {p: k for _, _, p, k in FOREIGN_KEYS if p not in ("dim_dates", "dim_items")}
    return _union([wh.table(p).select(F.lit(p).alias("parent"), F.col(k).cast("string").alias("v")) for p, k in parents.items()])


def orphan_values(wh) -> DataFrame:
    """(child, parent, orphan_value, child_rows): references that match no parent, and how many rows hold each.

    Each child table is read once: its reference columns are stacked into
    (child, parent, value) rows and counted, so the check sees one row per
    distinct value, with a hot value combined inside each task first. One
    anti join against every parent key, tagged by parent table, finds the
    orphans. The calendar reference is a range test.
    """
    sources = _fk_sources(wh)
    counted = []
    for child, df in sources.items():
        cells = [
            F.struct(
                F.lit(f"{child}.{col}").alias("child"),
                F.lit(parent).alias("parent"),
                (iso_date_text(col) if parent == "dim_dates" else F.col(col).cast("string")).alias("v"),
            )
            for c, col, parent, _ in FOREIGN_KEYS
            if c == child and parent != "dim_items"
        ]
        stacked = df.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*").where(F.col("v").isNotNull())
        counted.append(stacked.groupBy("child", "parent", "v").agg(F.count(F.lit(1)).alias("child_rows")))
    values = _union(counted)
    orphans = values.where(F.col("parent") != "dim_dates").join(_parent_keys(wh), ["parent", "v"], "left_anti")
    dates = values.where((F.col("parent") == "dim_dates") & ~wh.calendar.contains(F.col("v").cast("date")))
    return orphans.unionByName(dates).select("child", "parent", F.col("v").alias("orphan_value"), "child_rows")


def check_foreign_keys(wh) -> DataFrame:
    """Orphan values on the nine foreign keys, with the number of child rows holding each."""
    return orphan_values(wh).drop("parent")


def tidy_key(key: Column) -> Column:
    """A key without outer white space and in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(key, r"(?U)^\s+|\s+$", "")), F.lit(""))


def recover_orphan_keys(wh) -> DataFrame:
    """Orphan text keys that equal a parent's key but for letter case or outer white space.

    `parent_key` is that key if there is just one, else null; `candidates` counts them.
    """
    orphans = orphan_values(wh).where(F.col("parent") != "dim_dates").withColumn("tidy", tidy_key(F.col("orphan_value")))
    alike = _parent_keys(wh).groupBy("parent", tidy_key(F.col("v")).alias("tidy")).agg(
        F.count("*").alias("candidates"), F.min("v").alias("only")
    )
    return orphans.join(alike, ["parent", "tidy"]).select(
        "child", "orphan_value", "child_rows", "candidates", F.when(F.col("candidates") == 1, F.col("only")).alias("parent_key")
    )


def mend_keys(table: str, df: DataFrame, mends: DataFrame, row_key: str | None = None) -> DataFrame:
    """A table's rows with their orphan keys replaced, and whether a row had one in `repaired`.

    `mends` gives the `parent_key` to use for each `child` column and `orphan_value`.
    `row_key` names a unique column of rows that have no primary key yet.
    """
    out = df.withColumn("repaired", F.lit(False))
    for child, col, parent, _ in FOREIGN_KEYS:
        if child != table or parent in ("dim_dates", "dim_items"):
            continue
        known = mends.where(F.col("child") == f"{table}.{col}").select(F.col("orphan_value").alias("_value"), F.col("parent_key").alias("_mended"))
        # Rows without a parent (guest orders) join on their own key, or they would all meet in one task.
        own = F.coalesce(F.col(col), F.concat(F.lit("without: "), F.col(row_key or PRIMARY_KEYS[table]).cast("string")))
        mended = F.when(F.col(col).isNotNull(), F.col("_mended"))
        out = (
            out.withColumn("_value", own)
            .join(known, "_value", "left")
            .withColumns({"repaired": F.col("repaired") | mended.isNotNull(), col: F.coalesce(mended, F.col(col))})
            .drop("_value", "_mended")
        )
    return out


def domain_violations(table: str, df: DataFrame, amount_texts: dict[str, str] | None = None) -> DataFrame:
    """Rows of one table whose text exceeds its limit or whose amount text is not valid money.

    `amount_texts` maps a money column to the column holding its feed text.
    """
    checks = []
    for col, limit in TEXT_LIMITS.get(table, {}).items():
        checks.append(F.when(F.char_length(col) > limit, F.struct(F.lit(col).alias("column_name"), F.lit("too long").alias("problem"))))
    for col, text in (amount_texts or {}).items():
        checks.append(F.when(~money_valid(text), F.struct(F.lit(col).alias("column_name"), F.lit("bad amount").alias("problem"))))
    if not checks:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, key_value string, problem string")
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(_key_text(table, df).alias("key_value"), F.explode(found).alias("_p")).select(
        F.lit(table).alias("table_name"), "_p.column_name", "key_value", "_p.problem"
    )


def staged_tables(wh) -> dict[str, tuple[DataFrame, dict[str, str]]]:
    """Each table with the feed text of its money columns, for domain checks."""
    orders = loaders.stage_fact_orders(wh.feeds.orders)
    items = loaders.stage_fact_order_items(wh.feeds.order_items, wh.dim_items)
    return {
        "dim_stores": (wh.dim_stores, {}),
        "dim_members": (wh.dim_members, {}),
        "dim_member_preferences": (wh.dim_member_preferences, {}),
        "dim_campaigns": (wh.dim_campaigns, {}),
        "dim_items": (wh.dim_items, {}),
        "fact_orders": (orders, {"subtotal": "subtotal_text", "total": "total_text"}),
        "fact_order_items": (items, {"price": "price_text"}),
        "fact_order_status": (wh.fact_order_status, {}),
    }


def check_column_domains(wh) -> DataFrame:
    """Text longer than its declared limit and amounts that are not valid money, per warehouse row."""
    return _union([domain_violations(t, df, amounts) for t, (df, amounts) in staged_tables(wh).items()])


def dish_key(name: Column) -> Column:
    """An item name without outer white space, with single spaces and in lower case."""
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def item_name_variants(feeds: Feeds) -> DataFrame:
    """Item names that differ only in case or white space, and so load as separate items."""
    names = feeds.order_items.where(F.col("ItemName").isNotNull()).groupBy("ItemName").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    grouped = names.groupBy(dish_key(F.col("ItemName")).alias("name_key")).agg(
        F.sort_array(F.collect_list("ItemName")).alias("variants"),
        F.sum("_lines").cast("bigint").alias("lines"),
    )
    return grouped.where(F.size("variants") >= 2)
