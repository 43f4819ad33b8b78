"""The full warehouse load: validate, quarantine, write and publish.

Tables are checked parents first (dates, stores, members, campaigns,
items, orders, then preferences, lines and statuses). A row is quarantined
instead of loaded when its primary key is missing, when a text
column exceeds its declared limit or an amount is not valid money, or when a
non-null foreign key matches no loaded parent row; so the children of a
quarantined row are quarantined too. Each checked table is written to the
run folder before its children are checked, so every check reads its
parents from storage rather than recomputing them, and an executor lost
mid-load costs one table, not the lineage of all nine.
"""

from __future__ import annotations

import logging
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import money_valid
from starmart.plans import faults, loaders, quality
from starmart.plans.calendar import DEFAULT_CALENDAR, Calendar
from starmart.plans.warehouse import Warehouse
from starmart.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TABLES, TEXT_LIMITS
from starmart.sources import sinks
from starmart.sources.feeds import Feeds

log = logging.getLogger(__name__)
REASON = "quarantine_reason"
STATE = "state"
LOADED = "loaded"
QUARANTINED = "quarantined"


def _read_state(spark: SparkSession, bases: list[str], table: str, state: str, schema: T.StructType) -> DataFrame:
    """Rows of one load state of a table in the runs of these folders; empty when none has any."""
    paths = [p for base in bases if sinks.exists(spark, p := f"{base}/{table}/{STATE}={state}")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _first(reasons: list[Column]) -> Column:
    return reduce(lambda acc, r: F.coalesce(acc, r), reasons) if reasons else F.lit(None).cast("string")


def check_rows(
    table: str,
    df: DataFrame,
    parents: dict[str, DataFrame],
    calendar: Calendar,
    amounts: dict[str, str],
) -> DataFrame:
    """df with a quarantine reason column: null for rows to load.

    The loaders give every table a unique key by construction (first row
    per key, dense numbering, distinct names), so no repeats are looked for.
    A column `_has_<reference>` in df tells that the parent is loaded (true) or
    not (null), and spares the join that would find out.
    """
    key = PRIMARY_KEYS[table]
    reasons = [F.when(F.col(key).isNull(), F.lit(f"missing {key}"))]
    for col, limit in TEXT_LIMITS.get(table, {}).items():
        reasons.append(F.when(F.char_length(col) > limit, F.lit(f"too long {col}")))
    for col, text in amounts.items():
        reasons.append(F.when(~money_valid(text), F.lit(f"bad amount {col}")))
    # What a row tells by itself is settled before it moves to its parents, so amount texts stay behind.
    out = df.withColumn(REASON, _first(reasons)).drop(*amounts.values())
    reasons = [F.col(REASON)]
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child != table:
            continue
        if parent == "dim_dates":
            reasons.append(F.when(F.col(col).isNotNull() & ~calendar.contains(col), F.lit(f"orphan {col}")))
            continue
        flag = f"_has_{col}"
        if flag not in out.columns:
            keys = parents[parent].select(F.col(pcol).cast("string").alias("_parent"), F.lit(True).alias(flag))
            # Rows without a parent (guest orders) join on their own key, or they would all meet in one task.
            own = F.coalesce(F.col(col).cast("string"), F.concat(F.lit("without: "), F.col(key).cast("string")))
            out = out.join(keys, own == F.col("_parent"), "left").drop("_parent")
        reasons.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(), F.lit(f"orphan {col}")))
    out = out.withColumn(REASON, _first(reasons))
    return out.drop(*[c for c in out.columns if c.startswith("_has_")])


def _with_member_known(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Orders with `_has_member_id`: true if their member is among `members`, else null.

    Only the two ids of an order move to the members, and only the ids of orders
    without theirs come back; the orders stay where their first row was picked.
    """
    named = orders.select("order_id", "member_id").where(F.col("member_id").isNotNull())
    orphans = named.join(members.select("member_id"), "member_id", "left_anti").select("order_id", F.lit(True).alias("_orphan"))
    known = F.col("member_id").isNotNull() & F.col("_orphan").isNull()
    return orders.join(orphans, "order_id", "left").withColumn("_has_member_id", F.when(known, F.lit(True))).drop("_orphan")


def _staged(
    wh: Warehouse, table: str, built: dict[str, DataFrame], loaded: dict[str, DataFrame], mends: DataFrame | None
) -> tuple[DataFrame, dict[str, str]]:
    """The table as its loader builds it, with the feed text of its money columns.

    `loaded` holds the tables loaded before. Orders are told whether their member is there.
    With orders there, the ids of loaded orders, lines and statuses tell whether theirs is among them.
    With `mends`, orphan keys are replaced (see `quality.mend_keys`); those of lines and statuses
    before their order is looked up, so that they too find it without moving to it.

    Lines resolve item names against the item dimension already written in
    this run (every name is there: items come from the same feed), rather
    than building the dimension again.
    """
    at = loaders.load_time_literal(wh.loaded_at)
    orders = loaded["fact_orders"].select("order_id") if "fact_orders" in loaded else None

    def mended(df: DataFrame, row_key: str | None = None) -> DataFrame:
        return df if mends is None else quality.mend_keys(table, df, mends, row_key)

    if table == "fact_orders":
        rows = loaders.stage_fact_orders(wh.feeds.orders, whole=True).withColumn("created_at", at)
        return _with_member_known(mended(rows), loaded["dim_members"]), {"subtotal": "subtotal_text", "total": "total_text"}
    if table == "fact_order_items":
        kept = mended(loaders.kept_lines(wh.feeds.order_items), "feed_row")
        return loaders.number_lines(kept, wh.feeds.order_items, built["dim_items"], orders).withColumn("created_at", at), {"price": "price_text"}
    if table == "fact_order_status":
        kept = mended(loaders.kept_statuses(wh.feeds.order_status), "feed_row")
        return loaders.number_statuses(kept, wh.feeds.order_status, orders).withColumn("created_at", at), {}
    return mended(wh.table(table)), {}


def build_warehouse(
    spark: SparkSession,
    feeds: Feeds,
    root: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    on_violation: str = "quarantine",
    mends: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the nine tables from the feeds into a new run under root and publish it.

    Nothing is published before all nine tables are checked. With `on_violation`
    "fail", a row that breaks a rule stops the load and the last run stays current.
    `mends` names orphan keys to replace before rows are checked (see `quality.mend_keys`).

    Returns one row per table: table_name, rows_loaded, rows_quarantined.
    """
    wh = Warehouse(feeds, calendar)
    run_id = sinks.new_run_id()
    base = sinks.run_dir(root, run_id)
    loaded: dict[str, DataFrame] = {}
    built: dict[str, DataFrame] = {}
    counts = []
    for table in TABLES:
        started = time.perf_counter()
        df, amounts = _staged(wh, table, built, loaded, mends)
        checked = check_rows(table, df, loaded, calendar, amounts)
        columns = [f.name for f in SCHEMAS[table].fields] + ([] if mends is None else ["repaired"])
        # One write per table: rows land under state=loaded or state=quarantined.
        # Counts are read back from the Parquet footers, which costs no scan.
        state = F.when(F.col(REASON).isNull(), F.lit(LOADED)).otherwise(F.lit(QUARANTINED))
        out = checked.select(*columns, REASON, state.alias(STATE))
        out.write.mode("overwrite").partitionBy(STATE).parquet(f"{base}/{table}", compression=sinks.COMPRESSION)
        loaded[table] = _read_state(spark, [base], table, LOADED, SCHEMAS[table])
        quarantine_schema = T.StructType([*SCHEMAS[table].fields, T.StructField(REASON, T.StringType())])
        n = {
            "loaded": loaded[table].count(),
            "quarantined": _read_state(spark, [base], table, QUARANTINED, quarantine_schema).count(),
        }
        if table == "dim_items":
            # Quarantined items still name lines; resolve against the whole dimension, noting which are loaded.
            stored = spark.read.schema(T.StructType([*SCHEMAS[table].fields, T.StructField(STATE, T.StringType())])).parquet(f"{base}/{table}")
            built[table] = stored.select("item_id", "item_name", F.when(F.col(STATE) == LOADED, True).alias("_has_item_id"))
        counts.append((table, int(n["loaded"]), int(n["quarantined"])))
        if on_violation == "fail" and n["quarantined"]:
            raise ValueError(f"{table}: {n['quarantined']} rows break a rule; run {run_id} is not published")
        log.info("%s: %d loaded, %d quarantined in %.1f s", table, n["loaded"], n["quarantined"], time.perf_counter() - started)
    summary = spark.createDataFrame(counts, "table_name string, rows_loaded bigint, rows_quarantined bigint")
    sinks.write_manifest(spark, root, run_id, summary)
    return sinks.read_manifest(spark, root, run_id)


def load_or_stop(spark: SparkSession, feeds: Feeds, root: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Load all nine tables, or none if any row breaks a reference or column rule.

    All tables are checked before any is written. After a violation the last run stays
    current and rows_loaded is 0 throughout. Returns one row per table: table_name,
    rows_checked, bad_references, bad_domains, rows_loaded.
    """
    checked = [r.asDict() for r in faults.table_violations(Warehouse(feeds, calendar)).collect()]
    bad = [r["table_name"] for r in checked if r["bad_references"] or r["bad_domains"]]
    loaded = {}
    if bad:
        log.warning("nothing is loaded: rows of %s break a rule", ", ".join(bad))
    else:
        run = build_warehouse(spark, feeds, root, calendar, on_violation="fail")
        loaded = {r["table_name"]: r["rows_loaded"] for r in run.collect()}
    rows = [(*r.values(), loaded.get(r["table_name"], 0)) for r in checked]
    return spark.createDataFrame(
        rows, "table_name string, rows_checked bigint, bad_references bigint, bad_domains bigint, rows_loaded bigint"
    )


def load_repaired(spark: SparkSession, feeds: Feeds, root: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Load the warehouse after replacing each orphan key by the one parent key that it was meant to name.

    The keys replaced are kept under `<root>/mended_keys`. Orphans that could mean several
    parents stay as they are. Returns one row per table: table_name, rows_repaired (loaded
    or not), rows_loaded, rows_quarantined.
    """
    found = quality.recover_orphan_keys(Warehouse(feeds, calendar)).where(F.col("parent_key").isNotNull())
    mends = sinks.replace(found.select("child", "orphan_value", "parent_key"), f"{root}/mended_keys")
    counts = build_warehouse(spark, feeds, root, calendar, mends=mends)
    base = sinks.run_dir(root, sinks.latest_complete_run(spark, root))
    repaired = [
        spark.read.schema("repaired boolean").parquet(f"{base}/{t}").agg(F.count_if("repaired").alias("rows_repaired")).select(F.lit(t).alias("table_name"), "*")
        for t in TABLES
    ]
    return counts.join(reduce(DataFrame.unionAll, repaired), "table_name").select("table_name", "rows_repaired", "rows_loaded", "rows_quarantined")


def rerun_after_stop(spark: SparkSession, feeds: Feeds, root: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Rebuild after a load that stopped part-way.

    Runs without a manifest are detected and ignored: they are never
    published, so readers keep seeing the last complete set until the new
    run publishes. The stopped run's files are left where they are.
    """
    for r in sinks.unfinished_runs(spark, root):
        log.warning("ignoring unfinished warehouse run %s", r)
    return build_warehouse(spark, feeds, root, calendar)


class StoredWarehouse:
    """The newest complete run under a warehouse root, read as DataFrames.

    `parts` names earlier runs whose loaded rows a table keeps; by default as stored.
    """

    # Rows without their parent were quarantined.
    references_hold = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar: Calendar = DEFAULT_CALENDAR,
        run_id: str | None = None,
        parts: dict[str, list[str]] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.calendar = calendar
        self.run_id = run_id or sinks.latest_complete_run(spark, root)
        if self.run_id is None:
            raise FileNotFoundError(f"no complete warehouse run under {root}")
        self._parts = sinks.read_parts(spark, root, self.run_id) if parts is None else parts

    def parts(self, name: str) -> list[str]:
        """Earlier runs that hold loaded rows of this table."""
        return self._parts.get(name, [])

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        runs = [sinks.run_dir(self.root, r) for r in (*self.parts(name), self.run_id)]
        return _read_state(self.spark, runs, name, LOADED, SCHEMAS[name])

    def quarantine(self, name: str) -> DataFrame:
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField(REASON, T.StringType())])
        return _read_state(self.spark, [sinks.run_dir(self.root, self.run_id)], name, QUARANTINED, schema)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    @property
    def lines(self) -> DataFrame:
        items = self.table("dim_items").select("item_id", "item_name")
        return self.table("fact_order_items").join(items, "item_id").select("order_id", "item_name", "price")

    @property
    def item_lines(self) -> DataFrame:
        """Loaded order lines by item: order_id, item (its id, which is shorter to move than its name), price."""
        return self.table("fact_order_items").select("order_id", F.col("item_id").alias("item"), "price")

    def name_items(self, df: DataFrame) -> DataFrame:
        """df with item_name in place of the `item` of `item_lines`."""
        items = self.table("dim_items").select(F.col("item_id").alias("item"), "item_name")
        return df.join(items, "item").drop("item")

    @property
    def statuses(self) -> DataFrame:
        return self.table("fact_order_status").select("order_id", "status", "status_timestamp")
