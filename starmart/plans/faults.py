"""Faults of warehouse rows, and which rows each fault keeps out of a load.

A row can have faults of its own (text that is too long, an amount that is no money, a
reference without a parent) and those of the rows that it refers to, directly or
through others. The schema bounds how many, so they travel as one array per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import iso_date_text
from starmart.functions.money import money_valid
from starmart.plans.quality import staged_tables
from starmart.schema import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, TEXT_LIMITS
from starmart.session import shared_dir

NO_PARENT, TOO_LONG, BAD_AMOUNT = "no parent", "too long", "bad amount"


def _fault(table: str, column: str, problem: str, value: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(problem).alias("problem"), value.alias("fault_value")
    )


def _domain_faults(table: str, amounts: dict[str, str]) -> list[Column]:
    key = F.col(PRIMARY_KEYS[table]).cast("string")
    long = [F.when(F.char_length(c) > n, _fault(table, c, TOO_LONG, key)) for c, n in TEXT_LIMITS.get(table, {}).items()]
    return long + [F.when(~money_valid(text), _fault(table, c, BAD_AMOUNT, key)) for c, text in amounts.items()]


def row_faults(wh, inherited: bool = True) -> dict[str, DataFrame]:
    """For each table (key, faults) of all its rows: an array of table, column, problem and value.

    With `inherited`, a row also has the faults of all rows that it depends on, each once.
    Tables that others refer to are kept in the shared folder, parents before children.
    """
    shared_dir(wh.spark)
    staged = {"dim_dates": (wh.dim_dates, {}), **staged_tables(wh)}
    found: dict[str, DataFrame] = {}
    for table in TABLES:
        df, amounts = staged[table]
        references = [(col, parent) for child, col, parent, _ in FOREIGN_KEYS if child == table]
        key = F.col(PRIMARY_KEYS[table]).cast("string")
        faults = _domain_faults(table, amounts)
        faults += [
            F.when(F.col(c).isNotNull() & ~wh.calendar.contains(c), _fault(table, c, NO_PARENT, iso_date_text(c)))
            for c, parent in references
            if parent == "dim_dates"
        ]
        none = F.array().cast("array<struct<table_name:string,column_name:string,problem:string,fault_value:string>>")
        own = F.filter(F.array(*faults), lambda f: f.isNotNull()) if faults else none
        references = [(col, parent) for col, parent in references if parent != "dim_dates"]
        rows = df.select(key.alias("key"), *[F.col(c).cast("string").alias(c) for c, _ in references], own.alias("faults"))
        for column, parent in references:
            parents = found[parent].select(F.col("key").alias("_parent"), F.col("faults").alias("_theirs"))
            # Rows without a parent (guest orders) join on their own key, or they would all meet in one task.
            rows = rows.withColumn("_parent", F.coalesce(column, F.concat(F.lit("without: "), "key"))).join(parents, "_parent", "left")
            orphan = F.col(column).isNotNull() & F.col("_theirs").isNull()
            theirs = F.coalesce("_theirs", none) if inherited else none
            rows = rows.withColumn(
                "faults",
                F.array_union("faults", F.when(orphan, F.array(_fault(table, column, NO_PARENT, F.col(column)))).otherwise(theirs)),
            ).drop("_parent", "_theirs")
        rows = rows.select("key", "faults")
        is_parent = any(parent == table for _, _, parent, _ in FOREIGN_KEYS)
        found[table] = rows.checkpoint() if is_parent and table != "dim_dates" else rows
    return found


def quarantine_root_causes(wh) -> DataFrame:
    """Every fault with the quarantined rows that are due to it, of all tables.

    `rows_blocked` counts them once each; `rows_freed` are those with no other fault,
    which a load would take if this one were mended.
    """
    rows = reduce(DataFrame.unionAll, row_faults(wh).values())
    return (
        rows.select(F.explode("faults").alias("fault"), (F.size("faults") == 1).alias("only"))
        .groupBy("fault.table_name", "fault.column_name", "fault.problem", "fault.fault_value")
        .agg(F.count("*").alias("rows_blocked"), F.count_if("only").alias("rows_freed"))
    )


def table_violations(wh) -> DataFrame:
    """Per table: rows_checked, bad_references (rows with a reference to no row) and bad_domains (rows with a bad cell)."""
    count = lambda test: F.count_if(F.exists("faults", test))
    parts = [
        rows.agg(
            F.count("*").alias("rows_checked"),
            count(lambda f: f["problem"] == NO_PARENT).alias("bad_references"),
            count(lambda f: f["problem"] != NO_PARENT).alias("bad_domains"),
        ).select(F.lit(table).alias("table_name"), "*")
        for table, rows in row_faults(wh, inherited=False).items()
    ]
    return reduce(DataFrame.unionAll, parts)
