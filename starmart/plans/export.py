"""Delivering the warehouse to a relational database over JDBC.

Tables are dropped children first, created parents first with their
declared types, text limits, primary keys and foreign keys, and filled
parents first with Spark's batched JDBC writer, so every reference is
satisfied when its row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TABLES, TEXT_LIMITS

DEFAULT_TEXT = 255


def _sql_type(table: str, field: T.StructField) -> str:
    t = field.dataType
    if isinstance(t, T.StringType):
        return f"VARCHAR({TEXT_LIMITS.get(table, {}).get(field.name, DEFAULT_TEXT)})"
    if isinstance(t, T.DecimalType):
        return f"NUMERIC({t.precision},{t.scale})"
    if isinstance(t, T.LongType):
        return "BIGINT"
    if isinstance(t, T.IntegerType):
        return "INTEGER"
    if isinstance(t, T.BooleanType):
        return "BOOLEAN"
    if isinstance(t, T.DateType):
        return "DATE"
    if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
        return "TIMESTAMP"
    raise TypeError(f"no SQL type for {table}.{field.name}: {t}")


def create_table_ddl(table: str) -> str:
    """CREATE TABLE statement with declared types, primary key and foreign keys."""
    cols = [f"{f.name} {_sql_type(table, f)}{' NOT NULL' if f.name == PRIMARY_KEYS[table] else ''}" for f in SCHEMAS[table].fields]
    cols.append(f"PRIMARY KEY ({PRIMARY_KEYS[table]})")
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child == table:
            cols.append(f"FOREIGN KEY ({col}) REFERENCES {parent} ({pcol})")
    return f"CREATE TABLE {table} (" + ", ".join(cols) + ")"


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str], ignore_errors: bool) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        for sql in statements:
            stmt = conn.createStatement()
            try:
                stmt.execute(sql)
            except Exception:
                if not ignore_errors:
                    raise
            finally:
                stmt.close()
    finally:
        conn.close()


def export_warehouse_jdbc(spark: SparkSession, wh, url: str, properties: dict[str, str], batch_size: int = 10_000) -> DataFrame:
    """Replace the nine tables in the database at `url` with the warehouse's rows.

    `wh` is a loaded warehouse (such as StoredWarehouse). Returns one row per
    table: table_name, rows_written.
    """
    _execute(spark, url, properties, [f"DROP TABLE {t}" for t in reversed(TABLES)], ignore_errors=True)
    _execute(spark, url, properties, [create_table_ddl(t) for t in TABLES], ignore_errors=False)
    written = []
    for t in TABLES:
        df = wh.table(t).select(*[f.name for f in SCHEMAS[t].fields])
        df.write.option("batchsize", batch_size).jdbc(url, t, mode="append", properties=properties)
        written.append((t, wh.table(t).count()))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")
