"""Writing warehouse tables: versioned runs with an atomic publish step.

A warehouse root holds one folder per run:

    <root>/runs/<run_id>/<table>/state=loaded        loaded rows, Parquet
    <root>/runs/<run_id>/<table>/state=quarantined   rejected rows with a reason
    <root>/runs/<run_id>/_parts                      earlier runs whose loaded rows this one keeps, if any
    <root>/runs/<run_id>/_manifest                   per-table counts, written last

A run is complete exactly when its manifest job has committed (its
`_SUCCESS` marker exists). Readers always resolve the newest complete run,
so they see either the previous complete set or the new one, never a mix,
and a run that stopped part-way is simply never chosen. Run ids sort by
start time. Folders of other runs are left untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_manifest"
PARTS = "_parts"
# Stored tables take about two thirds of the bytes they would with Spark's default.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of path (empty when path does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_dir(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def is_complete(spark: SparkSession, root: str, run_id: str) -> bool:
    return exists(spark, f"{run_dir(root, run_id)}/{MANIFEST}/_SUCCESS")


def runs(spark: SparkSession, root: str) -> list[str]:
    return list_dirs(spark, f"{root.rstrip('/')}/runs")


def unfinished_runs(spark: SparkSession, root: str) -> list[str]:
    """Runs that started but never published a manifest."""
    return [r for r in runs(spark, root) if not is_complete(spark, root, r)]


def latest_complete_run(spark: SparkSession, root: str) -> str | None:
    done = [r for r in runs(spark, root) if is_complete(spark, root, r)]
    return done[-1] if done else None


def overwrite(df: DataFrame, path: str) -> None:
    """Write df as the only contents of path (full refresh)."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def replace(df: DataFrame, root: str, partition_by: str | None = None) -> DataFrame:
    """Write df as the current version of the table at root, and return it as stored.

    Each version is a folder of its own, complete once Spark has committed it, so
    readers of an earlier one aren't disturbed. Earlier versions stay.
    """
    path = f"{root.rstrip('/')}/{new_run_id()}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version written by `replace`."""
    done = [v for v in list_dirs(spark, root) if exists(spark, f"{root.rstrip('/')}/{v}/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{done[-1]}")


def append(df: DataFrame, path: str) -> None:
    """Add df's rows to path, keeping duplicates."""
    df.write.mode("append").parquet(path)


def insert_if_absent(spark: SparkSession, target_path: str, batch: DataFrame, keys: list[str]) -> int:
    """Append the batch rows whose key is not yet stored; stored rows never change.

    The batch must already hold one row per key; rows with a missing key are
    never inserted. Returns the number of rows appended. Running it again
    with the same batch appends nothing.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    stored = spark.read.parquet(target_path).select(*keys)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    new = batch.where(present).join(stored, keys, "left_anti")
    before = spark.read.parquet(target_path).count()
    append(new, target_path)
    return spark.read.parquet(target_path).count() - before


def write_manifest(spark: SparkSession, root: str, run_id: str, counts: DataFrame) -> None:
    """Publish a run: its manifest is the last thing written."""
    counts.coalesce(1).write.mode("overwrite").json(f"{run_dir(root, run_id)}/{MANIFEST}")


def read_manifest(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    return spark.read.schema("table_name string, rows_loaded bigint, rows_quarantined bigint").json(
        f"{run_dir(root, run_id)}/{MANIFEST}"
    )


def write_parts(spark: SparkSession, root: str, run_id: str, parts: dict[str, list[str]]) -> None:
    """Name, for each table, the earlier runs whose loaded rows belong to this run too."""
    rows = [(table, part) for table, runs in parts.items() for part in runs]
    spark.createDataFrame(rows, "table_name string, run_id string").coalesce(1).write.json(f"{run_dir(root, run_id)}/{PARTS}")


def read_parts(spark: SparkSession, root: str, run_id: str) -> dict[str, list[str]]:
    """What `write_parts` named; empty for a run that holds all its rows."""
    path = f"{run_dir(root, run_id)}/{PARTS}"
    if not exists(spark, path):
        return {}
    parts: dict[str, list[str]] = {}
    for r in spark.read.schema("table_name string, run_id string").json(path).orderBy("run_id").collect():
        parts.setdefault(r["table_name"], []).append(r["run_id"])
    return parts
