"""Exactly-once micro-batch outputs for foreachBatch sinks.

Each micro-batch writes its rows to `<root>/b=<batch_id>/a=<attempt>`. A
Spark write job commits atomically and leaves `_SUCCESS` behind, so an
attempt is either complete or ignored. When a query restarts, Structured
Streaming replays an unfinished batch with the same id and the same input;
the replay writes a new attempt, and readers take exactly one committed
attempt per batch id. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.sources.sinks import exists, list_dirs

_B = re.compile(r"^b=(\d+)$")


class BatchOutput:
    """One output of a streaming job, kept as committed per-batch folders."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _attempt(self, batch_id: int) -> str | None:
        """Path of a batch's first committed attempt."""
        folder = f"{self.root}/b={batch_id}"
        paths = (f"{folder}/{a}" for a in list_dirs(self.spark, folder))
        return next((p for p in paths if exists(self.spark, f"{p}/_SUCCESS")), None)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.parquet(
            f"{self.root}/b={batch_id}/a={uuid.uuid4().hex}"
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Rows of one committed batch; none for a batch before the first."""
        if batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        path = self._attempt(batch_id)
        if path is None:
            raise FileNotFoundError(f"batch {batch_id} is not committed under {self.root}")
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self) -> DataFrame:
        """Rows of all committed batches."""
        batches = sorted(int(m.group(1)) for m in map(_B.match, list_dirs(self.spark, self.root)) if m)
        paths = [p for p in map(self._attempt, batches) if p]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
