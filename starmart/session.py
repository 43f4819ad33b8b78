"""Session helpers: the shared folder jobs write to, and recommended settings."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by spark.checkpoint.dir.

    On a cluster the setting must be present. A local session without it
    (such as a test) gets a fresh folder of its own as its checkpoint folder.
    """
    sc = spark.sparkContext
    d = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if d:
        if not sc.getCheckpointDir():
            # Named only as a session setting: make DataFrame.checkpoint() use it too.
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    # spark.checkpoint.dir cannot change at run time; the context's folder can.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str, input_dir: str) -> str:
    """A job's folder for one input, under the shared folder; the same on every run."""
    return f"{shared_dir(spark)}/starmart/{name}/{hashlib.sha256(input_dir.encode()).hexdigest()[:16]}"


RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
