"""Session settings and the shared working folder.

Jobs that persist something (reports, models, published tables, streaming
checkpoints) write below one working folder. On a cluster that folder is the
shared checkpoint folder the cluster names in ``spark.checkpoint.dir``; it is
read from the session and never replaced. Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.master(master).appName("matchlens")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="matchlens-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "matchlens", *parts])


def run_id() -> str:
    """A sortable id that names one run's output folder."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
