"""An exactly-once micro-batch sink that never deletes.

Each micro-batch is written to ``<sink>/batch_id=<n>/attempt=<id>``; the
write commits when Spark writes its ``_SUCCESS`` marker. A batch replayed
after a failure (same batch id) is skipped when an attempt of it already
committed, and uncommitted attempts are never read, so a restart from the
checkpoint neither loses nor repeats a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlens.session import run_id
from matchlens.sources.sinks import _fs


def _batch_dir(sink_dir: str, batch_id: int) -> str:
    return f"{sink_dir.rstrip('/')}/batch_id={batch_id:012d}"


def committed_attempts(spark: SparkSession, sink_dir: str) -> list[str]:
    """One committed attempt folder per committed batch, in batch order."""
    fs, hpath = _fs(spark, sink_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for batch in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        if not batch.isDirectory() or not batch.getPath().getName().startswith("batch_id="):
            continue
        done = [
            a.getPath().toString()
            for a in fs.listStatus(batch.getPath())
            if a.isDirectory() and fs.exists(a.getPath().suffix("/_SUCCESS"))
        ]
        if done:
            out.append(sorted(done)[0])
    return out


def batch_committed(spark: SparkSession, sink_dir: str, batch_id: int) -> bool:
    fs, hpath = _fs(spark, _batch_dir(sink_dir, batch_id))
    if not fs.exists(hpath):
        return False
    return any(
        a.isDirectory() and fs.exists(a.getPath().suffix("/_SUCCESS")) for a in fs.listStatus(hpath)
    )


def batch_writer(sink_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, sink_dir, batch_id):
            return
        rows = transform(batch, batch_id) if transform else batch
        path = f"{_batch_dir(sink_dir, batch_id)}/attempt={run_id()}"
        rows.write.mode("errorifexists").parquet(path)

    return write


def read_batches(spark: SparkSession, sink_dir: str, schema: str | StructType) -> DataFrame:
    """All committed batches, with a ``batch_id`` column."""
    paths = committed_attempts(spark, sink_dir)
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("bigint"))
    return spark.read.schema(schema).parquet(*paths).withColumn(
        "batch_id", F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)", 1).cast("bigint")
    )
