"""Sinks: text reports, published table versions and materialized results.

Nothing here deletes data. A table that a job "replaces" is published as a
new version folder; readers take the newest version whose write committed
(its ``_SUCCESS`` marker exists), so a reader never sees a half-written
table and a failed write leaves the previous version in force.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.session import run_id, workspace

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def empty_files(spark: SparkSession, path: str) -> list[tuple[str, float]]:
    """Name and modification time (epoch seconds) of the files in a folder that have no content."""
    fs, hpath = _fs(spark, path)
    found = [s for s in fs.listStatus(hpath) if s.isFile() and s.getLen() == 0 and not s.getPath().getName().startswith(("_", "."))]
    return [(s.getPath().getName(), s.getModificationTime() / 1000) for s in found]


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a published table, oldest first."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                out.append(status.getPath().toString())
    return sorted(out)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def publish_table(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> str:
    """Write ``df`` as a new version of ``table_dir`` and return its path.

    The new version supersedes the earlier ones atomically: it becomes
    visible to :func:`read_published` only when Spark commits it.
    """
    path = f"{table_dir.rstrip('/')}/v={run_id()}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_published(
    spark: SparkSession, table_dir: str, fmt: str = "parquet", schema: str | None = None
) -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """All committed folders of a table to which every run appends one."""
    paths = committed_versions(spark, table_dir)
    if not paths:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.option("basePath", table_dir).parquet(*paths).drop("v")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a result once into the working folder and read it back.

    Cuts the lineage, so side outputs (reports) and the caller's own actions
    reuse the stored rows instead of recomputing the query. The shuffle files
    behind the write are released as soon as the table is committed, so a job
    of several steps needs the disk of its largest step, not of their sum.
    """
    spark = df.sparkSession
    path = workspace(spark, "results", name, run_id())
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    try:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        df.write.mode("errorifexists").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def format_line(template: str, *cols: str | Column) -> Column:
    """One report line from a ``printf``-style template."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])


def write_report(
    df: DataFrame,
    line: Column,
    name: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str | Column] = (),
    out_dir: str | None = None,
) -> str:
    """Write ranked rows as text lines, one folder per value of ``partition_by``.

    Each run writes a fresh folder (``<out_dir or reports>/<name>/run=<id>``),
    so every segment keeps its own file and earlier reports stay readable.
    """
    spark = df.sparkSession
    base = out_dir or workspace(spark, "reports")
    path = f"{base.rstrip('/')}/{name}/run={run_id()}"
    ordered = df
    if order_by:
        # One task per report partition, lines sorted inside it.
        ordered = df.repartition(*partition_by) if partition_by else df.coalesce(1)
        ordered = ordered.sortWithinPartitions(*partition_by, *order_by)
    lines = ordered.select(*partition_by, line.alias("value"))
    writer = lines.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path
