"""Streaming reads of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.sources.schemas import TABLE_SCHEMAS
from matchlens.sources.sinks import _fs
from matchlens.sources.tables import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-source stream over ``<tables_dir>/<name>.parquet`` with its fixed schema.

    A table kept as a folder streams the files landing in it; a table kept
    as one file streams it through a name filter on its parent folder.
    """
    path = table_path(tables_dir, name)
    fs, hpath = _fs(spark, path)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
