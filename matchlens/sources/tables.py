"""Readers of the stored tables.

Each table is a Parquet dataset ``<tables_dir>/<name>.parquet`` (a file or a
folder of files). Reads always carry the explicit schema from
:mod:`matchlens.sources.schemas`, so only the columns a query selects reach
the scan (``ReadSchema``) and filters on them are pushed into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.sources import schemas

SEGMENTS = ("professional", "ranked", "public")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    if name not in schemas.TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def scan_matches(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """All stored match results, from Parquet or from JSON lines."""
    path = table_path(tables_dir, "match_results")
    if fmt == "parquet":
        return spark.read.schema(schemas.MATCH_RESULTS).parquet(path)
    if fmt == "json":
        return spark.read.schema(schemas.MATCH_RESULTS).json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def scan_replays(spark: SparkSession, tables_dir: str, segment: str | None = None) -> DataFrame:
    """Stored replays, optionally of one segment; an unknown segment is an error.

    The segment predicate is a plain filter, so it prunes partitions of a
    store partitioned by segment and is pushed into a flat Parquet scan.
    """
    df = read_table(spark, tables_dir, "replays")
    if segment is None:
        return df
    if segment not in SEGMENTS:
        raise ValueError(f"unknown segment {segment!r}; expected one of {SEGMENTS}")
    return df.where(F.col("segment") == segment)


def load_dimensions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The hero and item lookups, as ``(heroes, items)``."""
    return read_table(spark, tables_dir, "heroes"), read_table(spark, tables_dir, "item_catalog")


def load_dimension_envelope(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a lookup kept as an API envelope (``{"result": {"heroes": [...]}}``).

    ``kind`` is ``"heroes"`` or ``"items"``; the id column is renamed to
    ``hero_id`` or ``item_id``.
    """
    if kind == "heroes":
        schema = "result STRUCT<heroes: ARRAY<STRUCT<id: INT, name: STRING>>>"
        key = "hero_id"
    elif kind == "items":
        schema = (
            "result STRUCT<items: ARRAY<STRUCT<id: INT, name: STRING, cost: INT, "
            "secret_shop: INT, side_shop: INT, recipe: INT>>>"
        )
        key = "item_id"
    else:
        raise ValueError(f"unknown lookup {kind!r}")
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(F.inline(F.col(f"result.{kind}"))).withColumnRenamed("id", key)
