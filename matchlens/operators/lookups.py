"""Name lookups against the hero and item dimensions.

The dimensions are broadcast only after a size check: a lookup with more
rows than ``max_rows`` is joined without the hint, and Spark picks a
shuffle join for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_hero_names(
    df: DataFrame, heroes: DataFrame, id_col: str = "hero_id", name_col: str = "hero_name"
) -> DataFrame:
    """Left-join the hero name; an id missing from the lookup gives a null name.

    Hero ids are unique in the lookup, so the join never multiplies rows.
    """
    lookup = heroes.select(F.col("hero_id").alias("_lk_id"), F.col("name").alias(name_col))
    lookup = bounded_broadcast(lookup)
    joined = df.join(lookup, df[id_col] == lookup["_lk_id"], "left")
    return joined.drop("_lk_id")


def with_item_names(
    df: DataFrame, items: DataFrame, id_col: str = "item_id", name_col: str = "item_name"
) -> DataFrame:
    """Left-join the item name; an id missing from the catalog gives a null name.

    Item ids are unique in the catalog, so the join never multiplies rows.
    """
    lookup = items.select(F.col("item_id").alias("_lk_id"), F.col("name").alias(name_col))
    lookup = bounded_broadcast(lookup)
    joined = df.join(lookup, df[id_col] == lookup["_lk_id"], "left")
    return joined.drop("_lk_id")
