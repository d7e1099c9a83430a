"""Ranking: top-k per group and arg-max.

Per-group top-k is ``row_number`` over a window partitioned by the group;
Spark plans it with a group limit before the shuffle (``WindowGroupLimit``),
so each group sends at most k rows per map task. Ties are broken by the
listed order columns, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per partition by ``order_by``; ``k=None`` keeps all."""
    if k is not None and k < 1:
        raise ValueError("k must be at least 1")
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        ranked = df.withColumn(rank_col, F.row_number().over(w))
        return ranked.where(F.col(rank_col) <= k) if k is not None else ranked
    if k is None:
        raise ValueError("an ungrouped ranking needs a limit k")
    # Ungrouped: a global top-k (TakeOrderedAndProject) first, so the ranking
    # window sees at most k rows.
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def arg_max(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per partition under ``order_by`` (ties by the later keys)."""
    return top_k(df, partition_by, order_by, 1, rank_col="_rank").drop("_rank")


def grouped_medians(df: DataFrame, keys: Sequence[str], value: str, width: float = 1.0) -> DataFrame:
    """The exact median of ``value`` per group of ``keys``: ``(*keys, median)``.

    Counts per cell of ``width`` units tell which cells hold the middle
    values; only the rows of those cells are sorted, so a group that holds a
    large part of all rows is never gathered. Neither keys nor values are null.
    """
    rows = df.select(*keys, value, F.floor(F.col(value) / width).alias("_cell"))
    group = Window.partitionBy(*keys)
    counts = rows.groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    placed = counts.select(
        *keys, "_cell", F.sum("_n").over(group).alias("_total"),
        F.sum("_n").over(group.orderBy("_cell")).alias("_upto"), "_n",
    )
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    before = F.col("_upto") - F.col("_n")
    middle = placed.where((F.col("_upto") >= low) & (before < high)).select(
        *keys, "_cell", low.alias("_low"), high.alias("_high"), before.alias("_before")
    )
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy(value))
    ranked = rows.join(middle, [*keys, "_cell"]).withColumn("_rank", rank)
    return ranked.where(F.col("_rank").between(F.col("_low"), F.col("_high"))).groupBy(*keys).agg(
        F.avg(value).alias("median")
    )
