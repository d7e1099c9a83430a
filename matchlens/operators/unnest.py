"""Unnesting of player lists, drafts, rosters and combat logs.

Player fields are unnested with ``posexplode(arrays_zip(players.a, ...))``:
selecting ``players.a`` keeps Parquet's nested pruning, so the scan reads
only the listed fields, where exploding ``players`` whole reads every field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def player_fields(fields: Sequence[str], source: str = "players") -> list:
    """Columns holding one array per requested player field (pruned access)."""
    return [F.col(f"{source}.{f}").alias(f"_{source}_{f}") for f in fields]


def explode_players(
    df: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str] = ("match_id",),
    source: str = "players",
) -> DataFrame:
    """One row per player entry: ``keep`` columns, ``pos`` and the requested fields.

    ``df`` must already carry the pruned arrays made by :func:`player_fields`
    (or the ``players`` column itself, which is pruned here).
    """
    # arrays_zip names each struct field after its input column.
    names = [f"_{source}_{f}" if f"_{source}_{f}" in df.columns else f for f in fields]
    arrays = [F.col(n) if n.startswith("_") else F.col(f"{source}.{n}") for n in names]
    zipped = F.arrays_zip(*arrays)
    exploded = df.select(*keep, F.posexplode(zipped).alias("pos", "_p"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        *[F.col("_p").getField(n).alias(f) for n, f in zip(names, fields)],
    )


def draft_entries(matches: DataFrame, keep: Sequence[str] = ("match_id",)) -> DataFrame:
    """One row per draft entry (pick or ban) with its array position."""
    exploded = matches.select(*keep, F.posexplode("picks_bans").alias("pos", "_d"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("_d.is_pick").alias("is_pick"),
        F.col("_d.hero_id").alias("hero_id"),
        F.col("_d.team").alias("team"),
        F.col("_d.order").alias("draft_order"),
    )


def roster_entries(replays: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per ``info.player_info`` entry of each replay, with its position."""
    names = fields or ["steamid", "hero_name", "game_team", "is_fake_client", "player_name"]
    return explode_players(
        replays.select("segment", "match_id", "info.player_info"),
        names,
        keep=("segment", "match_id"),
        source="player_info",
    )
