"""Collapse stored copies to one row per key.

Copies are collapsed on pruned columns only: callers select the fields they
need first, so the shuffle carries those fields and not whole documents.
The collapse is a grouped aggregate that combines map-side before the
shuffle, so a key stored many times costs one row per input partition,
however hot it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_KEY = ["match_id"]
EVENT_KEY = ["segment", "match_id", "event_idx"]
REPLAY_KEY = ["segment", "match_id"]


def stored_order(provenance: str = "provenance") -> Column:
    """When a stored copy was written: (earliest provenance start, earliest end)."""
    return F.struct(
        F.array_min(F.col(f"{provenance}.start")).alias("start"),
        F.array_min(F.col(f"{provenance}.end")).alias("end"),
    )


def distinct_matches(matches: DataFrame) -> DataFrame:
    """One row per match_id: its earliest stored copy.

    Copies of a match should differ only in provenance; when they differ in
    more, the earliest stored copy (provenance start, then end) wins, the
    same copy the compaction job keeps, so every job reads the same match.
    ``matches`` carries either ``provenance`` or a precomputed ``_stored``
    column (see :func:`stored_order`); neither is returned.
    """
    if "_stored" not in matches.columns and "provenance" in matches.columns:
        matches = matches.withColumn("_stored", stored_order()).drop("provenance")
    if "_stored" not in matches.columns:
        return matches.dropDuplicates(MATCH_KEY)
    rest = [c for c in matches.columns if c not in ("match_id", "_stored")]
    if not rest:
        return matches.select("match_id").distinct()
    kept = matches.groupBy("match_id").agg(
        F.min_by(F.struct(*rest), F.col("_stored")).alias("_m")
    )
    return kept.select("match_id", *[F.col(f"_m.{c}").alias(c) for c in rest])


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per (segment, match_id, event_idx) of combat events.

    Event copies are identical rows, so the collapse is a ``distinct`` over
    the selected columns: a hash aggregate keyed by the whole (pruned) row,
    combined map-side, with no sort. The key must be among the columns.
    """
    missing = [c for c in EVENT_KEY if c not in events.columns]
    if missing:
        raise ValueError(f"event rows need their key columns; missing {missing}")
    return events.distinct()


def distinct_copies(rows: DataFrame) -> DataFrame:
    """Collapse rows promised to be identical copies (decoder outputs, chat, headers)."""
    return rows.distinct()


def distinct_replays(replays: DataFrame) -> DataFrame:
    """One row per (segment, match_id) of stored replays."""
    return replays.dropDuplicates(REPLAY_KEY)
