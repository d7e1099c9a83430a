"""Segment assignment: professional, ranked and public play overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.columns import segments_of_match


def with_segments(matches: DataFrame) -> DataFrame:
    """One row per (match, segment it belongs to); matches in no segment drop out."""
    return matches.withColumn("segment", F.explode(segments_of_match()))


def match_segments(matches: DataFrame) -> DataFrame:
    """(match_id, segment, lobby_type, leagueid) for deduplicated matches."""
    return with_segments(matches.select("match_id", "lobby_type", "leagueid")).select(
        "match_id", "segment", "lobby_type", "leagueid"
    )
