"""Shared pieces of the jobs: pruned, deduplicated match and event inputs.

Every job starts from the fewest columns it needs and collapses stored
copies on those columns only. Combat-event filters run before the collapse
(event copies are identical, so the two commute). A match filter runs after
choosing the earliest stored copy, since match copies can disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.dedupe import (
    distinct_events,
    distinct_matches,
    distinct_replays,
    stored_order,
)
from matchlens.operators.segments import with_segments
from matchlens.operators.unnest import explode_players, player_fields

SEGMENT_COLUMNS = ("leagueid", "lobby_type")


def match_rows(
    matches: DataFrame,
    columns: Sequence[str] = (),
    players: Sequence[str] = (),
    where=None,
) -> DataFrame:
    """Deduplicated matches with ``columns`` and pruned player-field arrays.

    ``where`` is applied to the chosen copy, so every column it reads must be
    listed in ``columns``.
    """
    cols = ["match_id", *dict.fromkeys(c for c in columns if c != "match_id")]
    df = matches.select(*cols, *player_fields(players), stored_order().alias("_stored"))
    df = distinct_matches(df)
    return df if where is None else df.where(where)


def segment_players(
    matches: DataFrame,
    fields: Sequence[str],
    columns: Sequence[str] = (),
    where=None,
) -> DataFrame:
    """One row per (segment, match, player entry) with the requested fields."""
    base = match_rows(matches, [*SEGMENT_COLUMNS, *columns], fields, where)
    keep = ("segment", "match_id", *columns)
    return explode_players(with_segments(base), fields, keep=keep)


def segment_matches(matches: DataFrame, columns: Sequence[str] = (), where=None) -> DataFrame:
    """One row per (segment, deduplicated match) with the requested columns."""
    base = match_rows(matches, [*SEGMENT_COLUMNS, *columns], (), where)
    return with_segments(base).select("segment", "match_id", *columns)


def events_of(events: DataFrame, columns: Sequence[str], where=None) -> DataFrame:
    """Deduplicated combat events with the key and ``columns``, filtered first."""
    df = events if where is None else events.where(where)
    cols = ["segment", "match_id", "event_idx", *[c for c in columns if c not in ("segment", "match_id", "event_idx")]]
    return distinct_events(df.select(*cols))


def replays_of(replays: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicated stored replays with the key and ``columns``."""
    return distinct_replays(replays.select("segment", "match_id", *columns))


def as_int(name: str):
    return F.col(name).cast("int").alias(name)


# DuckDB fragments used by the cross-check SQL of the jobs (tables are views
# named after the stored tables).
DEDUP_MATCHES_SQL = """
  m AS (SELECT * EXCLUDE (provenance) FROM match_results
        QUALIFY row_number() OVER (
          PARTITION BY match_id
          ORDER BY list_min(list_transform(provenance, lambda x: x.start)),
                   list_min(list_transform(provenance, lambda x: x."end"))) = 1)"""

SEGMENTED_MATCHES_SQL = DEDUP_MATCHES_SQL + """,
  seg AS (SELECT s.segment, m.* FROM m,
          (VALUES ('professional'), ('ranked'), ('public')) s(segment)
          WHERE (s.segment = 'professional' AND coalesce(m.leagueid <> 0, false))
             OR (s.segment = 'ranked' AND m.lobby_type = 7)
             OR (s.segment = 'public' AND m.lobby_type = 0))"""

SEGMENT_PLAYERS_SQL = SEGMENTED_MATCHES_SQL + """,
  sp AS (SELECT segment, match_id, human_players, radiant_win, len(players) AS n_players,
                generate_subscripts(players, 1) - 1 AS pos, unnest(players) AS p
         FROM seg)"""

DEDUP_EVENTS_SQL = """
  ev AS (SELECT * FROM combat_events
         QUALIFY row_number() OVER (PARTITION BY segment, match_id, event_idx) = 1)"""

DEDUP_REPLAYS_SQL = """
  rp AS (SELECT * FROM replays
         QUALIFY row_number() OVER (PARTITION BY segment, match_id) = 1)"""
