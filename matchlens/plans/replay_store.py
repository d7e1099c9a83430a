"""Runs that add newly decoded replays to the stored ones.

The store has two tables: replays (info, chat and life records) and their
combat events, bucketed by replay. Events are added first. A replay counts as
stored once its own row is committed, so a run that stops in between is simply
repeated: events that are there already are not added again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.dedupe import EVENT_KEY, REPLAY_KEY
from matchlens.plans.battles import TEAM_BATTLES_SQL, team_battle_summary, team_battles
from matchlens.plans.common import DEDUP_EVENTS_SQL
from matchlens.plans.etl import NORMALIZE_COMBAT_LOG_SQL, normalize_combat_log, parse_replay_headers, replay_records, with_provenance
from matchlens.session import run_id, workspace
from matchlens.sources.event_store import append_events, buckets_for, read_events
from matchlens.sources.sinks import committed_versions, materialize, publish_table, read_appended
from matchlens.sources.tables import read_table


def open_store(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Begin a store with the replays and events of the plain tables, unless it has begun already."""
    if not committed_versions(spark, f"{store}/replays"):
        events = read_table(spark, tables_dir, "combat_events")
        append_events(events, f"{store}/events", buckets_for(events.count()))
        publish_table(read_table(spark, tables_dir, "replays"), f"{store}/replays")


def add_replays(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Add the decoded replays that the store lacks; returns their keys."""
    started = dt.datetime.now(dt.timezone.utc)
    good, bad = parse_replay_headers(read_table(spark, tables_dir, "replay_headers"))
    publish_table(bad, workspace(spark, "tables", "replay_header_quarantine"))
    new = materialize(good.join(read_appended(spark, f"{store}/replays"), REPLAY_KEY, "left_anti").select(*REPLAY_KEY, "info"), "new_replays")
    keys = new.select(*REPLAY_KEY)
    if new.isEmpty():
        return keys

    def of_new(table: str) -> DataFrame:
        return read_table(spark, tables_dir, table).join(keys, REPLAY_KEY, "left_semi")

    # Only a run that stopped, or the plain tables, can have left events of a replay that is not stored yet.
    left = read_events(spark, f"{store}/events").select(*EVENT_KEY).join(keys, REPLAY_KEY, "left_semi")
    events = normalize_combat_log(of_new("raw_combat").repartition(*REPLAY_KEY))
    append_events(events.join(materialize(left, "events_of_new_replays"), EVENT_KEY, "left_anti"), f"{store}/events")
    replays = replay_records(new, of_new("raw_chat"), of_new("entity_updates"))
    publish_table(with_provenance(replays, "update_replay_store", started), f"{store}/replays")
    return keys


def store_report(replays: DataFrame, events: DataFrame, added: DataFrame) -> DataFrame:
    """Per segment: its replays and how many are new, its events, and the summary of its team battles."""
    rows = replays.select(*REPLAY_KEY).distinct().join(added.withColumn("added", F.lit(1)), REPLAY_KEY, "left")
    counts = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("n_replays"), F.count("added").alias("n_added"))
    n_events = events.groupBy("segment").agg(F.count(F.lit(1)).alias("n_events"))
    found = counts.join(n_events, "segment", "left").fillna(0, ["n_events"])
    return found.join(team_battle_summary(team_battles(events)).drop("n_matches"), "segment", "left")


def run_update_replay_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring ``store_dir`` (by default a new store) up to date and report on each segment."""
    store = store_dir or workspace(spark, "stores", "replays", run_id())
    open_store(spark, tables_dir, store)
    added = add_replays(spark, tables_dir, store)
    return store_report(read_appended(spark, f"{store}/replays"), read_events(spark, f"{store}/events"), added)


UPDATE_REPLAY_STORE_SQL = f"""
WITH old AS (SELECT DISTINCT segment, match_id FROM replays),
  new AS (SELECT DISTINCT segment, match_id FROM replay_headers WHERE json_valid(header_json) EXCEPT SELECT * FROM old),
  added AS (SELECT n.* FROM ({NORMALIZE_COMBAT_LOG_SQL}) n SEMI JOIN new USING (segment, match_id)),
  combat AS (SELECT * FROM combat_events UNION ALL BY NAME
             SELECT * FROM added ANTI JOIN combat_events USING (segment, match_id, event_idx)),
  {DEDUP_EVENTS_SQL.replace("FROM combat_events", "FROM combat").replace("  ev AS", "all_events AS").strip()},
  b AS ({TEAM_BATTLES_SQL.replace("FROM combat_events", "FROM combat")}),
  s AS (SELECT segment, avg(first / 60) AS avg_first_battle_min, avg(n) AS avg_battles
        FROM (SELECT segment, match_id, min(start_time) AS first, count(*) AS n FROM b GROUP BY ALL) GROUP BY segment),
  e AS (SELECT segment, count(*) AS n FROM all_events GROUP BY segment),
  r AS (SELECT segment, count(*) AS n_replays, sum(added)::BIGINT AS n_added
        FROM (SELECT *, 0 AS added FROM old UNION ALL SELECT *, 1 FROM new) GROUP BY segment)
SELECT r.segment, n_replays, n_added, coalesce(e.n, 0) AS n_events, avg_first_battle_min, avg_battles
FROM r LEFT JOIN e ON e.segment = r.segment LEFT JOIN s ON s.segment = r.segment
"""
