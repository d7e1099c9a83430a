"""Results kept up to date as stored matches and combat events arrive.

Each job is a Structured Streaming query over the stored table's folder.
Arrival order does not matter and late copies count once; a restart resumes
from the query's checkpoint. Every micro-batch's output goes to a batch sink
(see :mod:`matchlens.streaming.sink`), and reading the sink gives the current
result: match jobs settle there which stored copy of a match counts, event
jobs keep the keys they have seen in their state store.

State grows with the number of distinct keys kept for deduplication; on
a cluster set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so it lives on executor disks rather than heaps.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from matchlens.operators.battles import BATTLES_SCHEMA, battles_in_sorted_times, hero_death_events
from matchlens.operators.dedupe import distinct_matches, stored_order
from matchlens.operators.segments import with_segments
from matchlens.session import run_id, workspace
from matchlens.streaming.sink import batch_writer, read_batches
from matchlens.streaming.sources import stream_table


def _work_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or workspace(spark, "streams", name, run_id())


def _drain(stream: DataFrame, work_dir: str, name: str, output_mode: str, transform=None) -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .queryName(f"{name}_{run_id().replace('-', '_')}")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(batch_writer(f"{work_dir}/sink", transform))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------
# Hero play counts and daily volume


def _settled_matches(
    spark: SparkSession, tables_dir: str, name: str, columns: list, work_dir: str | None, max_files_per_trigger: int | None
) -> DataFrame:
    """Drain the stored-match stream into ``columns`` of each match's earliest stored copy.

    A batch stores its own earliest copies, and reading settles which copy of
    a match counts, so the result does not depend on the order of arrival.
    """
    work = _work_dir(spark, name, work_dir)
    rows = stream_table(spark, tables_dir, "match_results", max_files_per_trigger).select(
        "match_id", "leagueid", "lobby_type", *columns, stored_order().alias("_stored")
    )

    def earliest(batch: DataFrame, _batch_id: int) -> DataFrame:
        whole = F.struct(*batch.columns)
        return batch.groupBy("match_id").agg(F.min_by(whole, "_stored").alias("kept")).select("kept.*")

    _drain(rows, work, name, "append", earliest)
    return distinct_matches(read_batches(spark, f"{work}/sink", rows.schema).drop("batch_id"))


def run_stream_hero_pick_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hero play counts per segment over full human matches, kept from the stream."""
    columns = ["human_players", F.col("players.hero_id").alias("heroes")]
    matches = _settled_matches(spark, tables_dir, "stream_hero_pick_counts", columns, work_dir, max_files_per_trigger)
    rows = with_segments(matches.where(F.col("human_players") == 10))
    heroes = rows.select("segment", F.explode("heroes").alias("hero_id")).where(F.col("hero_id").isNotNull())
    return heroes.groupBy("segment", "hero_id").agg(F.count(F.lit(1)).alias("n_picks"))


def daily_volume(matches: DataFrame) -> DataFrame:
    """``(day, segment, n_matches, total_duration_s)`` by the UTC day on which a match started."""
    day = F.date_from_unix_date(F.floor(F.col("start_time") / 86_400).cast("int"))
    return with_segments(matches).groupBy(day.alias("day"), "segment").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.coalesce(F.sum(F.col("duration").cast("bigint")), F.lit(0).cast("bigint")).alias("total_duration_s"),
    )


def run_daily_segment_volume(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Matches and total duration per UTC day of play and segment, kept from the stream."""
    columns = ["start_time", "duration"]
    return daily_volume(_settled_matches(spark, tables_dir, "daily_segment_volume", columns, work_dir, max_files_per_trigger))


# --------------------------------------------------------------------------
# Combat event counts


def run_stream_combat_type_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct events and replays per (segment, type), kept from the event stream.

    The stream drops repeated event keys (state store) and each micro-batch
    writes its new events pre-aggregated per (segment, type, match_id); the
    result sums those deltas and counts distinct replays across batches.
    """
    work = _work_dir(spark, "stream_combat_type_counts", work_dir)
    events = stream_table(spark, tables_dir, "combat_events", max_files_per_trigger)
    fresh = events.select("segment", "match_id", "event_idx", "type").dropDuplicates(
        ["segment", "match_id", "event_idx"]
    )

    def per_batch(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.groupBy("segment", "type", "match_id").agg(F.count(F.lit(1)).alias("n"))

    _drain(fresh, work, "stream_combat_type_counts", "append", per_batch)
    deltas = read_batches(spark, f"{work}/sink", "segment STRING, type STRING, match_id BIGINT, n BIGINT")
    return deltas.groupBy("segment", "type").agg(
        F.sum("n").cast("bigint").alias("n_events"),
        F.count_distinct("match_id").alias("n_replays"),
    )


# --------------------------------------------------------------------------
# Team battles


BATTLE_UPDATE_SCHEMA = (
    "segment STRING, match_id BIGINT, version BIGINT, battle_no INT, start_time DOUBLE, "
    "end_time DOUBLE, n_deaths INT"
)
DEATH_STATE_SCHEMA = "event_idx ARRAY<BIGINT>, time ARRAY<DOUBLE>, version BIGINT"


def _make_battle_updater(window: float, k: int):
    def update(key, batches, state):
        seen: dict[int, float] = {}
        version = 0
        if state.exists:
            idx, times, version = state.get
            seen = dict(zip(idx, times))
        for pdf in batches:
            for i, t in zip(pdf["event_idx"].tolist(), pdf["time"].tolist()):
                seen.setdefault(int(i), float(t))
        ordered = sorted(seen.items(), key=lambda it: (it[1], it[0]))
        version += 1
        state.update(([i for i, _ in ordered], [t for _, t in ordered], version))
        battles = battles_in_sorted_times([t for _, t in ordered], window, k)
        segment, match_id = key
        if not battles:
            battles = [(None, None, None, None)]
        yield pd.DataFrame(
            {
                "segment": [segment] * len(battles),
                "match_id": [match_id] * len(battles),
                "version": [version] * len(battles),
                "battle_no": [b[0] for b in battles],
                "start_time": [b[1] for b in battles],
                "end_time": [b[2] for b in battles],
                "n_deaths": [b[3] for b in battles],
            }
        ).astype({"battle_no": "Int32", "n_deaths": "Int32"})

    return update


def battle_update_stream(events: DataFrame, window: float = 180.0, k: int = 4) -> DataFrame:
    """Per replay with new hero deaths, its full current battle list (versioned).

    Each replay's deaths are keyed state; a replay's deaths arriving in any
    order or batch, or twice, give the same battles as the batch detector.
    """
    deaths = hero_death_events(events).select("segment", "match_id", "event_idx", "time")
    return deaths.groupBy("segment", "match_id").applyInPandasWithState(
        _make_battle_updater(window, k),
        BATTLE_UPDATE_SCHEMA,
        DEATH_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def run_stream_team_battles(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Team battles detected from the combat-event stream, as of the drained stream."""
    work = _work_dir(spark, "stream_team_battles", work_dir)
    stream = battle_update_stream(stream_table(spark, tables_dir, "combat_events", max_files_per_trigger))
    _drain(stream, work, "stream_team_battles", "update")
    updates = read_batches(spark, f"{work}/sink", BATTLE_UPDATE_SCHEMA)
    newest = updates.groupBy("segment", "match_id").agg(F.max("version").alias("version"))
    current = updates.join(newest, ["segment", "match_id", "version"]).where(F.col("battle_no").isNotNull())
    return current.select(*[c.split()[0] for c in BATTLES_SCHEMA.split(", ")])


def _cross_check_sql():
    from matchlens.plans.battles import TEAM_BATTLES_SQL
    from matchlens.plans.common import DEDUP_EVENTS_SQL, SEGMENTED_MATCHES_SQL
    from matchlens.plans.leaderboards import HERO_PICK_COUNTS_SQL

    return {
        "stream_hero_pick_counts": f"SELECT segment, hero_id, n_picks FROM ({HERO_PICK_COUNTS_SQL})",
        "daily_segment_volume": f"""
WITH {SEGMENTED_MATCHES_SQL}
SELECT to_timestamp(start_time)::DATE AS day, segment, count(*) AS n_matches,
       coalesce(sum(duration), 0)::BIGINT AS total_duration_s
FROM seg GROUP BY ALL
""",
        "stream_combat_type_counts": f"""
WITH {DEDUP_EVENTS_SQL}
SELECT segment, type, count(*) AS n_events, count(DISTINCT match_id) AS n_replays FROM ev GROUP BY ALL
""",
        "stream_team_battles": TEAM_BATTLES_SQL,
    }


_SQL = _cross_check_sql()
STREAM_HERO_PICK_COUNTS_SQL = _SQL["stream_hero_pick_counts"]
DAILY_SEGMENT_VOLUME_SQL = _SQL["daily_segment_volume"]
STREAM_COMBAT_TYPE_COUNTS_SQL = _SQL["stream_combat_type_counts"]
STREAM_TEAM_BATTLES_SQL = _SQL["stream_team_battles"]
