"""The combat events of stored replays, kept so that each replay lies in one bucket.

Jobs over replays group, join and order events by replay. The store is
bucketed by replay when events are added, so those jobs read it without a
shuffle. Every addition is a committed folder of its own; readers see all
committed folders as one table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators.dedupe import EVENT_KEY, REPLAY_KEY, distinct_events
from matchlens.session import run_id
from matchlens.sources.schemas import COMBAT_EVENTS
from matchlens.sources.sinks import committed_versions, subfolders

#: Least number of buckets of a new store. One should fit in a task's memory at the size the store will grow to.
BUCKETS = 64
#: A store that begins with many events gets a bucket for each so many.
EVENTS_PER_BUCKET = 1_000_000
LAYOUT = "buckets="


def _table_name(path: str) -> str:
    return "events_" + hashlib.md5(path.encode()).hexdigest()


def _layout(spark: SparkSession, store_dir: str) -> int | None:
    """How many buckets the store has; null if nothing was stored yet."""
    found = [name.removeprefix(LAYOUT) for name in subfolders(spark, store_dir) if name.startswith(LAYOUT)]
    return int(found[0]) if found else None


def buckets_for(n_events: int) -> int:
    """How many buckets suit a store that begins with ``n_events``."""
    return max(BUCKETS, -(-n_events // EVENTS_PER_BUCKET))


def append_events(events: DataFrame, store_dir: str, buckets: int = BUCKETS) -> None:
    """Add combat events to the store as one committed folder, copies of an event once.

    The first addition fixes the number of buckets. Copies lie in the same
    bucket, so they are collapsed there and the events are shuffled only once.
    """
    buckets = _layout(events.sparkSession, store_dir) or buckets
    path = f"{store_dir.rstrip('/')}/{LAYOUT}{buckets}/v={run_id()}"
    name = _table_name(path)
    # One task per bucket, so that every addition has one file in each.
    rows = distinct_events(events.repartition(buckets, *REPLAY_KEY)).write.format("parquet").option("path", path)
    rows.bucketBy(buckets, *REPLAY_KEY).sortBy(*EVENT_KEY).saveAsTable(name)
    events.sparkSession.sql(f"DROP TABLE {name}")


def read_events(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stored events, bucketed by replay."""
    buckets = _layout(spark, store_dir)
    paths = committed_versions(spark, f"{store_dir.rstrip('/')}/{LAYOUT}{buckets}") if buckets else []
    if not paths:
        raise FileNotFoundError(f"no events stored under {store_dir}")
    name = _table_name("\n".join(paths))
    if not spark.catalog.tableExists(name):
        keys = ", ".join(REPLAY_KEY)
        location = f"{store_dir.rstrip('/')}/{LAYOUT}{buckets}"
        spark.sql(
            f"CREATE TABLE {name} ({COMBAT_EVENTS}, v STRING) USING parquet PARTITIONED BY (v) "
            f"CLUSTERED BY ({keys}) SORTED BY ({', '.join(EVENT_KEY)}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        parts = " ".join(f"PARTITION (v = '{path.rsplit('v=', 1)[1]}') LOCATION '{path}'" for path in paths)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")
    return spark.table(name).drop("v")
