"""Incremental ingestion of landed API pages into the match table.

The pages stream is read with a fixed schema. Each micro-batch:

1. parses its pages; unusable ones, and those with a match that has no id,
   go to a quarantine table with a reason;
2. keeps, per match_id, the copy from the earliest landed page (then the
   smallest file name, then the first position) within the batch;
3. attaches one provenance entry and appends the rows as that batch's
   committed folder of the match table.

A batch never reads what earlier ones stored. :func:`stored_matches` reads the
table with one row per match, by the same rule across all batches, so the
order in which pages arrive does not matter. Now and then the batches are
merged, so that a read costs one copy of each match plus the latest batches. A replayed batch (after a stop)
is skipped if it already committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.plans.etl import with_provenance
from matchlens.session import run_id, workspace
from matchlens.sources.pages import n_players, page_matches, parse_pages
from matchlens.sources.sinks import materialize, subfolders
from matchlens.streaming.sink import batch_committed, committed_attempts
from matchlens.streaming.sources import stream_table

NO_ID = "match without id"
#: Beside the folder of batches lies that of merged matches, in ranges of so many ids.
MERGED, MERGE_WIDTH = "_merged", 100_000_000
#: Batches that may wait for a merge when a run ends.
UNMERGED = 16
OUTPUT_COLUMNS = [
    "match_id", "match_seq_num", "start_time", "duration", "radiant_win", "lobby_type", "leagueid",
    "n_players", "file_name",
]


def _matches_of_batch(parsed: DataFrame) -> DataFrame:
    rows = page_matches(parsed).where(F.col("m.match_id").isNotNull())
    best = rows.groupBy(F.col("m.match_id").alias("match_id")).agg(
        F.min_by(F.struct("file_name", "landed_at", "m"), F.struct("landed_at", "file_name", "pos")).alias("_b")
    )
    fields = [c for c in rows.schema["m"].dataType.fieldNames() if c != "match_id"]
    return best.select(
        "match_id",
        *[F.col(f"_b.m.{c}").alias(c) for c in fields],
        F.col("_b.file_name").alias("file_name"),
        F.col("_b.landed_at").alias("landed_at"),
    )


def _batch_of(path: str) -> int:
    return int(path.rsplit("batch_id=", 1)[1].split("/")[0])


def merged_ranges(spark: SparkSession, table_dir: str) -> tuple[int, dict[str, str]]:
    """The last batch that was merged (-1: none), and the newest folder of each range of match ids."""
    last, newest = -1, {}
    for path in committed_attempts(spark, f"{table_dir}{MERGED}"):
        last = _batch_of(path)
        newest |= {name: f"{path}/{name}" for name in subfolders(spark, path) if name.startswith("ids=")}
    return last, newest


def unmerged_batches(spark: SparkSession, table_dir: str) -> list[str]:
    last, _ = merged_ranges(spark, table_dir)
    return [path for path in committed_attempts(spark, table_dir) if _batch_of(path) > last]


def _first_landed(rows: DataFrame) -> DataFrame:
    copy = F.struct(*[c for c in rows.columns if c != "match_id"])
    best = rows.groupBy("match_id").agg(F.min_by(copy, F.struct("landed_at", "file_name")).alias("copy"))
    return best.select("match_id", "copy.*")


def stored_matches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The match table: of each match the copy from the page that landed first.

    Batches only append, so a page that arrives late can still supply the
    copy that counts; which one does is settled here, between the merged
    matches and the batches since the last merge.
    """
    recent, (_, ranges) = unmerged_batches(spark, table_dir), merged_ranges(spark, table_dir)
    paths = [*ranges.values(), *recent]
    return _first_landed(spark.read.parquet(*paths)) if paths else None


def merge_batches(spark: SparkSession, table_dir: str, width: int = MERGE_WIDTH) -> None:
    """Merge all batches since the last merge into the ranges of match ids that they touch.

    A merged match keeps the page it came from, so an older page that arrives
    later still replaces it. Ranges without new matches are neither read nor
    written. A merge that stops halfway is ignored by readers.
    """
    recent, (_, ranges) = unmerged_batches(spark, table_dir), merged_ranges(spark, table_dir)
    if not recent:
        return
    key = F.floor(F.col("match_id") / width)
    new = spark.read.parquet(*recent)
    touched = {f"ids={row.ids}" for row in new.select(key.alias("ids")).distinct().collect()}
    rows = spark.read.parquet(*recent, *[path for name, path in ranges.items() if name in touched])
    merged = _first_landed(rows).withColumn("ids", key).repartition("ids")
    target = f"{table_dir}{MERGED}/batch_id={_batch_of(recent[-1]):012d}/attempt={run_id()}"
    merged.write.mode("errorifexists").partitionBy("ids").parquet(target)


def page_batch_writer(table_dir: str, quarantine_dir: str, started: dt.datetime):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, table_dir, batch_id):
            return
        parsed = materialize(parse_pages(batch).drop("body"), "parsed_pages")
        attempt = run_id()
        bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "landed_at", "reason")
        unnamed = page_matches(parsed).where(F.col("m.match_id").isNull())
        bad = bad.union(unnamed.select("file_name", "landed_at", F.lit(NO_ID)))
        bad.write.mode("errorifexists").parquet(f"{quarantine_dir}/batch_id={batch_id:012d}/attempt={attempt}")
        rows = with_provenance(_matches_of_batch(parsed), "ingest_match_pages", started)
        rows.write.mode("errorifexists").parquet(f"{table_dir}/batch_id={batch_id:012d}/attempt={attempt}")

    return write


def run_ingest_match_pages(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the landed pages into the match table and return what it holds."""
    work = work_dir or workspace(spark, "streams", "ingest_match_pages", run_id())
    started = dt.datetime.now(dt.timezone.utc)
    pages = stream_table(spark, tables_dir, "match_pages", max_files_per_trigger)
    query = (
        pages.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(page_batch_writer(f"{work}/matches", f"{work}/quarantine", started))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if len(unmerged_batches(spark, f"{work}/matches")) > UNMERGED:
        merge_batches(spark, f"{work}/matches")
    stored = stored_matches(spark, f"{work}/matches")
    if stored is None:
        return spark.createDataFrame(
            [], "match_id BIGINT, match_seq_num BIGINT, start_time BIGINT, duration INT, radiant_win BOOLEAN, "
            "lobby_type INT, leagueid INT, n_players INT, file_name STRING"
        )
    return stored.select(
        *[c for c in OUTPUT_COLUMNS if c not in ("n_players", "file_name")],
        n_players(F.struct(F.col("players").alias("players"))).alias("n_players"),
        "file_name",
    )


INGEST_MATCH_PAGES_SQL = """
WITH u AS (SELECT file_name, landed_at, json_extract(body, '$.result.matches[*]') AS arr FROM match_pages
           WHERE json_valid(body) AND json_type(body, '$.result.matches') = 'ARRAY'),
  e AS (SELECT file_name, landed_at, unnest(arr) AS e FROM u),
  b AS (SELECT * FROM e WHERE (e->>'match_id') IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY (e->>'match_id')::BIGINT ORDER BY landed_at, file_name) = 1)
SELECT (e->>'match_id')::BIGINT AS match_id, (e->>'match_seq_num')::BIGINT AS match_seq_num,
       (e->>'start_time')::BIGINT AS start_time, (e->>'duration')::INT AS duration,
       (e->>'radiant_win')::BOOLEAN AS radiant_win, (e->>'lobby_type')::INT AS lobby_type,
       (e->>'leagueid')::INT AS leagueid,
       CASE WHEN json_type(e, '$.players') = 'ARRAY' THEN json_array_length(e, '$.players') END::INT AS n_players,
       file_name
FROM b
"""
