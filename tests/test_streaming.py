"""Streaming jobs: restart from the checkpoint and re-landed files add nothing twice."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile

from matchlens.plans import battles
from matchlens.sources.tables import read_table
from matchlens.streaming import ingest, live


def _landing(src_dir: str, name: str, parts: int, spark) -> tuple[str, list[str]]:
    """Split one table into ``parts`` files (written by Spark) to land one at a time."""
    staged = tempfile.mkdtemp(prefix="matchlens-stage-")
    read_table(spark, src_dir, name).repartition(parts).write.parquet(f"{staged}/{name}")
    files = sorted(f for f in os.listdir(f"{staged}/{name}") if f.endswith(".parquet"))
    tables = tempfile.mkdtemp(prefix="matchlens-land-")
    os.makedirs(f"{tables}/{name}.parquet")
    return tables, [f"{staged}/{name}/{f}" for f in files]


def test_battles_stream_restart_and_relanding(spark, sf001):
    tables, files = _landing(sf001, "combat_events", 3, spark)
    work = tempfile.mkdtemp(prefix="matchlens-stream-")
    shutil.copy(files[0], f"{tables}/combat_events.parquet/a.parquet")
    live.run_stream_team_battles(spark, tables, work)
    for i, f in enumerate(files[1:]):
        shutil.copy(f, f"{tables}/combat_events.parquet/b{i}.parquet")
    # The first file landed again under a new name: its events repeat.
    shutil.copy(files[0], f"{tables}/combat_events.parquet/again.parquet")
    got = live.run_stream_team_battles(spark, tables, work)
    want = battles.team_battles(read_table(spark, sf001, "combat_events"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_event_counts_stream_restart(spark, sf001):
    tables, files = _landing(sf001, "combat_events", 2, spark)
    work = tempfile.mkdtemp(prefix="matchlens-stream-")
    shutil.copy(files[0], f"{tables}/combat_events.parquet/a.parquet")
    live.run_stream_combat_type_counts(spark, tables, work)
    shutil.copy(files[1], f"{tables}/combat_events.parquet/b.parquet")
    shutil.copy(files[1], f"{tables}/combat_events.parquet/b_again.parquet")
    got = {(r.segment, r.type): (r.n_events, r.n_replays) for r in live.run_stream_combat_type_counts(spark, tables, work).collect()}
    events = read_table(spark, sf001, "combat_events").dropDuplicates(["segment", "match_id", "event_idx"])
    from pyspark.sql import functions as F

    want = {
        (r.segment, r.type): (r.n, r.m)
        for r in events.groupBy("segment", "type").agg(F.count("*").alias("n"), F.count_distinct("match_id").alias("m")).collect()
    }
    assert got == want


def test_ingest_pages_restart_never_duplicates(spark, sf001):
    tables, files = _landing(sf001, "match_pages", 2, spark)
    work = tempfile.mkdtemp(prefix="matchlens-stream-")
    shutil.copy(files[0], f"{tables}/match_pages.parquet/a.parquet")
    first = ingest.run_ingest_match_pages(spark, tables, work).count()
    shutil.copy(files[1], f"{tables}/match_pages.parquet/b.parquet")
    shutil.copy(files[0], f"{tables}/match_pages.parquet/a_again.parquet")
    out = ingest.run_ingest_match_pages(spark, tables, work)
    ids = [r.match_id for r in out.select("match_id").collect()]
    assert len(ids) == len(set(ids)) >= first
    from tests.sql_check import assert_matches_sql

    assert len(ids) == assert_matches_sql(out.drop("file_name").select("match_id"), "SELECT match_id FROM (" + ingest.INGEST_MATCH_PAGES_SQL + ")", sf001)


def test_the_page_that_landed_first_wins_however_batches_are_merged(spark, tmp_path):
    """Made-up pages, the oldest of which arrives last."""
    def page(name, minute, *matches):
        body = json.dumps({"result": {"matches": [{"match_id": i, "duration": d} for i, d in matches]}})
        return name, dt.datetime(2026, 5, 1, 12, minute), body

    table = str(tmp_path / "matches")
    write = ingest.page_batch_writer(table, str(tmp_path / "bad"), dt.datetime(2026, 5, 2))
    batches = [
        [page("b", 5, (1, 50), (1, 51), (2, 50), ("7", 1))], [page("c", 6, (250, 60), (2, 61))], [page("d", 7, (3, 70)), page("a", 5, (2, 49))],
        [page("late", 1, (2, 10), (250, 10))],
    ]
    for number, pages in enumerate(batches):
        write(spark.createDataFrame(pages, "file_name STRING, landed_at TIMESTAMP, body STRING"), number)
        if number in (0, 1, 3):
            ingest.merge_batches(spark, table, width=100)
            assert ingest.merged_ranges(spark, table)[0] == number
        found = {r.match_id: (r.duration, r.file_name) for r in ingest.stored_matches(spark, table).collect()}
        want = [
            {1: (50, "b"), 2: (50, "b")}, {1: (50, "b"), 2: (50, "b"), 250: (60, "c")},
            {1: (50, "b"), 2: (49, "a"), 3: (70, "d"), 250: (60, "c")}, {1: (50, "b"), 2: (10, "late"), 3: (70, "d"), 250: (10, "late")},
        ][number]
        assert found == want
    assert sorted(ingest.merged_ranges(spark, table)[1]) == ["ids=0", "ids=2"]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [ingest.NO_ID]


def test_daily_volume_and_pick_counts_restart(spark, sf001):
    from pyspark.sql import functions as F

    from matchlens.plans import leaderboards

    tables, files = _landing(sf001, "match_results", 2, spark)
    work_a = tempfile.mkdtemp(prefix="matchlens-stream-")
    work_b = tempfile.mkdtemp(prefix="matchlens-stream-")
    shutil.copy(files[0], f"{tables}/match_results.parquet/a.parquet")
    live.run_daily_segment_volume(spark, tables, work_a)
    live.run_stream_hero_pick_counts(spark, tables, work_b)
    shutil.copy(files[1], f"{tables}/match_results.parquet/b.parquet")
    shutil.copy(files[0], f"{tables}/match_results.parquet/a_again.parquet")
    volume = live.run_daily_segment_volume(spark, tables, work_a)
    picks = live.run_stream_hero_pick_counts(spark, tables, work_b)
    want = leaderboards.hero_pick_counts(
        read_table(spark, sf001, "match_results"), read_table(spark, sf001, "heroes")
    ).select("segment", "hero_id", "n_picks")
    assert sorted(picks.collect()) == sorted(want.collect())
    assert volume.agg(F.sum("n_matches")).first()[0] == (
        leaderboards.segment_matches(read_table(spark, sf001, "match_results")).count()
    )
