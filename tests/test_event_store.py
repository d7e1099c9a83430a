"""The event store: additions, readers that need no shuffle, and runs that bring it up to date."""

from __future__ import annotations

from matchlens.operators.dedupe import distinct_events
from matchlens.plans import replay_stats
from matchlens.sources.event_store import append_events, buckets_for, read_events
from matchlens.sources.schemas import COMBAT_EVENTS
from matchlens.sources.tables import read_table


def _shuffled_events(df) -> list[str]:
    """The event columns that some exchange of the plan moves."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    moved = []
    for at, line in enumerate(lines):
        if "Exchange" in line:
            depth = line.index("Exchange")
            below = next((i for i in range(at + 1, len(lines)) if len(lines[i]) - len(lines[i].lstrip(" :+-*(")) < depth - 3), len(lines))
            moved += [x for x in lines[at + 1 : below] if "events_" in x and "FileScan" in x]
    return moved


def test_jobs_within_replays_read_the_store_without_a_shuffle(spark, sf001, tmp_path):
    events, store = distinct_events(read_table(spark, sf001, "combat_events")), str(tmp_path)
    append_events(events.where("match_id % 3 = 0"), store, buckets=4)
    append_events(events.where("match_id % 3 > 0"), store)
    assert read_events(spark, store).exceptAll(events).count() == 0 and read_events(spark, store).count() == events.count()
    for job in (replay_stats.run_match_gold_curve, replay_stats.run_buyback_gain):
        stored, plain = job(spark, sf001, event_store=store), job(spark, sf001)
        assert not _shuffled_events(stored)
        assert stored.count() == plain.count() and stored.exceptAll(plain).count() == 0
    # The same check finds a shuffle where there is one.
    assert _shuffled_events(read_events(spark, store).groupBy("type").count())


def test_added_events_are_shuffled_once_and_copies_are_collapsed(spark, tmp_path):
    # Made-up events: 20 replays of 5 events, each event stored three times.
    rows = spark.range(300).selectExpr("'ranked' AS segment", "id % 20 AS match_id", "id % 100 AS event_idx", "'death' AS type")
    events = spark.createDataFrame([], COMBAT_EVENTS).unionByName(rows, allowMissingColumns=True)
    context, group = spark.sparkContext, f"events of {tmp_path}"
    context.setJobGroup(group, group)
    try:
        append_events(events, str(tmp_path), buckets=4)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
    assert len([x for x in map(tracker.getStageInfo, stages) if x and x.numCompletedTasks]) == 2
    assert sorted(r.event_idx for r in read_events(spark, str(tmp_path)).collect()) == list(range(100))


def test_large_stores_begin_with_more_buckets():
    assert [buckets_for(n) for n in (0, 64_000_000, 64_000_001, 250_000_000)] == [64, 64, 65, 250]
