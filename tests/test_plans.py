"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from matchlens.plans import leaderboards, replay_stats
from matchlens.sources.tables import read_table


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_player_fields_are_pruned_in_scan(spark, sf001):
    df = leaderboards.hero_damage_per_gold(
        read_table(spark, sf001, "match_results"), read_table(spark, sf001, "heroes")
    )
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "match_results" in line and "ReadSchema" in line][0]
    assert "hero_damage" in scan and "gold_spent" in scan
    assert "kills" not in scan and "item_0" not in scan and "picks_bans" not in scan


def test_event_filters_reach_the_scan(spark, sf001):
    df = replay_stats.item_event_counts(read_table(spark, sf001, "combat_events"), "purchase", "n")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,purchase)" in plan or "EqualTo(type,purchase)" in plan
    scan = [line for line in plan.splitlines() if "combat_events" in line and "ReadSchema" in line][0]
    assert "damage" not in scan.split("ReadSchema")[1]


def test_hero_lookup_is_broadcast(spark, sf001):
    df = leaderboards.hero_pick_counts(
        read_table(spark, sf001, "match_results"), read_table(spark, sf001, "heroes")
    )
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
