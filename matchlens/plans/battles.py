"""Team-battle jobs over stored combat events.

Hero deaths are a small slice of the combat log, filtered in the scan; each
replay's deaths are then ordered once in a window partitioned by replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.battles import detect_battles, hero_death_events
from matchlens.plans.common import DEDUP_EVENTS_SQL, DEDUP_MATCHES_SQL, events_of, match_rows
from matchlens.sources.sinks import format_line, materialize, write_report
from matchlens.sources.tables import read_table


def hero_death_times(events: DataFrame) -> DataFrame:
    """Deduplicated hero deaths: (segment, match_id, event_idx, time)."""
    deaths = hero_death_events(events.select("segment", "match_id", "event_idx", "time", "type", "target"))
    return events_of(deaths, ["time"])


def team_battles(events: DataFrame, window: float = 180.0, k: int = 4) -> DataFrame:
    """Battles per replay: bursts of at least k hero deaths within ``window`` s."""
    return detect_battles(hero_death_times(events), window, k)


TEAM_BATTLES_SQL = f"""
WITH {DEDUP_EVENTS_SQL},
  d AS (SELECT segment, match_id, event_idx, time FROM ev
        WHERE type = 'death' AND starts_with(target, 'npc_dota_hero')),
  n AS (SELECT *, row_number() OVER w AS rn, lag(time, 3) OVER w AS t_back FROM d
        WINDOW w AS (PARTITION BY segment, match_id ORDER BY time, event_idx)),
  q AS (SELECT *, coalesce(time - t_back <= 180, false) AS q FROM n),
  p AS (SELECT *, max(CASE WHEN q THEN rn END) OVER (PARTITION BY segment, match_id ORDER BY time, event_idx
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_q FROM q),
  o AS (SELECT *, sum(CASE WHEN q AND (prev_q IS NULL OR prev_q < rn - 3) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY segment, match_id ORDER BY time, event_idx ROWS UNBOUNDED PRECEDING) AS battle_no FROM p)
SELECT segment, match_id, battle_no::INT AS battle_no, arg_min(t_back, rn) AS start_time,
       arg_max(time, rn) AS end_time, (max(rn) - min(rn) + 4)::INT AS n_deaths
FROM o WHERE q GROUP BY segment, match_id, battle_no
"""


def run_team_battles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_battles(read_table(spark, tables_dir, "combat_events"))


def team_battle_summary(battles: DataFrame) -> DataFrame:
    """Per segment, over replays with battles: mean first-battle minute and mean battle count."""
    per_replay = battles.groupBy("segment", "match_id").agg(
        F.min("start_time").alias("first"), F.count(F.lit(1)).alias("n")
    )
    return per_replay.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.avg(F.col("first") / 60).alias("avg_first_battle_min"),
        F.avg("n").alias("avg_battles"),
    )


TEAM_BATTLE_SUMMARY_SQL = f"""
WITH b AS ({TEAM_BATTLES_SQL}),
  r AS (SELECT segment, match_id, min(start_time) AS first, count(*) AS n FROM b GROUP BY ALL)
SELECT segment, count(*) AS n_matches, avg(first / 60) AS avg_first_battle_min, avg(n) AS avg_battles
FROM r GROUP BY segment
"""


def run_team_battle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = materialize(
        team_battle_summary(team_battles(read_table(spark, tables_dir, "combat_events"))),
        "team_battle_summary",
    )
    line = format_line(
        "first team battle at %.2f min on average; %.2f battles per replay; %d replays",
        "avg_first_battle_min", "avg_battles", "n_matches",
    )
    write_report(out, line, "team_battle_summary", ["segment"])
    return out


def economy_vs_first_battle(battles: DataFrame, matches: DataFrame) -> DataFrame:
    """Per segment: correlation of first-battle time with the match's mean gold per minute.

    Only matches with a battle are read back from the match table: a
    semi-join on their ids runs before the copy collapse.
    """
    first = battles.groupBy("segment", "match_id").agg(F.min("start_time").alias("first"))
    ids = first.select("match_id").distinct()
    wanted = matches.join(ids, "match_id", "left_semi")
    gpm = match_rows(wanted, [], ["gold_per_min"]).select(
        "match_id",
        F.aggregate(
            "_players_gold_per_min",
            F.struct(F.lit(0).cast("bigint").alias("s"), F.lit(0).cast("bigint").alias("n")),
            lambda acc, x: F.struct(
                (acc["s"] + F.coalesce(x.cast("bigint"), F.lit(0))).alias("s"),
                (acc["n"] + F.when(x.isNotNull(), 1).otherwise(0)).alias("n"),
            ),
            lambda acc: F.when(acc["n"] > 0, acc["s"] / acc["n"]),
        ).alias("avg_gpm"),
    ).where(F.col("avg_gpm").isNotNull())
    pairs = first.join(gpm, "match_id")
    agg = pairs.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.corr("first", "avg_gpm").alias("_c"),
        F.var_pop("first").alias("_v1"),
        F.var_pop("avg_gpm").alias("_v2"),
    )
    corr = F.when((F.col("n_matches") >= 2) & (F.col("_v1") > 0) & (F.col("_v2") > 0), F.col("_c"))
    return agg.select("segment", "n_matches", corr.alias("corr"))


ECONOMY_VS_FIRST_BATTLE_SQL = f"""
WITH b AS ({TEAM_BATTLES_SQL}), {DEDUP_MATCHES_SQL},
  f AS (SELECT segment, match_id, min(start_time) AS first FROM b GROUP BY ALL),
  g AS (SELECT match_id, avg(p.gold_per_min) AS avg_gpm
        FROM (SELECT match_id, unnest(players) AS p FROM m) GROUP BY match_id HAVING count(p.gold_per_min) > 0),
  x AS (SELECT f.segment, f.first, g.avg_gpm FROM f JOIN g USING (match_id))
SELECT segment, count(*) AS n_matches,
       CASE WHEN count(*) >= 2 AND var_pop(first) > 0 AND var_pop(avg_gpm) > 0 THEN corr(first, avg_gpm) END AS corr
FROM x GROUP BY segment
"""


def run_economy_vs_first_battle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return economy_vs_first_battle(
        team_battles(read_table(spark, tables_dir, "combat_events")),
        read_table(spark, tables_dir, "match_results"),
    )
