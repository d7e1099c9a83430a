"""How heroes and teams fare against those they meet.

Each job scans ``match_results`` once, pruned to the fields it reads, takes
every match as its earliest stored copy, and aggregates partially before the
one shuffle on its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.columns import is_professional, standing_barracks, won_at_position
from matchlens.operators.lookups import with_hero_names
from matchlens.operators.ranking import top_k
from matchlens.operators.segments import with_segments
from matchlens.plans.common import (
    DEDUP_MATCHES_SQL,
    SEGMENT_COLUMNS,
    SEGMENT_PLAYERS_SQL,
    SEGMENTED_MATCHES_SQL,
    match_rows,
    segment_players,
)
from matchlens.sources.tables import read_table


def hero_counters(matches: DataFrame) -> DataFrame:
    """Per segment, how often each hero beats each opposing hero.

    ``advantage`` is that win rate less the hero's own over all opponents.
    Only five-against-five matches with a known result count; a hero does
    not meet itself, and entries without a hero are ignored.
    """
    heroes, pos = F.col("_players_hero_id"), F.col("pos")
    taken = F.col("radiant_win").isNotNull() & (F.size(heroes) == 10)
    rows = with_segments(match_rows(matches, [*SEGMENT_COLUMNS, "radiant_win"], ["hero_id"], taken))
    entries = rows.select("segment", "radiant_win", heroes, F.posexplode(heroes).alias("pos", "hero_id")).where("hero_id <> 0")
    foes = F.filter(
        F.when(pos < 5, F.slice(heroes, 6, 5)).otherwise(F.slice(heroes, 1, 5)), lambda h: (h != 0) & (h != F.col("hero_id"))
    )
    # Under a null opponent, every entry is also counted once for the hero's usual win rate.
    games = entries.select(
        "segment", "hero_id", won_at_position(pos).alias("won"),
        F.explode(F.concat(F.array(F.lit(None).cast("int")), foes)).alias("opponent_id"),
    )
    rated = (
        games.groupBy("segment", "hero_id", "opponent_id")
        .agg(F.count(F.lit(1)).alias("n_games"), F.count_if("won").alias("n_wins"))
        .withColumn("win_rate", F.col("n_wins") / F.col("n_games"))
    )
    usual = F.max(F.when(F.col("opponent_id").isNull(), F.col("win_rate"))).over(Window.partitionBy("segment", "hero_id"))
    return rated.withColumn("advantage", F.col("win_rate") - usual).where("opponent_id IS NOT NULL")


HERO_COUNTERS_SQL = f"""
WITH {SEGMENT_PLAYERS_SQL},
  e AS (SELECT segment, match_id, pos < 5 AS radiant, p.hero_id AS hero_id, (pos < 5) = radiant_win AS won
        FROM sp WHERE n_players = 10 AND radiant_win IS NOT NULL AND p.hero_id <> 0),
  usual AS (SELECT segment, hero_id, avg(won::INT) AS rate FROM e GROUP BY ALL),
  met AS (SELECT a.segment, a.hero_id, b.hero_id AS opponent_id, count(*) AS n_games, count(*) FILTER (WHERE a.won) AS n_wins
          FROM e a JOIN e b ON a.segment = b.segment AND a.match_id = b.match_id
                           AND a.radiant <> b.radiant AND a.hero_id <> b.hero_id GROUP BY ALL)
SELECT met.*, n_wins / n_games AS win_rate, n_wins / n_games - rate AS advantage
FROM met JOIN usual USING (segment, hero_id)
"""


def run_hero_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hero_counters(read_table(spark, tables_dir, "match_results"))


def league_standings(matches: DataFrame) -> DataFrame:
    """Per league, teams ranked by matches won, then by fewer matches played.

    Names that differ only in case or in surrounding spaces are one team; a
    match of a team against itself is left out.
    """
    def team(name: str):
        return F.lower(F.trim(F.col(name)))

    known = is_professional() & F.col("radiant_win").isNotNull() & (team("radiant_name") != team("dire_name"))
    rows = match_rows(matches, ["leagueid", "radiant_win", "radiant_name", "dire_name"], where=known)
    sides = F.array(
        F.struct(team("radiant_name").alias("team"), F.col("radiant_win").alias("won")),
        F.struct(team("dire_name").alias("team"), (~F.col("radiant_win")).alias("won")),
    )
    counts = rows.select("leagueid", F.inline(sides)).groupBy("leagueid", "team").agg(
        F.count(F.lit(1)).alias("n_matches"), F.count_if("won").alias("n_wins")
    )
    ranked = top_k(counts, ["leagueid"], [F.desc("n_wins"), F.asc("n_matches"), F.asc("team")], None)
    return ranked.select("leagueid", "rank", "team", "n_matches", "n_wins")


LEAGUE_STANDINGS_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  n AS (SELECT leagueid, radiant_win, lower(trim(radiant_name, ' ')) AS r, lower(trim(dire_name, ' ')) AS d
        FROM m WHERE leagueid <> 0 AND radiant_win IS NOT NULL),
  s AS (SELECT leagueid, r AS team, radiant_win AS won FROM n WHERE r <> d
        UNION ALL SELECT leagueid, d, NOT radiant_win FROM n WHERE r <> d),
  c AS (SELECT leagueid, team, count(*) AS n_matches, count(*) FILTER (WHERE won) AS n_wins FROM s GROUP BY ALL)
SELECT leagueid, (row_number() OVER (PARTITION BY leagueid ORDER BY n_wins DESC, n_matches, team))::INT AS rank,
       team, n_matches, n_wins
FROM c
"""


def run_league_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league_standings(read_table(spark, tables_dir, "match_results"))


def hero_barracks_destroyed(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Per segment, heroes ranked by how many of the six enemy barracks their side destroys."""
    status = ["barracks_status_radiant", "barracks_status_dire"]
    players = segment_players(matches, ["hero_id"], status).where("hero_id <> 0")
    enemy = F.when(F.col("pos") < 5, F.col("barracks_status_dire")).otherwise(F.col("barracks_status_radiant"))
    counts = players.where(enemy.isNotNull()).groupBy("segment", "hero_id").agg(
        F.count(F.lit(1)).alias("n_games"), F.avg(6 - standing_barracks(enemy)).alias("avg_destroyed")
    )
    ranked = top_k(counts, ["segment"], [F.desc("avg_destroyed"), F.asc("hero_id")], None)
    return with_hero_names(ranked, heroes).select("segment", "rank", "hero_id", "hero_name", "n_games", "avg_destroyed")


HERO_BARRACKS_DESTROYED_SQL = f"""
WITH {SEGMENTED_MATCHES_SQL},
  e AS (SELECT segment, barracks_status_radiant AS r, barracks_status_dire AS d,
               generate_subscripts(players, 1) AS place, unnest(players) AS p FROM seg),
  c AS (SELECT segment, p.hero_id AS hero_id, count(*) AS n_games,
               avg(6 - bit_count((CASE WHEN place <= 5 THEN d ELSE r END) & 63)) AS avg_destroyed
        FROM e WHERE p.hero_id <> 0 AND (CASE WHEN place <= 5 THEN d ELSE r END) IS NOT NULL GROUP BY ALL)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY avg_destroyed DESC, c.hero_id))::INT AS rank,
       c.hero_id, h.name AS hero_name, n_games, avg_destroyed
FROM c LEFT JOIN heroes h ON h.hero_id = c.hero_id
"""


def run_hero_barracks_destroyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hero_barracks_destroyed(read_table(spark, tables_dir, "match_results"), read_table(spark, tables_dir, "heroes"))
