"""Hero leaderboards over stored match results.

Each job is one scan of ``match_results`` pruned to the fields it reads, a
collapse of stored copies on those fields, a partial-then-final aggregate
per (segment, hero) and, where it ranks, a per-segment ranking window. The
hero lookup is a bounded broadcast join applied to the ranked rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.columns import standing_barracks, won_at_position
from matchlens.operators.lookups import with_hero_names
from matchlens.operators.ranking import arg_max, top_k
from matchlens.operators.unnest import draft_entries
from matchlens.operators.segments import with_segments
from matchlens.operators.unnest import explode_players
from matchlens.plans.common import (
    SEGMENT_COLUMNS,
    SEGMENT_PLAYERS_SQL,
    SEGMENTED_MATCHES_SQL,
    DEDUP_MATCHES_SQL,
    match_rows,
    segment_matches,
    segment_players,
)
from matchlens.sources.sinks import format_line, materialize, write_report
from matchlens.sources.tables import read_table

HERO_STATS = ("kills", "assists", "deaths", "hero_healing")


def _known_hero(col: str = "hero_id"):
    return F.col(col).isNotNull() & (F.col(col) != 0)


# --------------------------------------------------------------------------
# Per-hero stat leaders


def hero_stat_leaders(
    matches: DataFrame, heroes: DataFrame, stats: Sequence[str] = HERO_STATS, k: int = 5
) -> DataFrame:
    """Per segment and stat, the k heroes with the highest mean of the stat.

    Means skip null stats; entries without a hero are skipped. Any stat
    outside kills, assists, deaths and hero_healing is an error.
    """
    stats = list(stats)
    bad = [s for s in stats if s not in HERO_STATS]
    if bad or not stats:
        raise ValueError(f"unsupported stat(s) {bad}; choose from {HERO_STATS}")
    players = segment_players(matches, ["hero_id", *stats]).where(F.col("hero_id").isNotNull())
    means = players.groupBy("segment", "hero_id").agg(
        *[F.avg(s).alias(s) for s in stats]
    )
    long = means.unpivot(["segment", "hero_id"], stats, "stat", "avg_value").where(
        F.col("avg_value").isNotNull()
    )
    ranked = top_k(long, ["segment", "stat"], [F.desc("avg_value"), F.asc("hero_id")], k)
    return with_hero_names(ranked, heroes).select(
        "segment", "stat", F.col("rank").cast("int").alias("rank"), "hero_id", "hero_name", "avg_value"
    )


HERO_STAT_LEADERS_SQL = f"""
WITH {SEGMENT_PLAYERS_SQL},
  long AS (
    SELECT segment, 'kills' AS stat, p.hero_id AS hero_id, p.kills::DOUBLE AS v FROM sp
    UNION ALL SELECT segment, 'assists', p.hero_id, p.assists::DOUBLE FROM sp
    UNION ALL SELECT segment, 'deaths', p.hero_id, p.deaths::DOUBLE FROM sp
    UNION ALL SELECT segment, 'hero_healing', p.hero_id, p.hero_healing::DOUBLE FROM sp),
  means AS (SELECT segment, stat, hero_id, avg(v) AS avg_value FROM long
            WHERE hero_id IS NOT NULL AND v IS NOT NULL GROUP BY ALL),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY segment, stat
                                          ORDER BY avg_value DESC, hero_id) AS rank FROM means)
SELECT segment, stat, rank::INT AS rank, r.hero_id, h.name AS hero_name, avg_value
FROM ranked r LEFT JOIN heroes h ON h.hero_id = r.hero_id WHERE rank <= 5
"""


def run_hero_stat_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stat leaders, with a text report per segment and stat."""
    out = materialize(
        hero_stat_leaders(
            read_table(spark, tables_dir, "match_results"), read_table(spark, tables_dir, "heroes")
        ),
        "hero_stat_leaders",
    )
    line = format_line(
        "%d. %s (hero %d): mean %s %.4f",
        "rank", F.coalesce(F.col("hero_name"), F.lit("?")), "hero_id", "stat", "avg_value",
    )
    write_report(out, line, "hero_stat_leaders", ["segment", "stat"], ["rank"])
    return out


# --------------------------------------------------------------------------
# Leaver rate


def hero_leaver_rate(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Per segment, the hero whose players most often left full human games.

    A null leaver status counts as staying; hero 0 is skipped.
    """
    players = segment_players(
        matches, ["hero_id", "leaver_status"], ["human_players"], where=F.col("human_players") == 10
    ).where(_known_hero())
    rates = players.groupBy("segment", "hero_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.coalesce(F.col("leaver_status") != 0, F.lit(False))).alias("n_leavers"),
    )
    rates = rates.withColumn("leaver_rate", F.col("n_leavers") / F.col("n_entries"))
    best = arg_max(rates, ["segment"], [F.desc("leaver_rate"), F.asc("hero_id")])
    return with_hero_names(best, heroes).select(
        "segment", "hero_id", "hero_name", "n_entries", "n_leavers", "leaver_rate"
    )


HERO_LEAVER_RATE_SQL = f"""
WITH {SEGMENT_PLAYERS_SQL},
  rates AS (SELECT segment, p.hero_id AS hero_id, count(*) AS n_entries,
                   count(*) FILTER (WHERE coalesce(p.leaver_status <> 0, false)) AS n_leavers
            FROM sp WHERE human_players = 10 AND p.hero_id IS NOT NULL AND p.hero_id <> 0
            GROUP BY ALL),
  best AS (SELECT *, n_leavers / n_entries AS leaver_rate FROM rates
           QUALIFY row_number() OVER (PARTITION BY segment
                                      ORDER BY n_leavers / n_entries DESC, hero_id) = 1)
SELECT segment, b.hero_id, h.name AS hero_name, n_entries, n_leavers, leaver_rate
FROM best b LEFT JOIN heroes h ON h.hero_id = b.hero_id
"""


def run_hero_leaver_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = materialize(
        hero_leaver_rate(
            read_table(spark, tables_dir, "match_results"), read_table(spark, tables_dir, "heroes")
        ),
        "hero_leaver_rate",
    )
    line = format_line(
        "%s (hero %d) left %d of %d games: %.4f",
        F.coalesce(F.col("hero_name"), F.lit("?")), "hero_id", "n_leavers", "n_entries", "leaver_rate",
    )
    write_report(out, line, "hero_leaver_rate", ["segment"])
    return out


# --------------------------------------------------------------------------
# Match duration


def avg_match_duration(matches: DataFrame) -> DataFrame:
    """Mean length of full human matches per segment: whole minutes and seconds.

    Durations are summed in 64 bits, so the total cannot overflow.
    """
    rows = segment_matches(
        matches,
        ["duration", "human_players"],
        where=(F.col("human_players") == 10) & F.col("duration").isNotNull(),
    )
    agg = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.sum(F.col("duration").cast("bigint")).alias("total_s"),
    )
    return agg.select(
        "segment",
        "n_matches",
        "total_s",
        F.floor(F.col("total_s") / (F.col("n_matches") * 60)).cast("bigint").alias("avg_minutes"),
        (F.col("total_s") / F.col("n_matches")).alias("avg_seconds"),
    )


AVG_MATCH_DURATION_SQL = f"""
WITH {SEGMENTED_MATCHES_SQL}
SELECT segment, count(*) AS n_matches, sum(duration)::BIGINT AS total_s,
       (sum(duration) // (count(*) * 60))::BIGINT AS avg_minutes,
       sum(duration) / count(*) AS avg_seconds
FROM seg WHERE human_players = 10 AND duration IS NOT NULL GROUP BY segment
"""


def run_avg_match_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = materialize(avg_match_duration(read_table(spark, tables_dir, "match_results")), "avg_match_duration")
    line = format_line(
        "mean duration %d min (%.2f s) over %d matches", "avg_minutes", "avg_seconds", "n_matches"
    )
    write_report(out, line, "avg_match_duration", ["segment"])
    return out


# --------------------------------------------------------------------------
# Damage per gold


def hero_damage_per_gold(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Per segment and hero: hero damage over gold (spent plus unspent), a ratio of sums."""
    players = segment_players(matches, ["hero_id", "hero_damage", "gold_spent", "gold"]).where(
        F.col("hero_id").isNotNull()
        & F.col("hero_damage").isNotNull()
        & F.col("gold_spent").isNotNull()
        & F.col("gold").isNotNull()
    )
    sums = players.groupBy("segment", "hero_id").agg(
        F.sum(F.col("hero_damage").cast("bigint")).alias("damage_sum"),
        F.sum(F.col("gold_spent").cast("bigint") + F.col("gold").cast("bigint")).alias("gold_sum"),
    )
    sums = sums.where((F.col("damage_sum") > 1) & (F.col("gold_sum") > 1))
    rated = sums.withColumn("damage_per_gold", F.col("damage_sum") / F.col("gold_sum"))
    return with_hero_names(rated, heroes).select(
        "segment", "hero_id", "hero_name", "damage_sum", "gold_sum", "damage_per_gold"
    )


HERO_DAMAGE_PER_GOLD_SQL = f"""
WITH {SEGMENT_PLAYERS_SQL},
  s AS (SELECT segment, p.hero_id AS hero_id, sum(p.hero_damage)::BIGINT AS damage_sum,
               sum(p.gold_spent::BIGINT + p.gold)::BIGINT AS gold_sum
        FROM sp WHERE p.hero_id IS NOT NULL AND p.hero_damage IS NOT NULL
                  AND p.gold_spent IS NOT NULL AND p.gold IS NOT NULL GROUP BY ALL)
SELECT segment, s.hero_id, h.name AS hero_name, damage_sum, gold_sum,
       damage_sum / gold_sum AS damage_per_gold
FROM s LEFT JOIN heroes h ON h.hero_id = s.hero_id WHERE damage_sum > 1 AND gold_sum > 1
"""


def run_hero_damage_per_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hero_damage_per_gold(
        read_table(spark, tables_dir, "match_results"), read_table(spark, tables_dir, "heroes")
    )


def damage_rate_extremes(rates: DataFrame, k: int = 20) -> DataFrame:
    """Per segment, the k best (side 'top') and k worst (side 'bottom') damage per gold.

    Both rankings come from one pass: one window gives the descending rank
    and the segment's size, and the ascending rank is ``n - rank + 1`` under
    the mirrored tie order. The two lists may share heroes.
    """
    from pyspark.sql import Window

    desc = Window.partitionBy("segment").orderBy(F.desc("damage_per_gold"), F.asc("hero_id"))
    asc = Window.partitionBy("segment").orderBy(F.asc("damage_per_gold"), F.asc("hero_id"))
    ranked = rates.select(
        "segment", "hero_id", "hero_name", "damage_per_gold",
        F.row_number().over(desc).alias("top_rank"),
        F.row_number().over(asc).alias("bottom_rank"),
    ).where((F.col("top_rank") <= k) | (F.col("bottom_rank") <= k))
    sides = ranked.select(
        "segment", "hero_id", "hero_name", "damage_per_gold",
        F.explode(
            F.array(
                F.when(F.col("top_rank") <= k, F.struct(F.lit("top").alias("side"), F.col("top_rank").alias("rank"))),
                F.when(F.col("bottom_rank") <= k, F.struct(F.lit("bottom").alias("side"), F.col("bottom_rank").alias("rank"))),
            )
        ).alias("_s"),
    ).where(F.col("_s").isNotNull())
    return sides.select(
        "segment", F.col("_s.side").alias("side"), F.col("_s.rank").cast("int").alias("rank"),
        "hero_id", "hero_name", "damage_per_gold",
    )


DAMAGE_RATE_EXTREMES_SQL = f"""
WITH r AS ({HERO_DAMAGE_PER_GOLD_SQL}),
  t AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY damage_per_gold DESC, hero_id) AS rk_top,
                  row_number() OVER (PARTITION BY segment ORDER BY damage_per_gold ASC, hero_id) AS rk_bot
        FROM r)
SELECT segment, 'top' AS side, rk_top::INT AS rank, hero_id, hero_name, damage_per_gold FROM t WHERE rk_top <= 20
UNION ALL
SELECT segment, 'bottom', rk_bot::INT, hero_id, hero_name, damage_per_gold FROM t WHERE rk_bot <= 20
"""


def run_damage_rate_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = hero_damage_per_gold(
        read_table(spark, tables_dir, "match_results"), read_table(spark, tables_dir, "heroes")
    )
    out = materialize(damage_rate_extremes(rates), "damage_rate_extremes")
    line = format_line(
        "%s %d. %s (hero %d): %.4f damage per gold",
        "side", "rank", F.coalesce(F.col("hero_name"), F.lit("?")), "hero_id", "damage_per_gold",
    )
    write_report(out, line, "damage_rate_extremes", ["segment"], [F.desc("side"), "rank"])
    return out


# --------------------------------------------------------------------------
# Bans and picks


def most_banned_heroes(matches: DataFrame, heroes: DataFrame, k: int = 5) -> DataFrame:
    """The k heroes banned most often in professional drafts."""
    pro = match_rows(
        matches, ["leagueid", "picks_bans"], where=F.coalesce(F.col("leagueid") != 0, F.lit(False))
    )
    bans = draft_entries(pro).where(~F.col("is_pick") & F.col("hero_id").isNotNull())
    counts = bans.groupBy("hero_id").agg(F.count(F.lit(1)).alias("n_bans"))
    ranked = top_k(counts, [], [F.desc("n_bans"), F.asc("hero_id")], k)
    return with_hero_names(ranked, heroes).select(
        F.col("rank").cast("int").alias("rank"), "hero_id", "hero_name", "n_bans"
    )


MOST_BANNED_HEROES_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  d AS (SELECT unnest(picks_bans) AS e FROM m WHERE coalesce(leagueid <> 0, false)),
  c AS (SELECT e.hero_id AS hero_id, count(*) AS n_bans FROM d
        WHERE NOT e.is_pick AND e.hero_id IS NOT NULL GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (ORDER BY n_bans DESC, hero_id) AS rank FROM c)
SELECT rank::INT AS rank, r.hero_id, h.name AS hero_name, n_bans
FROM r LEFT JOIN heroes h ON h.hero_id = r.hero_id WHERE rank <= 5
"""


def run_most_banned_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = materialize(
        most_banned_heroes(
            read_table(spark, tables_dir, "match_results"), read_table(spark, tables_dir, "heroes")
        ),
        "most_banned_heroes",
    )
    line = format_line("%d. %s (hero %d): %d bans", "rank", F.coalesce(F.col("hero_name"), F.lit("?")), "hero_id", "n_bans")
    write_report(out, line, "most_banned_heroes", [], ["rank"])
    return out


def hero_pick_counts(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Per segment, player entries per hero in full human matches, all heroes ranked."""
    players = segment_players(
        matches, ["hero_id"], ["human_players"], where=F.col("human_players") == 10
    ).where(F.col("hero_id").isNotNull())
    counts = players.groupBy("segment", "hero_id").agg(F.count(F.lit(1)).alias("n_picks"))
    ranked = top_k(counts, ["segment"], [F.desc("n_picks"), F.asc("hero_id")], None)
    return with_hero_names(ranked, heroes).select(
        "segment", F.col("rank").cast("int").alias("rank"), "hero_id", "hero_name", "n_picks"
    )


HERO_PICK_COUNTS_SQL = f"""
WITH {SEGMENT_PLAYERS_SQL},
  c AS (SELECT segment, p.hero_id AS hero_id, count(*) AS n_picks FROM sp
        WHERE human_players = 10 AND p.hero_id IS NOT NULL GROUP BY ALL)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY n_picks DESC, c.hero_id))::INT AS rank,
       c.hero_id, h.name AS hero_name, n_picks
FROM c LEFT JOIN heroes h ON h.hero_id = c.hero_id
"""


def run_hero_pick_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = materialize(
        hero_pick_counts(
            read_table(spark, tables_dir, "match_results"), read_table(spark, tables_dir, "heroes")
        ),
        "hero_pick_counts",
    )
    line = format_line("%d. %s (hero %d): %d picks", "rank", F.coalesce(F.col("hero_name"), F.lit("?")), "hero_id", "n_picks")
    write_report(out, line, "hero_pick_counts", ["segment"], ["rank"])
    return out


# --------------------------------------------------------------------------
# Win rates and losses


def hero_win_rates(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Per segment and hero: games, wins and win rate (side by array position)."""
    players = segment_players(
        matches, ["hero_id"], ["radiant_win"], where=F.col("radiant_win").isNotNull()
    ).where(_known_hero())
    won = won_at_position(F.col("pos"))
    agg = players.groupBy("segment", "hero_id").agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(won).alias("n_wins")
    )
    rated = agg.withColumn("win_rate", F.col("n_wins") / F.col("n_games"))
    return with_hero_names(rated, heroes).select(
        "segment", "hero_id", "hero_name", "n_games", "n_wins", "win_rate"
    )


HERO_WIN_RATES_SQL = f"""
WITH {SEGMENT_PLAYERS_SQL},
  c AS (SELECT segment, p.hero_id AS hero_id, count(*) AS n_games,
               count(*) FILTER (WHERE (pos < 5 AND radiant_win) OR (pos >= 5 AND NOT radiant_win)) AS n_wins
        FROM sp WHERE radiant_win IS NOT NULL AND p.hero_id IS NOT NULL AND p.hero_id <> 0 GROUP BY ALL)
SELECT segment, c.hero_id, h.name AS hero_name, n_games, n_wins, n_wins / n_games AS win_rate
FROM c LEFT JOIN heroes h ON h.hero_id = c.hero_id
"""


def run_hero_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hero_win_rates(
        read_table(spark, tables_dir, "match_results"), read_table(spark, tables_dir, "heroes")
    )


def comeback_loss_heroes(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Per segment, heroes most often on a side that lost despite more kills."""
    losing_radiant = ~F.col("radiant_win")
    players = segment_players(
        matches,
        ["hero_id"],
        ["radiant_win", "radiant_score", "dire_score"],
        where=F.col("radiant_win").isNotNull()
        & F.col("radiant_score").isNotNull()
        & F.col("dire_score").isNotNull()
        & F.when(F.col("radiant_win"), F.col("dire_score") > F.col("radiant_score")).otherwise(
            F.col("radiant_score") > F.col("dire_score")
        ),
    ).where(_known_hero())
    losers = players.where(F.when(F.col("pos") < 5, losing_radiant).otherwise(~losing_radiant))
    counts = losers.groupBy("segment", "hero_id").agg(F.count(F.lit(1)).alias("n_games"))
    ranked = top_k(counts, ["segment"], [F.desc("n_games"), F.asc("hero_id")], None)
    return with_hero_names(ranked, heroes).select(
        "segment", F.col("rank").cast("int").alias("rank"), "hero_id", "hero_name", "n_games"
    )


COMEBACK_LOSS_HEROES_SQL = f"""
WITH {SEGMENT_PLAYERS_SQL},
  x AS (SELECT sp.segment, sp.p.hero_id AS hero_id, sp.pos, sp.radiant_win FROM sp JOIN m USING (match_id)
        WHERE m.radiant_win IS NOT NULL AND m.radiant_score IS NOT NULL AND m.dire_score IS NOT NULL
          AND CASE WHEN m.radiant_win THEN m.dire_score > m.radiant_score
                   ELSE m.radiant_score > m.dire_score END),
  c AS (SELECT segment, hero_id, count(*) AS n_games FROM x
        WHERE hero_id IS NOT NULL AND hero_id <> 0
          AND ((pos < 5 AND NOT radiant_win) OR (pos >= 5 AND radiant_win)) GROUP BY ALL)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY n_games DESC, c.hero_id))::INT AS rank,
       c.hero_id, h.name AS hero_name, n_games
FROM c LEFT JOIN heroes h ON h.hero_id = c.hero_id
"""


def run_comeback_loss_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comeback_loss_heroes(
        read_table(spark, tables_dir, "match_results"), read_table(spark, tables_dir, "heroes")
    )


# --------------------------------------------------------------------------
# Differences between segments


def segment_pick_rate_gaps(matches: DataFrame) -> DataFrame:
    """Per hero, picks per match in each segment and the largest gap between them.

    Segment sizes and per-hero entry counts come from the same deduplicated
    rows (Spark reuses the shuffle), the three-row size table joins on the
    segment, and a pivot over the three known segments gives one row per hero.
    """
    segs = ["professional", "ranked", "public"]
    base = with_segments(match_rows(matches, SEGMENT_COLUMNS, ["hero_id"]))
    sizes = base.groupBy("segment").agg(F.count(F.lit(1)).alias("n_matches"))
    players = explode_players(base, ["hero_id"], keep=("segment", "match_id")).where(_known_hero())
    counts = players.groupBy("segment", "hero_id").agg(F.count(F.lit(1)).alias("n"))
    rated = counts.join(F.broadcast(sizes), "segment").withColumn(
        "rate", F.col("n") / F.col("n_matches")
    )
    wide = rated.groupBy("hero_id").pivot("segment", segs).agg(F.first("rate"))
    out = wide.select(
        "hero_id", *[F.coalesce(F.col(s), F.lit(0.0)).alias(f"rate_{s}") for s in segs]
    )
    cols = [F.col(f"rate_{s}") for s in segs]
    return out.withColumn("gap", F.greatest(*cols) - F.least(*cols))


SEGMENT_PICK_RATE_GAPS_SQL = f"""
WITH {SEGMENT_PLAYERS_SQL},
  n AS (SELECT count(DISTINCT match_id) FILTER (WHERE segment = 'professional') AS n_pro,
               count(DISTINCT match_id) FILTER (WHERE segment = 'ranked') AS n_rk,
               count(DISTINCT match_id) FILTER (WHERE segment = 'public') AS n_pub FROM seg),
  c AS (SELECT p.hero_id AS hero_id,
               count(*) FILTER (WHERE segment = 'professional') AS c_pro,
               count(*) FILTER (WHERE segment = 'ranked') AS c_rk,
               count(*) FILTER (WHERE segment = 'public') AS c_pub
        FROM sp WHERE p.hero_id IS NOT NULL AND p.hero_id <> 0 GROUP BY ALL),
  r AS (SELECT hero_id,
               CASE WHEN n_pro > 0 THEN c_pro / n_pro ELSE 0.0 END AS rate_professional,
               CASE WHEN n_rk > 0 THEN c_rk / n_rk ELSE 0.0 END AS rate_ranked,
               CASE WHEN n_pub > 0 THEN c_pub / n_pub ELSE 0.0 END AS rate_public
        FROM c, n)
SELECT *, greatest(rate_professional, rate_ranked, rate_public)
          - least(rate_professional, rate_ranked, rate_public) AS gap FROM r
"""


def run_segment_pick_rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_pick_rate_gaps(read_table(spark, tables_dir, "match_results"))


def barracks_vs_duration(matches: DataFrame) -> DataFrame:
    """Per segment: mean barracks left standing and its correlation with duration."""
    rows = segment_matches(
        matches,
        ["duration", "barracks_status_radiant", "barracks_status_dire"],
        where=F.col("duration").isNotNull()
        & F.col("barracks_status_radiant").isNotNull()
        & F.col("barracks_status_dire").isNotNull(),
    )
    standing = standing_barracks(F.col("barracks_status_radiant")) + standing_barracks(
        F.col("barracks_status_dire")
    )
    rows = rows.withColumn("standing", standing.cast("double")).withColumn(
        "dur", F.col("duration").cast("double")
    )
    agg = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.avg("standing").alias("avg_standing"),
        F.corr("standing", "dur").alias("_corr"),
        F.var_pop("standing").alias("_vs"),
        F.var_pop("dur").alias("_vd"),
    )
    corr = F.when(
        (F.col("n_matches") >= 2) & (F.col("_vs") > 0) & (F.col("_vd") > 0), F.col("_corr")
    )
    return agg.select("segment", "n_matches", "avg_standing", corr.alias("corr"))


BARRACKS_VS_DURATION_SQL = f"""
WITH {SEGMENTED_MATCHES_SQL},
  x AS (SELECT segment, duration::DOUBLE AS dur,
               (bit_count(barracks_status_radiant & 63) + bit_count(barracks_status_dire & 63))::DOUBLE AS standing
        FROM seg WHERE duration IS NOT NULL AND barracks_status_radiant IS NOT NULL
                   AND barracks_status_dire IS NOT NULL)
SELECT segment, count(*) AS n_matches, avg(standing) AS avg_standing,
       CASE WHEN count(*) >= 2 AND var_pop(standing) > 0 AND var_pop(dur) > 0
            THEN corr(standing, dur) END AS corr
FROM x GROUP BY segment
"""


def run_barracks_vs_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return barracks_vs_duration(read_table(spark, tables_dir, "match_results"))


# --------------------------------------------------------------------------
# Shifts between game versions


def assign_versions(matches: DataFrame, releases: DataFrame | None = None, period_days: int = 30) -> DataFrame:
    """Add ``version``, the game version a match was played on, and ``since``, its first epoch second.

    With a ``releases`` table ``(version STRING, released_at TIMESTAMP)``
    a match takes the latest release at or before its start; without one,
    versions are fixed ``period_days`` periods of start time, named by their
    first day. The release table is one row per patch, so it is joined as a
    size-checked broadcast.
    """
    if releases is None:
        period = F.lit(period_days * 86_400)
        start = F.floor(F.col("start_time") / period) * period
        return matches.withColumn("version", F.date_format(F.timestamp_seconds(start), "yyyy-MM-dd")).withColumn("since", start)
    from pyspark.sql import Window

    from matchlens.operators.lookups import bounded_broadcast

    ordered = releases.select("version", F.unix_seconds("released_at").alias("since")).withColumn(
        "until", F.lead("since").over(Window.orderBy("since"))
    )
    joined = matches.join(
        bounded_broadcast(ordered),
        (F.col("start_time") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("start_time") < F.col("until"))),
        "left",
    )
    return joined.drop("until")


def hero_rate_shift_by_version(
    matches: DataFrame, heroes: DataFrame, releases: DataFrame | None = None, period_days: int = 30
) -> DataFrame:
    """Per hero and version: pick and win rates and their change from the previous version.

    ``pick_rate`` is the hero's player entries per match of the version (all
    segments, each match once), ``win_rate`` its share of entries won. The
    shift columns compare with the hero's previous version that has games;
    ``shift_rank`` ranks heroes within a version by the absolute pick-rate
    shift, then the absolute win-rate shift.
    """
    from pyspark.sql import Window

    base = match_rows(matches, ["start_time", "radiant_win"], ["hero_id"])
    base = assign_versions(base, releases, period_days).where(F.col("version").isNotNull())
    sizes = base.groupBy("version").agg(F.count(F.lit(1)).alias("n_matches"))
    players = explode_players(base, ["hero_id"], keep=("match_id", "version", "since", "radiant_win")).where(_known_hero())
    per = players.groupBy("version", "since", "hero_id").agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.count_if(F.coalesce(won_at_position(F.col("pos")), F.lit(False))).alias("n_wins"),
    )
    rated = per.join(F.broadcast(sizes), "version").select(
        "version", "since", "hero_id", "n_picks",
        (F.col("n_picks") / F.col("n_matches")).alias("pick_rate"),
        (F.col("n_wins") / F.col("n_picks")).alias("win_rate"),
    )
    by_hero = Window.partitionBy("hero_id").orderBy("since")
    shifted = rated.select(
        "*",
        F.lag("version").over(by_hero).alias("prev_version"),
        (F.col("pick_rate") - F.lag("pick_rate").over(by_hero)).alias("pick_rate_shift"),
        (F.col("win_rate") - F.lag("win_rate").over(by_hero)).alias("win_rate_shift"),
    )
    by_version = Window.partitionBy("version").orderBy(
        F.desc_nulls_last(F.abs("pick_rate_shift")), F.desc_nulls_last(F.abs("win_rate_shift")), "hero_id"
    )
    ranked = shifted.withColumn("shift_rank", F.row_number().over(by_version).cast("int"))
    return with_hero_names(ranked, heroes).select(
        "version", "prev_version", "hero_id", "hero_name", "n_picks", "pick_rate", "win_rate",
        "pick_rate_shift", "win_rate_shift", "shift_rank",
    )


def run_hero_rate_shift_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hero_rate_shift_by_version(
        *[read_table(spark, tables_dir, name) for name in ("match_results", "heroes", "game_versions")]
    )
