"""Per-match records, draft statistics and match-table maintenance.

All jobs read ``match_results`` pruned to their fields and resolve each
match to its earliest stored copy before unnesting. Pair and trio counts
are built from each side's fixed five entries with array expressions, so
no join or per-group pairing is needed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.columns import (
    HIDDEN_ACCOUNT_ID,
    is_professional,
    side_of_position,
    won_at_position,
)
from matchlens.operators.dedupe import stored_order
from matchlens.operators.lookups import with_hero_names, with_item_names
from matchlens.operators.ranking import top_k
from matchlens.operators.segments import match_segments, with_segments
from matchlens.operators.unnest import draft_entries, explode_players
from matchlens.plans.common import (
    DEDUP_MATCHES_SQL,
    SEGMENT_COLUMNS,
    SEGMENT_PLAYERS_SQL,
    SEGMENTED_MATCHES_SQL,
    match_rows,
)
from matchlens.sources.sinks import materialize, publish_table
from matchlens.session import workspace
from matchlens.sources.tables import read_table

PLAYER_STAT_FIELDS = [
    "account_id", "player_slot", "hero_id", "kills", "deaths", "assists", "leaver_status",
    "gold", "gold_spent", "gold_per_min", "xp_per_min", "hero_damage", "hero_healing", "level",
]

NEGATIVE_CHECK_FIELDS = [
    "kills", "deaths", "assists", "last_hits", "denies", "gold", "gold_spent",
    "gold_per_min", "xp_per_min", "hero_damage", "tower_damage", "hero_healing",
]

ITEM_SLOTS = 6


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_results")


# --------------------------------------------------------------------------
# Segments, validity, players, drafts


def run_match_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_segments(match_rows(_matches(spark, tables_dir), SEGMENT_COLUMNS))


MATCH_SEGMENTS_SQL = f"""
WITH {SEGMENTED_MATCHES_SQL}
SELECT match_id, segment, lobby_type, leagueid FROM seg
"""


def valid_matches(matches: DataFrame) -> DataFrame:
    """Per match: player count, leavers, and whether it qualifies for replay sampling.

    Valid means exactly ten entries, each with a non-null leaver status of 0.
    """
    base = match_rows(matches, [], ["leaver_status"])
    statuses = F.col("_players_leaver_status")
    n_players = F.coalesce(F.size(statuses), F.lit(0))
    all_stayed = F.forall(statuses, lambda s: F.coalesce(s == 0, F.lit(False)))
    n_leavers = F.size(F.filter(statuses, lambda s: F.coalesce(s != 0, F.lit(False))))
    return base.select(
        "match_id",
        n_players.cast("int").alias("n_players"),
        F.coalesce(n_leavers, F.lit(0)).cast("int").alias("n_leavers"),
        ((n_players == 10) & F.coalesce(all_stayed, F.lit(False))).alias("valid"),
    )


def is_valid_match(players_leaver_status: str = "players.leaver_status"):
    """Column form of the validity rule, over the pruned leaver-status array."""
    statuses = F.col(players_leaver_status)
    return (F.coalesce(F.size(statuses), F.lit(0)) == 10) & F.coalesce(
        F.forall(statuses, lambda s: F.coalesce(s == 0, F.lit(False))), F.lit(False)
    )


def run_valid_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_matches(_matches(spark, tables_dir))


VALID_MATCHES_SQL = f"""
WITH {DEDUP_MATCHES_SQL}
SELECT match_id, coalesce(len(players), 0)::INT AS n_players,
       coalesce(len(list_filter(players, lambda p: coalesce(p.leaver_status <> 0, false))), 0)::INT AS n_leavers,
       coalesce(len(players), 0) = 10
         AND coalesce(list_bool_and(list_transform(players, lambda p: coalesce(p.leaver_status = 0, false))), false) AS valid
FROM m
"""


def match_players(matches: DataFrame) -> DataFrame:
    """One row per player entry with position, side and result."""
    base = match_rows(matches, ["radiant_win"], PLAYER_STAT_FIELDS)
    players = explode_players(base, PLAYER_STAT_FIELDS, keep=("match_id", "radiant_win"))
    return players.select(
        "match_id",
        "pos",
        side_of_position(F.col("pos")).alias("side"),
        won_at_position(F.col("pos")).alias("won"),
        *PLAYER_STAT_FIELDS,
    )


def run_match_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_players(_matches(spark, tables_dir))


MATCH_PLAYERS_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  x AS (SELECT match_id, radiant_win, generate_subscripts(players, 1) - 1 AS pos, unnest(players) AS p FROM m)
SELECT match_id, pos::INT AS pos, CASE WHEN pos < 5 THEN 'radiant' ELSE 'dire' END AS side,
       CASE WHEN pos < 5 THEN radiant_win ELSE NOT radiant_win END AS won,
       p.account_id, p.player_slot, p.hero_id, p.kills, p.deaths, p.assists, p.leaver_status,
       p.gold, p.gold_spent, p.gold_per_min, p.xp_per_min, p.hero_damage, p.hero_healing, p.level
FROM x
"""


def draft_actions(matches: DataFrame) -> DataFrame:
    """One row per pick or ban of professional matches that carry a draft."""
    pro = match_rows(
        matches,
        ["leagueid", "picks_bans"],
        where=is_professional() & F.col("picks_bans").isNotNull(),
    )
    return draft_entries(pro)


def run_draft_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return draft_actions(_matches(spark, tables_dir))


DRAFT_ACTIONS_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  x AS (SELECT match_id, generate_subscripts(picks_bans, 1) - 1 AS pos, unnest(picks_bans) AS d
        FROM m WHERE coalesce(leagueid <> 0, false) AND picks_bans IS NOT NULL)
SELECT match_id, pos::INT AS pos, d.is_pick, d.hero_id, d.team, d."order" AS draft_order FROM x
"""


def draft_pick_ban_rates(drafts: DataFrame, heroes: DataFrame) -> DataFrame:
    """Per hero: picks, bans and their rates over the number of drafts.

    The draft count is a scalar subquery, so no join is needed to divide.
    """
    n_drafts = drafts.select(F.count_distinct("match_id")).scalar()
    entries = drafts.where(F.col("hero_id").isNotNull() & F.col("is_pick").isNotNull())
    counts = entries.groupBy("hero_id").agg(
        F.count_if(F.col("is_pick")).alias("n_picks"),
        F.count_if(~F.col("is_pick")).alias("n_bans"),
    )
    rated = counts.select(
        "hero_id",
        "n_picks",
        "n_bans",
        (F.col("n_picks") / n_drafts).alias("pick_rate"),
        (F.col("n_bans") / n_drafts).alias("ban_rate"),
        ((F.col("n_picks") + F.col("n_bans")) / n_drafts).alias("contest_rate"),
    )
    return with_hero_names(rated, heroes).select(
        "hero_id", "hero_name", "n_picks", "n_bans", "pick_rate", "ban_rate", "contest_rate"
    )


def run_draft_pick_ban_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return draft_pick_ban_rates(
        draft_actions(_matches(spark, tables_dir)), read_table(spark, tables_dir, "heroes")
    )


DRAFT_PICK_BAN_RATES_SQL = f"""
WITH da AS ({DRAFT_ACTIONS_SQL}),
  n AS (SELECT count(DISTINCT match_id) AS n_drafts FROM da),
  c AS (SELECT hero_id, count(*) FILTER (WHERE is_pick) AS n_picks,
               count(*) FILTER (WHERE NOT is_pick) AS n_bans
        FROM da WHERE hero_id IS NOT NULL AND is_pick IS NOT NULL GROUP BY hero_id)
SELECT c.hero_id, h.name AS hero_name, n_picks, n_bans, n_picks / n_drafts AS pick_rate,
       n_bans / n_drafts AS ban_rate, (n_picks + n_bans) / n_drafts AS contest_rate
FROM c CROSS JOIN n LEFT JOIN heroes h ON h.hero_id = c.hero_id
"""


def ban_pick_pairs(matches: DataFrame) -> DataFrame:
    """Per (banned hero, picked hero): professional matches where both happened.

    A draft holds a fixed, small number of entries, so each match's pairs
    come from its own distinct ban and pick sets with array expressions.
    """
    pro = match_rows(
        matches,
        ["leagueid", "picks_bans"],
        where=is_professional() & F.col("picks_bans").isNotNull(),
    )
    def ids(flag: bool):
        return F.array_distinct(
            F.transform(
                F.filter(
                    "picks_bans",
                    lambda e: (e["is_pick"] == F.lit(flag)) & e["hero_id"].isNotNull(),
                ),
                lambda e: e["hero_id"],
            )
        )

    sets = pro.select("match_id", ids(False).alias("bans"), ids(True).alias("picks"))
    pairs = sets.select(
        "match_id",
        F.explode(
            F.flatten(
                F.transform("bans", lambda b: F.transform("picks", lambda p: F.struct(b.alias("banned_hero"), p.alias("picked_hero"))))
            )
        ).alias("pr"),
    )
    return pairs.groupBy(
        F.col("pr.banned_hero").alias("banned_hero"), F.col("pr.picked_hero").alias("picked_hero")
    ).agg(F.count(F.lit(1)).alias("n_matches"))


def run_ban_pick_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ban_pick_pairs(_matches(spark, tables_dir))


BAN_PICK_PAIRS_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  d AS (SELECT match_id, unnest(picks_bans) AS e FROM m
        WHERE coalesce(leagueid <> 0, false) AND picks_bans IS NOT NULL),
  b AS (SELECT DISTINCT match_id, e.hero_id AS h FROM d WHERE e.is_pick = false AND e.hero_id IS NOT NULL),
  p AS (SELECT DISTINCT match_id, e.hero_id AS h FROM d WHERE e.is_pick = true AND e.hero_id IS NOT NULL)
SELECT b.h AS banned_hero, p.h AS picked_hero, count(*) AS n_matches
FROM b JOIN p USING (match_id) GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Inventories


def player_inventory_items(matches: DataFrame, items: DataFrame) -> DataFrame:
    """One row per filled final-inventory slot, with the item name resolved."""
    slots = [f"item_{i}" for i in range(ITEM_SLOTS)]
    base = match_rows(matches, [], ["hero_id", *slots])
    players = explode_players(base, ["hero_id", *slots])
    stacked = players.select(
        "match_id",
        "pos",
        "hero_id",
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"item_{i}").alias("item_id")) for i in range(ITEM_SLOTS)])
        ),
    ).where(F.col("item_id").isNotNull() & (F.col("item_id") != 0))
    return with_item_names(stacked, items).select(
        "match_id", "pos", F.col("slot").cast("int").alias("slot"), "hero_id", "item_id", "item_name"
    )


def run_player_inventory_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_inventory_items(_matches(spark, tables_dir), read_table(spark, tables_dir, "item_catalog"))


PLAYER_INVENTORY_ITEMS_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  x AS (SELECT match_id, generate_subscripts(players, 1) - 1 AS pos, unnest(players) AS p FROM m),
  s AS (SELECT match_id, pos, p.hero_id AS hero_id, unnest([0, 1, 2, 3, 4, 5]) AS slot,
               unnest([p.item_0, p.item_1, p.item_2, p.item_3, p.item_4, p.item_5]) AS item_id FROM x)
SELECT match_id, pos::INT AS pos, slot::INT AS slot, hero_id, item_id, i.name AS item_name
FROM s LEFT JOIN item_catalog i USING (item_id)
WHERE item_id IS NOT NULL AND item_id <> 0
"""


def hero_final_items(inventory: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """Per hero, the k items most often in its players' final inventories."""
    rows = inventory.where(F.col("hero_id").isNotNull() & (F.col("hero_id") != 0))
    counts = rows.groupBy("hero_id", "item_id").agg(F.count(F.lit(1)).alias("n_slots"))
    ranked = top_k(counts, ["hero_id"], [F.desc("n_slots"), F.asc("item_id")], k)
    return with_item_names(ranked, items).select(
        "hero_id", F.col("rank").cast("int").alias("rank"), "item_id", "item_name", "n_slots"
    )


def run_hero_final_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = read_table(spark, tables_dir, "item_catalog")
    inventory = player_inventory_items(_matches(spark, tables_dir), items).drop("item_name")
    return hero_final_items(inventory, items)


HERO_FINAL_ITEMS_SQL = f"""
WITH inv AS ({PLAYER_INVENTORY_ITEMS_SQL}),
  c AS (SELECT hero_id, item_id, count(*) AS n_slots FROM inv
        WHERE hero_id IS NOT NULL AND hero_id <> 0 GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY hero_id ORDER BY n_slots DESC, item_id) AS rank FROM c)
SELECT hero_id, rank::INT AS rank, r.item_id, i.name AS item_name, n_slots
FROM r LEFT JOIN item_catalog i ON i.item_id = r.item_id WHERE rank <= 5
"""


# --------------------------------------------------------------------------
# Hero combinations on one side


def hero_combo_stats(matches: DataFrame, size: int) -> DataFrame:
    """Per segment, games and wins of each set of ``size`` heroes on one side.

    Only matches with exactly ten entries and a known result count; an entry
    without a hero (null or 0) drops out of every set it would be in, and
    sets with a repeated hero are skipped.
    """
    if size not in (2, 3):
        raise ValueError("size must be 2 or 3")
    base = match_rows(
        matches,
        [*SEGMENT_COLUMNS, "radiant_win"],
        ["hero_id"],
        where=F.col("radiant_win").isNotNull() & (F.size("_players_hero_id") == 10),
    )
    heroes = F.col("_players_hero_id")
    sides = []
    for side, offset, won in (("radiant", 0, F.col("radiant_win")), ("dire", 5, ~F.col("radiant_win"))):
        combos = []
        for idx in combinations(range(5), size):
            members = [heroes[offset + i] for i in idx]
            ok = F.lit(True)
            for m in members:
                ok = ok & m.isNotNull() & (m != 0)
            for a, b in combinations(members, 2):
                ok = ok & (a != b)
            ordered = F.array_sort(F.array(*members))
            combos.append(F.when(ok, ordered))
        sides.append(F.struct(won.alias("won"), F.array_compact(F.array(*combos)).alias("sets")))
    per_side = with_segments(base).select("segment", F.inline(F.array(*sides)))
    sets = per_side.select("segment", "won", F.explode("sets").alias("s"))
    names = ["hero_a", "hero_b", "hero_c"][:size]
    grouped = sets.groupBy("segment", *[F.col("s")[i].alias(n) for i, n in enumerate(names)]).agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("won")).alias("n_wins")
    )
    return grouped.withColumn("win_rate", F.col("n_wins") / F.col("n_games"))


def run_hero_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hero_combo_stats(_matches(spark, tables_dir), 2)


def run_hero_trio_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hero_combo_stats(_matches(spark, tables_dir), 3)


_SIDE_ENTRIES_SQL = SEGMENT_PLAYERS_SQL + """,
  se AS (SELECT segment, match_id, pos, p.hero_id AS h,
                CASE WHEN pos < 5 THEN 0 ELSE 1 END AS side,
                CASE WHEN pos < 5 THEN radiant_win ELSE NOT radiant_win END AS won
         FROM sp WHERE n_players = 10 AND radiant_win IS NOT NULL AND p.hero_id IS NOT NULL AND p.hero_id <> 0)"""

HERO_PAIR_STATS_SQL = f"""
WITH {_SIDE_ENTRIES_SQL}
SELECT a.segment, least(a.h, b.h) AS hero_a, greatest(a.h, b.h) AS hero_b, count(*) AS n_games,
       count(*) FILTER (WHERE a.won) AS n_wins, count(*) FILTER (WHERE a.won) / count(*) AS win_rate
FROM se a JOIN se b ON a.segment = b.segment AND a.match_id = b.match_id AND a.side = b.side AND a.pos < b.pos
WHERE a.h <> b.h GROUP BY ALL
"""

HERO_TRIO_STATS_SQL = f"""
WITH {_SIDE_ENTRIES_SQL},
  t AS (SELECT a.segment, a.won, list_sort([a.h, b.h, c.h]) AS s
        FROM se a JOIN se b ON a.segment = b.segment AND a.match_id = b.match_id AND a.side = b.side AND a.pos < b.pos
                  JOIN se c ON a.segment = c.segment AND a.match_id = c.match_id AND a.side = c.side AND b.pos < c.pos
        WHERE a.h <> b.h AND a.h <> c.h AND b.h <> c.h)
SELECT segment, s[1] AS hero_a, s[2] AS hero_b, s[3] AS hero_c, count(*) AS n_games,
       count(*) FILTER (WHERE won) AS n_wins, count(*) FILTER (WHERE won) / count(*) AS win_rate
FROM t GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Accounts


def account_match_counts(matches: DataFrame) -> DataFrame:
    """Per known account: distinct matches, distinct matches won, distinct heroes.

    A match lists all its players in one row, so whether an entry is the
    account's first in the match, or on its side, is known before any
    shuffle, and counting those entries counts matches.
    """
    base = match_rows(matches, ["radiant_win"], ["account_id", "hero_id"]).withColumn("accounts", F.col("_players_account_id"))
    players = explode_players(base, ["account_id", "hero_id"], keep=("match_id", "radiant_win", "accounts"))
    players = players.where(
        F.col("account_id").isNotNull() & (F.col("account_id") != F.lit(HIDDEN_ACCOUNT_ID))
    )
    first = F.array_position("accounts", F.col("account_id")) == F.col("pos") + 1
    on_side = F.when(F.col("pos") < 5, F.slice("accounts", 1, 5)).otherwise(F.slice("accounts", 6, F.size("accounts")))
    first_on_side = F.array_position(on_side, F.col("account_id")) == F.when(F.col("pos") < 5, F.col("pos") + 1).otherwise(F.col("pos") - 4)
    entries = players.select(
        "account_id", first.alias("first"), (won_at_position(F.col("pos")) & first_on_side).alias("won"),
        F.when(F.col("hero_id") != 0, F.col("hero_id")).alias("hero_id"),
    )
    return entries.groupBy("account_id").agg(
        F.count_if("first").alias("n_matches"),
        F.count_if("won").alias("n_wins"),
        F.size(F.collect_set("hero_id")).cast("long").alias("n_heroes"),
    )


def run_account_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_match_counts(_matches(spark, tables_dir))


ACCOUNT_MATCH_COUNTS_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  x AS (SELECT match_id, radiant_win, generate_subscripts(players, 1) - 1 AS pos, unnest(players) AS p FROM m)
SELECT p.account_id AS account_id, count(DISTINCT match_id) AS n_matches,
       count(DISTINCT CASE WHEN coalesce(CASE WHEN pos < 5 THEN radiant_win ELSE NOT radiant_win END, false)
                           THEN match_id END) AS n_wins,
       count(DISTINCT CASE WHEN p.hero_id <> 0 THEN p.hero_id END) AS n_heroes
FROM x WHERE p.account_id IS NOT NULL AND p.account_id <> 4294967295 GROUP BY 1
"""


def approx_distinct_accounts(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per segment, an HLL estimate of distinct known accounts over all stored rows.

    A distinct count is unchanged by stored copies, so no collapse (and no
    shuffle of match rows) is needed: each task keeps one sketch per segment.
    """
    base = matches.select(*SEGMENT_COLUMNS, F.col("players.account_id").alias("_players_account_id"))
    players = explode_players(with_segments(base), ["account_id"], keep=("segment",))
    players = players.where(
        F.col("account_id").isNotNull() & (F.col("account_id") != F.lit(HIDDEN_ACCOUNT_ID))
    )
    return players.groupBy("segment").agg(
        F.approx_count_distinct("account_id", rsd).cast("bigint").alias("n_accounts")
    )


def run_approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_accounts(_matches(spark, tables_dir))


APPROX_QUANTILES = (0.5, 0.9, 0.99)


def approx_duration_quantiles(matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per segment: exact match count and approximate duration percentiles.

    ``percentile_approx`` keeps a mergeable sketch per task, with rank error
    at most ``1 / accuracy`` of the count.
    """
    rows = with_segments(match_rows(matches, [*SEGMENT_COLUMNS, "duration"])).where(
        F.col("duration").isNotNull()
    )
    agg = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.percentile_approx("duration", list(APPROX_QUANTILES), accuracy).alias("_q"),
    )
    return agg.select(
        "segment",
        "n_matches",
        *[F.col("_q")[i].cast("int").alias(f"p{round(q * 100)}") for i, q in enumerate(APPROX_QUANTILES)],
    )


def run_approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_duration_quantiles(_matches(spark, tables_dir))


# --------------------------------------------------------------------------
# Quality flags and stored copies


def match_quality_flags(matches: DataFrame, min_duration: int = 600) -> DataFrame:
    """Per match: flags for short, incomplete, bot or negative-stat games, and ``keep``."""
    base = match_rows(matches, ["duration", "human_players"], NEGATIVE_CHECK_FIELDS)
    negative = F.lit(False)
    for f in NEGATIVE_CHECK_FIELDS:
        negative = negative | F.coalesce(
            F.exists(f"_players_{f}", lambda x: F.coalesce(x < 0, F.lit(False))), F.lit(False)
        )
    n_players = F.coalesce(F.size("_players_kills"), F.lit(0))
    flags = base.select(
        "match_id",
        n_players.cast("int").alias("n_players"),
        (F.col("duration") < F.lit(min_duration)).alias("is_short"),
        negative.alias("has_negative"),
        (F.col("human_players") < 10).alias("bot_game"),
    )
    keep = (
        (F.col("is_short") == F.lit(False))
        & ~F.col("has_negative")
        & (F.col("n_players") == 10)
        & (F.col("bot_game") == F.lit(False))
    )
    return flags.withColumn("keep", F.coalesce(keep, F.lit(False)))


def run_match_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_quality_flags(_matches(spark, tables_dir))


MATCH_QUALITY_FLAGS_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  f AS (SELECT match_id, coalesce(len(players), 0)::INT AS n_players, duration < 600 AS is_short,
               coalesce(list_bool_or(list_transform(players, lambda p:
                  coalesce(p.kills < 0, false) OR coalesce(p.deaths < 0, false) OR coalesce(p.assists < 0, false)
                  OR coalesce(p.last_hits < 0, false) OR coalesce(p.denies < 0, false) OR coalesce(p.gold < 0, false)
                  OR coalesce(p.gold_spent < 0, false) OR coalesce(p.gold_per_min < 0, false)
                  OR coalesce(p.xp_per_min < 0, false) OR coalesce(p.hero_damage < 0, false)
                  OR coalesce(p.tower_damage < 0, false) OR coalesce(p.hero_healing < 0, false))), false) AS has_negative,
               human_players < 10 AS bot_game FROM m)
SELECT *, coalesce(is_short = false AND NOT has_negative AND n_players = 10 AND bot_game = false, false) AS keep FROM f
"""


def copy_counts(matches: DataFrame) -> DataFrame:
    """``(match_id, n_copies)``: how often each match is stored."""
    return matches.groupBy("match_id").agg(F.count(F.lit(1)).alias("n_copies"))


def compact_matches(matches: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per match: the earliest stored copy, every field unchanged.

    ``counts`` are those of :func:`copy_counts`. Only matches stored more than
    once are grouped, so the documents of all others are never shuffled while
    the repeated ids fit a broadcast (Spark decides by their size).
    """
    repeated = counts.where("n_copies > 1").select(F.col("match_id").alias("repeated"))
    same = F.col("match_id").eqNullSafe(F.col("repeated"))
    cols = [c for c in matches.columns if c != "match_id"]
    grouped = matches.join(repeated, same, "left_semi").groupBy("match_id").agg(
        F.min_by(F.struct(*cols), stored_order()).alias("_m")
    )
    best = grouped.select("match_id", *[F.col(f"_m.{c}").alias(c) for c in cols])
    return matches.join(repeated, same, "left_anti").unionByName(best)


def run_compact_match_results(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rewrite the match table with one row per match, published atomically.

    The rewritten table is a new committed version under ``table_dir``
    (default: the working folder), which supersedes earlier versions.
    """
    matches = _matches(spark, tables_dir)
    counts = materialize(copy_counts(matches), "match_copies")
    path = publish_table(compact_matches(matches, counts), table_dir or workspace(spark, "tables", "match_results"))
    return spark.read.parquet(path).select(
        "match_id", "match_seq_num", F.array_min(F.col("provenance.start")).alias("stored_at")
    ).join(counts, "match_id")


COMPACT_MATCH_RESULTS_SQL = """
WITH r AS (SELECT *, list_min(list_transform(provenance, lambda x: x.start)) AS s,
                  list_min(list_transform(provenance, lambda x: x."end")) AS e FROM match_results),
  k AS (SELECT match_id, match_seq_num, s AS stored_at, count(*) OVER (PARTITION BY match_id) AS n_copies FROM r
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY s, e) = 1)
SELECT match_id, match_seq_num, stored_at::TIMESTAMP AS stored_at, n_copies FROM k
"""


def duplicate_stored_matches(matches: DataFrame) -> DataFrame:
    """Matches stored more than once, when each copy was stored, and whether they agree.

    Copies agree when a digest of all columns but the provenance is the same
    across them. The digest covers the columns written out with their names
    and nulls, so a null differs from an empty list or a shifted value. One
    grouped pass with map-side combining.
    """
    content = F.struct(*[c for c in matches.columns if c != "provenance"])
    digest = F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256)
    start = F.array_min(F.col("provenance.start"))
    grouped = matches.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(start).alias("first_stored"),
        F.max(start).alias("last_stored"),
        F.min(digest).alias("_least"), F.max(digest).alias("_most"),
    )
    return grouped.where(F.col("n_copies") >= 2).select(
        "match_id", "n_copies", "first_stored", "last_stored",
        (F.col("_least") == F.col("_most")).alias("same_content"),
    )


def run_duplicate_stored_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_stored_matches(_matches(spark, tables_dir))


DUPLICATE_STORED_MATCHES_SQL = """
WITH r AS (SELECT *, list_min(list_transform(provenance, lambda x: x.start)) AS s FROM match_results)
SELECT match_id, count(*) AS n_copies, min(s)::TIMESTAMP AS first_stored, max(s)::TIMESTAMP AS last_stored,
       count(DISTINCT md5(to_json(struct_pack(
         a := match_seq_num, b := start_time, c := duration, d := first_blood_time, e := radiant_win,
         f := lobby_type, g := leagueid, h := game_mode, i := human_players, j := radiant_name,
         k := dire_name, l := radiant_score, mm := dire_score, n := tower_status_radiant,
         o := tower_status_dire, p := barracks_status_radiant, q := barracks_status_dire,
         rr := positive_votes, ss := negative_votes, t := players, u := picks_bans)))) = 1 AS same_content
FROM r GROUP BY match_id HAVING count(*) >= 2
"""
