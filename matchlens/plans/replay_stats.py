"""Analytics over stored replays and their flat combat-event table.

Combat events are the largest table. Every job pushes its type and time
filters into the Parquet scan, collapses stored copies of the surviving
events only (copies share their (segment, match_id, event_idx) key and are
identical, so filtering first is exact), and aggregates with map-side
combining, so the hot lane-creep target never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.columns import ILLUSION_SUFFIX, is_hero_unit
from matchlens.operators.dedupe import REPLAY_KEY, stored_order
from matchlens.operators.ranking import arg_max, top_k
from matchlens.operators.unnest import roster_entries
from matchlens.plans.common import DEDUP_EVENTS_SQL, events_of
from matchlens.sources.event_store import read_events
from matchlens.sources.sinks import format_line, materialize, write_report
from matchlens.sources.tables import read_table

SEGMENTS = ["professional", "ranked", "public"]
EARLY_GAME_SECONDS = 900.0
WARD_PREFIX = "item_ward_"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "combat_events")


def replay_events(spark: SparkSession, tables_dir: str, event_store: str | None = None) -> DataFrame:
    """Combat events with each replay in one partition, for jobs that work within replays.

    An event store is bucketed like that. The plain table is shuffled once,
    after the job's filters and with its columns only.
    """
    return read_events(spark, event_store) if event_store else _events(spark, tables_dir).repartition(*REPLAY_KEY)


def _replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "replays")


def replay_rows(replays: DataFrame, columns: dict) -> DataFrame:
    """One row per (segment, match_id) of stored replays with the named columns.

    When a replay was stored more than once, the earliest stored copy is
    read, so every job sees the same roster.
    """
    named = [expr.alias(name) for name, expr in columns.items()]
    df = replays.select("segment", "match_id", *named, stored_order().alias("_stored"))
    kept = df.groupBy("segment", "match_id").agg(
        F.min_by(F.struct(*columns.keys()), F.col("_stored")).alias("_r")
    )
    return kept.select("segment", "match_id", *[F.col(f"_r.{c}").alias(c) for c in columns])


DEDUP_REPLAYS_SQL = """
  rp AS (SELECT * FROM replays
         QUALIFY row_number() OVER (
           PARTITION BY segment, match_id
           ORDER BY list_min(list_transform(provenance, lambda x: x.start)),
                    list_min(list_transform(provenance, lambda x: x."end"))) = 1)"""


# --------------------------------------------------------------------------
# Item counts


def item_event_counts(events: DataFrame, event_type: str, count_col: str, k: int = 5) -> DataFrame:
    """Per segment, the k items with the most events of ``event_type``."""
    rows = events_of(
        events, ["item"], where=(F.col("type") == event_type) & F.col("item").isNotNull()
    )
    counts = rows.groupBy("segment", "item").agg(F.count(F.lit(1)).alias(count_col))
    ranked = top_k(counts, ["segment"], [F.desc(count_col), F.asc("item")], k)
    return ranked.select("segment", F.col("rank").cast("int").alias("rank"), "item", count_col)


def _item_counts_sql(event_type: str, count_col: str) -> str:
    return f"""
WITH {DEDUP_EVENTS_SQL},
  c AS (SELECT segment, item, count(*) AS {count_col} FROM ev
        WHERE type = '{event_type}' AND item IS NOT NULL GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY {count_col} DESC, item) AS rank FROM c)
SELECT segment, rank::INT AS rank, item, {count_col} FROM r WHERE rank <= 5
"""


MOST_PURCHASED_ITEMS_SQL = _item_counts_sql("purchase", "n_purchases")
MOST_USED_ITEMS_SQL = _item_counts_sql("item", "n_uses")


def _run_item_counts(spark, tables_dir, name, event_type, count_col, verb):
    out = materialize(item_event_counts(_events(spark, tables_dir), event_type, count_col), name)
    write_report(out, format_line(f"%d. %s: %d {verb}", "rank", "item", count_col), name, ["segment"], ["rank"])
    return out


def run_most_purchased_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_item_counts(spark, tables_dir, "most_purchased_items", "purchase", "n_purchases", "purchases")


def run_most_used_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_item_counts(spark, tables_dir, "most_used_items", "item", "n_uses", "uses")


# --------------------------------------------------------------------------
# Early-game gains


def early_gain_totals(events: DataFrame, horizon: float = EARLY_GAME_SECONDS) -> DataFrame:
    """Per (segment, resource, target): total gold or XP gained up to ``horizon`` s.

    Losses subtract; events without an amount are skipped; times before the
    horn count.
    """
    rows = events_of(
        events,
        ["type", "target", "change", "xp"],
        where=F.col("type").isin("gold", "XP") & (F.col("time") <= F.lit(horizon)),
    )
    amount = F.when(F.col("type") == "gold", F.col("change")).otherwise(F.col("xp"))
    rows = rows.select("segment", F.col("type").alias("resource"), "target", amount.alias("amount"))
    rows = rows.where(F.col("amount").isNotNull())
    return rows.groupBy("segment", "resource", "target").agg(
        F.sum(F.col("amount").cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("n_events"),
    )


EARLY_GAIN_TOTALS_SQL = f"""
WITH {DEDUP_EVENTS_SQL},
  a AS (SELECT segment, type AS resource, target, CASE WHEN type = 'gold' THEN change ELSE xp END AS amount
        FROM ev WHERE type IN ('gold', 'XP') AND time <= 900)
SELECT segment, resource, target, sum(amount)::BIGINT AS total, count(*) AS n_events
FROM a WHERE amount IS NOT NULL GROUP BY ALL
"""


def run_early_gain_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return early_gain_totals(_events(spark, tables_dir))


def hero_appearances(replays: DataFrame) -> DataFrame:
    """Per segment and hero name: roster entries over stored replays."""
    rows = replay_rows(replays, {"names": F.col("info.player_info.hero_name")})
    names = rows.select("segment", F.explode("names").alias("hero_name")).where(
        F.col("hero_name").isNotNull()
    )
    return names.groupBy("segment", "hero_name").agg(F.count(F.lit(1)).alias("n_appearances"))


HERO_APPEARANCES_SQL = f"""
WITH {DEDUP_REPLAYS_SQL},
  x AS (SELECT segment, unnest(info.player_info) AS p FROM rp)
SELECT segment, p.hero_name AS hero_name, count(*) AS n_appearances FROM x
WHERE p.hero_name IS NOT NULL GROUP BY ALL
"""


def run_hero_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hero_appearances(_replays(spark, tables_dir))


def early_gain_leader(totals: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per segment and resource, the hero with the highest early gain per appearance."""
    joined = totals.join(
        appearances.withColumnRenamed("hero_name", "target"), ["segment", "target"]
    ).select(
        "segment", "resource", F.col("target").alias("hero_name"), "total",
        F.col("n_appearances").alias("appearances"),
        (F.col("total") / F.col("n_appearances")).alias("avg_gain"),
    )
    positive = joined.where(F.col("avg_gain") > 0)
    return arg_max(positive, ["segment", "resource"], [F.desc("avg_gain"), F.asc("hero_name")])


EARLY_GAIN_LEADER_SQL = f"""
WITH t AS ({EARLY_GAIN_TOTALS_SQL}), a AS ({HERO_APPEARANCES_SQL}),
  j AS (SELECT t.segment, t.resource, a.hero_name, t.total, a.n_appearances AS appearances,
               t.total / a.n_appearances AS avg_gain
        FROM t JOIN a ON a.segment = t.segment AND a.hero_name = t.target)
SELECT * FROM j WHERE avg_gain > 0
QUALIFY row_number() OVER (PARTITION BY segment, resource ORDER BY avg_gain DESC, hero_name) = 1
"""


def run_early_gain_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = materialize(
        early_gain_leader(
            early_gain_totals(_events(spark, tables_dir)), hero_appearances(_replays(spark, tables_dir))
        ),
        "early_gain_leader",
    )
    line = format_line(
        "%s: %s gains %.2f per appearance (%d over %d appearances)",
        "resource", "hero_name", "avg_gain", "total", "appearances",
    )
    write_report(out, line, "early_gain_leader", ["segment"], ["resource"])
    return out


# --------------------------------------------------------------------------
# Vision and item use per replay


def replays_per_segment(events: DataFrame) -> DataFrame:
    """Per segment: distinct replays with any event (a distinct count, no collapse needed)."""
    return events.select("segment", "match_id").groupBy("segment").agg(
        F.count_distinct("match_id").alias("n_replays")
    )


def ward_usage(events: DataFrame) -> DataFrame:
    """Per segment: ward uses per replay."""
    wards = events_of(
        events, [], where=(F.col("type") == "item") & F.col("item").startswith(WARD_PREFIX)
    ).groupBy("segment").agg(F.count(F.lit(1)).alias("n_ward_uses"))
    out = replays_per_segment(events).join(wards, "segment", "left")
    out = out.withColumn("n_ward_uses", F.coalesce(F.col("n_ward_uses"), F.lit(0)).cast("bigint"))
    return out.withColumn("avg_per_replay", F.col("n_ward_uses") / F.col("n_replays"))


WARD_USAGE_SQL = f"""
WITH {DEDUP_EVENTS_SQL}
SELECT segment, count(DISTINCT match_id) AS n_replays,
       count(*) FILTER (WHERE type = 'item' AND starts_with(item, 'item_ward_')) AS n_ward_uses,
       count(*) FILTER (WHERE type = 'item' AND starts_with(item, 'item_ward_')) / count(DISTINCT match_id) AS avg_per_replay
FROM ev GROUP BY segment
"""


def run_ward_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ward_usage(_events(spark, tables_dir))


def segment_item_use_gaps(events: DataFrame) -> DataFrame:
    """Per item: uses per replay in each segment and the largest gap between them."""
    sizes = replays_per_segment(events)
    uses = events_of(events, ["item"], where=(F.col("type") == "item") & F.col("item").isNotNull())
    counts = uses.groupBy("segment", "item").agg(F.count(F.lit(1)).alias("n"))
    rated = counts.join(F.broadcast(sizes), "segment").withColumn(
        "rate", F.col("n") / F.col("n_replays")
    )
    wide = rated.groupBy("item").pivot("segment", SEGMENTS).agg(F.first("rate"))
    out = wide.select("item", *[F.coalesce(F.col(s), F.lit(0.0)).alias(f"rate_{s}") for s in SEGMENTS])
    cols = [F.col(f"rate_{s}") for s in SEGMENTS]
    return out.withColumn("gap", F.greatest(*cols) - F.least(*cols))


SEGMENT_ITEM_USE_GAPS_SQL = f"""
WITH {DEDUP_EVENTS_SQL},
  n AS (SELECT count(DISTINCT match_id) FILTER (WHERE segment = 'professional') AS n_pro,
               count(DISTINCT match_id) FILTER (WHERE segment = 'ranked') AS n_rk,
               count(DISTINCT match_id) FILTER (WHERE segment = 'public') AS n_pub FROM ev),
  c AS (SELECT item, count(*) FILTER (WHERE segment = 'professional') AS c_pro,
               count(*) FILTER (WHERE segment = 'ranked') AS c_rk,
               count(*) FILTER (WHERE segment = 'public') AS c_pub
        FROM ev WHERE type = 'item' AND item IS NOT NULL GROUP BY item),
  r AS (SELECT item, CASE WHEN n_pro > 0 THEN c_pro / n_pro ELSE 0.0 END AS rate_professional,
               CASE WHEN n_rk > 0 THEN c_rk / n_rk ELSE 0.0 END AS rate_ranked,
               CASE WHEN n_pub > 0 THEN c_pub / n_pub ELSE 0.0 END AS rate_public FROM c, n)
SELECT *, greatest(rate_professional, rate_ranked, rate_public)
          - least(rate_professional, rate_ranked, rate_public) AS gap FROM r
"""


def run_segment_item_use_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_item_use_gaps(_events(spark, tables_dir))


# --------------------------------------------------------------------------
# Deaths and rosters


def hero_deaths(events: DataFrame) -> DataFrame:
    """Every hero death (illusions included), flagged when the target is an illusion."""
    rows = events_of(
        events,
        ["time", "killer", "target"],
        where=(F.col("type") == "death") & is_hero_unit(F.col("target")),
    )
    return rows.withColumn("is_illusion", F.col("target").endswith(ILLUSION_SUFFIX))


HERO_DEATHS_SQL = f"""
WITH {DEDUP_EVENTS_SQL}
SELECT segment, match_id, event_idx, time, killer, target, ends_with(target, ' (illusion)') AS is_illusion
FROM ev WHERE type = 'death' AND starts_with(target, 'npc_dota_hero')
"""


def run_hero_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hero_deaths(_events(spark, tables_dir))


def replay_roster(replays: DataFrame) -> DataFrame:
    """One row per roster entry of each stored replay header."""
    rows = replay_rows(replays, {"player_info": F.col("info.player_info")})
    return roster_entries(rows.select("segment", "match_id", F.struct("player_info").alias("info")))


REPLAY_ROSTER_SQL = f"""
WITH {DEDUP_REPLAYS_SQL},
  x AS (SELECT segment, match_id, generate_subscripts(info.player_info, 1) - 1 AS pos,
               unnest(info.player_info) AS p FROM rp)
SELECT segment, match_id, pos::INT AS pos, p.steamid, p.hero_name, p.game_team, p.is_fake_client, p.player_name FROM x
"""


def run_replay_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_roster(_replays(spark, tables_dir))


# --------------------------------------------------------------------------
# Buybacks


def buyback_gain(events: DataFrame, replays: DataFrame, window: float = 60.0) -> DataFrame:
    """Per buyback: gold and XP its hero gains in the ``window`` seconds after it.

    The buyback's slot indexes the replay's roster. Buybacks and gains go
    through one window per hero and replay, so the events are read and
    ordered once.
    """
    if window <= 0:
        raise ValueError("window must be positive")
    kind = F.col("type")
    rows = events_of(
        events, ["type", "time", "slot", "target", "change", "xp"],
        where=kind.isin("gold", "XP") | ((kind == "buyback") & F.col("slot").isNotNull()),
    )
    names = replay_rows(replays, {"names": F.col("info.player_info.hero_name")})
    bought_by = F.when(F.col("slot") >= 0, F.try_element_at("names", F.col("slot") + 1))
    rows = rows.join(names, REPLAY_KEY, "left").select(
        *REPLAY_KEY, "event_idx", "time", "type",
        F.when(kind == "buyback", bought_by).otherwise(F.col("target")).alias("hero_name"),
        F.when(kind == "gold", F.col("change").cast("bigint")).alias("gold"),
        F.when(kind == "XP", F.col("xp").cast("bigint")).alias("xp"),
    )

    def gained(amount: str) -> Column:
        """What comes up to ``window`` seconds later, without what comes at the same time."""
        order = "PARTITION BY segment, match_id, hero_name ORDER BY time RANGE BETWEEN CURRENT ROW AND"
        until, now = (F.expr(f"coalesce(sum({amount}) OVER ({order} {end}), 0)") for end in (f"{float(window)}D FOLLOWING", "CURRENT ROW"))
        return F.when(F.col("hero_name").isNotNull(), until - now).cast("bigint").alias(f"{amount}_gain")

    found = rows.select(*REPLAY_KEY, "event_idx", "time", "type", "hero_name", gained("gold"), gained("xp"))
    return found.where("type = 'buyback'").drop("type")


BUYBACK_GAIN_SQL = f"""
WITH {DEDUP_EVENTS_SQL}, {DEDUP_REPLAYS_SQL},
  bb AS (SELECT ev.segment, ev.match_id, ev.event_idx, ev.time,
                CASE WHEN ev.slot >= 0 THEN (list_transform(rp.info.player_info, lambda p: p.hero_name))[ev.slot + 1] END AS hero_name
         FROM ev LEFT JOIN rp ON rp.segment = ev.segment AND rp.match_id = ev.match_id
         WHERE ev.type = 'buyback' AND ev.slot IS NOT NULL)
SELECT bb.segment, bb.match_id, bb.event_idx, bb.time, bb.hero_name,
       CASE WHEN bb.hero_name IS NOT NULL THEN coalesce(sum(CASE WHEN g.type = 'gold' THEN g.change END), 0) END::BIGINT AS gold_gain,
       CASE WHEN bb.hero_name IS NOT NULL THEN coalesce(sum(CASE WHEN g.type = 'XP' THEN g.xp END), 0) END::BIGINT AS xp_gain
FROM bb LEFT JOIN ev g ON g.segment = bb.segment AND g.match_id = bb.match_id AND g.target = bb.hero_name
  AND g.type IN ('gold', 'XP') AND g.time > bb.time AND g.time <= bb.time + 60
GROUP BY bb.segment, bb.match_id, bb.event_idx, bb.time, bb.hero_name
"""


def run_buyback_gain(spark: SparkSession, tables_dir: str, event_store: str | None = None) -> DataFrame:
    return buyback_gain(replay_events(spark, tables_dir, event_store), _replays(spark, tables_dir))


# --------------------------------------------------------------------------
# Gold curves


def match_gold_curve(events: DataFrame, replays: DataFrame) -> DataFrame:
    """Per replay and minute: each side's cumulative hero gold and the Radiant lead.

    Minutes run from the replay's first to last counted minute; a minute
    without gold repeats the totals of the one before. Everything after the
    events are read happens within a replay.
    """
    def heroes(team: int) -> Column:
        return F.filter("info.player_info", lambda p: (p["game_team"] == team) & p["hero_name"].isNotNull())["hero_name"]

    sides = replay_rows(replays, {"radiant": heroes(2), "dire": heroes(3)})
    gold = events_of(
        events, ["time", "target", "change"],
        where=(F.col("type") == "gold") & F.col("change").isNotNull(),
    )
    on = {side: F.coalesce(F.array_contains(side, F.col("target")), F.lit(False)) for side in ("radiant", "dire")}
    per_minute = gold.join(sides, REPLAY_KEY).where(on["radiant"] | on["dire"]).groupBy(
        *REPLAY_KEY, F.floor(F.col("time") / 60).cast("int").alias("minute")
    ).agg(*[F.coalesce(F.sum(F.when(own, F.col("change").cast("bigint"))), F.lit(0)).alias(side) for side, own in on.items()])
    order = Window.partitionBy(*REPLAY_KEY).orderBy("minute")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    last = F.coalesce(F.lead("minute").over(order) - 1, F.col("minute"))
    totals = per_minute.select(
        *REPLAY_KEY, F.sequence("minute", last).alias("minutes"),
        *[F.sum(side).over(so_far).cast("bigint").alias(f"{side}_gold") for side in on],
    )
    curve = totals.select(*REPLAY_KEY, F.explode("minutes").alias("minute"), "radiant_gold", "dire_gold")
    return curve.withColumn("lead", F.col("radiant_gold") - F.col("dire_gold"))


MATCH_GOLD_CURVE_SQL = f"""
WITH {DEDUP_EVENTS_SQL}, {DEDUP_REPLAYS_SQL},
  sides AS (SELECT DISTINCT segment, match_id, p.hero_name AS target, p.game_team
            FROM (SELECT segment, match_id, unnest(info.player_info) AS p FROM rp)
            WHERE p.game_team IN (2, 3) AND p.hero_name IS NOT NULL),
  c AS (SELECT ev.segment, ev.match_id, floor(ev.time / 60)::INT AS minute,
               CASE WHEN s.game_team = 2 THEN ev.change END AS r, CASE WHEN s.game_team = 3 THEN ev.change END AS d
        FROM ev JOIN sides s ON s.segment = ev.segment AND s.match_id = ev.match_id AND s.target = ev.target
        WHERE ev.type = 'gold' AND ev.change IS NOT NULL),
  pm AS (SELECT segment, match_id, minute, coalesce(sum(r), 0) AS r, coalesce(sum(d), 0) AS d FROM c GROUP BY ALL),
  sp AS (SELECT segment, match_id, min(minute) AS lo, max(minute) AS hi FROM pm GROUP BY ALL),
  g AS (SELECT segment, match_id, unnest(range(lo, hi + 1)) AS minute FROM sp),
  f AS (SELECT g.segment, g.match_id, g.minute::INT AS minute, coalesce(pm.r, 0) AS r, coalesce(pm.d, 0) AS d
        FROM g LEFT JOIN pm USING (segment, match_id, minute))
SELECT segment, match_id, minute,
       sum(r) OVER w::BIGINT AS radiant_gold, sum(d) OVER w::BIGINT AS dire_gold,
       (sum(r) OVER w - sum(d) OVER w)::BIGINT AS lead
FROM f WINDOW w AS (PARTITION BY segment, match_id ORDER BY minute ROWS UNBOUNDED PRECEDING)
"""


def run_match_gold_curve(spark: SparkSession, tables_dir: str, event_store: str | None = None) -> DataFrame:
    return match_gold_curve(replay_events(spark, tables_dir, event_store), _replays(spark, tables_dir))


def gold_lead_loss_heroes(curve: DataFrame, replays: DataFrame, min_lead: int = 5000) -> DataFrame:
    """Per segment, heroes most often on a side that lost after leading by ``min_lead`` gold."""
    if min_lead <= 0:
        raise ValueError("min_lead must be positive")
    peaks = curve.groupBy("segment", "match_id").agg(
        F.max("lead").alias("max_radiant_lead"), F.max(-F.col("lead")).alias("max_dire_lead")
    )
    info = replay_rows(
        replays,
        {"game_winner": F.col("info.game_winner"), "player_info": F.col("info.player_info")},
    )
    loser_team = F.when(F.col("game_winner") == 2, F.lit(3)).when(F.col("game_winner") == 3, F.lit(2))
    loser_lead = F.when(loser_team == 2, F.col("max_radiant_lead")).when(
        loser_team == 3, F.col("max_dire_lead")
    )
    counted = info.join(peaks, ["segment", "match_id"]).where(loser_lead >= F.lit(min_lead))
    names = counted.select(
        "segment", "match_id",
        F.array_distinct(
            F.transform(
                F.filter("player_info", lambda p: (p["game_team"] == loser_team) & p["hero_name"].isNotNull()),
                lambda p: p["hero_name"],
            )
        ).alias("names"),
    )
    games = names.select("segment", F.explode("names").alias("hero_name"))
    counts = games.groupBy("segment", "hero_name").agg(F.count(F.lit(1)).alias("n_games"))
    ranked = top_k(counts, ["segment"], [F.desc("n_games"), F.asc("hero_name")], None)
    return ranked.select("segment", F.col("rank").cast("int").alias("rank"), "hero_name", "n_games")


GOLD_LEAD_LOSS_HEROES_SQL = f"""
WITH curve AS ({MATCH_GOLD_CURVE_SQL}), {DEDUP_REPLAYS_SQL},
  pk AS (SELECT segment, match_id, max(lead) AS mr, max(-lead) AS md FROM curve GROUP BY ALL),
  lo AS (SELECT rp.segment, rp.match_id, CASE WHEN rp.info.game_winner = 2 THEN 3 WHEN rp.info.game_winner = 3 THEN 2 END AS lt,
                rp.info.player_info AS pi, pk.mr, pk.md
         FROM rp JOIN pk ON pk.segment = rp.segment AND pk.match_id = rp.match_id),
  ct AS (SELECT * FROM lo WHERE (lt = 2 AND mr >= 5000) OR (lt = 3 AND md >= 5000)),
  h AS (SELECT DISTINCT segment, match_id, p.hero_name AS hero_name
        FROM (SELECT segment, match_id, lt, unnest(pi) AS p FROM ct)
        WHERE p.game_team = lt AND p.hero_name IS NOT NULL),
  c AS (SELECT segment, hero_name, count(*) AS n_games FROM h GROUP BY ALL)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY n_games DESC, hero_name))::INT AS rank, hero_name, n_games FROM c
"""


def run_gold_lead_loss_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    replays = _replays(spark, tables_dir)
    return gold_lead_loss_heroes(match_gold_curve(replay_events(spark, tables_dir), replays), replays)


# --------------------------------------------------------------------------
# Heavy hitters


def approx_top_targets(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Per segment, every target with at least ``support`` of the segment's events.

    Counts are exact: a grouped count combines map-side, so each task sends
    one partial count per distinct target, and the per-segment total joins
    back on the segment. Exact counts meet any approximation bound.
    """
    rows = events_of(events, ["target"], where=F.col("target").isNotNull())
    counts = rows.groupBy("segment", "target").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("segment").agg(F.sum("est_count").alias("n_events"))
    joined = counts.join(F.broadcast(totals), "segment")
    return joined.where(F.col("est_count") >= F.col("n_events") * F.lit(support)).select(
        "segment", "target", "est_count", F.col("n_events").cast("bigint").alias("n_events")
    )


APPROX_TOP_TARGETS_SQL = f"""
WITH {DEDUP_EVENTS_SQL},
  c AS (SELECT segment, target, count(*) AS est_count FROM ev WHERE target IS NOT NULL GROUP BY ALL),
  n AS (SELECT segment, sum(est_count)::BIGINT AS n_events FROM c GROUP BY segment)
SELECT c.segment, target, est_count, n_events FROM c JOIN n USING (segment) WHERE est_count >= 0.01 * n_events
"""


def run_approx_top_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_targets(_events(spark, tables_dir))
