"""Totals over all matches, kept up to date as folders of stored matches arrive.

A store remembers, for every match, the few facts that the totals need, taken
from the copy that counts (the earliest stored one). Adding matches compares
them with what is remembered about matches of the same ranges of ids, and
commits one folder of changes: what counts now and what counted before. The
totals then add the one and take off the other. So a copy that arrives late
but was stored earlier corrects them, a folder that is added twice changes
nothing, and no match that was stored before is read again.

All totals are sums of whole numbers, hence exact in any order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.columns import segments_of_match
from matchlens.operators.dedupe import stored_order
from matchlens.operators.lookups import with_hero_names
from matchlens.operators.ranking import top_k
from matchlens.operators.unnest import player_fields
from matchlens.plans.leaderboards import HERO_PICK_COUNTS_SQL
from matchlens.plans.models import FIRST_BLOOD_FIT_SQL
from matchlens.session import run_id, workspace
from matchlens.sources.tables import read_table
from matchlens.streaming.sink import committed_attempts

#: Remembered matches are filed by ranges of so many ids.
WIDTH = 100_000_000
FACTS = "STRUCT<segments: ARRAY<STRING>, heroes: ARRAY<INT>, first_blood: INT, duration: INT>"
CHANGES = f"match_id LONG, stored STRUCT<start: TIMESTAMP, end: TIMESTAMP>, now {FACTS}, was {FACTS}, ids LONG"


def match_facts(matches: DataFrame) -> DataFrame:
    """``(match_id, stored, facts)`` of every stored copy; heroes only of full human matches."""
    rows = matches.select(
        "match_id", "human_players", "first_blood_time", "duration", *player_fields(["hero_id"]),
        segments_of_match().alias("segments"), stored_order().alias("stored"),
    )
    both = F.col("first_blood_time").isNotNull() & F.col("duration").isNotNull()
    heroes = F.when(F.col("human_players") == 10, F.filter("_players_hero_id", lambda h: h.isNotNull()))
    facts = F.struct(
        F.col("segments"), heroes.alias("heroes"),
        F.when(both, F.col("first_blood_time")).alias("first_blood"), F.when(both, F.col("duration")).alias("duration"),
    )
    return rows.select("match_id", "stored", facts.cast(FACTS).alias("facts"))


def _number(path: str) -> int:
    return int(path.rsplit("batch_id=", 1)[1].split("/")[0])


def _write(rows: DataFrame, folder: str, number: int, *partitions: str) -> str:
    path = f"{folder}/batch_id={number:012d}/attempt={run_id()}"
    rows.write.mode("errorifexists").partitionBy(*partitions).parquet(path)
    return path


def _changes(spark: SparkSession, store: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], CHANGES)
    rows = spark.read.schema(CHANGES).option("basePath", f"{store}/changes").parquet(*paths)
    return rows.select("match_id", "stored", "now", "was", "ids")


def add_matches(matches: DataFrame, store: str, width: int = WIDTH) -> None:
    """Remember ``matches``, and commit what they change. One run at a time may add to a store."""
    spark = matches.sparkSession
    filed = F.coalesce(F.floor(F.col("match_id") / width), F.lit(-1))
    touched = [row.ids for row in matches.select(filed.alias("ids")).distinct().collect()]
    before = committed_attempts(spark, f"{store}/changes")
    known = _changes(spark, store, before).where(F.col("ids").isin(touched)).select("match_id", "stored", F.col("now").alias("facts"))
    copies = known.withColumn("new", F.lit(False)).unionByName(match_facts(matches).withColumn("new", F.lit(True)))
    # A copy stored at the same time as the remembered one is the same copy.
    best = copies.groupBy("match_id").agg(
        F.min_by(F.struct("stored", "facts", "new"), F.struct("stored", "new")).alias("best"),
        F.min_by(F.when(~F.col("new"), F.col("facts")), F.when(~F.col("new"), F.col("stored"))).alias("was"),
    )
    changed = best.where("best.new").select("match_id", "best.stored", F.col("best.facts").alias("now"), "was", filed.alias("ids"))
    _write(changed, f"{store}/changes", _number(before[-1]) + 1 if before else 0, "ids")


def _signed(changes: DataFrame) -> DataFrame:
    """Facts that count now with sign 1, and those that no longer count with sign -1."""
    rows = F.array(F.struct(F.col("now").alias("facts"), F.lit(1).alias("sign")), F.struct(F.col("was").alias("facts"), F.lit(-1).alias("sign")))
    return changes.select(F.inline(rows)).where("facts IS NOT NULL").select("facts.*", "sign")


def _pick_changes(changes: DataFrame) -> DataFrame:
    picks = _signed(changes).select("sign", "heroes", F.explode("segments").alias("segment"))
    return picks.select("segment", F.explode("heroes").alias("hero_id"), F.col("sign").cast("long").alias("n_picks"))


def _pick_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("segment", "hero_id").agg(F.sum("n_picks").alias("n_picks")).where("n_picks <> 0")


SUMS = ("n", "x", "y", "xx", "xy", "yy")


def _fit_changes(changes: DataFrame) -> DataFrame:
    rows = _signed(changes).where("duration IS NOT NULL")
    x, y = (F.col(c).cast("decimal(10,0)") for c in ("first_blood", "duration"))
    values = dict(zip(SUMS, (F.lit(1), x, y, x * x, x * y, y * y)))
    return rows.select(*[(F.col("sign") * v).cast("decimal(38,0)").alias(name) for name, v in values.items()])


def _fit_totals(rows: DataFrame) -> DataFrame:
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)").alias(c) for c in SUMS])


def _totals(
    spark: SparkSession, store: str, name: str, changes_of: Callable[[DataFrame], DataFrame], merged: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The stored totals ``name``, after merging the changes committed since they were written."""
    done, changes = committed_attempts(spark, f"{store}/{name}"), committed_attempts(spark, f"{store}/changes")
    new = [path for path in changes if not done or _number(path) > _number(done[-1])]
    if not new and done:
        return spark.read.parquet(done[-1])
    rows = changes_of(_changes(spark, store, new))
    rows = rows.unionByName(spark.read.parquet(done[-1])) if done else rows
    return spark.read.parquet(_write(merged(rows), f"{store}/{name}", _number(new[-1]))) if new else merged(rows)


def pick_counts(spark: SparkSession, store: str, heroes: DataFrame) -> DataFrame:
    """Per segment, all heroes ranked by how often they were played in full human matches."""
    counts = _totals(spark, store, "picks", _pick_changes, _pick_totals)
    ranked = top_k(counts, ["segment"], [F.desc("n_picks"), F.asc("hero_id")], None)
    return with_hero_names(ranked, heroes).select("segment", F.col("rank").cast("int").alias("rank"), "hero_id", "hero_name", "n_picks")


def first_blood_line(spark: SparkSession, store: str) -> DataFrame:
    """Least-squares line of match duration on first blood time, and its error, from six stored sums.

    Slope, intercept and error are null while all first bloods fell at one time.
    """
    n, x, y, xx, xy, yy = map(int, _totals(spark, store, "first_blood", _fit_changes, _fit_totals).first())
    spread, slope, intercept, rmse = n * xx - x * x, None, None, None
    if spread:
        exact = Fraction(n * xy - x * y, spread)
        slope, intercept = float(exact), float((y - exact * x) / n)
        rmse = sqrt((n * yy - y * y - exact * (n * xy - x * y)) / n**2)
    return spark.createDataFrame([(n, slope, intercept, rmse)], "n_rows LONG, slope DOUBLE, intercept DOUBLE, rmse DOUBLE")


def run_update_hero_pick_counts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add the match table to ``store_dir`` (by default a new store) and return the hero pick counts."""
    store = store_dir or workspace(spark, "stores", "match_totals", run_id())
    add_matches(read_table(spark, tables_dir, "match_results"), store)
    return pick_counts(spark, store, read_table(spark, tables_dir, "heroes"))


def run_refit_first_blood(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add the match table to ``store_dir`` (by default a new store) and refit duration on first blood time."""
    store = store_dir or workspace(spark, "stores", "match_totals", run_id())
    add_matches(read_table(spark, tables_dir, "match_results"), store)
    return first_blood_line(spark, store)


UPDATE_HERO_PICK_COUNTS_SQL = HERO_PICK_COUNTS_SQL
REFIT_FIRST_BLOOD_SQL = FIRST_BLOOD_FIT_SQL
