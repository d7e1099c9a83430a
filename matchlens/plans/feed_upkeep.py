"""Jobs that keep the feed complete: what was never fetched, and which replays each day adds.

Both go over the feed in its order with scans per bucket of sequence numbers.
The daily sample keeps what it decided in a table of days, whose last row
holds the credits that the next day starts with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.scan import greatest_before
from matchlens.plans.common import DEDUP_MATCHES_SQL
from matchlens.plans.feed import DEFAULT_SEQ_BUCKET, parsed_pages, replay_sample, sampling_candidates
from matchlens.session import run_id, workspace
from matchlens.sources.sinks import committed_versions, materialize, publish_table, read_appended
from matchlens.sources.tables import read_table

# --------------------------------------------------------------------------
# Gaps in the feed


def uncovered_ranges(ranges: DataFrame, width: int = DEFAULT_SEQ_BUCKET) -> DataFrame:
    """``(first_seq_num, last_seq_num)``: the longest ranges of numbers that no row with ``covers`` spans.

    ``ranges`` has ``first, last, covers``. All numbers from the smallest
    ``first`` to the greatest ``last`` count, of rows that cover nothing too.
    A range begins where the rows before it, in order of ``first``, end.
    """
    ends = ranges.agg(F.min("first").alias("low"), F.max("last").alias("high")).where("low IS NOT NULL")
    # Beside the feed's ends stand two ranges of one number, so that gaps there lie between ranges too.
    outside = F.array(*[F.struct(F.expr(x).alias("first"), F.expr(x).alias("last")) for x in ("low - 1", "high + 1")])
    covering = ranges.where("covers").select("first", "last").unionByName(ends.select(F.inline(outside)))
    reached = greatest_before(covering, "reached", F.col("last"), ["first", "last"], F.floor(F.col("first") / width))
    gaps = reached.where("first > reached + 1")
    return gaps.select((F.col("reached") + 1).alias("first_seq_num"), (F.col("first") - 1).alias("last_seq_num"))


def feed_gaps(parsed: DataFrame, matches: DataFrame, width: int = DEFAULT_SEQ_BUCKET) -> DataFrame:
    """Ranges of sequence numbers that no usable page covers, with the stored matches that lie in each.

    A page spans the numbers in its file name, ``<first>_to_<last>.json``;
    pages with other names are ignored.
    """
    def number(group: int) -> Column:
        return F.regexp_extract("file_name", r"^([0-9]+)_to_([0-9]+)\.json\z", group).try_cast("bigint")

    pages = parsed.select(number(1).alias("first"), number(2).alias("last"), F.col("reason").isNull().alias("covers"))
    gaps = materialize(uncovered_ranges(pages.where("first <= last").distinct(), width), "uncovered_ranges")
    # Each stored match belongs to the last gap that begins at or before it, unless that has ended.
    stored = matches.select("match_id", F.col("match_seq_num").alias("at")).distinct()
    marks = gaps.select(F.lit(None).cast("bigint").alias("match_id"), F.col("first_seq_num").alias("at"), F.struct("*").alias("gap"))
    points = marks.unionByName(stored.withColumn("gap", F.lit(None).cast(marks.schema["gap"].dataType)))
    placed = greatest_before(
        points.withColumn("is_match", F.col("match_id").isNotNull()), "own", F.col("gap"), ["at", "is_match"], F.floor(F.col("at") / width)
    )
    inside = placed.where("is_match AND at <= own.last_seq_num").select("own.*", "match_id").distinct()
    counts = inside.groupBy("first_seq_num", "last_seq_num").agg(F.count(F.lit(1)).alias("n_stored"))
    return gaps.join(counts, ["first_seq_num", "last_seq_num"], "left").fillna(0, ["n_stored"])


def run_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gaps; their ranges are published as the next fetch list."""
    gaps = materialize(feed_gaps(parsed_pages(spark, tables_dir), read_table(spark, tables_dir, "match_results")), "feed_gaps")
    publish_table(gaps.select("first_seq_num", "last_seq_num"), workspace(spark, "tables", "next_fetches"))
    return gaps


FEED_GAPS_SQL = """
WITH p AS (SELECT regexp_extract(file_name, '^([0-9]+)_to_([0-9]+)\\.json$', 1)::BIGINT AS first,
                  regexp_extract(file_name, '^([0-9]+)_to_([0-9]+)\\.json$', 2)::BIGINT AS last,
                  json_valid(body) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.result.matches') = 'ARRAY', false) AS covers
           FROM match_pages WHERE regexp_matches(file_name, '^[0-9]+_to_[0-9]+\\.json$')),
  r AS (SELECT DISTINCT first, last FROM p WHERE covers AND first <= last
        UNION ALL SELECT min(first) - 1, min(first) - 1 FROM p WHERE first <= last
        UNION ALL SELECT max(last) + 1, max(last) + 1 FROM p WHERE first <= last),
  o AS (SELECT first, max(last) OVER (ORDER BY first, last ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM r),
  g AS (SELECT reached + 1 AS first_seq_num, first - 1 AS last_seq_num FROM o WHERE first > reached + 1)
SELECT first_seq_num, last_seq_num,
       (SELECT count(DISTINCT match_id) FROM match_results m WHERE m.match_seq_num BETWEEN g.first_seq_num AND g.last_seq_num) AS n_stored
FROM g
"""


# --------------------------------------------------------------------------
# Replay choices day by day


def daily_choices(matches: DataFrame, credits: tuple[int, int] = (0, 0), after: dt.date | None = None) -> DataFrame:
    """Each match stored after day ``after``, with its ``day`` and the segments that it is taken for.

    Days follow each other, and within a day matches are in feed order.
    ``credits`` are the public and ranked ones that day ``after`` left.
    """
    stored_at = F.array_min("provenance.start")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(stored_at) / 86_400).cast("int"))
    candidates = sampling_candidates(matches.withColumn("day", day), ("day",)).where("day IS NOT NULL")
    if after is not None:
        candidates = candidates.where(F.col("day") > after)
    bucket = F.struct("day", F.floor(F.col("match_seq_num") / DEFAULT_SEQ_BUCKET))
    return replay_sample(candidates, ["day", "match_seq_num", "match_id"], bucket, credits)


def days_of(choices: DataFrame) -> DataFrame:
    """Per day: its matches, those taken for each segment, and the credits left after it."""
    last = F.struct("match_seq_num", "match_id")
    return choices.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_matches"),
        *[F.count_if(F.array_contains("segments", s)).alias(f"n_{s}") for s in ("professional", "public", "ranked")],
        *[F.max_by(credit, last).alias(credit) for credit in ("public_credit", "ranked_credit")],
    )


def run_daily_replay_sampling(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, until: dt.date | None = None
) -> DataFrame:
    """Choose replays for every day that was not sampled yet, up to ``until``, and return all sampled days.

    Days and download lists are kept in ``store_dir`` (by default a new one).
    The list is written before its days: a run that stops between the two is
    repeated as a whole, and lists of days that were never recorded don't count.
    """
    store = store_dir or workspace(spark, "stores", "daily_sampling", run_id())
    matches, done = read_table(spark, tables_dir, "match_results"), None
    if committed_versions(spark, f"{store}/days"):
        done = read_appended(spark, f"{store}/days").orderBy(F.desc("day")).first()
    credits, after = ((done.public_credit, done.ranked_credit), done.day) if done else ((0, 0), None)
    choices = daily_choices(matches, credits, after)
    if until is not None:
        choices = choices.where(F.col("day") <= until)
    choices = materialize(choices, "daily_choices")
    run = run_id()
    lists = choices.select(F.lit(run).alias("run"), "day", "match_id", F.explode("segments").alias("segment"))
    publish_table(lists, f"{store}/downloads", partition_by=["day"])
    publish_table(days_of(choices).withColumn("run", F.lit(run)), f"{store}/days")
    return read_appended(spark, f"{store}/days").drop("run")


DAILY_REPLAY_SAMPLING_SQL = f"""
WITH RECURSIVE {DEDUP_MATCHES_SQL.replace("SELECT * EXCLUDE (provenance)", "SELECT *, list_min(list_transform(provenance, lambda x: x.start))::DATE AS day")},
  f AS (SELECT match_id, match_seq_num, day, coalesce(leagueid <> 0, false) AS pro, coalesce(len(players), 0) = 10
          AND coalesce(list_bool_and(list_transform(players, lambda p: coalesce(p.leaver_status = 0, false))), false) AS valid,
          lobby_type FROM m WHERE day IS NOT NULL),
  g AS (SELECT day, pro, coalesce(valid AND lobby_type = 0, false) AS pub, coalesce(valid AND lobby_type = 7, false) AS rk,
               row_number() OVER (ORDER BY day, match_seq_num, match_id) AS n FROM f),
  c AS (SELECT 0::BIGINT AS n, NULL::DATE AS day, false AS pro, false AS pub, false AS rk, 0 AS pc, 0 AS rc
        UNION ALL
        SELECT g.n, g.day, g.pro, g.pub AND pc + g.pro::INT > 0, g.rk AND rc + g.pro::INT > 0,
               pc + g.pro::INT - (g.pub AND pc + g.pro::INT > 0)::INT, rc + g.pro::INT - (g.rk AND rc + g.pro::INT > 0)::INT
        FROM c JOIN g ON g.n = c.n + 1)
SELECT day, count(*) AS n_matches, count_if(pro) AS n_professional, count_if(pub) AS n_public, count_if(rk) AS n_ranked,
       arg_max(pc, n)::BIGINT AS public_credit, arg_max(rc, n)::BIGINT AS ranked_credit
FROM c WHERE n > 0 GROUP BY day
"""
