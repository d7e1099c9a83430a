"""Feed gaps, daily replay choices, saved files and the replay store, on made-up rows and across repeated runs."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from matchlens.plans import feed_upkeep, replay_store
from matchlens.sources.sinks import read_appended
from tests.sql_check import assert_matches_sql
from tests.test_jobs import _match, _matches, _player

NOON = dt.datetime(2026, 5, 1, 12)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_uncovered_ranges_equal_a_walk_over_all_numbers(spark, width):
    rng = random.Random(width)
    for _ in range(4):
        rows = [(a, a + rng.randrange(15), rng.random() < 0.7) for a in (rng.randrange(300) for _ in range(rng.randrange(1, 25)))]
        rows += rng.sample(rows, len(rows) // 3)
        covered = {n for first, last, covers in rows if covers for n in range(first, last + 1)}
        free = [n for n in range(min(r[0] for r in rows), max(r[1] for r in rows) + 1) if n not in covered]
        want = [(n, next(m for m in range(n, 10_000) if m + 1 not in free)) for n in free if n - 1 not in free]
        got = feed_upkeep.uncovered_ranges(spark.createDataFrame(rows, "first LONG, last LONG, covers BOOLEAN"), width)
        assert sorted(map(tuple, got.collect())) == want


def test_credits_carry_over_however_often_the_run_stops(spark, tmp_path):
    rng = random.Random(3)
    valid = [_player(1)] * 10
    rows = []
    for i in range(1, 200):
        stored = NOON + dt.timedelta(days=rng.randrange(9))
        entry = {"name": "t", "code": "t", "version": "1", "start": stored, "end": stored, "elapsed_ms": 0}
        rows.append({**_match(i, valid, leagueid=int(rng.random() < 0.2), lobby_type=rng.choice([0, 7, 7, 1])), "provenance": [entry]})
    path = str(tmp_path / "match_results.parquet")
    _matches(spark, rows).write.parquet(path)
    whole = feed_upkeep.run_daily_replay_sampling(spark, str(tmp_path), str(tmp_path / "whole")).orderBy("day").collect()
    for days in (1, 4, 4, 30):
        parts = feed_upkeep.run_daily_replay_sampling(spark, str(tmp_path), str(tmp_path / "parts"), NOON.date() + dt.timedelta(days))
    assert parts.orderBy("day").collect() == whole

    public = ranked = 0
    chosen = []
    for row in sorted(rows, key=lambda r: (r["provenance"][0]["start"], r["match_seq_num"], r["match_id"])):
        pro, day = bool(row["leagueid"]), row["provenance"][0]["start"].date()
        public, ranked = public + pro, ranked + pro
        chosen += [(day, row["match_id"], "professional")] * pro
        if row["lobby_type"] == 0 and public:
            public, chosen = public - 1, [*chosen, (day, row["match_id"], "public")]
        if row["lobby_type"] == 7 and ranked:
            ranked, chosen = ranked - 1, [*chosen, (day, row["match_id"], "ranked")]
    assert (whole[-1].public_credit, whole[-1].ranked_credit) == (public, ranked)
    for store in ("whole", "parts"):
        lists = read_appended(spark, str(tmp_path / store / "downloads"))
        assert sorted((r.day, r.match_id, r.segment) for r in lists.collect()) == sorted(chosen)


@pytest.mark.parametrize("name", ["feed_gaps", "daily_replay_sampling"])
def test_equals_sql(spark, sf001, odd, name):
    for tables in (sf001, odd):
        assert_matches_sql(getattr(feed_upkeep, f"run_{name}")(spark, tables), getattr(feed_upkeep, f"{name.upper()}_SQL"), tables)


def test_a_second_run_adds_nothing_to_the_replay_store(spark, sf0001, sf001, tmp_path):
    assert_matches_sql(replay_store.run_update_replay_store(spark, sf001), replay_store.UPDATE_REPLAY_STORE_SQL, sf001)
    store = str(tmp_path / "store")
    first = {r.segment: r for r in replay_store.run_update_replay_store(spark, sf0001, store).collect()}
    second = {r.segment: r for r in replay_store.run_update_replay_store(spark, sf0001, store).collect()}
    assert sum(r.n_added for r in first.values()) > 0 == sum(r.n_added for r in second.values())
    assert {s: r[:2] + r[3:] for s, r in ((k, tuple(v)) for k, v in first.items())} == {s: tuple(r)[:2] + tuple(r)[3:] for s, r in second.items()}
