"""Totals that are kept up to date equal totals over all matches at once. The matches are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from matchlens.plans import leaderboards, match_totals, models
from tests.sql_check import assert_matches_sql
from tests.test_jobs import _match, _matches, _player

START = dt.datetime(2026, 5, 1)


def copy_of(rng, match_id):
    """A stored copy whose content may differ from other copies of the match."""
    at = START + dt.timedelta(minutes=rng.randrange(10**6))
    entry = {"name": "t", "code": "t", "version": "1", "start": at, "end": at, "elapsed_ms": 0}
    return {
        **_match(match_id, [_player(rng.choice([None, 0, 1, 2, 3])) for _ in range(10)], leagueid=rng.choice([None, 0, 5]), lobby_type=rng.choice([0, 7, 1])),
        "human_players": rng.choice([10, 10, 9]), "first_blood_time": rng.choice([None, 7, 90, 200]), "duration": rng.choice([None, 900, 2_000_000_000]),
        "provenance": [entry],
    }


def test_late_and_repeated_copies_correct_the_totals(spark, tmp_path):
    rng, store, seen = random.Random(4), str(tmp_path / "store"), []
    heroes = spark.createDataFrame([(1, "one"), (2, "two")], "hero_id INT, name STRING")
    batches = [[copy_of(rng, rng.randrange(40)) for _ in range(30)] for _ in range(3)]
    for batch in [*batches, batches[0], []]:
        match_totals.add_matches(_matches(spark, batch), store, width=7)
        seen += batch
        everything = _matches(spark, seen)
        want = leaderboards.hero_pick_counts(everything, heroes).collect()
        assert sorted(match_totals.pick_counts(spark, store, heroes).collect()) == sorted(want)
        rows = models.first_blood_rows(everything).collect()
        line = match_totals.first_blood_line(spark, store).first()
        assert line.n_rows == len(rows)
        error = sum((line.intercept + line.slope * r.first_blood_time - r.duration) ** 2 for r in rows) / len(rows)
        assert line.rmse == pytest.approx(error**0.5)
        # At the least-squares line the residuals are orthogonal to the inputs.
        rest = [r.duration - line.intercept - line.slope * r.first_blood_time for r in rows]
        assert abs(sum(rest)) < 1 and abs(sum(e * r.first_blood_time for e, r in zip(rest, rows))) < 100


def test_only_ranges_with_new_matches_are_read(spark, tmp_path):
    rng, store = random.Random(1), str(tmp_path / "store")
    match_totals.add_matches(_matches(spark, [copy_of(rng, i) for i in range(20)]), store, width=10)
    changes = match_totals._changes(spark, store, match_totals.committed_attempts(spark, f"{store}/changes"))
    assert len(changes.inputFiles()) >= 2
    plan = changes.where("ids IN (1)")._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*ids#", plan)


def test_no_matches(spark, tmp_path):
    heroes = spark.createDataFrame([], "hero_id INT, name STRING")
    match_totals.add_matches(_matches(spark, []), str(tmp_path))
    assert match_totals.pick_counts(spark, str(tmp_path), heroes).collect() == []
    assert tuple(match_totals.first_blood_line(spark, str(tmp_path)).first()) == (0, None, None, None)


def test_equals_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(match_totals.run_update_hero_pick_counts(spark, tables), match_totals.UPDATE_HERO_PICK_COUNTS_SQL, tables)
        assert_matches_sql(match_totals.run_refit_first_blood(spark, tables), match_totals.REFIT_FIRST_BLOOD_SQL, tables)
