"""The match table rewritten with one row per match."""

from __future__ import annotations

import datetime as dt

from matchlens.plans import records
from matchlens.sources.sinks import read_published
from tests.sql_check import assert_matches_sql
from tests.test_jobs import STAMP, _match, _matches, _player


def test_the_earliest_copy_is_kept_whole(spark, tmp_path):
    later = STAMP + dt.timedelta(hours=1)
    rows = [
        _match(1, [_player(1)], later, duration=1), _match(1, [_player(2)], STAMP, duration=2), _match(1, [_player(3)], later, duration=3),
        _match(2, [_player(4)], later), _match(3, None, STAMP), _match(3, None, STAMP),
    ]
    _matches(spark, rows).write.parquet(str(tmp_path / "match_results.parquet"))
    target = str(tmp_path / "compacted")
    summary = records.run_compact_match_results(spark, str(tmp_path), target)
    assert sorted((r.match_id, r.n_copies) for r in summary.collect()) == [(1, 3), (2, 1), (3, 2)]
    kept = read_published(spark, target).orderBy("match_id")
    want = _matches(spark, [rows[1], rows[3], rows[4]])
    assert kept.select(want.columns).collect() == want.collect()


def test_matches_stored_once_are_not_shuffled(spark):
    matches = _matches(spark, [_match(1, [_player(1)])])
    counts = spark.createDataFrame([(1, 1)], "match_id LONG, n_copies LONG").limit(1)
    plan = records.compact_matches(matches, counts)._jdf.queryExecution().optimizedPlan().toString()
    once = plan.split("LeftAnti", 1)[1].split("Aggregate", 1)[0]
    assert "Repartition" not in once and plan.count("Aggregate") == 1


def test_equals_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(records.run_compact_match_results(spark, tables), records.COMPACT_MATCH_RESULTS_SQL, tables)
