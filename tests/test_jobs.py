"""Job-level cases on small made-up matches, and cross-checks against DuckDB."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from matchlens.plans import leaderboards, matchups, models, records, replay_stats, teams
from matchlens.sources.schemas import MATCH_RESULTS
from matchlens.sources.tables import read_table
from matchlens.streaming import live
from tests.sql_check import assert_matches_sql

STAMP = dt.datetime(2026, 5, 1)


def _player(hero, **kw):
    base = dict(account_id=1, player_slot=0, hero_id=hero, item_0=0, item_1=0, item_2=0, item_3=0,
                item_4=0, item_5=0, kills=1, deaths=1, assists=1, leaver_status=0, last_hits=1, denies=1,
                gold=100, gold_spent=100, gold_per_min=300, xp_per_min=300, hero_damage=1000,
                tower_damage=0, hero_healing=0, level=10)
    base.update(kw)
    return base


def _match(mid, players, stored=STAMP, **kw):
    row = dict(match_id=mid, match_seq_num=mid, start_time=1_770_000_000 + mid, duration=2400,
               first_blood_time=100, radiant_win=True, lobby_type=0, leagueid=0, game_mode=22,
               human_players=10, radiant_name=None, dire_name=None, radiant_score=10, dire_score=5,
               tower_status_radiant=0, tower_status_dire=0, barracks_status_radiant=63,
               barracks_status_dire=63, positive_votes=0, negative_votes=0, players=players,
               picks_bans=None, provenance=[dict(name="t", code="t", version="1", start=stored, end=stored, elapsed_ms=0)])
    row.update(kw)
    return row


def _matches(spark, rows):
    return spark.createDataFrame(rows, MATCH_RESULTS)


def test_leaver_rate_counts_null_as_staying(spark):
    statuses = [0, None, 2, 1] + [0] * 6
    players = [_player(7 if i < 4 else 20 + i, leaver_status=s) for i, s in enumerate(statuses)]
    df = leaderboards.hero_leaver_rate(_matches(spark, [_match(1, players)]), spark.createDataFrame([], "hero_id INT, name STRING"))
    row = df.where("segment = 'public'").first()
    assert (row.hero_id, row.n_entries, row.n_leavers, row.leaver_rate) == (7, 4, 2, 0.5)


def test_duration_whole_minutes(spark):
    rows = [_match(1, [_player(1)] * 10, duration=119), _match(2, [_player(1)] * 10, duration=120)]
    row = leaderboards.avg_match_duration(_matches(spark, rows)).first()
    assert (row.n_matches, row.total_s, row.avg_minutes) == (2, 239, 1)


def test_damage_ratio_of_sums_and_floor(spark):
    rows = [
        _match(1, [_player(5, hero_damage=100, gold=5, gold_spent=5)] + [_player(9, gold=0, gold_spent=1, hero_damage=100)] * 9),
        _match(2, [_player(5, hero_damage=100, gold=45, gold_spent=45)] * 10),
    ]
    out = leaderboards.hero_damage_per_gold(_matches(spark, rows), spark.createDataFrame([], "hero_id INT, name STRING"))
    got = {r.hero_id: r.damage_per_gold for r in out.collect()}
    assert got[5] == pytest.approx(1100 / 910)
    assert got[9] == pytest.approx(900 / 9)


def test_stat_leaders_rejects_unknown_stat(spark):
    with pytest.raises(ValueError):
        leaderboards.hero_stat_leaders(_matches(spark, []), spark.createDataFrame([], "hero_id INT, name STRING"), ["gold"])


def test_stat_mean_skips_nulls(spark):
    players = [_player(3, kills=4), _player(3, kills=None), _player(3, kills=8)] + [_player(50 + i, kills=0) for i in range(7)]
    out = leaderboards.hero_stat_leaders(_matches(spark, [_match(1, players)]), spark.createDataFrame([(3, "h")], "hero_id INT, name STRING"), ["kills"])
    top = out.where("rank = 1").first()
    assert (top.hero_id, top.avg_value, top.hero_name) == (3, 6.0, "h")


def test_copies_resolve_to_earliest_stored(spark):
    early = _match(1, [_player(4)] * 10, stored=dt.datetime(2026, 1, 1), human_players=10)
    # A later copy that disagrees (made up for the test): it must not be counted.
    late = _match(1, [_player(8)] * 10, stored=dt.datetime(2026, 2, 1), human_players=10)
    out = leaderboards.hero_pick_counts(_matches(spark, [late, early]), spark.createDataFrame([], "hero_id INT, name STRING"))
    assert [(r.hero_id, r.n_picks) for r in out.collect()] == [(4, 10)]


def test_gold_shares_example(spark):
    gpm = [400, 100, 200, 200, 100, 300, 300, 300, 300, 300]
    row = _match(1, [_player(i + 1, gold_per_min=g) for i, g in enumerate(gpm)])
    out = {r.side: r for r in models.team_gold_shares(_matches(spark, [row])).collect()}
    assert out["radiant"].shares == pytest.approx([0.1, 0.1, 0.2, 0.2, 0.4])
    assert (out["radiant"].label, out["dire"].label) == (1.0, 0.0)


def test_team_graph_edges_and_vertices(spark):
    rows = [
        _match(1, [], leagueid=9, radiant_name="A", dire_name="B", radiant_win=True),
        _match(2, [], leagueid=9, radiant_name="B", dire_name="A", radiant_win=False),
        _match(3, [], leagueid=9, radiant_name="C", dire_name=None),
        _match(4, [], leagueid=9, radiant_name=" a ", dire_name="A", radiant_win=None),
    ]
    m = _matches(spark, rows)
    edges = sorted((r.winner, r.loser) for r in teams.team_edges(m).collect())
    assert edges == [("A", " a "), ("A", "B"), ("A", "B")]
    verts = {r.team: r.n_matches for r in teams.team_vertices(m).collect()}
    assert verts == {"A": 3, "B": 2, " a ": 1}


def _credit_loop(rows):
    pub = rk = 0
    taken = []
    for mid, pro, valid, lobby in rows:
        if pro:
            taken.append((mid, "professional"))
            pub += 1
            rk += 1
        if valid and lobby == 0 and pub > 0:
            taken.append((mid, "public"))
            pub -= 1
        if valid and lobby == 7 and rk > 0:
            taken.append((mid, "ranked"))
            rk -= 1
    return sorted(taken)


def test_hero_counters_worked_case(spark):
    first = [_player(h) for h in (1, 2, 0, None, 3)] + [_player(h) for h in (4, 1, 5, 5, 6)]
    second = [_player(h) for h in (1, 7, 7, 7, 7)] + [_player(h) for h in (4, 8, 8, 8, 8)]
    rows = [_match(1, first), _match(2, second, radiant_win=False), _match(3, first[:9]), _match(4, second, radiant_win=None)]
    got = {(r.hero_id, r.opponent_id): (r.n_games, r.n_wins, r.advantage) for r in matchups.hero_counters(_matches(spark, rows)).collect()}
    # Hero 1 has three entries: won as Radiant and lost as Dire in match 1, lost in match 2.
    assert got[1, 4] == (2, 1, pytest.approx(1 / 2 - 1 / 3)) and got[4, 1] == (2, 1, 0)
    assert got[2, 5] == (2, 2, 0) and (1, 1) not in got and not any(0 in k or None in k for k in got)


def test_rate_shifts_follow_the_order_of_releases(spark, sf0001):
    days = [("3.10", 20), ("3.9", 10)]
    releases = spark.createDataFrame([(v, dt.datetime(2026, 1, d)) for v, d in days], "version STRING, released_at TIMESTAMP")
    start = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    rows = [_match(i, [_player(1)], start_time=start + day * 86_400) for i, day in enumerate((2, 12, 25))]
    got = leaderboards.hero_rate_shift_by_version(_matches(spark, rows), read_table(spark, sf0001, "heroes"), releases)
    assert {(r.version, r.prev_version) for r in got.collect()} == {("3.9", None), ("3.10", "3.9")}
    assert leaderboards.run_hero_rate_shift_by_version(spark, sf0001).where("version LIKE '3.%'").count() > 0


def test_league_standings_join_spellings_of_a_team(spark):
    names = [(" Élan", "Nova"), ("élan ", "nova "), ("NOVA", "ÉLAN"), ("Nova", " nova"), ("Nova", None), ("Zed", "Nova")]
    rows = [_match(i, [], leagueid=9, radiant_name=a, dire_name=b) for i, (a, b) in enumerate(names)]
    got = [tuple(r)[1:] for r in matchups.league_standings(_matches(spark, rows)).orderBy("rank").collect()]
    assert got == [(1, "élan", 3, 2), (2, "zed", 1, 1), (3, "nova", 4, 1)]


@pytest.mark.parametrize(
    "module,name",
    [
        (leaderboards, "hero_stat_leaders"), (leaderboards, "hero_win_rates"),
        (records, "hero_pair_stats"), (records, "valid_matches"), (records, "duplicate_stored_matches"),
        (replay_stats, "early_gain_leader"), (replay_stats, "buyback_gain"), (replay_stats, "match_gold_curve"),
        (teams, "team_head_to_head"),
        (matchups, "hero_counters"), (matchups, "league_standings"), (matchups, "hero_barracks_destroyed"),
        (live, "stream_hero_pick_counts"), (live, "daily_segment_volume"),
    ],
)
def test_matches_cross_check_sql_on_odd_tables(spark, odd, module, name):
    df = getattr(module, f"run_{name}")(spark, odd)
    assert_matches_sql(df, getattr(module, f"{name.upper()}_SQL"), odd)


def test_first_blood_fit_equals_least_squares(spark, sf001):
    out = models.run_first_blood_fit(spark, sf001).first()
    assert_matches_sql(models.run_first_blood_fit(spark, sf001), models.FIRST_BLOOD_FIT_SQL, sf001, rel=1e-6)
    assert out.n_rows > 0


def test_gold_share_model_accuracy_near_exact_fit(spark, sf001):
    import numpy as np

    shares = models.team_gold_shares(read_table(spark, sf001, "match_results")).toPandas()
    x = np.array(shares["shares"].tolist())[:, :4]  # shares sum to 1: drop one column for a unique fit
    x = np.hstack([np.ones((len(x), 1)), x])
    y = shares["label"].to_numpy()
    w = np.zeros(x.shape[1])
    for _ in range(100):  # Newton steps of the exact maximum-likelihood fit
        p = 1 / (1 + np.exp(-x @ w))
        hess = x.T @ (x * (p * (1 - p))[:, None]) + 1e-9 * np.eye(x.shape[1])
        w += np.linalg.solve(hess, x.T @ (y - p))
    exact = float(((1 / (1 + np.exp(-x @ w)) >= 0.5) == (y == 1)).mean())
    got = models.run_gold_share_win_model(spark, sf001).first()
    assert got.n_rows == len(y)
    assert abs(got.accuracy - exact) <= 0.01


def test_approximations_within_bounds(spark, sf001):
    matches = read_table(spark, sf001, "match_results")
    approx = {r.segment: r.n_accounts for r in records.approx_distinct_accounts(matches).collect()}
    exact = records.match_rows(matches, ["leagueid", "lobby_type"], ["account_id"])
    from matchlens.operators.segments import with_segments
    from matchlens.operators.unnest import explode_players

    players = explode_players(with_segments(exact), ["account_id"], keep=("segment",)).where(
        F.col("account_id").isNotNull() & (F.col("account_id") != 4294967295)
    )
    for r in players.groupBy("segment").agg(F.count_distinct("account_id").alias("n")).collect():
        assert abs(approx[r.segment] - r.n) <= 0.05 * r.n
    q = records.approx_duration_quantiles(matches).collect()
    durations = records.match_rows(matches, ["leagueid", "lobby_type", "duration"])
    per = {}
    for r in with_segments(durations).where("duration IS NOT NULL").select("segment", "duration").collect():
        per.setdefault(r.segment, []).append(r.duration)
    for r in q:
        values = sorted(per[r.segment])
        n = len(values)
        assert r.n_matches == n
        for qq, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            lo, hi = max(1, qq * n - 0.01 * n), min(n, qq * n + 0.01 * n)
            assert any(lo - 1 <= k <= hi + 1 for k in ranks)


def test_team_rank_matches_power_iteration(spark, sf001):
    import numpy as np

    matches = read_table(spark, sf001, "match_results")
    got = {r.team: r.score for r in teams.run_team_rank(spark, sf001).collect()}
    edges = teams.team_edges(matches).collect()
    names = sorted(got)
    idx = {n: i for i, n in enumerate(names)}
    size = len(names)
    w = np.zeros((size, size))
    for e in edges:
        w[idx[e.loser], idx[e.winner]] += 1
    out = w.sum(1)
    s = np.ones(size) / size
    for _ in range(3000):
        c = np.zeros(size)
        for i in range(size):
            if out[i] > 0:
                c += s[i] * w[i] / out[i]
        s = 0.15 / size + 0.85 * (c + s[out == 0].sum() / size)
    for n in names:
        assert abs(got[n] - s[idx[n]]) <= 1e-4 * s[idx[n]]


def test_team_components_against_union_find(spark, sf001):
    matches = read_table(spark, sf001, "match_results")
    got = {r.team: (r.component, r.component_size) for r in teams.run_team_components(spark, sf001).collect()}
    parent = {n: n for n in got}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for e in teams.team_edges(matches).collect():
        a, b = find(e.winner), find(e.loser)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups: dict[str, list] = {}
    for n in got:
        groups.setdefault(find(n), []).append(n)
    for members in groups.values():
        for n in members:
            assert got[n] == (min(members), len(members))
