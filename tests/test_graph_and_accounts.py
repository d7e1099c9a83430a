"""PageRank on awkward graphs, and matches per account when a match lists an account more than once."""

from __future__ import annotations

import numpy as np
import pytest

from matchlens.operators.graph import pagerank
from matchlens.plans.records import account_match_counts
from tests.test_jobs import _match, _matches, _player

GRAPHS = {
    "long chain": [(i, i + 1) for i in range(12)],
    "two closed pairs and a leak": [(0, 1), (1, 0), (2, 3), (3, 2), (3, 2), (3, 4)],
    "alternating ring with a loop": [(0, 1), (1, 2), (2, 3), (3, 0), (0, 0)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_pagerank_equals_the_solved_equations(spark, name):
    edges = GRAPHS[name]
    n = max(map(max, edges)) + 2
    links = np.zeros((n, n))
    for src, dst in edges:
        links[dst, src] += 1
    total = links.sum(0)
    links = np.where(total, links / np.where(total, total, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * links, np.full(n, 0.15 / n))
    got = pagerank(spark.range(n), spark.createDataFrame(edges, "src LONG, dst LONG")).collect()
    assert len(got) == n
    assert all(r.score == pytest.approx(want[r.id], rel=1e-4) for r in got)


def test_an_account_listed_twice_plays_one_match(spark):
    accounts = [7, 7, 8, None, 4294967295, 7, 9, 9, 10, 11]
    players = [_player(hero, account_id=a) for hero, a in zip([1, 2, 0, 4, 5, 1, 7, None, 9, 9], accounts)]
    rows = [_match(1, players, radiant_win=True), _match(2, players, radiant_win=False), _match(3, players, radiant_win=None), _match(4, players[:3])]
    got = {tuple(r) for r in account_match_counts(_matches(spark, rows)).collect()}
    assert got == {(7, 4, 3, 2), (8, 4, 2, 0), (9, 3, 1, 1), (10, 3, 1, 1), (11, 3, 1, 1)}
