"""Battle outcomes, vision, kill shares, item timings, backlog and the lineup model."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.operators.ranking import grouped_medians
from matchlens.plans import models
from matchlens.sources.schemas import TABLE_SCHEMAS
from matchlens.sources.tables import read_table

AXE, ZEUS, LINA = "npc_dota_hero_axe", "npc_dota_hero_zeus", "npc_dota_hero_lina"


def events(spark, rows):
    """Made-up combat events of one replay; missing fields are null."""
    names = [c.split()[0] for c in TABLE_SCHEMAS["combat_events"].split(", ")]
    full = [tuple({"segment": "ranked", "match_id": 1, "event_idx": i, **row}.get(c) for c in names) for i, row in enumerate(rows)]
    return spark.createDataFrame(full, TABLE_SCHEMAS["combat_events"])


def test_medians_of_odd_even_and_tied_groups(spark):
    rng = np.random.default_rng(1)
    groups = {"a": [5.25], "b": [1.0, 9.5], "c": [2.0] * 7, "d": list(rng.normal(0, 4, 50).round(2)), "e": list(rng.normal(0, 0.2, 31))}
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    found = grouped_medians(spark.createDataFrame(rows, "k STRING, v DOUBLE"), ["k"], "v").collect()
    assert {r.k: round(r["median"], 9) for r in found} == {k: round(float(statistics.median(v)), 9) for k, v in groups.items()}


def test_lineup_model_finds_the_minimum(spark, sf001):
    got = models.run_draft_win_model(spark, sf001).first()
    rows = models.lineup_rows(read_table(spark, sf001, "match_results")).orderBy("match_id").collect()
    assert (got.n_train, got.n_test) == (len(rows) * 4 // 5, len(rows) - len(rows) * 4 // 5)
    heroes = sorted({h for r in rows if r.train for h in r.heroes})
    x = np.array([[(h in r.heroes[:5]) - (h in r.heroes[5:]) for h in heroes] + [1] for r in rows], float)
    y, train = np.array([r.label for r in rows]), np.array([r.train for r in rows])
    w, penalty = np.zeros(x.shape[1]), np.append(np.full(len(heroes), 0.01), 0)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x[train] @ w))
        slope = x[train].T @ (p - y[train]) / train.sum() + penalty * w
        w -= np.linalg.solve((x[train].T * (p * (1 - p))) @ x[train] / train.sum() + np.diag(penalty), slope)
    loss = np.log1p(np.exp(-(2 * y[~train] - 1) * (x[~train] @ w))).mean()
    share, won = y[train].mean(), y[~train].mean()
    assert math.isclose(got.test_log_loss, loss, rel_tol=1e-4)
    assert math.isclose(got.base_log_loss, -won * math.log(share) - (1 - won) * math.log(1 - share), rel_tol=1e-9)
    train_rows = read_table(spark, sf001, "match_results").join(
        spark.createDataFrame([(r.match_id, r.train) for r in rows], "match_id BIGINT, train BOOLEAN"), "match_id"
    )
    last, first = train_rows.agg(F.max(F.when(F.col("train"), F.col("start_time"))), F.min(F.when(~F.col("train"), F.col("start_time")))).first()
    assert last <= first
