"""Hand-worked cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from matchlens.functions.columns import segments_of_match, unit_name
from matchlens.operators.lifecycle import life_transitions

UPDATES = "segment STRING, match_id BIGINT, seq BIGINT, tick INT, entity_index INT, object STRING, op STRING, life_state INT"


def test_segments_overlap_and_nulls(spark):
    rows = [(5, 0), (0, 1), (None, 4), (None, 7), (3, 7)]
    df = spark.createDataFrame(rows, "leagueid INT, lobby_type INT")
    got = [sorted(r[0]) for r in df.select(segments_of_match()).collect()]
    assert got == [["professional", "public"], [], [], ["ranked"], ["professional", "ranked"]]


def test_unit_name_rules(spark):
    df = spark.createDataFrame(
        [(None, True), ("npc_dota_hero_x", True), ("npc_dota_hero_x", False), ("npc_dota_hero_x", None)],
        "n STRING, ill BOOLEAN",
    )
    got = [r[0] for r in df.select(unit_name(F.col("n"), F.col("ill"))).collect()]
    assert got == ["UNKNOWN", "npc_dota_hero_x (illusion)", "npc_dota_hero_x", "npc_dota_hero_x"]


BATTLE_VECTORS = [
    ([100, 400], []),
    ([100, 110, 400], []),
    ([100, 110, 120, 130], [(100, 130, 4)]),
    ([100, 110, 120, 280], [(100, 280, 4)]),
    ([100, 110, 120, 281], []),
    ([100, 110, 120, 130, 285], [(100, 285, 5)]),
    ([100, 110, 120, 130, 400], [(100, 130, 4)]),
    ([0, 170, 340, 510], []),
]


def _brute_battles(times, window=180.0, k=4):
    covered = []
    for i in range(k - 1, len(times)):
        if times[i] - times[i - k + 1] <= window:
            covered.append((i - k + 1, i))
    merged = []
    for lo, hi in covered:
        if merged and lo <= merged[-1][1]:
            merged[-1] = (merged[-1][0], hi)
        else:
            merged.append((lo, hi))
    return [(times[lo], times[hi], hi - lo + 1) for lo, hi in merged]


def _brute_life(records):
    state, out = 2, []
    for seq, op, ls in records:
        if op in ("create", "delete"):
            state = 2
        if ls is not None and ls != state:
            if ls == 0:
                out.append((seq, "spawn"))
            elif ls == 2:
                out.append((seq, "die"))
            state = ls
    return out


def test_life_transitions_cases(spark):
    recs = [(0, "create", 0), (1, "update", 0), (2, "update", 1), (3, "update", 2),
            (4, "update", 0), (5, "create", 0), (6, "create", 2), (7, "update", None), (8, "delete", None)]
    rows = [("public", 1, s, s * 10, 7, "npc_dota_hero_x", op, ls) for s, op, ls in recs]
    got = life_transitions(spark.createDataFrame(rows, UPDATES)).orderBy("seq").collect()
    assert [(r.seq, r.event) for r in got] == [(0, "spawn"), (3, "die"), (4, "spawn"), (5, "spawn")]
    assert _brute_life(recs) == [(r.seq, r.event) for r in got]


def test_life_transitions_random(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for ent in range(30):
        recs = []
        for seq in range(rng.randint(1, 25)):
            op = rng.choice(["create", "update", "update", "update", "delete"])
            ls = None if op == "delete" or rng.random() < 0.2 else rng.choice([0, 1, 2])
            recs.append((ent * 100 + seq, op, ls))
        rows += [("ranked", 9, s, 0, ent, "unit", op, ls) for s, op, ls in recs]
        expected += _brute_life(recs)
    got = life_transitions(spark.createDataFrame(rows, UPDATES)).orderBy("seq").collect()
    assert [(r.seq, r.event) for r in got] == sorted(expected)
