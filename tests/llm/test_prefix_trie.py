"""The tree of conversation beginnings against one built with nested dictionaries."""

import hashlib
from collections import defaultdict

import pytest

from matchlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING, depth STRING"


def brute(turns, extra=()):
    texts = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            texts[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    for conv in extra:
        texts.setdefault(conv, [])
    sequences = {c: tuple(x[1:] for x in sorted(rows)) for c, rows in texts.items()}
    members = defaultdict(list)
    for conv, sequence in sorted(sequences.items()):
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    out = {}
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in under if n}
        ends = ",".join(str(c) for c in convs if sequences[c] == node)
        out[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None,
            len(convs),
            sum(1 for n in under if len(n) == len(node) + 1),
            sum(1 for n in under if n not in parents),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def found(df):
    rows = df.collect()
    assert len({(r.conv_id, r.depth) for r in rows}) == len(rows)
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}


@pytest.fixture(scope="module")
def turns():
    """Made-up chats of depth 0 to 11 with common beginnings, copies, null fields and a null id."""
    rows = [(None, 0, "user", "lost", "x"), (500, None, None, None, "x"), (500, 0, "user", "hi", "x")]
    for conv in range(40):
        for turn in range(conv % 12):
            rows.append((conv, turn * 700, "user" if turn % 2 == 0 else "bot", f"t{turn if conv % 5 else conv}é", "x"))
    rows += [(c, t, "user", "same", "x") for c in range(10_000, 10_020) for t in range(3)]
    return rows


@pytest.mark.parametrize("height", [2, 3, 8, 100])
def test_equals_brute_force_for_any_height(spark, turns, height):
    ids = spark.createDataFrame([(c,) for c in (0, 12, 7777)], "conv_id LONG")
    got = prefix_trie(spark.createDataFrame(turns, SCHEMA), ids, height)
    assert found(got) == brute(turns, extra=(0, 12, 7777))


def test_no_conversations_no_rows(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_of_equal_number_stay_in_one_order(spark):
    rows = [(c, 1, "user", text, "x") for c in (1, 2) for text in (("a", "b") if c == 1 else ("b", "a"))]
    assert {(r.conv_id, r.depth) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()} == {(1, 0), (1, 1), (1, 2)}
