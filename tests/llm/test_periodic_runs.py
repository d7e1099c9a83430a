"""Runs of words against a search by definition."""

import hashlib
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlens.llm.periodic_runs import collapse_runs, lyndon_groups, run_digests, word_runs


def has_period(words, period):
    return all(a == b for a, b in zip(words, words[period:]))


def brute_runs(words, least_length=6, least_exponent=4):
    found = []
    for period in range(1, len(words) // least_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            long_enough = end - start >= max(least_length, least_exponent * period)
            if long_enough and not any(has_period(words[start:end], p) for p in range(1, period)):
                found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found)


def brute_collapsed(words, runs):
    return [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]


repetitive = st.lists(
    st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 6)), max_size=6
).map(lambda parts: [x for phrase, times in parts for x in phrase * times])


@settings(max_examples=500, deadline=None)
@given(repetitive)
def test_groups_are_the_longest_lyndon_words(letters):
    length, name = lyndon_groups(letters)
    words = []
    for i in range(len(letters)):
        rest = [letters[i:j] for j in range(i + 1, len(letters) + 1)]
        words.append(tuple(max((w for w in rest if all(w < w[k:] for k in range(1, len(w)))), key=len)))
    assert length == [len(w) for w in words]
    assert len({*zip(name, words)}) == len({*name}) == len({*words})


@settings(max_examples=1000, deadline=None)
@given(repetitive, st.sampled_from([(6, 4), (4, 3), (9, 3)]))
def test_runs_equal_the_definition(letters, least):
    assert word_runs(letters, *least) == brute_runs(letters, *least)


def test_separated_texts_share_no_run():
    assert word_runs([1, 1, 1, 0, 1, 1, 1, 1, 1, 1, 0, 1], 6, 4) == [(4, 6, 1)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: none, blank, plain, repeated phrases at each place, one long repetition, and nested ones."""
    plain = " ".join(f"w{i}" for i in range(50))
    return [
        None, "", " \n\t ", plain, "a a a a a", "a b a a a a a a", f"{plain} {'x y z ' * 5}x {plain}", "no " * 30_000,
        "\n".join(["one two three"] * 4) + " one two", ("a a a a a a b " * 5) + plain, "a a a a a a", "a a a a a a", "é é  é é é é ü",
    ]


def test_documents_equal_the_definition(spark, texts):
    docs = spark.createDataFrame([(i if i else None, t, "own") for i, t in enumerate(texts)], "doc_id LONG, text STRING, runs STRING")
    collapsed = collapse_runs(docs)
    assert collapse_runs(docs.limit(0)).count() == 0
    texts_found = {r.doc_id or 0: r for r in collapsed.collect()}
    digests = {r.doc_id or 0: r for r in run_digests(collapsed).collect()}
    assert len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 30_000, 1)] if i == 7 else brute_runs(words)
        kept = ["no"] if i == 7 else brute_collapsed(words, runs)
        assert [tuple(r) for r in texts_found[i].runs] == runs
        assert texts_found[i].text == " ".join(kept)
        row = digests[i]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *(best or (None,) * 3))
        assert row.exponent_milli == (best and 1000 * best[1] // best[2])
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()


def test_too_few_periods_are_refused(spark):
    with pytest.raises(ValueError, match="3 periods"):
        collapse_runs(spark.createDataFrame([], "doc_id LONG, text STRING"), least_exponent=2)
