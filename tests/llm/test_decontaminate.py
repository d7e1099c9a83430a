"""Benchmark windows in documents against a direct search."""

from __future__ import annotations

import random
import re

from matchlens.llm import decontaminate
from matchlens.llm.decontaminate import clean_documents, cut_spans, mark_contamination
from tests.llm.brute import ODD_TEXTS, frame, random_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == w[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def sample():
    rng = random.Random(9)
    items = [(i, t) for i, t in enumerate(random_texts(21, 12, 25)) if t.strip()]
    items += [(90, "Two Words"), (91, None), (92, ""), (93, items[0][1]), (94, "été 7 x")]
    texts = random_texts(22, 40, 30) + ODD_TEXTS + ["say two, WORDS now", "two. words two words", "ÉTÉ 7 x", "été-7*X"]
    for k in range(0, 40, 3):
        part = rng.choice(items[:8])[1].upper().split()
        texts[k] += " . ".join(part[rng.randint(0, 3) :])
    return texts, items


def test_matches_direct_search(spark, monkeypatch):
    texts, items = sample()
    docs, bench = frame(spark, list(enumerate(texts))), frame(spark, items, "item_id LONG, text STRING")
    want = {i: by_hand(t, items) for i, t in enumerate(texts)}
    for most in (1_000_000, 0):
        monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", most)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in mark_contamination(docs, bench).collect()}
        assert got == want
    assert {r.doc_id for r in clean_documents(docs, bench).collect()} == {i for i, w in want.items() if not w[1]}
    after = {r.doc_id: r.text for r in cut_spans(docs, bench).collect()}
    for i, (n, hit, _) in want.items():
        assert after[i] == texts[i] if not hit else len(words(after[i])) == n - hit


def test_repeated_and_null_ids_and_clashing_columns(spark):
    bench = frame(spark, [(1, "a b c d e f g h i j k")], "item_id INT, text STRING")
    rows = [(1, "A b c d e f g h i j", 1, "x"), (1, "a b", 1, "x"), (None, "b c d e f g h i j k", 1, "x"), (None, None, 1, "x")]
    docs = frame(spark, rows, "doc_id LONG, text STRING, n_words INT, items STRING")
    assert sorted((r.n_words, r.n_hit) for r in mark_contamination(docs, bench).collect()) == [(0, 0), (2, 0), (10, 10), (10, 10)]
    assert clean_documents(docs, bench).columns == docs.columns


def test_empty_tables(spark):
    none, docs = frame(spark, [], "item_id LONG, text STRING"), frame(spark, [(1, "a b")])
    assert [tuple(r) for r in mark_contamination(docs, none).collect()] == [(1, 2, 0, [], False)]
    assert mark_contamination(frame(spark, []), none).collect() == []
