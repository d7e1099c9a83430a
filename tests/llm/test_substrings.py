"""Repeated passages against a direct search over all windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlens.llm import substrings
from matchlens.llm.substrings import remove_repeats
from tests.llm.brute import ODD_TEXTS, WORD, frame, random_texts


def by_hand(rows, width):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def check(spark, rows, width, parts=3):
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(frame(spark, rows), width, parts).collect()}
    assert got == by_hand(rows, width)


def test_matches_direct_search(spark):
    texts = random_texts(5, 60) + ODD_TEXTS + random_texts(5, 4)
    rows = [(1000 - 7 * i, t) for i, t in enumerate(texts)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        check(spark, rows, 20)
        check(spark, rows, 3)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_rows(spark):
    assert remove_repeats(frame(spark, [])).collect() == []


def test_repeated_ids_null_ids_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, 7, "x"), (1, text, 7, "x"), (2, text, 7, "y"), (None, text, 7, "z")]
    docs = frame(spark, rows, "doc_id LONG, text STRING, n_words INT, found STRING")
    for layout in (docs, docs.coalesce(1), docs.repartition(4)):
        got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeats(layout).collect())
        assert got == [(0, 30, 0), (1, 30, 0), (1, 30, 0), (2, 30, 30)]


def test_common_phrases_are_spread_over_parts(spark, monkeypatch):
    texts = [f"a{i} b{i} the same phrase c{i} d{i} e{i % 7}" for i in range(300)]
    monkeypatch.setattr(substrings, "SAMPLE", 1)
    monkeypatch.setattr(substrings, "COMMON", 100)
    rows = list(enumerate(texts + texts[:20]))
    common = substrings.common_anchors(frame(spark, rows), 4)
    assert len(common) == 1
    check(spark, rows, 4, 8)


def test_windows_with_equal_hashes_but_other_words_stay(monkeypatch):
    strong = substrings.window_hashes

    def weak(words, width, step=substrings.STEP):
        """Only six bits of the first hash differ, so most windows collide in it."""
        return strong(words, width, step) >> np.uint64(58 if step == substrings.STEP else 0)

    monkeypatch.setattr(substrings, "window_hashes", weak)
    texts = random_texts(8, 40)
    batches = [pa.RecordBatch.from_pylist([{"doc_id": i, "text": texts[i]} for i in ids]) for ids in (range(25), range(25, 40))]
    blocks = pa.Table.from_batches(substrings._first_in_batch(5, 3, np.zeros(0, np.uint64))(batches))
    parts = [substrings._later_windows(blocks.filter(pc.equal(blocks["part"], k))) for k in range(3)]
    seen, later = set(), set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        for at in range(len(words) - 4):
            window = tuple(words[at : at + 5])
            later |= {(i, at)} if window in seen else set()
            seen.add(window)
    assert {(row["doc_id"], at) for part in parts for row in part.to_pylist() for at in row["starts"]} == later
