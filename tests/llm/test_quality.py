"""Quality counts against plain Python, and the verdict on made-up good and bad text."""

from __future__ import annotations

from collections import Counter

import numpy as np

from matchlens.llm.quality import BUCKETS, good_documents, log_ratios, quality_scores
from tests.llm.brute import ODD_TEXTS, WORD, frame, random_texts


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
        len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words),
    )


def test_counts(spark):
    texts = random_texts(4, 40) + ODD_TEXTS + ["a b c a b c", "a\n\n a\na\r\na\n a", "<#> 5 & *|$%", ("a b\n" + "c " * 40) * 3]
    docs = frame(spark, list(enumerate(texts)) + [(None, "a")])
    rows = quality_scores(docs, np.zeros(BUCKETS)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        if r.doc_id is not None:
            assert tuple(r)[1:7] == by_hand(texts[r.doc_id]), texts[r.doc_id]
            assert r.kept == (not r.base_failed)


def test_junk_goes_and_clean_text_stays(spark):
    clean = [" ".join(t.split()) for t in random_texts(6, 150, 80) if len(t.split()) > 60]
    junk = [t.upper().replace(" ", "!! ") for t in clean[:20]]
    texts = clean + junk
    docs = frame(spark, [(i, t, 0) for i, t in enumerate(texts)], "doc_id LONG, text STRING, kept INT")
    ratios = log_ratios(docs, frame(spark, [(i,) for i in range(0, len(clean), 2)], "doc_id LONG"))
    kept = good_documents(docs, ratios)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(clean)))


def test_no_rows_and_no_trusted_text(spark):
    none = frame(spark, [])
    assert not log_ratios(none, none).any()
    assert quality_scores(none, np.zeros(BUCKETS)).collect() == []
    docs = frame(spark, list(enumerate(random_texts(4, 10))))
    assert np.allclose(log_ratios(docs, none), 0)
