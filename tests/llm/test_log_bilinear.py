"""Token counts and base scores against plain Python; the model against its own normalisation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from matchlens.llm import log_bilinear
from matchlens.llm.log_bilinear import normalisers, run_text_log_probabilities, score_texts, train, vocabulary, word_counts
from tests.llm.brute import ODD_TEXTS, WORD, frame, random_texts


def tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


@pytest.mark.parametrize("frequent", [100_000, 300])
def test_base_scores(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(log_bilinear, "FREQUENT", frequent)
    rows = list(enumerate(random_texts(12, 80, 60, 3000) + ODD_TEXTS + ["Only Here, once once"]))
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    count = Counter(t for i, text in rows if not held[i] for t in tokens(text))
    total = sum(count.values())
    got = {r.doc_id: r for r in run_text_log_probabilities(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in own)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(count[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0


def test_probabilities_add_up_and_order_is_learned(spark):
    docs = frame(spark, [(i, "red fish blue bird " * 30) for i in range(60)])
    counts = word_counts(docs)
    vocab = vocabulary(counts)
    net = train(docs, vocab)
    scores = (net.near[3] + net.far[5]) @ net.word.T + net.bias - normalisers(net)[3, 5]
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-4)
    rows = frame(spark, [(1, "red fish blue bird " * 9), (2, "red blue bird fish " * 9), (None, None)])
    got = {r.doc_id: r for r in score_texts(rows, counts, vocab, net).collect()}
    assert got[1].score > got[2].score and got[1].score > got[1].base_score
    assert got[None].n_tokens == 1


def test_every_frequent_word_has_its_own_vectors(spark):
    vocab = vocabulary(word_counts(frame(spark, [(i, " ".join(f"w{k}" for k in range(3000))) for i in range(12)])))
    assert len(np.unique(vocab.ids[vocab.ids > log_bilinear.CLASSES])) == 3000
    net = log_bilinear.start_network(vocab)
    near, far = np.array([0, 2047, 2048, 3000, 7]), np.array([5, 511, 3, 300, 250])
    scores = (net.near[near] + net.far[far]).astype(float) @ net.word.T + net.bias
    assert normalisers(net)[near, far] == pytest.approx(np.log(np.exp(scores).sum(1)), abs=1e-4)
    # Two places back the most frequent words stand for themselves and the others for their class.
    own = vocab.ids[vocab.ids > log_bilinear.CLASSES]
    assert (vocab.far[own] == np.where(own < log_bilinear.FAR, own, vocab.far[own])).all() and vocab.far.max() < log_bilinear.FAR


def chain_texts(seed, texts):
    """Texts in which two words can follow each word."""
    rng, out = random.Random(seed), []
    for i in range(texts):
        at, words = rng.randrange(40), []
        for _ in range(100):
            words.append(f"w{at}")
            at = (at * 7 + rng.choice((3, 11))) % 40
        out.append((i, " ".join(words)))
    return out


def test_layout_does_not_limit_learning(spark, monkeypatch):
    docs, held_out = frame(spark, chain_texts(1, 400)), frame(spark, chain_texts(2, 50))
    counts = word_counts(docs)
    vocab = vocabulary(counts)

    def gain(docs):
        total = score_texts(held_out, counts, vocab, train(docs, vocab)).agg({"score": "sum", "base_score": "sum", "n_tokens": "sum"}).first()
        return (total["sum(score)"] - total["sum(base_score)"]) / total["sum(n_tokens)"]

    whole = gain(docs.coalesce(1))
    assert whole > 0.5
    assert gain(docs.repartition(64)) == pytest.approx(whole, rel=0.1)
    # Eight parts that are trained side by side, two at a time.
    monkeypatch.setattr(log_bilinear, "PART", 40_400 // 8)
    monkeypatch.setattr(log_bilinear, "ROUNDS", 4)
    assert gain(docs) == pytest.approx(whole, rel=0.15)


def test_no_rows(spark):
    none = frame(spark, [])
    counts = word_counts(none)
    vocab = vocabulary(counts)
    net = train(none, vocab)
    assert score_texts(none, counts, vocab, net).collect() == []
    assert [r.n_known for r in score_texts(frame(spark, [(1, "a b")]), counts, vocab, net).collect()] == [0]
