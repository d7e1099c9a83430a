"""Held-out accuracy of the toxicity and language models, and their behaviour on odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from matchlens.llm import language, toxicity
from matchlens.llm.text import split_words
from matchlens.sources.tables import table_path
from tests.conftest import data_root
from tests.llm.brute import ODD_TEXTS, frame


def stored(spark, name, table):
    return spark.read.parquet(table_path(f"{data_root()}/{name}", table)).toPandas()


def test_toxicity_of_held_out_documents(spark):
    scores = toxicity.run_toxicity_scores(spark, f"{data_root()}/sf0.1").toPandas()
    both = scores.merge(stored(spark, "sf0.1", "labels"), on="doc_id").query("held_out")
    right = both.predicted == both.toxic
    assert right[both.toxic == 0].mean() > 0.98
    assert right[both.toxic == 1].mean() > 0.75
    assert scores.score.between(0, 1).all()


def test_language_of_held_out_documents(spark):
    found = language.run_document_languages(spark, f"{data_root()}/sf0.01").toPandas()
    both = found.merge(stored(spark, "sf0.01", "documents"), on="doc_id").query("held_out and lang == lang")
    assert (both.lang == both.lang_pred).mean() > 0.95


def test_code_switched_words():
    texts, names = ["the of and with thing " * 40, "der und nicht schule ung " * 40] * 20, ["en", "de"] * 20
    model = language.fit(texts, names)
    words = split_words(pa.array(["the thing and of " * 400 + "nicht der schule " * 400]))
    found = language.word_languages(words, model).argmax(1)
    want = np.repeat([model.languages.index("en"), model.languages.index("de")], [1600, 1200])
    assert (found == want).mean() > 0.99


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(4, 2)).astype(np.float32), rng.normal(size=(2, 2)).astype(np.float32)
    total, moved = np.zeros((4, 2)), np.zeros((2, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[i, y] for i, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for i, y in enumerate(path):
            total[i, y] += weight
        for a, b in zip(path, path[1:]):
            moved[a, b] += weight
    got = language.marginals(scores, np.array([0]), np.array([4]), moves)
    assert np.allclose(got, total / total.sum(1, keepdims=True), atol=1e-5)
    ahead, back = language.forward_backward(scores, np.array([0]), np.array([4]), moves)
    expected = language.transitions(scores, ahead, back, moves, np.arange(3))
    assert np.allclose(expected, moved / total[0].sum(), atol=1e-5)


def test_odd_rows_and_empty_tables(spark):
    rows = [(i, t, "x", 3) for i, t in enumerate([*ODD_TEXTS, "12 %", "!"])] + [(None, "a", None, 3)]
    docs = frame(spark, rows, "doc_id LONG, text STRING, lang STRING, score INT")
    none, labels = docs.limit(0), frame(spark, [], "doc_id LONG, quality INT, toxic INT")
    scores = toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).collect()
    assert len(scores) == len(rows) and all(r.score < 0.5 for r in scores)
    found = {r.doc_id: r.lang_pred for r in language.predict_language(docs, language.learn(docs)).collect()}
    assert found[0] == found[1] == found[len(ODD_TEXTS)] == "und" and found[3] == "x"
    assert {r.lang_pred for r in language.predict_language(docs, language.learn(none)).collect()} == {"und"}
    assert language.predict_language(none, language.learn(none)).collect() == []
