"""Toxicity scores learned by weak supervision.

Terms (words and word beginnings) that labelled toxic texts use and clean
ones do not are the voters. A generative label model then estimates by
expectation-maximisation how often each voter fires on toxic and on clean
texts, and from the correlations that remain how much voters repeat each
other. Its posterior labels train a logistic classifier, which scores every
text of the corpus in parallel.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.text import fold_of, read_corpus

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that vote; inflected forms then share a voter.
STEMS = (4, 5)
#: Labelled texts that the model is fitted on at most, chosen by a hash of their id.
FIT_ROWS = 20_000
#: A voter fires on at least so many toxic texts, and this share of its texts is toxic.
SUPPORT, PRECISION = 6, 0.9
FOLDS = 5


class Model(NamedTuple):
    weights: dict[str, float]
    bias: float


def terms(text: str | None) -> set[str]:
    """Distinct words of letters, lower-cased, and their beginnings (marked with a hyphen)."""
    words = set(LETTERS.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability that each text is toxic, from 0/1 ``votes`` (texts by voters).

    ``start`` holds first guesses of the posteriors. A voter that stays silent
    says nothing; texts without any vote share one probability. Voters that
    agree beyond what the label explains count as one where they fire together.
    """
    post, fired, silent = start.astype(float), votes.sum(0), votes.sum(1) == 0
    rest = votes - post[:, None] * (post @ votes / post.sum()) - (1 - post)[:, None] * ((1 - post) @ votes / (1 - post).sum())
    spread = np.sqrt((rest**2).mean(0)) + 1e-9
    together = (rest.T @ rest) / len(rest) / np.outer(spread, spread)
    heard = votes / (votes @ np.where(together > 0.3, together, 0)).clip(1)

    def logit(p: np.ndarray | float) -> np.ndarray | float:
        return np.log(p / (1 - p))

    for _ in range(rounds):
        # The first guesses keep half of the say, which ties the hidden label to its meaning.
        accuracy = ((post + start) / 2 @ votes + 0.5) / (fired + 0.55)
        none = logit((post[silent].sum() + 0.05) / (silent.sum() + 1))
        odds = none + heard @ (logit(accuracy.clip(0.01, 0.999)) - logit(post.mean()))
        new = 1 / (1 + np.exp(-odds.clip(-30, 30)))
        moved, post = np.abs(new - post).max(), new
        if moved < 1e-4:
            break
    return post


def _logistic(votes: np.ndarray, target: np.ndarray, steps: int = 1000, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient descent with per-weight step sizes (Adam)."""
    x = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)])
    # One type throughout: mixed types would copy the whole matrix in every step.
    target, w, m, v = target.astype(x.dtype), np.zeros(x.shape[1], x.dtype), 0.0, 0.0
    shrink = np.append(np.full(len(w) - 1, decay), 0).astype(x.dtype)
    for t in range(1, steps + 1):
        g = x.T @ (1 / (1 + np.exp(-x @ w)) - target) / len(x) + shrink * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w - 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(texts: list[str], toxic: np.ndarray, most: int = 400) -> Model:
    """Fit on texts and their 0/1 labels; ``most`` bounds the number of voters."""
    if not len(toxic) or not toxic.any() or toxic.all():
        return Model({}, 4.0 if len(toxic) and toxic.all() else -4.0)
    where: dict[str, list[int]] = defaultdict(list)
    for i in np.flatnonzero(toxic):
        for t in sorted(terms(texts[i])):
            where[t].append(i)
    # Terms of exactly the same toxic texts are one voter, most often a copied passage.
    bad = {tuple(rows): t for t, rows in sorted(where.items(), reverse=True) if len(rows) >= SUPPORT}
    support = {t: len(rows) for rows, t in bad.items()}
    good = Counter(t for text, y in zip(texts, toxic) if not y for t in terms(text) & support.keys())
    chosen = [t for t, n in support.items() if n >= PRECISION * (n + good[t])]
    chosen = sorted(chosen, key=lambda t: (good[t] - support[t], t))[:most]
    place = {t: i for i, t in enumerate(chosen)}
    votes = np.zeros((len(texts), len(chosen)), np.float32)
    for row, text in zip(votes, texts):
        row[[place[t] for t in terms(text) & place.keys()]] = 1
    weights, bias = _logistic(votes, label_model(votes, np.where(toxic, 0.95, 0.05)))
    return Model({t: float(w) for t, w in zip(chosen, weights)}, bias)


def learn(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Fit on up to ``rows`` labelled texts that are not held out."""
    learned = labels.where(fold_of("doc_id", FOLDS) != 0).where("toxic IS NOT NULL")
    chosen = learned.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [" ".join(sorted(set(LETTERS.findall((t.as_py() or "").lower())))) for t in batch.column("text")]
            yield batch.set_column(0, "text", pa.array(own, pa.string()))

    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
    found = marked.mapInArrow(words, "text STRING, toxic INT").distinct().orderBy("text").toPandas()
    return fit(list(found["text"]), found["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` per row: the probability that the text is toxic.

    Null, empty and letterless texts get the score of a text without voters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            odds = [bias + sum(weights[t] for t in sorted(terms(x.as_py()) & weights.keys())) for x in batch.column("text")]
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id LONG, score DOUBLE")


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs = read_corpus(spark, tables_dir)
    scores = score_toxicity(docs, learn(docs, read_corpus(spark, tables_dir, "labels")))
    return scores.select(
        "doc_id", F.coalesce(fold_of("doc_id", FOLDS) == 0, F.lit(True)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
