"""Language identification of texts that may switch languages, word by word.

A linear-chain conditional random field gives every word a distribution over
languages: its own evidence (the word itself, its beginnings and endings, its
byte trigrams) is combined with its neighbours' through learned transitions by
the forward-backward algorithm. A text's language is the one with the largest
share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.text import Words, fold_of, mixed, read_corpus, slices, split_words, word_hashes

FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
SLOTS = 1 << 17
AFFIXES = (1, 2, 3, 4)
#: Texts per language that the model learns from, about.
FIT_ROWS = 800
#: Words that are decoded together, and neighbours that are read along on either side.
BLOCK, MARGIN = 1000, 40
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # feature slots by languages
    moves: np.ndarray  # log-potentials from one word's language to the next one's


def features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(slot, word)`` of feature slots and the ascending word numbers that have them."""
    data = LOWER[words.data]
    n, length = len(words.start), words.end - words.start
    every = np.arange(n)

    def slot(kind: int, code: np.ndarray) -> np.ndarray:
        return (mixed(code + np.uint64(kind << 56)) & np.uint64(SLOTS - 1)).astype(np.int64)

    yield slot(1, word_hashes(words._replace(data=data)) >> np.uint64(8)), every
    head, tail = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for k in AFFIXES:
        long = every[length >= k]
        head[long] = head[long] << np.uint64(8) | data[words.start[long] + k - 1]
        tail[long] = tail[long] << np.uint64(8) | data[words.end[long] - k]
        yield slot(2 * k, head[long]), long
        yield slot(2 * k + 1, tail[long]), long
    inner = np.maximum(length - 2, 0)
    owner = np.repeat(every, inner)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner) + words.start[owner]
    code = data[at].astype(np.uint32) | data[at + 1].astype(np.uint32) << 8 | data[at + 2].astype(np.uint32) << 16
    yield ((code * np.uint32(0x9E3779B1)) >> np.uint32(15)).astype(np.int64), owner


def emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """Log-potential of each language for each word."""
    out = np.zeros((len(words.start), weights.shape[1]), np.float32)
    for slot, word in features(words):
        if len(word) and len(word) > word[-1] + 1 - word[0]:
            edge = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[edge]] += np.add.reduceat(weights[slot], edge)
        else:
            out[word] += weights[slot]
    return out


def forward_backward(scores: np.ndarray, first: np.ndarray, length: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each word, what the run up to it and the run after it say about its language, each up to a factor.

    Run ``i`` covers ``length[i]`` rows of ``scores`` from ``first[i]`` on; all
    runs advance together, so the number of steps is the longest run's.
    """
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    local = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(moves - moves.max()).astype(np.float32)
    ahead, back = local.copy(), np.ones_like(local)
    alive = np.searchsorted(-length, -np.arange(int(length[0]) if len(length) else 0), "left")
    ahead[first] /= ahead[first].sum(1, keepdims=True)
    for t in range(1, len(alive)):
        at = first[: alive[t]] + t
        now = (ahead[at - 1] @ step) * local[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in range(len(alive) - 1, 0, -1):
        at = first[: alive[t]] + t
        now = (back[at] * local[at]) @ step.T
        back[at - 1] = now / now.sum(1, keepdims=True)
    return ahead, back


def marginals(scores: np.ndarray, first: np.ndarray, length: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The probability of each language at each word of the runs."""
    ahead, back = forward_backward(scores, first, length, moves)
    both = ahead * back
    return both / both.sum(1, keepdims=True)


def transitions(scores: np.ndarray, ahead: np.ndarray, back: np.ndarray, moves: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Expected number of moves from each language to each other one, between the words ``pairs`` and the next ones."""
    after = np.exp(scores - scores.max(1, keepdims=True))[pairs + 1] * back[pairs + 1]
    joint = ahead[pairs, :, None] * np.exp(moves - moves.max()) * after[:, None, :]
    return (joint / joint.sum((1, 2), keepdims=True)).sum(0)


def word_languages(words: Words, model: Model) -> np.ndarray:
    """The probability of each language for each word of each text.

    Long texts are decoded in blocks that read some neighbours along; the
    influence of words further away vanishes.
    """
    scores = emissions(words, model.weights)
    counts = np.diff(words.first)
    blocks = -(-counts // BLOCK)
    text = np.repeat(np.arange(len(counts)), blocks)
    k = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = words.first[text] + k * BLOCK
    end = np.minimum(start + BLOCK, words.first[text + 1])
    low, high = np.maximum(start - MARGIN, words.first[text]), np.minimum(end + MARGIN, words.first[text + 1])
    size = high - low
    at = np.cumsum(size) - size
    rows = np.arange(int(size.sum())) - np.repeat(at - low, size)
    inside = (rows >= np.repeat(start, size)) & (rows < np.repeat(end, size))
    return marginals(scores[rows], at, size, model.moves)[inside]


def fit(texts: list[str], languages: list[str], rounds: int = 4, seed: int = 7) -> Model:
    """Learn from whole texts and their languages.

    Training sequences are spliced from runs of words of several texts, so
    that the transitions see languages change.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    words = split_words(pa.array(texts, pa.string()))
    counts = np.diff(words.first)
    usable = np.flatnonzero(counts)
    weights, moves = np.zeros((SLOTS, len(names)), np.float32), np.zeros((len(names),) * 2, np.float32)
    if len(names) < 2 or not len(usable):
        return Model(names, weights, moves)
    label = np.searchsorted(names, languages)
    seen_w, seen_m = np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)
    run, runs = 15, 4
    for _ in range(rounds * max(1, len(usable) // 64)):
        # 64 sequences of four runs; a run often goes on in the language of the one before.
        text = rng.choice(usable, (64, runs))
        stay = rng.random((64, runs)) < 0.6
        for j in range(1, runs):
            text[:, j] = np.where(stay[:, j], text[:, j - 1], text[:, j])
        start = (rng.random(text.shape) * np.maximum(counts[text] - run, 1)).astype(int)
        offset = np.minimum(start[..., None] + np.arange(run), counts[text][..., None] - 1)
        at = (words.first[text][..., None] + offset).ravel()
        want = np.repeat(label[text].ravel(), run)
        own = Words(words.data, words.start[at], words.end[at], np.arange(65) * run * runs)
        scores, first = emissions(own, weights), own.first[:-1]
        ahead, back = forward_backward(scores, first, np.diff(own.first), moves)
        gap = ahead * back
        gap /= gap.sum(1, keepdims=True)
        gap[np.arange(len(want)), want] -= 1
        grad = np.zeros_like(weights)
        for slot, word in features(own):
            for k in range(len(names)):
                grad[:, k] += np.bincount(slot, gap[word, k], SLOTS)
        # Expected transitions against those of the labels.
        pairs = np.setdiff1d(np.arange(len(want) - 1), own.first[1:] - 1)
        turn = transitions(scores, ahead, back, moves, pairs)
        np.subtract.at(turn, (want[pairs], want[pairs + 1]), 1)
        for value, g, seen, rate in ((weights, grad, seen_w, 0.1), (moves, turn, seen_m, 0.05)):
            seen += g * g
            value -= rate * g / np.sqrt(seen)
    return Model(names, weights, np.clip(moves, -6, 6))


def learn(docs: DataFrame, per_language: int = FIT_ROWS) -> Model:
    """Fit on about ``per_language`` documents of each language, chosen by a hash of their id."""
    usable = docs.where("lang IS NOT NULL AND text IS NOT NULL").where(fold_of("doc_id", FOLDS) != HELD_OUT)
    counts = usable.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < 1_000_000 * per_language
    chosen = usable.select("doc_id", "text", "lang").join(F.broadcast(counts), "lang").where(share)
    rows = chosen.orderBy("doc_id").select("text", "lang").toPandas()
    return fit(list(rows["text"]), list(rows["lang"]))


def predict_language(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` per row; ``score`` is the language's share of the words.

    Null texts and texts without a letter are :data:`UNKNOWN` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                found = np.zeros((part.num_rows, max(len(model.languages), 1)))
                if len(words.start) and model.languages:
                    counts = np.diff(words.first)
                    full = np.flatnonzero(counts)
                    found[full] = np.add.reduceat(word_languages(words, model), words.first[full]) / counts[full, None]
                best = found.argmax(1)
                letters = [any(map(str.isalpha, t.as_py() or "")) and bool(model.languages) for t in part.column("text")]
                names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
                score = np.where(letters, found.max(1), 0.0).clip(0, 1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id LONG, lang_pred STRING, score DOUBLE")


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document; a quarter of the ids is held out from learning."""
    docs = read_corpus(spark, tables_dir)
    held_out = F.coalesce(fold_of("doc_id", FOLDS) == HELD_OUT, F.lit(True)).alias("held_out")
    return predict_language(docs, learn(docs)).select("doc_id", held_out, "lang_pred", "score")
