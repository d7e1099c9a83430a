"""Log-probabilities of texts under a log-bilinear neural language model.

The vocabulary of the network is every word above a fixed share of the
training tokens, a class for every shape of rarer word, and the end of a text. The two words before predict the
next one: their context vectors add up, and the product with a word's own
vector, plus its bias, is its score. Two places back only the most frequent
words are told apart and the others stand for their class, so the exact
normalisers of all contexts fit in a table, made by batched matrix products. A
rarer word costs its class plus its smoothed share of the class, so
probabilities add up to one over all words.

Training is noise-contrastive, in numpy. It walks through the whole corpus in
rounds: every task trains on texts of its own from the same start, and the
average of the results starts the next round. Texts are dealt anew in parts of
equal size, so what is learned does not depend on how they are stored. A small
corpus is walked through again as long as the loss falls.

Word counts cover the whole training corpus. Words above a fixed share of it,
which bounds their number, are broadcast; the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.language import LOWER
from matchlens.llm.text import fold_of, read_corpus, slices, split_words, word_hashes
from matchlens.sources.sinks import materialize

FOLDS = 10
#: A word with at least one in so many training tokens is frequent; there are no more such words than that.
FREQUENT = 100_000
#: A frequent word has vectors of its own if it occurs at least so often.
LEAST = 10
#: Classes of rarer words: 3 kinds of punctuation at the end, accents or none, 16 groups of last letters.
CLASSES = 96
END = np.uint64(0)
WIDTH, NOISE, BATCH, RATE = 16, 16, 2048, 0.05
SMOOTH = 0.1
CELLS = np.arange((BATCH + NOISE) * WIDTH)
#: The end, the classes and the most frequent words: what is told apart two places before a word.
FAR = 512
#: Training tokens that a task walks through in a round, however the input is stored.
PART = 3_000_000
#: Rounds of one walk through a corpus that is large enough for them.
ROUNDS = 8
#: The corpus is walked through again while fewer training tokens were met than this,
#: unless the last walk lowered the loss by a smaller share than LEAST_GAIN.
ENOUGH, LEAST_GAIN = 20_000_000, 0.005
#: Weights that are averaged together.
BLOCK = 1 << 16


class Vocabulary(NamedTuple):
    hashes: np.ndarray  # of frequent words, ascending
    counts: np.ndarray
    ids: np.ndarray  # network word of each frequent word: its own or its class
    class_tokens: np.ndarray  # training tokens and distinct words in each class
    class_words: np.ndarray
    shares: np.ndarray  # of all training tokens, by network word
    far: np.ndarray  # what each network word counts as two places before a word
    tokens: int
    distinct: int


class Network(NamedTuple):
    near: np.ndarray  # context vectors of the word before
    far: np.ndarray  # and of the one before that; only the first FAR network words have one
    word: np.ndarray
    bias: np.ndarray


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and text number of every token; each text closes with :data:`END`."""
    words = split_words(texts)
    words = words._replace(data=LOWER[words.data])
    counts = np.diff(words.first)
    last = words.data[words.end - 1]
    mark = (last == ord(".")).astype(np.int64) + 2 * (last == ord(","))
    letter = words.data[np.maximum(words.end - 1 - (mark > 0), words.start)] % 16
    high = np.concatenate(([0], np.cumsum(words.data > 127)))
    accent = high[words.end] > high[words.start]
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(row)) + row
    total = len(row) + len(counts)
    hashes, kinds, rows = np.full(total, END), np.zeros(total, np.int64), np.zeros(total, np.int64)
    hashes[at], kinds[at] = np.maximum(word_hashes(words), np.uint64(1)), 16 * (3 * accent + mark) + letter
    rows[at] = row
    rows[np.cumsum(counts + 1) - 1] = np.arange(len(counts))
    return hashes, kinds, rows


def word_counts(docs: DataFrame) -> DataFrame:
    """``(hash, kind, n)`` of every distinct word of ``docs``, written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens_of(part.column("text"))[:2] for part in slices(batch, "text")]
            if parts:
                hashes, at, n = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
                kinds = np.concatenate([p[1] for p in parts])[at]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(kinds), pa.array(n)], ["hash", "kind", "n"])

    counts = docs.select("text").mapInArrow(run, "hash LONG, kind LONG, n LONG")
    return materialize(counts.groupBy("hash").agg(F.min("kind").alias("kind"), F.sum("n").alias("n")), "word_counts")


def vocabulary(counts: DataFrame) -> Vocabulary:
    classes = counts.where("hash != 0").groupBy("kind").agg(F.sum("n").alias("n"), F.count("n").alias("words")).toPandas()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    often = counts.where((F.col("n") * FREQUENT >= total) | (F.col("hash") == 0)).toPandas()
    hashes, n, kinds = often["hash"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.int64), often["kind"].to_numpy(np.int64)
    ids = 1 + kinds
    own = np.lexsort((hashes, -n))
    own = own[(hashes[own] != END) & (n[own] >= LEAST)]
    ids[own], ids[hashes == END] = 1 + CLASSES + np.arange(len(own)), 0
    tokens, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    tokens[classes["kind"]], words[classes["kind"]] = classes["n"], classes["words"]
    tokens -= np.bincount(kinds[own], n[own], CLASSES).astype(np.int64)
    words -= np.bincount(kinds[own], minlength=CLASSES)
    shares = np.full(1 + CLASSES + len(own), SMOOTH)
    np.add.at(shares, ids[own], n[own])
    shares[1 : 1 + CLASSES] += tokens
    shares[0] += n[hashes == END].sum()
    far = np.arange(len(shares), dtype=np.int32)
    far[ids[own]] = np.where(ids[own] < FAR, ids[own], 1 + kinds[own])
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], ids[order], tokens, words, shares / shares.sum(), far, int(total), int(distinct))


def look_up(vocab: Vocabulary, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash among the frequent words, and whether it is there."""
    if not len(vocab.hashes):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(vocab.hashes, hashes), len(vocab.hashes) - 1)
    return at, vocab.hashes[at] == hashes


def network_words(vocab: Vocabulary, hashes: np.ndarray, kinds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each token's network word and the two before it; the end word (0) stands before a text."""
    at, there = look_up(vocab, hashes)
    word = np.where(there, vocab.ids[at] if len(vocab.ids) else 0, 1 + kinds)
    word[hashes == END] = 0
    near, far = np.zeros_like(word), np.zeros_like(word)
    near[1:] = np.where(rows[1:] == rows[:-1], word[:-1], 0)
    far[2:] = np.where(rows[2:] == rows[:-2], vocab.far[word[:-2]], 0)
    return word, near, far


def start_network(vocab: Vocabulary, seed: int = 3) -> Network:
    rng = np.random.default_rng(seed)
    size = len(vocab.shares)
    near, far, word = (rng.normal(0, 0.1, (n, WIDTH)).astype(np.float32) for n in (size, min(size, FAR), size))
    return Network(near, far, word, np.log(vocab.shares).astype(np.float32))


def add_up(who: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``who``, and for each the sum of its rows."""
    order = np.argsort(who)
    ranked = who[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    place = np.empty(len(who), np.int64)
    place[order] = np.cumsum(new) - 1
    own, width = ranked[new], rows.shape[1]
    cells = CELLS[: len(own) * width].reshape(-1, width).take(place, 0)
    return own, np.bincount(cells.ravel(), rows.ravel(), len(own) * width).reshape(-1, width).astype(np.float32)


def train_on(net: Network, seen: Network, vocab: Vocabulary, words: np.ndarray, rng: np.random.Generator) -> float:
    """One noise-contrastive pass in place over the network words of whole texts; returns the sum of the losses met.

    A batch shares its noise words. ``seen`` keeps the squared gradients so
    far, which set each weight's step.
    """
    near, far = np.zeros_like(words), np.zeros_like(words)
    near[1:], far[2:] = words[:-1], vocab.far[words[:-2]]
    far[near == 0] = 0
    log_noise, upto = np.log(NOISE * vocab.shares).astype(np.float32), np.cumsum(vocab.shares)
    order, loss = rng.permutation(len(words)), 0.0
    for at in range(0, len(order), BATCH):
        own = order[at : at + BATCH]
        w, a, b = words[own], near[own], far[own]
        noise = np.minimum(np.searchsorted(upto, rng.random(NOISE), "right"), len(upto) - 1)
        context, target, others = net.near.take(a, 0) + net.far.take(b, 0), net.word.take(w, 0), net.word[noise]
        right = np.exp(log_noise[w] - np.einsum("ij,ij->i", context, target) - net.bias[w])
        wrong = np.exp(context @ others.T + (net.bias[noise] - log_noise[noise]))
        loss += float(np.log(1 + right).sum() + np.log(1 + wrong).sum())
        good, bad = 1 / (1 + right) - 1, 1 - 1 / (1 + wrong)
        back = good[:, None] * target + bad @ others
        every = np.concatenate((w, noise))
        met, pull = add_up(every, np.concatenate((good[:, None] * context, bad.T @ context)))
        biases = np.bincount(every, np.concatenate((good, bad.sum(0))))[met].astype(np.float32)
        changes = (add_up(a, back), add_up(b, back), (met, pull), (met, biases))
        for value, squares, (i, grad) in zip(net, seen, changes):
            total = squares[i] + grad * grad
            squares[i] = total
            value[i] -= RATE * grad / np.sqrt(total)
    return loss


def encoded(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """The network words of each text as 32-bit numbers, written once, with the round of training that each belongs to."""
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, kinds, rows = tokens_of(part.column("text"))
                words = network_words(shared.value, hashes, kinds, rows)[0].astype("<i4")
                ends = np.concatenate(([0], np.flatnonzero(hashes == END) + 1)).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(words)])], ["words"]
                )

    words = docs.select("text").mapInArrow(run, "words BINARY")
    rounds = min(ROUNDS, max(1, round(vocab.tokens / PART)))
    tasks = max(1, round(vocab.tokens / rounds / PART))
    # Texts get their round from their content, so that a repeated task deals them the same way.
    turn = F.pmod(F.xxhash64("words"), F.lit(rounds)).cast("int")
    return materialize(words.withColumn("round", turn).repartition(rounds * tasks), "network_words")


def train_round(texts: DataFrame, vocab: Vocabulary, weights: np.ndarray, turn: int) -> tuple[np.ndarray, float, int]:
    """Every task trains from the same ``weights`` on its own texts; their average by tokens, the sum of losses, and the tokens met."""
    shared = texts.sparkSession.sparkContext.broadcast((vocab, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, weights = shared.value
        weights = weights.copy()
        net, squares = networks(weights, len(vocab.shares))
        rng, seen, loss = np.random.default_rng((turn, TaskContext.get().partitionId())), 0, 0.0
        for batch in batches:
            for part in slices(batch, "words"):
                words = np.frombuffer(b"".join(part.column("words").to_pylist()), "<i4")
                loss += train_on(net, squares, vocab, words, rng)
                seen += len(words)
        if seen:
            blocks = [weights[at : at + BLOCK].tobytes() for at in range(0, len(weights), BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks))), pa.array(blocks), pa.array([seen] * len(blocks)), pa.array([loss] * len(blocks))],
                ["block", "weights", "seen", "loss"],
            )

    def average(rows: pa.Table) -> pa.Table:
        seen = rows["seen"].to_numpy()
        total = sum(np.frombuffer(w.as_py(), np.float32) * float(n) for w, n in zip(rows["weights"], seen))
        mean = (total / seen.sum()).astype(np.float32).tobytes()
        return pa.table({
            "block": rows["block"][:1], "weights": [mean], "seen": [int(seen.sum())], "loss": [float(rows["loss"].to_numpy().sum())]
        })

    schema = "block LONG, weights BINARY, seen LONG, loss DOUBLE"
    blocks = sorted(texts.mapInArrow(run, schema).groupBy("block").applyInArrow(average, schema).collect())
    shared.unpersist()
    if not blocks:
        return weights, 0.0, 0
    return np.frombuffer(b"".join(r.weights for r in blocks), np.float32), blocks[0].loss, blocks[0].seen


def networks(weights: np.ndarray, size: int) -> tuple[Network, Network]:
    """Views of the network and of its squared gradients in one row of ``weights``."""
    shapes = [(size, WIDTH), (min(size, FAR), WIDTH), (size, WIDTH), (size,)]
    parts = np.split(weights, np.cumsum([np.prod(s) for s in shapes * 2])[:-1])
    views = [p.reshape(s) for p, s in zip(parts, shapes * 2)]
    return Network(*views[:4]), Network(*views[4:])


def train(docs: DataFrame, vocab: Vocabulary) -> Network:
    """Train on all of ``docs``, round after round, each from the average of the last one."""
    texts, start = encoded(docs, vocab), start_network(vocab)
    weights = np.concatenate([x.ravel() for x in start] + [np.ones(x.size, np.float32) for x in start])
    rounds = [r["round"] for r in texts.select("round").distinct().orderBy("round").collect()]
    before = np.inf
    for walk in count(1):
        total, seen = 0.0, 0
        for turn in rounds:
            own = texts.where(F.col("round") == turn)
            tasks = max(1, round(vocab.tokens / len(rounds) / PART))
            weights, loss, met = train_round(own.select("words").coalesce(tasks), vocab, weights, walk * ROUNDS + turn)
            total, seen = total + loss, seen + met
        loss = total / max(seen, 1)
        if walk * seen >= ENOUGH or before - loss < LEAST_GAIN * loss or not seen:
            return networks(weights, len(vocab.shares))[0]
        before = loss


def normalisers(net: Network) -> np.ndarray:
    """Natural logarithm of the sum over all words, for every context: rows by word before, columns by the one before that.

    The exponential of a score is a product of one factor for each of the two
    words, so the sums of all contexts are one matrix product.
    """
    out = np.zeros((len(net.near), len(net.far)), np.float32)
    for at in range(0, len(net.bias), 2048):
        words, bias = net.word[at : at + 2048].T, net.bias[at : at + 2048]
        out += np.exp(net.near @ words) @ np.exp(net.far @ words + bias).T
    return np.log(out)


def score_texts(docs: DataFrame, counts: DataFrame, vocab: Vocabulary, net: Network) -> DataFrame:
    """One row per input row: ``doc_id, n_tokens, n_known, base_score, score`` (logarithms to base 10).

    ``base_score`` adds up the smoothed share of each token among the training
    tokens, ``score`` is the model's probability of the text. ``docs`` has an
    integer ``doc_id`` and a ``text``; a null text is just its end.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocab, net, normalisers(net)))
    whole = np.log10(vocab.tokens + SMOOTH * (vocab.distinct + 1))
    in_class = np.log10(vocab.class_tokens + SMOOTH * (vocab.class_words + 1))
    names = ["row", "doc_id", "hash", "n", "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, net, table = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                texts, (hashes, kinds, rows) = part.num_rows, tokens_of(part.column("text"))
                word, near, far = network_words(vocab, hashes, kinds, rows)
                at, often = look_up(vocab, hashes)
                count = np.where(often, vocab.counts[at] if len(at) and len(vocab.counts) else 0, 0)
                model = ((net.near[near] + net.far[far]) * net.word[word]).sum(1) + net.bias[word] - table[near, far]
                shaped = (word > 0) & (word <= CLASSES)
                share = np.where(often, np.log10(count + SMOOTH), 0.0)
                base = share - whole
                score = model / np.log(10) + np.where(shaped, share - in_class[kinds], 0.0)
                # What a frequent word adds is known here; of the others the count is still to come.
                totals = [np.bincount(rows, x, texts) for x in (np.ones(len(rows)), often & (count > 0), base, score)]
                rare = np.flatnonzero(~often)
                rare = rare[np.argsort(hashes[rare], kind="stable")]
                # Texts stay in order within a word, so that equal pairs of both lie side by side.
                new = np.flatnonzero((np.diff(hashes[rare], prepend=~hashes[rare[:1]]) != 0) | (np.diff(rows[rare], prepend=-1) != 0))
                first, times = rare[new], np.diff(new, append=len(rare))
                who = rows[first]
                ids = part.column("row").to_numpy()
                none = np.zeros(len(first))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate((ids, ids[who]))),
                    pa.concat_arrays([part.column("doc_id"), pa.nulls(len(first), pa.int64())]),
                    pa.array(np.concatenate((ids * 2 + 1, hashes[first].view(np.int64)))),
                    pa.array(np.concatenate((np.zeros(texts, np.int64), times))),
                    *(pa.array(np.concatenate((t, none)).astype(kind)) for t, kind in zip(totals, (np.int64, np.int64, float, float))),
                ], names)

    schema = "row LONG, doc_id LONG, hash LONG, n LONG, n_tokens LONG, n_known LONG, base_score DOUBLE, score DOUBLE"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    rare = counts.where(F.col("n") * FREQUENT < vocab.tokens).select("hash", F.col("n").alias("count"))
    count = F.coalesce("count", F.lit(0))
    share = F.col("n") * F.log10(count + SMOOTH)
    return rows.join(rare, "hash", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(count > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + share).alias("base_score"), F.sum(F.col("score") + share).alias("score"),
    ).drop("row")


def run_text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of the ids is held out from learning."""
    docs = read_corpus(spark, tables_dir)
    learned = docs.where(fold_of("doc_id", FOLDS) != 0)
    counts = word_counts(learned)
    vocab = vocabulary(counts)
    scores = score_texts(docs, counts, vocab, train(learned, vocab))
    held_out = F.coalesce(fold_of("doc_id", FOLDS) == 0, F.lit(True)).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", F.lit(vocab.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
