"""Quality rules: does a text read like trusted text rather than like the raw corpus?

Two multinomials over hashed byte n-grams are counted in Spark, one over
trusted documents and one over the whole corpus. A document's score is its
mean log-likelihood ratio per n-gram, so length does not matter, and every
document is judged by the same fixed threshold. Plain rules come first: texts
that are too short or mostly repeat their own three-word phrases fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.substrings import window_hashes
from matchlens.llm.text import BASE, SPACE, mixed, read_corpus, slices, split_words, text_bytes, word_hashes

GRAM = 4
BUCKETS = 1 << 16
#: Weight of the raw corpus in the trusted multinomial, in n-grams; unseen n-grams then count mildly against a text.
PRIOR = 10_000
#: Least mean log-likelihood ratio (natural logarithm) of a document that is kept.
THRESHOLD = -0.5
#: Trusted ids that are broadcast at most (about 20 bytes each), so that no text is shuffled; more are joined by a shuffle.
BROADCAST_IDS = 5_000_000
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
SCORES = "doc_id LONG, n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG, base_failed BOOLEAN, score DOUBLE, kept BOOLEAN"


def gram_buckets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every n-gram, and where each text's n-grams begin; none spans two texts."""
    if len(data) < GRAM:
        return np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    n = len(data) - GRAM + 1
    code = np.zeros(n, np.uint32)
    for k in range(GRAM):
        code |= data[k : k + n].astype(np.uint32) << np.uint32(8 * k)
    whole = np.ones(n + GRAM, bool)
    for k in range(1, GRAM):
        whole[np.maximum(at[1:] - k, 0)] = False
    buckets = ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
    return buckets[whole[:n]], np.concatenate(([0], np.cumsum(whole[:n])))[np.minimum(at, n)]


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket, trusted documents against all.

    ``trusted`` lists ids in ``doc_id``. Without any trusted text all ratios
    are zero, and only the plain rules decide.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, at = gram_buckets(*text_bytes(part.column("text")))
                chosen = np.repeat(part.column("trusted").to_numpy(zero_copy_only=False), np.diff(at))
                raw += np.bincount(buckets, minlength=BUCKETS)
                good += np.bincount(buckets[chosen], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, raw[seen], good[seen])], ["bucket", "raw", "good"])

    flags = trusted.select(F.col("doc_id").cast("long"), F.lit(True).alias("trusted")).distinct()
    if flags.count() <= BROADCAST_IDS:
        flags = F.broadcast(flags)
    marked = docs.select(F.col("doc_id").cast("long"), "text").join(flags, "doc_id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted")
    )
    counts = marked.mapInArrow(count, "bucket LONG, raw LONG, good LONG").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("good").alias("good")
    ).toPandas()
    raw, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], good[counts["bucket"]] = counts["raw"], counts["good"]
    share = (raw + 1) / (raw.sum() + BUCKETS)
    return np.log((good + PRIOR * share) / (good.sum() + PRIOR) / share)


def _repeated_words(words, hashes: np.ndarray) -> np.ndarray:
    """Per text, words inside three-word windows that occur there at least twice."""
    n = np.diff(words.first)
    rows = np.repeat(np.arange(len(n)), n)
    windows = window_hashes(hashes, 3)
    inside = np.flatnonzero(rows[: len(windows)] == rows[2:]) if len(windows) else np.zeros(0, int)
    own = mixed(windows[inside] + rows[inside].astype(np.uint64) * BASE)
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice = inside[np.union1d(order[1:][same], order[:-1][same]).astype(int)]
    covered = np.zeros(len(rows), bool)
    for k in range(3):
        covered[twice + k] = True
    return np.bincount(rows[covered], minlength=len(n))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def judge(part: pa.RecordBatch, ratios: np.ndarray, threshold: float) -> list[np.ndarray]:
    """The columns of :data:`SCORES` after the id, for each text of ``part``."""
    texts = part.column("text")
    data, at = text_bytes(texts)
    words = split_words(texts)
    n_words = np.diff(words.first)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[at])

    repeats = _repeated_words(words, word_hashes(words))
    lines = np.array([_repeated_lines(data[a:b].tobytes()) for a, b in zip(at, at[1:])], np.int64)
    buckets, edge = gram_buckets(data, at)
    total = np.diff(np.concatenate(([0.0], np.cumsum(ratios[buckets])))[edge])
    score = total / np.maximum(np.diff(edge), 1)
    failed = (n_words < 50) | (100 * repeats > 50 * n_words)
    chars = per_text(~SPACE[data] & (data & 0xC0 != 0x80))
    return [n_words, chars, per_text(SYMBOLS[data]), lines, repeats, failed, score, ~failed & (score >= threshold)]


def quality_scores(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with the counts, the score and the verdict (see :data:`SCORES`).

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are
    ignored. A null text has no words. Repeated rows are judged one by one.
    """
    names = [c.split()[0] for c in SCORES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, judge(part, ratios, threshold))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCORES)


def good_documents(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(judge(part, ratios, threshold)[-1]))

    return docs.mapInArrow(run, docs.schema)


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that reviewers marked as good."""
    return read_corpus(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality counts and whether it is kept."""
    docs = read_corpus(spark, tables_dir)
    return quality_scores(docs, log_ratios(docs, trusted_ids(spark, tables_dir)))
