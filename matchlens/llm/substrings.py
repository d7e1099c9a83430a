"""Removal of passages that already occurred earlier in the corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Of the
windows with equal words only the earliest (smallest document id, then
smallest start) stays; words covered by any later one are removed, so
overlapping repeated windows merge into maximal intervals.

How it runs: a task first drops the windows that it has already seen itself,
so a passage shared by a third of the corpus leaves each batch of rows once.
What remains is dealt out in parts as packed byte arrays (about fifteen bytes
a window), equal windows to the same part, and each part is sorted on its own.
The number of parts follows the size of the corpus, and windows around a very
common phrase are spread over all parts, so a part stays small. Only the starts
of repeated windows travel back to the documents.

Windows count as equal when 96 bits of two independent hashes agree. Among
10**13 windows the chance that any two different ones do is below one percent,
apart from windows that differ only in words whose own 64-bit hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.text import mixed, read_corpus, slices, split_words, word_hashes
from matchlens.sources.sinks import materialize

#: Odd multipliers of the two window hashes (arithmetic modulo 2**64).
STEP, SECOND_STEP = 0xD1342543DE82EF95, 0xAF251AF3B0F025B5
#: Bytes of text whose windows are compared before they leave the task.
RUN = 8 << 20
#: Bytes of text for each part that windows are dealt out to.
PART = 4 << 20
#: A phrase is common if so many windows would follow it into one part; one document in SAMPLE is asked.
COMMON, SAMPLE = 250_000, 100
BLOCK = ("doc_id", "n", "start", "hash", "tail")


def packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: small numbers leave runs of zeros that compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def window_hashes(words: np.ndarray, width: int, step: int = STEP) -> np.ndarray:
    """Hash of each run of ``width`` word hashes, from one running sum (arithmetic modulo 2**64)."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    powers = np.multiply.accumulate(np.full(len(words), step, np.uint64))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)))
    inverse = np.multiply.accumulate(np.full(len(words) - width + 1, pow(step, -1, 1 << 64), np.uint64))
    return mixed((total[width:] - total[:-width]) * inverse)


def anchors(words: np.ndarray, width: int) -> np.ndarray:
    """For each window the least hash of its three-word phrases.

    Equal windows have equal anchors, and neighbouring windows mostly share
    theirs, so dealing windows out by anchor keeps runs of them together.
    """
    least, have, want = window_hashes(words, min(3, width)), 1, width - min(3, width) + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def window_tails(words: np.ndarray, width: int) -> np.ndarray:
    """32 more bits of each window, independent of its hash."""
    return (window_hashes(mixed(words + np.uint64(1)), width, SECOND_STEP) >> np.uint64(32)).astype(np.uint32)


def _windows(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Row, first word, hash, further hash bits and anchor of every window of the batch."""
    found, row = [], 0
    for part in slices(batch, "text"):
        words = split_words(part.column("text"))
        own = word_hashes(words)
        hashes = window_hashes(own, width)
        counts = np.diff(words.first)
        rows = np.repeat(np.arange(len(counts)), counts)
        start = np.arange(len(rows)) - words.first[rows]
        inside = np.flatnonzero(rows[: len(hashes)] == rows[width - 1 :]) if len(hashes) else []
        near = anchors(own, width)[inside] if len(hashes) else hashes
        tails = window_tails(own, width)[inside]
        found.append((rows[inside] + row, start[inside].astype(np.uint32), hashes[inside], tails, near))
        row += part.num_rows
    return tuple(np.concatenate(x) for x in zip(*found))


def _block(part: int, ids: np.ndarray, start: np.ndarray, hashes: np.ndarray, tails: np.ndarray) -> dict:
    """Windows ordered by document and start: ids once per document, starts as differences."""
    edge = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    return {
        "part": part,
        "doc_id": packed(ids[edge]),
        "n": packed(np.diff(np.append(edge, len(ids))).astype(np.uint32)),
        "start": packed(np.diff(start, prepend=start[:0].dtype.type(0))),
        "hash": packed(hashes),
        "tail": packed(tails),
    }


def _first_of_equals(order: np.ndarray, hashes: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """For windows in an ``order`` that puts equal ones side by side, the first of each one's equals."""
    head = np.ones(len(order), bool)
    head[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (tails[order[1:]] != tails[order[:-1]])
    return order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]


def common_anchors(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted anchors that many windows share, estimated from a sample of the documents.

    They only decide which part a window goes to, never whether it is a repeat.
    There is at most one for every ``COMMON`` windows of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", RUN)):
            near, n = np.unique(_windows(batch, width)[-1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(near.view(np.int64)), pa.array(n)], ["anchor", "n"])

    asked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).mapInArrow(count, "anchor LONG, n LONG")
    found = asked.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") * SAMPLE > COMMON).select("anchor")
    return np.sort(found.toPandas()["anchor"].to_numpy(np.int64).view(np.uint64))


def _first_in_batch(width: int, parts: int, common: np.ndarray):
    schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in BLOCK)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part.sort_by("doc_id") for whole in batches for part in slices(whole, "text", RUN)):
            rows, start, hashes, tails, near = _windows(batch, width)
            if not len(rows):
                continue
            ids = batch.column("doc_id").to_numpy()[rows]
            order = np.lexsort((start, ids, tails, hashes))
            first = _first_of_equals(order, hashes, tails)
            # Rows that share an id can repeat the earliest window itself.
            again = np.zeros(len(order), bool)
            again[order] = (ids[order] != ids[first]) | (start[order] != start[first])
            out = []
            # Windows seen earlier in this batch are settled: they travel without a hash.
            if again.any():
                out.append(_block(int(ids[0] % parts), ids[again], start[again], hashes[:0], tails[:0]))
            if len(common):
                shared = common[np.searchsorted(common, near).clip(max=len(common) - 1)] == near
                near = np.where(shared, hashes, near)
            part = mixed(near) % np.uint64(parts)
            part[again] = parts
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            for k in range(parts):
                if len(mine := order[edges[k] : edges[k + 1]]):
                    out.append(_block(k, ids[mine], start[mine], hashes[mine], tails[mine]))
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def _later_windows(group: pa.Table) -> pa.Table:
    """Of one part: the starts of windows that are not the earliest of their hash, by document."""
    ids, starts, hashes, tails, settled = [], [], [], [], []
    for row in group.to_pylist():
        n = unpacked(row["n"], "u4")
        ids.append(np.repeat(unpacked(row["doc_id"], "i8"), n))
        starts.append(np.cumsum(unpacked(row["start"], "u4"), dtype=np.uint32))
        done = not row["hash"]
        hashes.append(np.zeros(len(ids[-1]), np.uint64) if done else unpacked(row["hash"], "u8"))
        tails.append(np.zeros(len(ids[-1]), np.uint32) if done else unpacked(row["tail"], "u4"))
        settled.append(np.full(len(ids[-1]), done))
    ids, starts, hashes, tails, settled = map(np.concatenate, (ids, starts, hashes, tails, settled))
    fresh = np.flatnonzero(~settled)
    order = fresh[np.argsort(hashes[fresh])]
    twice = hashes[order[1:]] == hashes[order[:-1]]
    order = order[np.append(twice, False) | np.append(False, twice)] if len(order) else order
    order = order[np.lexsort((starts[order], ids[order], tails[order], hashes[order]))]
    first = _first_of_equals(order, hashes, tails)
    # Rows that share an id repeat the same window; that is one occurrence.
    later = (ids[order] != ids[first]) | (starts[order] != starts[first])
    found = np.concatenate((order[later], np.flatnonzero(settled)))
    found = found[np.lexsort((starts[found], ids[found]))]
    ids, starts = ids[found], starts[found]
    edge = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else np.zeros(0, int)
    lists = pa.ListArray.from_arrays(pa.array(np.append(edge, len(ids)), pa.int32()), pa.array(starts.astype(np.int32)))
    return pa.table({"doc_id": ids[edge], "starts": lists})


def repeated_windows(docs: DataFrame, width: int = 20, parts: int | None = None) -> DataFrame:
    """``(doc_id, starts)``: first words of windows whose words also start earlier in the corpus.

    A document can have several rows, one per part. By default there is a part
    for every ``PART`` bytes of text, and 16 at least.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = parts or max(16, -(-size // PART))
    # A corpus that small has no phrase with COMMON windows.
    common = common_anchors(docs, width) if size > COMMON else np.zeros(0, np.uint64)
    blocks = "part INT, " + ", ".join(f"{c} BINARY" for c in BLOCK)
    windows = docs.mapInArrow(_first_in_batch(width, parts, common), blocks)
    # As many partitions as parts: what one task reads doesn't grow with the corpus.
    later = windows.repartition(parts, "part").groupBy("part").applyInArrow(_later_windows, "doc_id LONG, starts ARRAY<INT>")
    return materialize(later, "repeated_windows")


def _without(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                total, removed, kept = [], [], []
                for text, found in zip(part.column("text").to_pylist(), part.column("found").to_pylist()):
                    words = (text or "").encode().split()
                    total.append(len(words))
                    if found:
                        change = np.zeros(len(words) + width + 1, np.int64)
                        at = np.concatenate([np.asarray(x) for x in found])
                        at = np.unique(at[at < len(words)])
                        change[at] += 1
                        change[at + width] -= 1
                        stay = np.flatnonzero(np.cumsum(change)[: len(words)] == 0)
                        words = [words[i] for i in stay]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return run


def remove_repeats(docs: DataFrame, width: int = 20, parts: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, text`` (the kept words joined by a space).

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are
    ignored. A null or empty text has no words. Texts shorter than a window
    stay whole. Rows that share an id count as one document: what is removed
    from one is removed from all. A row with a null id stays whole and removes
    nothing elsewhere.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = repeated_windows(docs, width, parts).groupBy("doc_id").agg(F.collect_list("starts").alias("found"))
    return docs.join(found, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        _without(width), "doc_id LONG, n_words LONG, n_removed LONG, text STRING"
    )


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier 20-word passages, and a digest of what is left."""
    kept = remove_repeats(read_corpus(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
