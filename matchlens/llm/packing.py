"""Packing tokenised documents into training sequences with as little padding as possible.

Only the number of pieces of each length matters for the plan, so it is made
from a histogram with one entry per possible length. The longest pieces come
first; each looks up single lengths, pairs and triples that fill its gap
exactly and takes as many of them as are available, all at once. What has no
exact complement goes into the smallest gap that holds it. Documents are then
dealt to the planned places by their rank within their length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.text import read_corpus, slices
from matchlens.sources.sinks import materialize

SEQUENCE = 1024
#: Closes every document.
END_ID = 2
#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def encoder(ranks: bytes, added: bytes):
    """The tokenizer of a rank file's content (a base64 token and its id on each line) and its JSON file's added tokens."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    special = {}
    for token in json.loads(added)["added_tokens"]:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it")
        special[token["content"]] = token["id"]
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table, special_tokens=special)


@lru_cache(1)
def library_encoder(file: bytes):
    """The tokenizer library on the same vocabulary: slower, but it takes texts that :func:`encoder` refuses."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(file.decode())


def token_ids(text: str, ranks: bytes, file: bytes) -> list[int]:
    try:
        return encoder(ranks, file).encode(text, allowed_special="all")
    except ValueError:  # a very long run of one kind of character
        return library_encoder(file).encode(text, add_special_tokens=False).ids


def piece_bounds(n: int, size: int = SEQUENCE) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first."""
    first = n - (n - 1) // size * size
    return [(0, first), *((at, size) for at in range(first, n, size))]


def tokenised_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, task, place[, ids])`` for pieces of up to ``size`` tokens.

    ``vocabulary`` is the path of a rank file; the JSON file of the same name
    beside it lists the added tokens, which keep their own id where a text
    spells them. ``place`` counts pieces of equal length in a task.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    with open(os.path.splitext(vocabulary)[0] + ".json", "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((ranks, file.read()))
    schema = "doc_id LONG, piece INT, start LONG, length LONG, ids_crc32 LONG, task INT, place LONG"
    names = [c.split()[0] for c in schema.split(", ")] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, used = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array([*token_ids(text or "", *shared.value), END_ID], "<u4")
                    for k, (at, n) in enumerate(piece_bounds(len(ids), size)):
                        own = ids[at : at + n]
                        rows.append((doc_id, k, at, n, zlib.crc32(own.tobytes()), task, used[n], own.view("<i4"))[: len(names)])
                        used[n] += 1
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema + ", ids ARRAY<INT>" * with_ids)


def _exact_fill(gap: int, left: np.ndarray) -> tuple[int, ...]:
    """One to three available lengths that add up to ``gap``, the longest first; empty if there are none."""
    if gap and left[gap]:
        return (gap,)

    def pair(total: int, at_most: int) -> tuple[int, ...]:
        a = np.arange(min(at_most, total - 1), (total - 1) // 2, -1)
        fits = np.flatnonzero((left[a] > 0) & (left[total - a] > (a * 2 == total)))
        return (int(a[fits[0]]), int(total - a[fits[0]])) if len(fits) else ()

    if found := pair(gap, gap):
        return found
    for a in range(gap - 2, (gap - 1) // 3, -1):
        if left[a]:
            left[a] -= 1
            found = pair(gap - a, a)
            left[a] += 1
            if found:
                return (a, *found)
    return ()


def plan_sequences(lengths: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences are filled like that."""
    left = np.zeros(size + 1, np.int64)
    for n, count in lengths.items():
        left[n] = count
    full, rest = [], []
    for n in range(size, 0, -1):
        while left[n]:
            left[n] -= 1
            others = _exact_fill(size - n, left)
            left[n] += 1
            if n < size and not others:
                rest.append((n, int(left[n])))
                left[n] = 0
                break
            members = (n, *others)
            times = min(int(left[m]) // k for m, k in Counter(members).items())
            for m in members:
                left[m] -= times
            full.append((members, times))
    # Best fit for the rest, longest first; sequences with equal gaps are kept together.
    gaps: dict[int, list] = defaultdict(list)
    for n, count in rest:
        while count:
            room = min((g for g in gaps if g >= n and gaps[g]), default=None)
            if room is None:
                each = size // n
                if count >= each:
                    gaps[size - n * each].append(((n,) * each, count // each))
                if count % each:
                    gaps[size - n * (count % each)].append(((n,) * (count % each), 1))
                break
            members, times = gaps[room].pop()
            taken = min(times, count)
            if times > taken:
                gaps[room].append((members, times - taken))
            gaps[room - n].append(((*members, n), taken))
            count -= taken
    return full + [x for same in gaps.values() for x in same]


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows ``(first rank, first sequence, offset)`` by ascending rank."""
    used, out, sequence = Counter(), defaultdict(list), 0
    for members, times in plan:
        at = 0
        for n in members:
            out[n].append((used[n], sequence, at))
            used[n] += times
            at += n
        sequence += times
    return {n: np.array(rows, np.int64) for n, rows in out.items()}


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset[, ids]``.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are
    ignored. A null text is empty and still gives a piece, its end token.
    Repeated rows are packed one by one. Every piece lies in one sequence and
    the pieces of a sequence follow each other without a gap.
    """
    pieces = materialize(tokenised_pieces(docs, vocabulary, size, with_ids), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = docs.sparkSession.sparkContext.broadcast(places(plan_sequences(lengths, size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                own, steps = np.flatnonzero(length == n), table.value[n]
                step = steps[np.searchsorted(steps[:, 0], rank[own], "right") - 1]
                sequence[own], offset[own] = step[:, 1] + rank[own] - step[:, 0], step[:, 2]
            found = batch.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield found.select(["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids])

    ranked = pieces.join(bases, ["task", "length"]).withColumn("rank", F.col("base") + F.col("place"))
    return ranked.drop("task", "place", "base").mapInArrow(
        run,
        "doc_id LONG, piece INT, start LONG, length LONG, ids_crc32 LONG, sequence_id LONG, offset LONG"
        + ", ids ARRAY<INT>" * with_ids,
    )


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(read_corpus(spark, tables_dir), default_vocabulary())
