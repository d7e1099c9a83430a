"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparison is exact: fingerprints are compared in tiles with exclusive-or and
bit counts, and two tiles whose population counts lie further apart than the
radius are skipped, since their members must differ in more bits. To keep the
number of tiles in proportion to the corpus, fingerprints meet only where
they agree in some of their bit blocks, which two fingerprints within the
radius always do. Equal fingerprints are merged before anything is compared,
and a task passes on which fingerprints belong together, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.text import read_corpus
from matchlens.operators.graph import component_roots
from matchlens.sources.sinks import materialize

SEED = 42
TILE = 512
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 majority votes over the hashes of all word shingles, repeats included.

    A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` with the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id LONG, fingerprint LONG")


def block_masks(radius: int, blocks: int) -> list[int]:
    """Bit masks of which at least one hides every difference of up to ``radius`` bits."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(bits, blocks - radius)]


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of every link (a, b), and all that they hang together with, the smallest label."""
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return labels
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def tile_labels(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of ``prints`` (sorted by population count) the index of the first one it hangs together with."""
    ones = np.bitwise_count(prints)
    labels = np.arange(len(prints))
    for a in range(0, len(prints), TILE):
        left = prints[a : a + TILE, None]
        for b in range(a, len(prints), TILE):
            if int(ones[b]) - int(ones[min(a + TILE, len(prints)) - 1]) > radius:
                break
            near = np.bitwise_count(left ^ prints[None, b : b + TILE]) <= radius
            i, j = np.nonzero(near)
            labels = _joined(labels, i[i + a != j + b] + a, j[i + a != j + b] + b)
    return labels


def _links(radius: int):
    def linked(cells: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(cells, prepend=cells[:1] - 1, append=cells[-1:] + 1))
        a, b = [nodes[:0]], [nodes[:0]]
        for at, end in zip(edges[:-1], edges[1:]):
            if end - at > 1:
                order = at + np.argsort(np.bitwise_count(prints[at:end]), kind="stable")
                labels = tile_labels(prints[order], radius)
                moved = np.flatnonzero(labels != np.arange(len(labels)))
                a.append(nodes[order[moved]])
                b.append(nodes[order[labels[moved]]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("cell", "fingerprint", "node")]
            new[1] = new[1].view(np.uint64)
            rest = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
            cut = int(np.searchsorted(rest[0], rest[0][-1]))  # the last cell may go on
            if cut:
                yield linked(*(x[:cut] for x in rest))
                rest = [x[cut:] for x in rest]
        if rest is not None and len(rest[0]):
            yield linked(*rest)

    return run


def near_links(nodes: DataFrame, radius: int = 3, blocks: int | None = None, most: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` that join all nodes whose fingerprints are within ``radius`` bits.

    ``nodes`` holds distinct ``fingerprint`` with a distinct ``node`` each. The
    links connect what belongs together without listing every pair. More
    ``blocks`` mean more copies of each row and fewer comparisons; the result
    is the same. By default there are as many as keep the average cell under
    about a thousand rows. A cell of over ``most`` rows is dealt out as pairs
    of smaller tiles.
    """
    n = nodes.count()
    blocks = blocks or next(b for b in range(radius + 1, 65) if b == radius + 6 or n >> (64 * (b - radius) // b) < 1000)
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius, blocks)]
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in enumerate(signed)])
    rows = nodes.select("fingerprint", "node", F.explode(masks).alias("b")).select(
        "fingerprint", "node", F.xxhash64("b.i", F.col("fingerprint").bitwiseAND(F.col("b.m"))).alias("key")
    )
    large = rows.groupBy("key").count().where(F.col("count") > most).select(
        "key", F.ceil(2 * F.col("count") / most).alias("tiles")
    )
    own = F.pmod(F.xxhash64("fingerprint"), "tiles")
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("tiles"), F.lit(1)) - 1))
    cells = rows.join(large, "key", "left").select("fingerprint", "node", "key", own.alias("own"), other.alias("other"))
    cell = F.when(F.col("own").isNull(), F.col("key")).otherwise(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    )
    dealt = cells.select(cell.alias("cell"), "fingerprint", "node").repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(_links(radius), "a LONG, b LONG")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per input row.

    ``component_id`` is the smallest id that a chain of links reaches, the
    document itself included. ``docs`` has an integer ``doc_id`` and a
    ``text``; other columns are ignored. Null, empty and blank texts share
    fingerprint 0 and are linked like any other. Rows with a null id get a
    component only if some linked document has an id.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    # Read back, the merged fingerprints carry no partitioning, so Spark can split a large group of copies in the last join.
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    roots = component_roots(near_links(nodes.where("node IS NOT NULL"), radius, blocks))
    groups = nodes.join(roots, F.col("node") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only the document of smallest id from each group of near-duplicates."""
    copies = near_duplicates(docs, shingle, radius).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the group of near-duplicates it belongs to."""
    groups = near_duplicates(read_corpus(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
