"""Reading corpora and splitting Arrow text columns into words.

A word is a maximal run of characters other than the ASCII white space
(space and ``\\t \\n \\v \\f \\r``). Splitting works on the UTF-8 bytes, where no
multi-byte character contains an ASCII byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Odd multiplier of the polynomial hashes of bytes within a word.
BASE = np.uint64(0x9E3779B97F4A7C15)


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold_of(id_col: str, folds: int) -> Column:
    """A stable fold number from the id's text; a null id has a null fold."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` holding up to ``limit`` bytes of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(total):
        before = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more offset at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


class Words(NamedTuple):
    """Words of several texts: byte ranges in ``data``, and the index of each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array) -> Words:
    data, at = text_bytes(texts)
    solid = ~SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    lengths = words.end - words.start
    begin = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    within = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), BASE))
    values = words.data[within + np.repeat(words.start, lengths)].astype(np.uint64) + np.uint64(1)
    return mixed(np.add.reduceat(values * powers[within], begin))
