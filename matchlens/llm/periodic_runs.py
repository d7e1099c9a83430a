"""Passages that repeat one phrase over and over, found as runs of their words.

A run of period ``p`` consists of copies of a Lyndon word, the least rotation
of the repeated phrase. The first phase of Baier's suffix sorter groups the
places of a text by their longest Lyndon word, from the greatest group down.
Done under an order of the words and under its reverse, one of the two meets
the repeated phrase of every run. Where places of one group follow each other
at the distance of their word, the common extension to both sides is the run.

Only words in reach of a run are grouped: each short window of words within a
run occurs again one period away, so everything outside repeated windows is
left out beforehand.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.substrings import window_hashes
from matchlens.llm.text import mixed, slices, split_words, word_hashes

RUNS = "ARRAY<STRUCT<start: LONG, length: LONG, period: LONG>>"


def lyndon_groups(letters: list[int]) -> tuple[list[int], list[int]]:
    """Of each place the length of the longest Lyndon word that starts there, and a number that equal words share.

    Letters are ordered by value. A 0 separates texts: no word contains one,
    and its own entries are 0.
    """
    n = len(letters)
    members, of = defaultdict(list), letters.copy()
    for place, letter in enumerate(letters):
        members[letter].append(place)
    order = sorted(members.keys() | {0})
    below, above = dict(zip(order[1:], order)), dict(zip(order, order[1:]))
    size = dict.fromkeys(order, 1)
    length, name, left = [0] * n, [0] * n, list(range(n))
    group, fresh = order[-1], order[-1] + 1
    while group:
        # Places that have not moved on to a greater group.
        mine = [place for place in members.pop(group) if of[place] == group]
        own = size[group]
        for place in mine:
            length[place], name[place], left[place] = own, group, place - 1
        # The nearest lower place before each; its word takes in this group's, as often as it stands there.
        times = Counter()
        for place in mine:
            at = place - 1
            while at >= 0 and left[at] != at:
                at = left[at]
            while place != at and left[place] != at:
                left[place], place = at, left[place]
            if at >= 0 and letters[at]:
                times[at] += 1
        taken = defaultdict(list)
        for place, count in times.items():
            taken[of[place], count].append(place)
        for old, count in sorted(taken, key=lambda key: -key[1]):
            members[fresh] = moved = taken[old, count]
            for place in moved:
                of[place] = fresh
            size[fresh] = size[old] + count * own
            over = above[old]
            above[old], below[fresh], above[fresh], below[over] = fresh, old, over, fresh
            fresh += 1
        group = below[group]
    return length, name


def word_runs(letters: list[int], least_length: int, least_exponent: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run that is long enough, ascending; no run contains a 0."""
    found, n, most = set(), len(letters), max(letters, default=0) + 1
    for order in (letters, [x and most - x for x in letters]):
        length, name = (np.array(x, np.int64) for x in lyndon_groups(order))
        place = np.arange(n)
        follows = place + length
        again = np.zeros(n, bool)
        inside = (length > 0) & (follows < n)
        again[inside] = name[follows[inside]] == name[inside]
        first = again.copy()
        first[follows[again]] = False
        for start in np.flatnonzero(first).tolist():
            period, end = int(length[start]), start
            while end < n and name[end] == name[start]:
                end += period
            if end - start < (least_exponent - 1) * period:
                continue
            while start and letters[start - 1] and letters[start - 1] == letters[start - 1 + period]:
                start -= 1
            while end < n and letters[end] and letters[end] == letters[end - period]:
                end += 1
            if end - start >= max(least_length, least_exponent * period):
                found.add((start, end - start, period))
    return sorted(found)


def _repeating(words: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window of ``width`` words that occurs more than once in its text."""
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= width:
        inside = np.flatnonzero(row[: len(words) - width + 1] == row[width - 1 :])
        keys = mixed(window_hashes(words, width)[inside] + mixed(row[inside].astype(np.uint64)))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        starts = inside[order[np.append(same, False) | np.append(False, same)]] if len(order) else inside
        covered[starts] += 1
        np.subtract.at(covered, starts + width, 1)
    return np.cumsum(covered)[:-1] > 0


def _runs_of_texts(texts: pa.Array, least_length: int, least_exponent: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has one."""
    words = split_words(texts)
    hashes = word_hashes(words)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    width = min(max(least_length, least_exponent * p) - p for p in range(1, least_length + 1))
    near = np.flatnonzero(_repeating(hashes, row, width))
    found = defaultdict(list)
    if not len(near):
        return found
    # Stretches side by side, with a 0 between them.
    breaks = np.flatnonzero((np.diff(near) > 1) | (np.diff(row[near]) > 0)) + 1
    letters = np.insert(np.unique(hashes[near], return_inverse=True)[1] + 1, breaks, 0)
    origin = np.insert(near, breaks, -1)
    for start, length, period in word_runs(letters.tolist(), least_length, least_exponent):
        text = int(row[origin[start]])
        found[text].append((int(origin[start] - words.first[text]), length, period))
    return found


def _without_repeats(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    words = (text or "").encode().split()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """``(doc_id, runs, text)``: every run of each text, and its words without the repeats, joined by a space.

    A run is a stretch of words that repeats with a smallest period, has
    ``least_length`` words and ``least_exponent`` periods (3 or more) at least,
    and can't be extended. Runs are listed as ``(start, length, period)`` in
    words, by start and then period; of each, the first period stays in the
    text. Every row gives a row, repeated ones too; null and empty texts have
    no words. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if least_exponent < 3 or least_length < 2:
        raise ValueError("runs have 3 periods and 2 words at least")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.name for field in kind.value_type]
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                found = _runs_of_texts(texts, least_length, least_exponent)
                runs = [[dict(zip(names, r)) for r in found.get(i, [])] for i in range(len(texts))]
                kept = [_without_repeats(text.as_py(), found.get(i, [])) for i, text in enumerate(texts)]
                columns = [part.column("doc_id"), pa.array(runs, kind), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id LONG, runs {RUNS}, text STRING")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most often, and digests of all runs and of the kept text.

    ``exponent_milli`` is the number of periods in thousandths. Of equally
    often repeated runs the earliest counts, then that of the smallest period.
    """
    most = F.array_max(
        F.transform("runs", lambda r: F.struct(r.length / r.period, (-r.start).alias("s"), (-r.period).alias("p"), r.length.alias("n")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return collapsed.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.s")).alias("start"),
        F.col("most.n").alias("length"),
        (-F.col("most.p")).alias("period"),
        F.expr("1000 * most.n div -most.p").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
