"""SimHash groups against a bit-by-bit fingerprint and a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from matchlens.llm.simhash import fingerprint, near_duplicates, near_links, one_per_group
from matchlens.operators.graph import component_roots
from tests.llm.brute import ODD_TEXTS, WORD, frame, random_texts


def plain_print(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict) -> dict:
    """Smallest id reachable over links of 3 or fewer bits."""
    label = {i: i for i in prints}
    moved = True
    while moved:
        moved = False
        for i in prints:
            least = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
            moved |= least != label[i]
            label[i] = min(label[i], least)
    return label


def test_documents(spark):
    texts = random_texts(1, 40) + ODD_TEXTS + random_texts(1, 10) + ["A B c D", "a b c d E", "a\nb", "a b"]
    rng = random.Random(2)
    long = random_texts(8, 1, 2000)[0].split()
    for _ in range(20):  # near copies
        long[rng.randrange(len(long))] = "other"
        texts.append(" ".join(long))
    rows = [(900 - 3 * i, t) for i, t in enumerate(texts)]
    want = {i: plain_print(t) for i, t in rows}
    assert {i: fingerprint(t) for i, t in rows} == want
    label = groups(want)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: (want[i], label[i]) for i in want}
    assert len(set(label.values())) < len({t for _, t in rows})
    kept = one_per_group(frame(spark, [(*r, "x") for r in rows], "doc_id LONG, text STRING, component_id STRING"))
    assert {r.doc_id for r in kept.collect()} == set(label.values())


@pytest.mark.parametrize("blocks, most", [(None, 20_000), (4, 20), (6, 20_000)])
def test_links_of_chained_fingerprints(spark, blocks, most):
    rng = random.Random(3)
    prints = {}
    for i in range(300):
        base = rng.choice(list(prints.values())) if prints and rng.random() < 0.6 else rng.getrandbits(64)
        prints[i] = base ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 3, 4])))
    prints = {i: p for p, i in {p: i for i, p in reversed(prints.items())}.items()}
    rows = [(p - 2**64 if p >> 63 else p, i) for i, p in prints.items()]
    links = near_links(frame(spark, rows, "fingerprint LONG, node LONG"), blocks=blocks, most=most)
    roots = {r.id: r.component for r in component_roots(links).collect()}
    assert {i: roots.get(i, i) for i in prints} == groups(prints)


def test_no_rows(spark):
    assert near_duplicates(frame(spark, [])).collect() == []
