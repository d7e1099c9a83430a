"""Packed sequences: exact round trip of all tokens, no gaps, and close to the least possible number."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchlens.llm.packing import default_vocabulary, pack_documents, piece_bounds, plan_sequences
from tests.llm.brute import ODD_TEXTS, frame, random_texts


@pytest.mark.parametrize("seed", range(4))
def test_plan(seed):
    rng = random.Random(seed)
    lengths = Counter(min(1024, 1 + int(rng.expovariate(1 / 300))) for _ in range(3000))
    if seed == 3:
        lengths = Counter({700: 50, 600: 3, 400: 7, 200: 1, 1024: 9})
    plan = plan_sequences(lengths)
    assert sum((Counter({n: k * times for n, k in Counter(m).items()}) for m, times in plan), Counter()) == lengths
    assert all(sum(members) <= 1024 and times > 0 for members, times in plan)
    least = -(-sum(n * k for n, k in lengths.items()) // 1024)
    assert sum(times for _, times in plan) <= (64 if seed == 3 else 1.002 * least + 1)


def test_piece_bounds():
    assert piece_bounds(1) == [(0, 1)]
    assert piece_bounds(1024) == [(0, 1024)]
    assert piece_bounds(2049) == [(0, 1), (1, 1024), (1025, 1024)]


def test_round_trip(spark):
    texts = random_texts(3, 60, 300) + ODD_TEXTS + ["<|endoftext|> x", "a <|endoftext|> b", "a\n\n  b \n c", " " * 1_000_000 + "x"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)]
    docs = frame(spark, rows, "doc_id LONG, text STRING, length INT")
    packed = pack_documents(docs, default_vocabulary(), with_ids=True).collect()
    assert pack_documents(docs, default_vocabulary()).count() == len(packed)
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.piece, r.start, r.ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        want = reader.encode(text or "", add_special_tokens=False).ids + [2]
        parts = sorted(documents[i])[:: 2 if i == 0 else 1]
        assert np.concatenate([p[2] for p in parts]).tolist() == want


def test_no_rows(spark):
    assert pack_documents(frame(spark, []), default_vocabulary()).collect() == []
