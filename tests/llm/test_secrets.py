"""Credential spans in made-up texts. None of the keys and passwords here is real."""

from __future__ import annotations

import hashlib
import random
import re
import string

from matchlens.llm.secrets import candidates, copied_values, find_secrets, mask_secrets, run_secret_spans, scan
from tests.llm.brute import ODD_TEXTS, frame

SCHEMA = "doc_id LONG, text STRING, source STRING, n_chars INT, spans STRING"
FORMS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 20),
    "hex": (r"[0-9a-f]+", 0, 0, 24),
}


def by_hand(text):
    spans = []
    for k, (pattern, flags, group, least) in enumerate(FORMS.values()):
        spans += [(m.start(), k, m.end()) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return [f"{list(FORMS)[k]}:{a}:{b}" for a, k, b in sorted(spans)]


def made_up(seed):
    rng = random.Random(seed)
    bits = ["password", "TOKEN", "Api_Key", "ſecret", "secret", " : ", "=", '"', "'", "hunter22", "abc", "AKIA", "ABCDEFGHIJ234567", "é", " ", "\n"]
    return "".join(rng.choice(bits + ["".join(rng.choices("0123456789abcdef", k=rng.randint(5, 40)))]) for _ in range(40))


def random_key(seed):
    rng = random.Random(seed)
    return "".join(rng.choices(string.ascii_letters + string.digits, k=32)) + "aA1"


def test_known_forms():
    for text in [made_up(i) for i in range(300)] + ODD_TEXTS:
        assert [f"{k}:{a}:{b}" for k, a, b, _ in candidates(text) if k != "random"] == by_hand(text)


def test_query_digest(spark, tmp_path):
    rows = [(i, t, "s", 0, "") for i, t in enumerate([made_up(i) for i in range(40)] + ODD_TEXTS)]
    frame(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in run_secret_spans(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        spans = by_hand(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert (got[i].n_assign, got[i].n_hex) == tuple(sum(s.startswith(k) for s in spans) for k in ("assign", "hex"))
        assert set(spans) <= set(got[i].spans.split(",")) | {""}


def test_copied_examples_are_told_from_live_keys(spark):
    live, example = random_key(1), random_key(2)
    rows = [(i, f"use {example} here", f"owner{i % 4}", 0, "") for i in range(12)]
    rows += [(20, f"x {live} y", "owner1", 0, ""), (21, f"x {live} y", "owner1", 0, ""), (None, None, None, None, None)]
    docs = frame(spark, rows, SCHEMA)
    assert copied_values(scan(docs, "source", "doc_id")).count() == 1
    got = {r.doc_id: [(s.kind, s.live) for s in r.spans] for r in find_secrets(docs).collect()}
    assert got == {**{i: [] for i in range(12)}, 20: [("random", True)], 21: [("random", True)], None: []}
    masked = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert masked[20].text == "x [secret] y" and masked[20].n_chars == 12
    assert masked[3].text == rows[3][1] and masked[None].text is None


def test_keys_repeated_by_one_owner_stay_live(spark):
    repeated, mirrored, spread = random_key(3), random_key(4), random_key(5)
    rows = [(i, f"note {i} {repeated} end", "owner1", 0, "") for i in range(8)]
    rows += [(10 + i, f"x {mirrored} y", f"owner{i % 2}", 0, "") for i in range(8)]
    rows += [(20 + i, f"note {i} {spread} end", f"owner{i % 2}", 0, "") for i in range(8)]
    masked = {r.doc_id: r.text for r in mask_secrets(frame(spark, rows, SCHEMA)).collect()}
    assert masked == {i: text if i >= 20 else f"note {i} [secret] end" if i < 10 else "x [secret] y" for i, text, *_ in rows}


def test_live_spans_are_counted(spark, tmp_path):
    rows = [(i, f"password=example{'' if i else 'own'}", f"owner{i}", 0, "") for i in range(5)]
    frame(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.n_live) for r in run_secret_spans(spark, str(tmp_path)).collect()}
    assert got == {0: (1, 1), **{i: (1, 0) for i in range(1, 5)}}


def test_overlapping_spans_are_masked_once(spark):
    text = "é password=" + "0123456789abcdef" * 2 + "! api_key: qwertz9"
    docs = frame(spark, [(1, text, "a", 0, ""), (1, text, "a", 0, ""), (2, "", "a", 0, "")], SCHEMA)
    assert sorted(r.text for r in mask_secrets(docs).collect()) == ["", *["é [secret]! [secret]"] * 2]
    assert mask_secrets(frame(spark, [], SCHEMA)).collect() == []
