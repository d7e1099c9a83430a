"""The whole corpus pipeline on a small made-up corpus; its credentials are invented."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.brute import frame, random_texts

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars INT"


def write(spark, folder, docs, labels, benchmark):
    frame(spark, docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    frame(spark, labels, "doc_id LONG, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    frame(spark, benchmark, "item_id LONG, text STRING").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    clean = [" ".join(t.split()) for i in range(4) for t in random_texts(i, 30, 90, 900) if len(t.split()) > 70][:60]
    leak = " ".join(random_texts(99, 1, 40)[0].split()[:30])
    texts = clean + [clean[0], clean[1] + " " + leak, clean[2].upper().replace(" ", "!! "), "short", None]
    texts[3] += " password=hunter2222"
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    write(spark, tmp_path, rows, [(i, 1, 0) for i in range(0, 60, 2)], [(1, leak)])
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r for r in docs.collect()}
    n = len(clean)
    assert set(left["quality rules"]) == set(range(n + 2))
    assert n not in left["near-duplicates"] and 0 in left["near-duplicates"]
    assert set(left["near-duplicates"]) - set(left["benchmark decontamination"]) <= {n + 1}
    assert n + 1 not in left["benchmark decontamination"]
    assert left["secret scans"][3].text.endswith(" [secret]")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(left["secret scans"])


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
