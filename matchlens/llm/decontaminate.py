"""Removal of benchmark passages from training text, in DataFrame operations alone.

Words are lower-cased runs of letters, digits and non-ASCII characters. Every
run of ten words of a benchmark item is a window (a shorter item is one
window). The distinct windows are hashed and broadcast; each document window
is looked up by its hash, and a hit counts only if the words are equal.
Nothing but hits is shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.text import read_corpus

WIDTH = 10
#: Characters between words, before and after lower-casing.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Distinct benchmark windows that are broadcast at most (about 200 bytes each); more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def words_of(text: str) -> Column:
    """Lower-cased words; only the letters A to Z change, so plain lower() serves ASCII texts alone."""
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), GAP), "")


def windows_in(words: Column, width: int) -> Column:
    """Each run of ``width`` words."""
    count = F.size(words) - width + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.slice(words, i, width))


def benchmark_windows(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(window, items, hash, n)``: each distinct window with the items it stands in.

    ``benchmark`` has ``item_id`` and ``text``. Items without words or
    without an id have no windows.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string"), words_of("text").alias("words"))
    words = F.col("words")
    found = F.when(F.size(words) >= width, windows_in(words, width)).otherwise(F.array(words))
    return (
        items.where(F.size("words") > 0)
        .select("item_id", F.explode(found).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
        .select("window", "items", F.xxhash64("window").alias("hash"), F.size("window").alias("n"))
    )


def with_key(docs: DataFrame) -> DataFrame:
    """A document is told apart by its id and its text, so that repeated ids do no harm."""
    return docs.withColumn("text_hash", F.xxhash64("text"))


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(doc_id, text_hash, spans, items)`` of the documents that hold a benchmark window.

    ``spans`` are sorted ``struct(start, n)`` in words; they can overlap.
    """
    windows = benchmark_windows(benchmark, width)
    sizes = windows.groupBy("n").count().collect()
    few = sum(r["count"] for r in sizes) <= BROADCAST_WINDOWS
    lengths = F.array(*[F.lit(r.n) for r in sizes]) if sizes else F.array().cast("array<int>")
    last = F.size("words") - min((r.n for r in sizes), default=width)
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    # Without lambda functions all of this compiles into one loop, in which a window is only a view of its text's words.
    seen = (
        with_key(docs.select("doc_id", "text")).select("doc_id", "text_hash", words_of("text").alias("words"))
        .select("*", F.explode(starts).alias("start"))
        .select("*", F.explode(lengths).alias("long"))
        .where("start + long <= size(words)")
    )
    if few:
        # The benchmark's own length in the comparison keeps the words out of the join's key.
        same = F.slice("words", F.col("start") + 1, F.col("n")) == F.col("window")
        found = F.xxhash64(F.slice("words", F.col("start") + 1, F.col("long"))) == F.col("hash")
        hits = seen.join(F.broadcast(windows), found & same)
    else:
        own = seen.select("doc_id", "text_hash", "start", F.slice("words", F.col("start") + 1, F.col("long")).alias("window"))
        hits = own.join(windows, "window")
    return hits.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "n"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def _covered(spans: Column) -> Column:
    """Words inside any of the sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["n"])
        return F.struct(end.alias("end"), (acc["total"] + end - F.greatest(acc["end"], span["start"])).alias("total"))

    return F.aggregate(spans, start, add, lambda acc: acc["total"])


def mark_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_hit, items, contaminated``.

    Null, empty and punctuation-only texts have no words and are clean; other
    columns of ``docs`` are ignored. ``items`` are the ids, as text, of the
    benchmark items with a window in the document.
    """
    spans = contaminated_spans(docs, benchmark, width)
    counted = with_key(docs.select("doc_id", "text")).select(
        "doc_id", "text_hash", F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), ANY_GAP), "")).cast("long").alias("n_words")
    )
    joined = _matched(counted, spans, "left")
    hit = F.coalesce(_covered(F.col("b.spans")), F.lit(0)).cast("long")
    return joined.select(
        "a.doc_id", "a.n_words", hit.alias("n_hit"),
        F.coalesce("b.items", F.array().cast("array<string>")).alias("items"), (hit > 0).alias("contaminated"),
    )


def _matched(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join keyed documents, as ``a``, with their spans, as ``b``; null ids match each other."""
    a, b = docs.alias("a"), spans.alias("b")
    return a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_hash") == F.col("b.text_hash")), how)


def clean_documents(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    return _matched(with_key(docs), contaminated_spans(docs, benchmark, width), "left_anti").select(*[f"a.{c}" for c in docs.columns])


def cut_spans(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with the benchmark passages cut out of ``text``; everything else is unchanged."""
    joined = _matched(with_key(docs), contaminated_spans(docs, benchmark, width), "left")
    gaps = F.split(F.col("a.text"), WORD)
    kept = F.transform(
        F.regexp_extract_all("a.text", F.lit(WORD), F.lit(0)),
        lambda word, i: F.when(
            F.exists("b.spans", lambda s: (i >= s["start"]) & (i < s["start"] + s["n"])), F.lit("")
        ).otherwise(F.concat(word, F.get(gaps, i + 1))),
    )
    text = F.when(F.col("b.spans").isNull(), F.col("a.text")).otherwise(F.concat(F.get(gaps, F.lit(0)), F.array_join(kept, "")))
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"a.{c}") for c in docs.columns])


def run_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and a digest of the items they come from."""
    marked = mark_contamination(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
