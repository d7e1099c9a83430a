"""Credentials in text, told from examples by how many owners share them.

Known forms (assigned passwords and tokens, access key ids, long hexadecimal
strings) always count. Strings that merely look random count only if the
corpus says so: a value that turns up under many owners, or under several in
many repositories, is an example that people copied, while one that stays with
its owner is likely to be live.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.decontaminate import with_key
from matchlens.llm.text import read_corpus
from matchlens.sources.sinks import materialize

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
)
KEYWORDS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Known forms in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
#: Strings of one run that mix letters and digits; judged by their entropy and their owners.
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
MIN_ENTROPY = 3.7
#: A value under more owners, or under several and in more repositories, is a copied example.
MAX_OWNERS = 2
MAX_REPOSITORIES = 5
MASK = "[secret]"


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _runs(data: np.ndarray, allowed: np.ndarray, least: int) -> bool:
    """Whether ``least`` allowed bytes stand in a row."""
    stops = np.flatnonzero(~allowed[data])
    return len(data) >= least and bool(np.diff(np.concatenate(([-1], stops, [len(data)]))).max() > least)


_TOKEN_BYTES = np.zeros(256, bool)
_TOKEN_BYTES[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", np.uint8)] = True


def candidates(text: str | None) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` in characters, end exclusive, ordered by start and kind."""
    if not text:
        return []
    found, raw = [], text.encode()
    lowered = raw.lower()
    if any(k in lowered for k in KEYWORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if _runs(np.frombuffer(raw, np.uint8), _TOKEN_BYTES, 20):
        found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
        known = list(found)
        for m in RANDOM.finditer(text):
            value = m[0]
            mixed = re.search(r"\d", value) and re.search(r"[A-Z]", value) and re.search(r"[a-z]", value)
            if mixed and _entropy(value) >= MIN_ENTROPY and all(m.end() <= a or m.start() >= b for _, a, b, _ in known):
                found.append(("random", *m.span(), value))
    order = (*KINDS, "random")
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def scan(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """``(row, doc_id, text_hash, owner, repository, found)``, written once; ``found`` lists all candidates."""
    schema = "doc_id LONG, text_hash LONG, owner STRING, repository STRING, found ARRAY<STRUCT<kind: STRING, at: LONG, until: LONG, hash: LONG>>"
    item = pa.struct([("kind", pa.string()), ("at", pa.int64()), ("until", pa.int64()), ("hash", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [(kind, a, b, int(np.uint64(xxhash.xxh64_intdigest(value.encode())).view(np.int64))) for kind, a, b, value in candidates(t.as_py())]
                for t in batch.column("text")
            ]
            yield batch.set_column(batch.num_columns - 1, "found", pa.array(found, pa.list_(item)))

    rows = with_key(docs).select(
        F.col("doc_id").cast("long"), "text_hash", F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"), "text",
    )
    return materialize(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "secret_candidates")


def copied_values(scanned: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """``(hash)`` of the values that too many owners share to be live, or several owners in too many repositories.

    Copies of a text count as one repository. A value that stays with one
    owner is never a copied example, however often it is repeated.
    """
    values = scanned.select("owner", "repository", "text_hash", F.explode("found.hash").alias("hash"))
    owners = values.select("hash", "owner").distinct().groupBy("hash").agg(F.count("owner").alias("owners"))
    texts = values.groupBy("hash", "text_hash").agg(F.min("repository").alias("repository"))
    places = texts.select("hash", "repository").distinct().groupBy("hash").agg(F.count("repository").alias("repositories"))
    several = (F.col("owners") > 1) & (F.col("repositories") > max_repositories)
    return owners.join(places, "hash").where((F.col("owners") > max_owners) | several).select("hash")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", **limits: int) -> DataFrame:
    """One row per input row: ``doc_id, text_hash, spans`` with ``spans`` of ``struct(at, until, kind, live)``.

    Known forms are always listed; ``live`` tells whether the value is not a
    copied example. Random-looking strings are listed only
    if they are live. ``docs`` has an integer ``doc_id``, a ``text`` and the
    two named columns; null texts have no spans, and a null owner or
    repository counts for nothing.
    """
    scanned = scan(docs, owner, repository)
    each = scanned.where(F.size("found") > 0).select("row", F.explode("found").alias("s")).select("row", "s.*")
    copied = copied_values(scanned, **limits).withColumn("copied", F.lit(True))
    judged = each.join(copied, "hash", "left").withColumn("live", F.col("copied").isNull())
    order = F.array_position(F.array(*map(F.lit, (*KINDS, "random"))), F.col("kind"))
    spans = judged.where("live OR kind != 'random'").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("at", order.alias("order"), "until", "kind", "live"))).alias("spans")
    )
    nothing = F.array().cast("array<struct<at:bigint,order:bigint,until:bigint,kind:string,live:boolean>>")
    return scanned.join(spans, "row", "left").select("doc_id", "text_hash", F.coalesce("spans", nothing).alias("spans"))


def mask_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with every listed secret replaced by :data:`MASK` in ``text``; ``n_chars``, if there, follows."""
    found = find_secrets(docs, owner, repository).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    a, b = with_key(docs).alias("a"), found.alias("b")
    joined = a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_hash") == F.col("b.text_hash")), "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def add(acc: Column, span: Column) -> Column:
        # A span inside the one before it is masked already.
        before = F.substring(F.col("a.text"), (acc["at"] + 1).cast("int"), (span["at"] - acc["at"]).cast("int"))
        more = F.when(span["at"] >= acc["at"], F.concat(before, F.lit(MASK))).otherwise(F.lit(""))
        return F.struct(F.concat(acc["text"], more).alias("text"), F.greatest(acc["at"], span["until"]).alias("at"))

    masked = F.aggregate("b.spans", start, add, lambda acc: F.concat(
        acc["text"], F.substring(F.col("a.text"), (acc["at"] + 1).cast("int"), F.length("a.text"))
    ))
    text = F.coalesce(masked, F.col("a.text"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else text}
    return joined.select(*[new[c].alias(c) if c in new else F.col(f"a.{c}") for c in docs.columns])


def run_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of known credential forms in each document, a digest of their places, all places found, and how many are live."""
    found = find_secrets(read_corpus(spark, tables_dir))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["at"], s["until"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(places(known), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
