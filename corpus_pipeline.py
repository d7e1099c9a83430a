"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``, works on everything that the
stage before it kept, and returns documents again; the last one returns the
places of their pieces in the training sequences. ``run`` writes each stage's
result once and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.llm import decontaminate, packing, quality, secrets, simhash
from matchlens.llm.text import read_corpus
from matchlens.sources.sinks import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(docs, quality.log_ratios(docs, quality.trusted_ids(spark, tables_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id from each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.clean_documents(docs, read_corpus(spark, tables_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack; every row is a piece with its token ids and its place in a sequence."""
    return packing.pack_documents(docs, packing.default_vocabulary(), with_ids=True)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_credentials),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
