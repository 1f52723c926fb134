"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on everything that the stage before it
kept. ``folder`` holds the corpus tables; the quality classifier learns from its labels.
All stages but the last return the columns of ``docs``. Documents without a doc_id are
judged by their text alone; no stage drops them as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import digest_index, near_duplicates, packing, rule_ledger, site_quality
from shoplens.llm.encoding import tokenizer_file
from shoplens.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject what the classifier and the document's source mark as junk."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("document"))
    scores = site_quality.site_scores(rows, labels, F.col("source"), F.col("lang"), carried=("document",))
    return scores.where("kept").select("document.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject texts that fail a rule of the current policy."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return rule_ledger.measured(rows).where(rule_ledger.passes("v1")).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of equal texts."""
    copies = digest_index.exact_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("copy_id"), "text_sha256")
    # Texts can share an id, so the digest tells which of them is the copy.
    is_copy = (F.col("doc_id") == F.col("copy_id")) & (digest_index.text_sha256() == copies.text_sha256)
    return docs.join(copies, is_copy, "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    components = near_duplicates.near_duplicates(docs)
    return without(docs, components.where("doc_id <> component_id"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay what is left into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
