"""Runnable corpus jobs: functions of (spark, folder) over a folder of corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    alignment,
    byte_pairs,
    digest_index,
    lexical_search,
    line_runs,
    main_text,
    near_duplicates,
    packing,
    rule_ledger,
    site_quality,
    token_files,
    toxicity,
    url_filter,
)
from shoplens.llm.encoding import tokenizer_file
from shoplens.session import new_run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels(spark, folder), ~held_out)
    scores = toxicity.score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "n_sentences", "offending")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by its address."""
    return url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed quality rules of every document, with the current verdict."""
    ledger = rule_ledger.rule_ledger(documents(spark, folder))
    return ledger.select(
        "doc_id",
        *rule_ledger.MEASURES,
        (~rule_ledger.passes("base")).alias("base_failed"),
        rule_ledger.passes("v1").alias("kept"),
        "failures",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return digest_index.exact_duplicates(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and its language within the source."""
    docs = documents(spark, folder)
    return site_quality.site_scores(docs, labels(spark, folder), F.col("source"), F.col("lang"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1,024 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs of 50 words or more that an earlier one has."""
    return line_runs.remove_repeated_runs(documents(spark, folder))


def stored_token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC files and locate every document in them."""
    target = new_run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), target, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.token_positions(spark, target)


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes they decode to."""
    return byte_pairs.round_trip_digests(documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by shared five-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_text.main_texts(pages, main_text.fit(pages))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, for instance to find leaked ones."""
    return lexical_search.ranked_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.alignment_summary(documents(spark, folder), *files)
