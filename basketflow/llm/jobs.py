"""Runnable jobs on a document corpus: each takes a session and the folder that
holds the Parquet tables, and returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import mixing
from basketflow.llm.conversations import chat_texts
from basketflow.llm.decontamination import benchmark_overlap, is_contaminated
from basketflow.llm.language_model import score_documents
from basketflow.llm.near_duplicates import near_duplicate_groups
from basketflow.llm.packing import pack, token_pieces
from basketflow.llm.quality import document_statistics, fit_quality, is_held_out, score_quality
from basketflow.llm.ranked_search import ranked_documents
from basketflow.llm.repeats import remove_repeats
from basketflow.llm.staging import staged
from basketflow.llm.token_files import token_file_contents, write_token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=3, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = _table(spark, folder, "documents")
    return mixing.copies_per_document(docs, mixing.plan_mix(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each document's words that benchmark items contain."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files, and what these hold per document."""
    return token_file_contents(write_token_files(_table(spark, folder, "documents"), default_tokenizer()))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur more than once."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by a model that has not seen a third of them."""
    statistics = staged(document_statistics(_table(spark, folder, "documents")), "statistics")
    held_out = F.coalesce(is_held_out(F.col("id")), F.lit(False))
    model = fit_quality(statistics.where(~held_out), _table(spark, folder, "labels"))
    return score_quality(statistics, model).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def chat_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations as chat texts, each with all its turns and only once."""
    return chat_texts(_table(spark, folder, "conversations"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's words are after those of all other documents."""
    return score_documents(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    pieces = token_pieces(_table(spark, folder, "documents"), word_tokenizer())
    narrow = pieces.select("row", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return narrow.join(pack(pieces), "row").drop("row")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
