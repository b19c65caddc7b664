"""From raw documents to token files: good, distinct, clean and well-mixed text.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder of the input tables, and returns what it
keeps; the last one returns what the token files hold. :func:`run` writes each
step's result to the shared work folder, from where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.llm import mixing
from basketflow.llm.decontamination import drop_contaminated
from basketflow.llm.jobs import default_tokenizer
from basketflow.llm.near_duplicates import drop_near_duplicates
from basketflow.llm.quality import document_statistics, fit_quality, keep_good
from basketflow.llm.staging import staged
from basketflow.llm.token_files import token_file_contents, write_token_files


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good(docs, fit_quality(document_statistics(docs), labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources meet their target weights."""
    return mixing.mix_documents(docs, mixing.plan_mix(docs))


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files and return what they hold per document."""
    return token_file_contents(write_token_files(docs, default_tokenizer()))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
