"""Prepares the ``documents`` table for training a language model.

Toxic documents, near copies and documents that leak benchmark items go; secrets in the text
are replaced; the last stage turns the texts into token ids. Every stage is written to the
shared folder before the next one starts, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import byte_pairs, decontamination, secrets, similarity_join, toxicity
from adlens.llm.common import read_table, stored
from adlens.llm.queries import vocabulary
from adlens.sources.working import BATCH_BYTES, session_setting

# Enough texts for a Python worker to work on; more at once only take memory.
TEXT_BYTES_AT_ONCE = 2 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents whose toxicity is below one half."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score_of(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return similarity_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold items of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_pairs.encode(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    with session_setting(spark, BATCH_BYTES, str(TEXT_BYTES_AT_ONCE)):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
