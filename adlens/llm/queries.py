"""Jobs ``(spark, folder)`` that apply the operators to a folder's tables.

Each returns one row per document, page or query, with digests in place of long results, so
that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    byte_pairs,
    decontamination,
    language_model,
    licences,
    repeats,
    secrets,
    similarity_join,
    token_files,
    toxicity,
    vector_search,
    warc,
)
from adlens.llm.common import fold, read_table
from adlens.session import run_folder


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
                        secrets.span_text(F.col("secrets")).alias("spans"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the records read back from them."""
    manifest = warc.write_archives(read_table(spark, folder, "pages"), warc.new_archive_folder(spark))
    return warc.read_archives(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Removes all copies of passages of 200 bytes or more that occur more than once."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"), keep_first=False)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share 85 % of their four-word shingles."""
    return similarity_join.similar_groups(read_table(spark, folder, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def vocabulary() -> dict[bytes, int]:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes the ids again."""
    ranks = vocabulary()
    encoded = byte_pairs.encode(read_table(spark, folder, "documents"), ranks)
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities under a hidden Markov model trained on nine tenths of the documents."""
    docs = read_table(spark, folder, "documents").withColumn("training", fold("doc_id", 10) != 0)
    return language_model.score_texts(docs).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = vector_search.integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 256)
    return vector_search.top_k(vectors, vectors.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores from a model trained on the labels of four fifths of the documents."""
    docs = read_table(spark, folder, "documents")
    training = fold("doc_id", 5) != 0
    model = toxicity.train(docs.where(training), read_table(spark, folder, "labels").where(training))
    return docs.select(
        "doc_id", (~training).alias("held_out"), toxicity.score_of(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in each document."""
    start = F.transform("phrases", lambda p: p["start"].cast("long"))
    base, more = F.col("phrases.label"), F.col("texts.label")
    return licences.scan_licences(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max("texts.share"), F.lit(0.0)),
                   F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"))


def _with_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the CRC-32 of the ids, as little-endian 32-bit integers, in place of the ids."""
    for batch in batches:
        ids = batch.column("ids")
        sums = [zlib.crc32(ids[k].values.to_numpy().astype("<u4")) for k in range(len(ids))]
        yield batch.drop_columns("ids").append_column("ids_crc32", pa.array(sums, pa.int64()))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to ORC files and reads them back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as tokenizer:
        description = tokenizer.read()
    out = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), description, out)
    return token_files.read_token_files(spark, out).mapInArrow(
        _with_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
