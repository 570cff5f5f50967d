"""Scans of the raw inputs: log lines, the typed log, the app dictionary and stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.schema import AD_LOG_SCHEMA


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text, one event per line, as ``(value)``.

    The text reader keeps each line whole; the CSV reader would interpret quotes and pad
    short rows, which changes which lines ingest accepts.
    """
    return spark.read.text(path)


def read_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed 85-column log stored as Parquet."""
    return spark.read.schema(AD_LOG_SCHEMA).parquet(path)


def read_text_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file as ``(line_no, value)`` with ``line_no`` increasing in file order.

    The position orders lines across splits of one file and across files, so "the last
    line wins" is well defined without gathering the file in one task.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.struct(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id(),
        ).alias("line_no"),
        "value",
    )


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word file with one untrimmed word per line, as ``(word)``."""
    return spark.read.text(path).withColumnRenamed("value", "word")


# How a file of lines is stored: as plain text, or as a Parquet table (line_no, value).
LINE_FORMATS = ("text", "parquet")


def read_numbered_lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """``(line_no, value)`` lines of a file stored in one of :data:`LINE_FORMATS`; text is
    numbered in file order by :func:`read_text_with_position`."""
    if fmt not in LINE_FORMATS:
        raise ValueError(f"unknown line format {fmt!r}")
    if fmt == "parquet":
        return spark.read.schema("line_no bigint, value string").parquet(path)
    return read_text_with_position(spark, path)
