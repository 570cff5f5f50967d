"""Raw comma-separated log lines to the typed 85-column log.

A line is split on every comma with the line's own length as the split limit, so empty
trailing fields are kept, and a line made only of k commas gives k pieces. Lines with
fewer than 85 pieces are rejected; pieces past the 85th are ignored. Text fields are
kept as they are; numeric fields that do not parse become 0, so the result has no NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.numbers import (
    double_text_is_valid_sql,
    int_text_is_valid_sql,
    parse_double_text_sql,
    parse_int_text_sql,
)
from adlens.functions.text import ident
from adlens.schema import AD_LOG_FIELD_COUNT, AD_LOG_SCHEMA, NUMERIC_COLUMNS


def log_fields(value: Column) -> Column:
    """Comma pieces of one line, limited to as many pieces as the line has characters."""
    return F.split(value, ",", F.length(value))


def split_log_lines(lines: DataFrame) -> DataFrame:
    """Adds ``fields`` and ``n_fields`` to ``(value, ...)`` lines."""
    fields = log_fields(F.col("value"))
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, n_fields, accepted)`` for every line."""
    return split_log_lines(lines).select(
        "line_no", "n_fields",
        (F.col("n_fields") >= AD_LOG_FIELD_COUNT).alias("accepted"),
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines with enough fields, as ``fields`` arrays."""
    return split_log_lines(lines).where(F.col("n_fields") >= AD_LOG_FIELD_COUNT)


def check_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, n_fields, accepted, rejected)``; ``rejected`` is the text of a line that
    ingest drops, NULL for others."""
    accepted = F.col("n_fields") >= AD_LOG_FIELD_COUNT
    return split_log_lines(lines).select(
        "line_no", "n_fields", accepted.alias("accepted"), F.when(~accepted, F.col("value")).alias("rejected"))


def _typed_sql(field: T.StructField, text: str) -> str:
    if isinstance(field.dataType, T.IntegerType):
        return parse_int_text_sql(text)
    if isinstance(field.dataType, T.DoubleType):
        return parse_double_text_sql(text)
    return text


def project_ad_log(fields: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Names and types positions 0-84 of ``fields``: one projection of 85 expressions,
    followed by the columns to ``keep``."""
    return fields.selectExpr(*[
        f"{_typed_sql(f, f'get(fields, {i})')} AS {ident(f.name)}"
        for i, f in enumerate(AD_LOG_SCHEMA.fields)
    ], *(keep or []))


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Raw lines ``(value)`` to the typed log; one narrow stage, no shuffle."""
    return project_ad_log(accepted_lines(lines))


def numeric_field_audit(lines: DataFrame) -> DataFrame:
    """Per numeric column of accepted lines: fields equal to '' and other text read as 0.

    All 37 columns are counted in one aggregation over one scan, then unpivoted.
    """
    aggs, rows = [], []
    for i, f in enumerate(AD_LOG_SCHEMA.fields):
        if f.name not in NUMERIC_COLUMNS:
            continue
        text = f"get(fields, {i})"
        valid = int_text_is_valid_sql(text) if isinstance(f.dataType, T.IntegerType) \
            else double_text_is_valid_sql(text)
        aggs.append(f"count_if({text} = '') AS {ident(f.name + '__empty')}")
        aggs.append(f"count_if({text} <> '' AND NOT {valid}) AS {ident(f.name + '__invalid')}")
        rows.append(f"named_struct('column_name', '{f.name}', "
                    f"'empty', CAST({ident(f.name + '__empty')} AS BIGINT), "
                    f"'invalid', CAST({ident(f.name + '__invalid')} AS BIGINT))")
    wide = accepted_lines(lines).groupBy().agg(*[F.expr(a) for a in aggs])
    return wide.selectExpr(f"inline(array({', '.join(rows)}))")
