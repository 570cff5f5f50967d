"""Parsing of numeric text as the ingest of raw log lines does it.

Integers accept an optional sign and ASCII digits within the 32-bit range. Doubles follow
Java's decimal syntax: surrounding characters up to U+0020 are ignored, an optional
sign, digits with optional fraction and exponent, an optional type suffix (f, F, d, D),
or NaN / Infinity. Anything else, '' and NULL become 0.

Helpers take a column name or a Spark SQL operand and return one parsed expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import operand

_INT_TEXT = r"\A[+-]?[0-9]+\z"
# Java's decimal syntax with the characters up to U+0020 that it ignores at both ends.
_DOUBLE_TEXT = (
    r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"[fFdD]?)[\x00-\x20]*\z"
)


def int_text_is_valid_sql(c: str) -> str:
    t = operand(c)
    return f"coalesce({t} rlike r'{_INT_TEXT}' AND try_cast({t} AS INT) IS NOT NULL, false)"


def parse_int_text_sql(c: str) -> str:
    return f"(CASE WHEN {int_text_is_valid_sql(c)} THEN try_cast({operand(c)} AS INT) ELSE 0 END)"


def double_text_is_valid_sql(c: str) -> str:
    return f"coalesce({operand(c)} rlike r'{_DOUBLE_TEXT}', false)"


def parse_double_text_sql(c: str) -> str:
    # Text that passes the check casts with Java's own parser (edges and suffix included).
    return (f"(CASE WHEN {double_text_is_valid_sql(c)} "
            f"THEN coalesce(try_cast({operand(c)} AS DOUBLE), 0.0D) ELSE 0.0D END)")


def int_text_is_valid(c: str) -> Column:
    """True when the text is an ASCII integer that fits in 32 bits; never NULL."""
    return F.expr(int_text_is_valid_sql(c))


def parse_int_text(c: str) -> Column:
    """Integer value of the text, or 0 when it is not a valid integer."""
    return F.expr(parse_int_text_sql(c))


def double_text_is_valid(c: str) -> Column:
    """True when the text reads as a double under the rule above; never NULL."""
    return F.expr(double_text_is_valid_sql(c))


def parse_double_text(c: str) -> Column:
    """Double value of the text, or 0.0 when it does not read as a number."""
    return F.expr(parse_double_text_sql(c))
