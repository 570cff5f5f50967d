"""Text predicates and measures.

Each helper takes a column name (or a Spark SQL operand) and returns a Column parsed
from one SQL expression, so building wide projections stays cheap; the ``*_sql`` forms
return the expression text for composing larger expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is NULL or holds only white space: the Unicode space
# separators except the no-break spaces U+00A0, U+2007 and U+202F, plus the control
# characters U+0009-U+000D and U+001C-U+001F. So U+3000 is blank and U+00A0 is not.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}"
)
_HAS_NON_WHITESPACE = f"[^{WHITESPACE_CLASS}]"


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def operand(c: str) -> str:
    """Plain column names are quoted; anything else is taken as SQL text."""
    return ident(c) if c.isidentifier() else c


def not_blank_sql(c: str) -> str:
    # '' is decided without the regex: most device-id columns of an event are empty.
    t = operand(c)
    return f"coalesce({t} <> '' AND {t} rlike r'{_HAS_NON_WHITESPACE}', false)"


def is_blank_sql(c: str) -> str:
    return f"(NOT {not_blank_sql(c)})"


def not_blank(c: Column | str) -> Column:
    """True when the text has at least one non-white-space character; never NULL."""
    if isinstance(c, str):
        return F.expr(not_blank_sql(c))
    return F.coalesce(c.rlike(_HAS_NON_WHITESPACE), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' and white-space-only text; never NULL."""
    return ~not_blank(c)


def utf16_length_sql(c: str) -> str:
    # Pure ASCII text (as many bytes as characters) needs no re-encoding.
    t = operand(c)
    return (f"(CASE WHEN octet_length({t}) = char_length({t}) THEN char_length({t}) "
            f"ELSE octet_length(encode({t}, 'UTF-16BE')) div 2 END)")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP (an emoji) counts two."""
    if isinstance(c, str):
        return F.expr(utf16_length_sql(c)).cast("int")
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def strip_trailing_sql(c: str, char: str) -> str:
    return f"regexp_replace({operand(c)}, r'(?:{_quote(char)})+\\z', '')"


def strip_trailing(c: Column | str, char: str) -> Column:
    """Removes every trailing occurrence of one literal character."""
    if isinstance(c, str):
        return F.expr(strip_trailing_sql(c, char))
    return F.regexp_replace(c, "(?:" + _quote(char) + r")+\z", "")


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
