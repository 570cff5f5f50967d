"""Finds credentials in texts.

An Aho-Corasick automaton finds the keywords of all kinds in one pass over the text.
Regular expressions run only where a keyword was found, anchored at that place. Hex
digests have no keyword; every eighth character is probed instead, and only runs of four
hex probes are looked at, which no run of 32 hex digits can avoid. Access tokens that carry
a checksum are reported only if it is right.

Defined results: a null or empty text has no secrets; each row is scanned by itself, so
repeated rows give repeated results and a null id is kept; other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import blocks, of_each_text, texts_of

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("github", "npm")
KINDS = BASE_KINDS + CHECKED_KINDS

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_HEX_PROBES = re.compile(r"[0-9a-f]{4,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
_PATTERNS = {"assign": _ASSIGN, "access": _ACCESS, "github": _CHECKED, "npm": _CHECKED}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = "array<struct<kind:string,start:int,end:int>>"


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def token_checksum(body: str) -> str:
    """The CRC-32 of a token's random part in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return match.end() - match.start() >= 16
    return token_checksum(match[1]) == match[2]


def _keyword_spans(text: str) -> Iterator[tuple[str, int, int]]:
    # 'İ' is the one letter whose lower case has two characters; it is in no keyword.
    lower = text.replace("İ", "\0").lower()
    done = dict.fromkeys(_KEYWORDS, 0)
    for last, (kind, length) in _automaton().iter(lower):
        start = last - length + 1
        if start >= done[kind] and (match := _PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if _valid(kind, match):
                yield kind, start, match.end()


def _hex_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for probes in _HEX_PROBES.finditer(text[7::8]):
        # From behind the last probe that is no hex digit up to the next one.
        for match in _HEX.finditer(text, 8 * probes.start(), 8 * probes.end() + 7):
            yield "hex", match.start(), match.end()


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in code points, by start and then kind.

    Matches of one kind do not overlap and are found from the left; matches that fail
    their length or checksum rule still use up their characters.
    """
    return sorted([*_keyword_spans(text), *_hex_spans(text)],
                  key=lambda s: (s[1], KINDS.index(s[0])))


def redacted(text: str, placeholder: str = "[REDACTED]") -> str:
    """The text with each secret, or run of overlapping secrets, replaced."""
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], placeholder]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``(id, secrets)`` per input row; ``secrets`` lists kind, start and end."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in blocks(batches, text_column):
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t)]
                     for t in texts_of(batch, text_column)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)],
                                             names=[id_column, "secrets"])

    columns = docs.select(id_column, text_column)
    id_type = columns.schema[0].dataType.simpleString()
    return columns.mapInArrow(scan, f"`{id_column}` {id_type}, secrets {SPANS}")


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text replaced; null stays null."""
    return docs.withColumn(text_column, of_each_text(
        lambda text: None if text is None else redacted(text), pa.string(), F.col(text_column)))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
