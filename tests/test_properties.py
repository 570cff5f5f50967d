"""Property tests: the Spark expressions agree with plain-Python versions of each rule."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions import parse_double_text, parse_int_text, utf16_length
from adlens.operators.ingest import log_fields

NUMBERISH = st.text(alphabet=list("0123456789+-.eEdDfFNaInity xX\t\r３"), max_size=12)


def python_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return 0
    value = int(text)
    return value if -2**31 <= value < 2**31 else 0


_DOUBLE = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)")


def python_double(text):
    if text is None:
        return 0.0
    trimmed = text.strip("".join(chr(c) for c in range(0x21)))
    if not _DOUBLE.fullmatch(trimmed):
        return 0.0
    return float(trimmed.rstrip("fFdD"))


def same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


@settings(max_examples=8, deadline=None)
@given(st.lists(NUMBERISH, min_size=1, max_size=60))
def test_number_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", parse_int_text("v").alias("i"), parse_double_text("v").alias("d")).collect()
    for r in rows:
        assert r.i == python_int(r.v), r.v
        assert same(r.d, python_double(r.v)), r.v


def java_split_count(line):
    if line == "":
        return 1
    pieces = line.split(",")
    return min(len(pieces), len(line))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=",ab ", max_size=10), min_size=1, max_size=60))
def test_field_count_matches_limit_split(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [r[0] for r in df.select(F.size(log_fields(F.col("v")))).collect()]
    assert got == [java_split_count(v) for v in lines]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=10).filter(lambda s: not any(0xD800 <= ord(c) <= 0xDFFF for c in s)),
                min_size=1, max_size=40))
def test_utf16_length_matches_python(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(utf16_length("w")).collect()]
    assert got == [len(w.encode("utf-16-le")) // 2 for w in words]


WHITE = ["", " ", "\t", "\u3000", "\u2009"]
NOT_WHITE = ["\u00a0", "x", " y", "Z\t", "\u2007"]


def python_user_id(row):
    from adlens.schema import USER_ID_PRIORITY

    for col, prefix in USER_ID_PRIORITY:
        value = row.get(col)
        if value is not None and any(ch not in "".join(WHITE) for ch in value):
            return f"{prefix}: {value}"
    return None


@settings(max_examples=6, deadline=None)
@given(st.lists(st.dictionaries(
    st.sampled_from(["imei", "mac", "openudid", "androidid", "idfa", "imeimd5", "macmd5",
                     "openudidmd5", "androididmd5", "idfamd5", "imeisha1", "macsha1",
                     "openudidsha1", "androididsha1", "idfasha1"]),
    st.one_of(st.none(), st.sampled_from(WHITE + NOT_WHITE)), max_size=6), min_size=1, max_size=40))
def test_user_id_matches_first_non_blank(spark, rows):
    from adlens.operators.identity import with_user_id
    from tests.conftest import make_log

    log = make_log(spark, [dict(r, sessionid=str(i)) for i, r in enumerate(rows)])
    got = {r.sessionid: r.user_id for r in with_user_id(log).select("sessionid", "user_id").collect()}
    expected = {str(i): python_user_id(r) for i, r in enumerate(rows)}
    assert got == {k: v for k, v in expected.items() if v is not None}


JSONISH = st.text(alphabet=list('{}[]":,0123 abnmesturlgoAdCpBiy'), max_size=60)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), JSONISH), min_size=1, max_size=50))
def test_area_extraction_never_fails_or_returns_null(spark, responses):
    from adlens.functions import areas_from_response

    # Made-up, mostly malformed geocoder answers.
    df = spark.createDataFrame([(r,) for r in responses], "r string")
    got = [row[0] for row in df.select(areas_from_response(F.col("r"))).collect()]
    assert all(v is not None for v in got)
