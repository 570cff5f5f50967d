"""Edge cases of the column functions, on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from adlens.functions import (
    areas_from_response,
    double_text_is_valid,
    in_country_box,
    is_blank,
    parse_double_text,
    parse_int_text,
    utf16_length,
)
from adlens.functions.geo import cell_index, geohash_bits, geohash_from_indexes
from adlens.operators.ingest import log_fields


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_integers_follow_ascii_digit_rule(spark):
    values = ["12", "+7", " 12", "1.5", "", "2147483648", "-2147483648", "３", "3\r", None]
    got = [r[0] for r in one_column(spark, values).select(parse_int_text("v")).collect()]
    assert got == [12, 7, 0, 0, 0, 0, -2147483648, 0, 0, 0]


def test_doubles_follow_decimal_rule(spark):
    values = [" 1.5 ", "1e3", "1.5d", "inf", "NaN", "", "-Infinity", "1.", ".5", "abc", "0x10",
              "1e", None, " 116.3", "3\r"]
    got = [r[0] for r in one_column(spark, values).select(parse_double_text("v")).collect()]
    assert got[:4] == [1.5, 1000.0, 1.5, 0.0]
    assert math.isnan(got[4])
    assert got[5:] == [0.0, float("-inf"), 1.0, 0.5, 0.0, 0.0, 0.0, 0.0, 116.3, 3.0]


def test_double_validity_matches_parsing(spark):
    got = [r[0] for r in one_column(spark, ["1e3", "1e", "", " 2 "]).select(
        double_text_is_valid("v")).collect()]
    assert got == [True, False, False, True]


def test_blank_is_java_white_space(spark):
    values = [" ", "\t", "　", " ", "", None, " ", " x ", "\u001c"]
    got = [r[0] for r in one_column(spark, values).select(is_blank("v")).collect()]
    assert got == [True, True, True, False, True, True, False, False, True]


def test_utf16_length_counts_emoji_twice(spark):
    got = [r[0] for r in one_column(spark, ["ab", "abc", "ab😀", "12345678", "TV版 "]).select(
        utf16_length("v")).collect()]
    assert got == [2, 3, 4, 8, 4]


@pytest.mark.parametrize("lon, lat, expected", [
    (116.310003, 39.991957, "wx4ew8q6"),
    (73.0, 3.0, "t8ecj4hu"),
    (135.0, 54.0, "z1850n2h"),
    (90.0, 45.0, "y0000000"),
    (180.0, 90.0, "zzzzzzzz"),
    (-180.0, -90.0, "00000000"),
])
def test_geohash_of_known_points(spark, lon, lat, expected):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    assert geohashes(df) == [expected]


def geohashes(df):
    lon_bits, lat_bits = geohash_bits()
    cells = df.select(cell_index(F.col("lon"), -180.0, 360.0, lon_bits).alias("x"),
                      cell_index(F.col("lat"), -90.0, 180.0, lat_bits).alias("y"))
    return [r[0] for r in cells.select(geohash_from_indexes("x", "y")).collect()]


def test_geohash_matches_bisection(spark):
    import random

    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"

    def bisect(lon, lat, n=8):
        lo_x, hi_x, lo_y, hi_y = -180.0, 180.0, -90.0, 90.0
        bits, even = [], True
        while len(bits) < 5 * n:
            if even:
                mid = (lo_x + hi_x) / 2
                bits.append(1 if lon >= mid else 0)
                lo_x, hi_x = (mid, hi_x) if lon >= mid else (lo_x, mid)
            else:
                mid = (lo_y + hi_y) / 2
                bits.append(1 if lat >= mid else 0)
                lo_y, hi_y = (mid, hi_y) if lat >= mid else (lo_y, mid)
            even = not even
        return "".join(alphabet[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, 40, 5))

    rnd = random.Random(7)
    points = [(round(rnd.uniform(73, 135), 6), round(rnd.uniform(3, 54), 6)) for _ in range(300)]
    df = spark.createDataFrame(points, "lon double, lat double")
    got = geohashes(df)
    assert got == [bisect(lon, lat) for lon, lat in points]


def test_country_box_bounds(spark):
    df = spark.createDataFrame([(73.0, 3.0), (135.0, 54.0), (72.999, 3.0), (0.0, 0.0),
                                (float("nan"), 10.0), (None, 10.0)], "lon double, lat double")
    got = [r[0] for r in df.select(in_country_box(F.col("lon"), F.col("lat"))).collect()]
    assert got == [True, True, False, False, False, False]


# Made-up geocoder answers, some deliberately truncated or oddly shaped.
@pytest.mark.parametrize("response, expected", [
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]}}}', "A,B"),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[]]}}}', ""),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[],{"name":"A"},{"id":1}]}}}', "A,null"),
    ('{"status":"0","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', ""),
    ('{"status":0,"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', ""),
    ('{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', ""),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[]}}}', ""),
    ('{"status":"1","regeocode":{"addressComponent":{}}}', ""),
    ('{"status":"1","regeocode":[]}', ""),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}', ""),
    (None, ""),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":" Spaced "},"x"]}}}', " Spaced "),
])
def test_areas_from_response(spark, response, expected):
    df = spark.createDataFrame([(response,)], "r string")
    assert df.select(areas_from_response(F.col("r"))).first()[0] == expected


def test_line_split_keeps_trailing_fields_and_limits_comma_lines(spark):
    lines = ["a,,b,", ",,,", "", ",".join(["x"] * 85), "," * 84, "," * 85]
    got = [r[0] for r in one_column(spark, lines).select(F.size(log_fields(F.col("v")))).collect()]
    assert got == [4, 3, 1, 85, 84, 85]


def test_line_and_paragraph_separators_are_not_blank(spark):
    values = ["\u2028", "\u2029", "\u2007", "\u205f"]
    got = [r[0] for r in one_column(spark, values).select(is_blank("v")).collect()]
    assert got == [False, False, False, True]


@pytest.mark.parametrize("response", [
    "{'status': 1, 'regeocode': {'addressComponent': {'businessAreas': [{'name': 'A'}]}}}",
    '{"status": 1, "regeocode": {"addressComponent": {"businessAreas": [{"name": "A"}]}}} x',
    '{"status": 1, "regeocode": {"addressComponent": {"businessAreas": [{"name": "A"}]}}}{"status": 1}',
    '{"status": 1, "regeocode": {"addressComponent": {"businessAreas": [{"name": "A"}]}}}, {"status": 1}',
    r'{"status": 1, "regeocode": {"addressComponent": {"businessAreas": ["{\"name\": \"A\"}"]}}}',
    r'{"status": 1, "regeocode": "{\"addressComponent\": {\"businessAreas\": [{\"name\": \"A\"}]}}"}',
])
def test_malformed_answers_have_no_areas(spark, response):
    # Deliberately malformed answers, made up for the test.
    df = spark.createDataFrame([(response,)], "r string")
    assert df.select(areas_from_response(F.col("r"))).first()[0] == ""
