"""Fragments of portable SQL (valid in DuckDB) that state what the jobs compute.

The jobs themselves are DataFrame plans; these fragments build the SQL constants kept
beside each job, which tests run in DuckDB over the same tables to check the jobs.
"""

from __future__ import annotations

from adlens.functions.geo import GEOHASH_ALPHABET
from adlens.functions.text import WHITESPACE_CLASS
from adlens.schema import AD_LOG_SCHEMA, USER_ID_PRIORITY, USER_ID_SEPARATOR

# White space as the blank test defines it (same class as the DataFrame side).
_WHITESPACE_CLASS = WHITESPACE_CLASS


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def blank(expr: str) -> str:
    return f"(NOT regexp_matches(coalesce({expr}, ''), '[^{_WHITESPACE_CLASS}]'))"


def not_blank(expr: str) -> str:
    return f"regexp_matches(coalesce({expr}, ''), '[^{_WHITESPACE_CLASS}]')"


def int_valid(expr: str) -> str:
    return (f"(coalesce(regexp_full_match({expr}, '[+-]?[0-9]+'), false) "
            f"AND TRY_CAST({expr} AS INTEGER) IS NOT NULL)")


def int_value(expr: str) -> str:
    return f"(CASE WHEN {int_valid(expr)} THEN TRY_CAST({expr} AS INTEGER) ELSE 0 END)"


def _trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_DOUBLE_RE = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"


def double_valid(expr: str) -> str:
    return f"coalesce(regexp_full_match({_trimmed(expr)}, '{_DOUBLE_RE}'), false)"


def double_value(expr: str) -> str:
    num = f"TRY_CAST(regexp_replace({_trimmed(expr)}, '[fFdD]$', '') AS DOUBLE)"
    return f"(CASE WHEN {double_valid(expr)} THEN coalesce({num}, 0.0) ELSE 0.0 END)"


def device_ids() -> str:
    """Each id column as text with its prefix, NULL when blank."""
    return ", ".join(f"CASE WHEN {not_blank(c)} THEN {q(p + USER_ID_SEPARATOR)} || {c} END"
                     for c, p in USER_ID_PRIORITY)


def user_id() -> str:
    return f"coalesce({device_ids()})"


def measure_sums() -> str:
    won = "iseffective = 1 AND isbilling = 1 AND iswin = 1"
    counts = {
        "originalNumber": "requestmode = 1 AND processnode >= 1",
        "effectiveNumber": "requestmode = 1 AND processnode >= 2",
        "AdNumber": "requestmode = 1 AND processnode = 3",
        "haveNumber": "iseffective = 1 AND isbilling = 1 AND isbid = 1",
        "sucessNumber": f"{won} AND adorderid <> 0",
        "showNumber": "requestmode = 2 AND iseffective = 1",
        "clickNumber": "requestmode = 3 AND iseffective = 1",
    }
    cols = [f"CAST(coalesce(sum(CASE WHEN {c} THEN 1 ELSE 0 END), 0) AS BIGINT) AS {n}"
            for n, c in counts.items()]
    cols.append(f"sum(CASE WHEN {won} THEN winprice / 1000.0 ELSE 0.0 END) AS winprice")
    cols.append(f"sum(CASE WHEN {won} THEN adpayment / 1000.0 ELSE 0.0 END) AS adpay")
    return ",\n  ".join(cols)


def measure_rows() -> str:
    """Per-event measures (no aggregation), in report order."""
    won = "iseffective = 1 AND isbilling = 1 AND iswin = 1"
    return ",\n  ".join([
        "CAST(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END AS BIGINT) AS originalNumber",
        "CAST(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END AS BIGINT) AS effectiveNumber",
        "CAST(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS BIGINT) AS AdNumber",
        "CAST(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END AS BIGINT) AS haveNumber",
        f"CAST(CASE WHEN {won} AND adorderid <> 0 THEN 1 ELSE 0 END AS BIGINT) AS sucessNumber",
        "CAST(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END AS BIGINT) AS showNumber",
        "CAST(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS BIGINT) AS clickNumber",
        f"CASE WHEN {won} THEN winprice / 1000.0 ELSE 0.0 END AS winprice",
        f"CASE WHEN {won} THEN adpayment / 1000.0 ELSE 0.0 END AS adpay",
    ])


def geohash(lon: str, lat: str) -> str:
    """8-character geohash of two DOUBLE expressions (column names preferred)."""
    x = f"CAST(least(greatest(floor(({lon} + 180.0) / 360.0 * 1048576.0), 0), 1048575) AS BIGINT)"
    y = f"CAST(least(greatest(floor(({lat} + 90.0) / 180.0 * 1048576.0), 0), 1048575) AS BIGINT)"
    chars = []
    for k in range(8):
        bits = []
        for i in range(5):
            j = 5 * k + i
            src = x if j % 2 == 0 else y
            bits.append(f"((({src} >> {19 - j // 2}) & 1) << {4 - i})")
        chars.append(f"substr({q(GEOHASH_ALPHABET)}, CAST(1 + ({' | '.join(bits)}) AS INTEGER), 1)")
    return " || ".join(chars)


def in_box(lon: str, lat: str) -> str:
    return (f"({lon} >= 73 AND {lon} <= 135 AND {lat} >= 3 AND {lat} <= 54 "
            f"AND NOT isnan({lon}) AND NOT isnan({lat}))")


def event_cells_cte(source: str = "ad_log") -> str:
    """``cells(sessionid, lon, lat, geohash)`` for events in the country box."""
    return f"""positions AS (
  SELECT *, {double_value('longer')} AS lon_v, {double_value('lat')} AS lat_v FROM {source}
), cells AS (
  SELECT *, {geohash('lon_v', 'lat_v')} AS geohash FROM positions WHERE {in_box('lon_v', 'lat_v')}
)"""


# Whether a stored ``response`` is an answer of the service, with or without areas.
ANSWERED = ("coalesce(json_valid(response) AND json_extract_string(response, '$.status') IS NOT NULL "
            "AND NOT regexp_full_match(json_extract_string(response, '$.status'), '\\s*[+-]?0+\\s*'), false)")


def extracted_areas(source: str = "geo_responses") -> str:
    """``(geohash, areas)`` of stored answers."""
    base = "'$.regeocode.addressComponent.businessAreas'"
    items = f"CAST(json_extract(response, {base} || '[*]') AS JSON[])"
    names = (f"array_to_string(list_transform(list_filter({items}, lambda x: json_type(x) = 'OBJECT'), "
             f"lambda x: coalesce(json_extract_string(x, '$.name'), 'null')), ',')")
    usable = (
        "response IS NOT NULL AND json_valid(response) "
        "AND json_extract_string(response, '$.status') IS NOT NULL "
        "AND NOT regexp_full_match(json_extract_string(response, '$.status'), '\\s*[+-]?0+\\s*') "
        "AND json_type(response, '$.regeocode') = 'OBJECT' "
        "AND json_type(response, '$.regeocode.addressComponent') = 'OBJECT' "
        f"AND json_type(response, {base}) = 'ARRAY'"
    )
    return (f"SELECT geohash, CASE WHEN {usable} THEN coalesce({names}, '') ELSE '' END AS areas "
            f"FROM {source}")


def refreshed_cache_cte() -> str:
    """``refreshed(geohash, areas)``: the cache after resolving the seen cells that are
    missing or empty from the stored answers (needs ``cells``)."""
    return f"""unresolved AS (
  SELECT DISTINCT c.geohash FROM cells c
  WHERE NOT EXISTS (SELECT 1 FROM area_cache a WHERE a.geohash = c.geohash AND a.areas <> '')
), answered AS (
  SELECT e.geohash, e.areas FROM ({extracted_areas()}) e JOIN unresolved u USING (geohash)
), refreshed AS (
  SELECT geohash, areas FROM answered
  UNION ALL
  SELECT geohash, areas FROM area_cache a
  WHERE NOT EXISTS (SELECT 1 FROM answered r WHERE r.geohash = a.geohash)
)"""


def utf16_length(expr: str) -> str:
    return f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def line_field(i: int, pieces: str = "pieces", value: str = "value") -> str:
    """Zero-based field ``i`` of a raw line split with the line length as limit."""
    return (f"(CASE WHEN regexp_full_match({value}, ',+') AND {i} = length({value}) - 1 "
            f"THEN ',' ELSE {pieces}[{i + 1}] END)")


def line_field_count(value: str = "value") -> str:
    return (f"(CASE WHEN {value} = '' THEN 1 WHEN regexp_full_match({value}, ',+') "
            f"THEN length({value}) ELSE len(string_split({value}, ',')) END)")


def typed_log_columns(pieces: str = "pieces", value: str = "value") -> str:
    """The 85 typed columns of accepted raw lines."""
    from pyspark.sql import types as T

    cols = []
    for i, f in enumerate(AD_LOG_SCHEMA.fields):
        text = line_field(i, pieces, value)
        if isinstance(f.dataType, T.IntegerType):
            cols.append(f"CAST({int_value(text)} AS INTEGER) AS {f.name}")
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(f"CAST({double_value(text)} AS DOUBLE) AS {f.name}")
        else:
            cols.append(f"{text} AS {f.name}")
    return ",\n  ".join(cols)
