"""Tag and profile jobs: identified events, tags, weights, and the daily profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import audits, identity, tags
from adlens.plans.areas import area_cache_store, run_refresh_areas
from adlens.plans import sql_text
from adlens.plans.common import materialize, output_folder, tables
from adlens.schema import PROFILE_STORE_DDL
from adlens.sources.readers import read_ad_log
from adlens.sources.tables import (
    AD_LOG,
    APP_NAMES,
    AREA_CACHE,
    GEO_RESPONSES,
    PROFILE_STORE,
    STOP_WORDS,
)
from adlens.sources.versioned import VersionedTable

DEFAULT_DAY = "20260501"


def profile_store(root: str) -> VersionedTable:
    """Profiles keyed by (user_id, day), partitioned by ``day``; a run rewrites only
    the day it builds."""
    return VersionedTable(root, PROFILE_STORE_DDL, partition="day")


def upsert_day(current_day: DataFrame, profiles: DataFrame) -> DataFrame:
    """One day of the store after a run: the run's rows plus the day's other users."""
    kept = current_day.join(profiles.select("user_id"), "user_id", "left_anti")
    return profiles.select("user_id", "day", "tags").unionByName(kept.select("user_id", "day", "tags"))


def run_upsert_profiles(spark: SparkSession, profiles: DataFrame, day: str,
                        store: VersionedTable, base: DataFrame | None = None) -> None:
    """Merges one day's profiles into ``store`` (over an optional older flat ``base``),
    writing that day as a new version; other days are untouched."""
    current_day = store.read_partition(spark, day, base)
    store.commit(upsert_day(current_day, profiles), partition_values=[day])


def run_build_profiles(
    spark: SparkSession,
    log: DataFrame,
    stop_words: DataFrame,
    day: str,
    app_names: DataFrame,
    cache: DataFrame,
    responses: DataFrame | None,
    cache_store: VersionedTable,
    store: VersionedTable,
    base: DataFrame | None = None,
    resolver=None,
) -> DataFrame:
    """The daily profile build.

    Refreshes the area cache first and tags with the stored refresh; then adds up tag
    weights per user, renders each profile and upserts the day into ``store``. Returns
    the day's profiles ``(user_id, day, tags)``. ``day`` is a label and filters nothing.
    ``resolver`` asks a live geocoder instead of using stored ``responses``.
    """
    areas = run_refresh_areas(spark, log, cache, responses, cache_store, resolver)
    weights = tags.event_tag_weights(log, app_names, areas, stop_words)
    profiles = materialize(
        tags.format_profiles(weights).select("user_id", F.lit(day).alias("day"), "tags"),
        "profiles")
    run_upsert_profiles(spark, profiles, day, store, base)
    return profiles


# ---- jobs over a table folder --------------------------------------------------------

def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_ad_log(spark, tables(folder).path(AD_LOG))


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables(folder).read(spark, name)


def _areas(spark: SparkSession, folder: str) -> DataFrame:
    return tags.effective_areas(_read(spark, folder, AREA_CACHE),
                                _read(spark, folder, GEO_RESPONSES))


def user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return identity.user_ids(_log(spark, folder))


def user_id_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return identity.user_id_source_mix(identity.user_ids(_log(spark, folder)))


def approx_users_by_location(spark: SparkSession, folder: str) -> DataFrame:
    events = identity.with_user_id(_log(spark, folder))
    return audits.approx_distinct_users(events, ["provincename", "cityname"])


def approx_users_by_app(spark: SparkSession, folder: str) -> DataFrame:
    events = identity.with_user_id(_log(spark, folder))
    return audits.approx_distinct_users(events, ["appid"])


def _generator(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        gen = tags.GENERATORS[name]
        return tags.generate_tags(
            _log(spark, folder),
            [name],
            app_names=_read(spark, folder, APP_NAMES) if gen.needs_app else None,
            areas=_areas(spark, folder) if gen.needs_areas else None,
            stop_words=_read(spark, folder, STOP_WORDS) if gen.keyword else None,
        )

    job.__name__ = f"tag_{name}"
    job.__doc__ = f"Tags of the {name.replace('_', ' ')} generator for identified events."
    return job


tag_ad_slot_type = _generator("ad_slot_type")
tag_ad_slot_name = _generator("ad_slot_name")
tag_app = _generator("app")
tag_channel = _generator("channel")
tag_os = _generator("os")
tag_network = _generator("network")
tag_carrier = _generator("carrier")
tag_province = _generator("province")
tag_city = _generator("city")
tag_keywords = _generator("keywords")
tag_business_areas = _generator("business_areas")


def event_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tags.event_tags(_log(spark, folder), _read(spark, folder, APP_NAMES),
                           _areas(spark, folder), _read(spark, folder, STOP_WORDS))


def user_tag_weights(spark: SparkSession, folder: str) -> DataFrame:
    return tags.event_tag_weights(_log(spark, folder), _read(spark, folder, APP_NAMES),
                                  _areas(spark, folder), _read(spark, folder, STOP_WORDS))


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return audits.top_tags(audits.tag_reach(tag_keywords(spark, folder)), k=100)


def apply_tag_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The side-table-free generators run as caller rules through the extension point."""
    events = identity.with_user_id(_log(spark, folder))
    rules = [tags.rule_from_tag(g.column()) for g in tags.GENERATORS.values()
             if not (g.multi or g.needs_app or g.needs_areas)]
    return tags.apply_tag_rules(events, rules)


def build_user_profiles(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    run = output_folder(spark, "build_user_profiles")
    return run_build_profiles(
        spark,
        _log(spark, folder),
        _read(spark, folder, STOP_WORDS),
        day,
        _read(spark, folder, APP_NAMES),
        _read(spark, folder, AREA_CACHE),
        _read(spark, folder, GEO_RESPONSES),
        area_cache_store(f"{run}/area_cache"),
        profile_store(f"{run}/profiles"),
        base=_read(spark, folder, PROFILE_STORE),
    )


def upsert_profiles(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The whole profile store after building and upserting ``day``."""
    run = output_folder(spark, "upsert_profiles")
    store = profile_store(f"{run}/profiles")
    base = _read(spark, folder, PROFILE_STORE)
    run_build_profiles(
        spark, _log(spark, folder), _read(spark, folder, STOP_WORDS), day,
        _read(spark, folder, APP_NAMES), _read(spark, folder, AREA_CACHE),
        _read(spark, folder, GEO_RESPONSES), area_cache_store(f"{run}/area_cache"),
        store, base=base,
    )
    return store.read_over(spark, base)


def explode_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return tags.explode_profiles(_read(spark, folder, PROFILE_STORE))


def current_profiles(spark: SparkSession, folder: str, half_life: float = 7.0) -> DataFrame:
    """One current profile per user from all stored days, in which older days count less."""
    return tags.current_tag_weights(explode_profiles(spark, folder), half_life)


def users_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    return audits.users_per_tag(explode_profiles(spark, folder))


# ---- expected results as SQL over the same tables --------------------------------

_EVENTS = f"""events AS (
  SELECT *, {sql_text.user_id()} AS user_id FROM ad_log
), identified AS (
  SELECT * FROM events WHERE user_id IS NOT NULL
)"""


def _one_tag(expr: str, source: str = "identified") -> str:
    return (f"SELECT user_id, tag, CAST(1 AS BIGINT) AS weight FROM "
            f"(SELECT user_id, {expr} AS tag FROM {source}) g WHERE tag IS NOT NULL")


_NB = sql_text.not_blank
_TAG_EXPRS = {
    "ad_slot_type": ("CASE WHEN adspacetype BETWEEN 1 AND 9 THEN 'LC0' || CAST(adspacetype AS VARCHAR) "
                     "WHEN adspacetype >= 10 THEN 'LC' || CAST(adspacetype AS VARCHAR) END"),
    "ad_slot_name": f"CASE WHEN {_NB('adspacetypename')} THEN 'LN' || adspacetypename END",
    "channel": "'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR)",
    "os": ("CASE client WHEN 1 THEN '1 Android D00010001' WHEN 2 THEN '2 IOS D00010002' "
           "WHEN 3 THEN '3 WinPhone D00010003' ELSE '_ 其 他 D00010004' END"),
    "network": ("CASE WHEN networkmannername = 'Wifi' THEN 'WIFI D00020001' "
                "WHEN networkmannername = '4G' THEN '4G D00020002' "
                "WHEN networkmannername = '3G' THEN '3G D00020003' "
                "WHEN networkmannername = '2G' THEN '2G D00020004' "
                f"WHEN {_NB('networkmannername')} THEN '_   D00020005' END"),
    "carrier": f"CASE WHEN {_NB('ispname')} THEN ispname END",
    "province": f"CASE WHEN {_NB('provincename')} THEN 'ZP' || provincename END",
    "city": f"CASE WHEN {_NB('cityname')} THEN 'ZC' || cityname END",
}
_APP_TAG = f"""SELECT user_id, tag, CAST(1 AS BIGINT) AS weight FROM (
  SELECT i.user_id, CASE WHEN {_NB('i.appname')} THEN 'APP' || i.appname
                         WHEN {_NB('i.appid')} THEN 'APP' || coalesce(n.appname, 'null') END AS tag
  FROM identified i LEFT JOIN app_names n ON i.appid = n.appid) g WHERE tag IS NOT NULL"""
_KEYWORD_TAG = f"""SELECT user_id, 'K' || w AS tag, CAST(1 AS BIGINT) AS weight FROM (
  SELECT user_id, unnest(string_split(coalesce(keywords, ''), '|')) AS w FROM identified) k
  WHERE {sql_text.utf16_length('w')} BETWEEN 3 AND 8
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = k.w)"""
_AREA_TAG = f"""SELECT user_id, piece AS tag, CAST(1 AS BIGINT) AS weight FROM (
  SELECT c.user_id, unnest(string_split(regexp_replace(r.areas, ',+$', ''), ',')) AS piece
  FROM cells c JOIN refreshed r ON c.geohash = r.geohash
  WHERE {_NB('r.areas')} AND regexp_replace(r.areas, ',+$', '') <> '') a"""


def _tag_sql(name: str) -> str:
    if name == "app":
        body = _APP_TAG
    elif name == "keywords":
        body = _KEYWORD_TAG
    elif name == "business_areas":
        return (f"WITH {_EVENTS}, {sql_text.event_cells_cte('events')}, "
                f"{sql_text.refreshed_cache_cte()}\n"
                f"SELECT * FROM ({_AREA_TAG}) x WHERE user_id IS NOT NULL")
    else:
        body = _one_tag(_TAG_EXPRS[name])
    return f"WITH {_EVENTS}\n{body}"


_ALL_TAGS = f"""WITH {_EVENTS}, {sql_text.event_cells_cte('events')}, {sql_text.refreshed_cache_cte()},
all_tags AS (
{chr(10).join(_one_tag(e) + ' UNION ALL' for e in _TAG_EXPRS.values())}
{_APP_TAG} UNION ALL
{_KEYWORD_TAG} UNION ALL
SELECT * FROM ({_AREA_TAG}) x WHERE user_id IS NOT NULL
), weights AS (
  SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM all_tags GROUP BY user_id, tag
)"""

USER_IDS_SQL = f"WITH {_EVENTS} SELECT sessionid, user_id FROM identified"
USER_ID_SOURCE_MIX_SQL = f"""
WITH {_EVENTS}
SELECT split_part(user_id, ': ', 1) AS prefix, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM identified GROUP BY split_part(user_id, ': ', 1)
"""
TAG_AD_SLOT_TYPE_SQL = _tag_sql("ad_slot_type")
TAG_AD_SLOT_NAME_SQL = _tag_sql("ad_slot_name")
TAG_APP_SQL = _tag_sql("app")
TAG_CHANNEL_SQL = _tag_sql("channel")
TAG_OS_SQL = _tag_sql("os")
TAG_NETWORK_SQL = _tag_sql("network")
TAG_CARRIER_SQL = _tag_sql("carrier")
TAG_PROVINCE_SQL = _tag_sql("province")
TAG_CITY_SQL = _tag_sql("city")
TAG_KEYWORDS_SQL = _tag_sql("keywords")
TAG_BUSINESS_AREAS_SQL = _tag_sql("business_areas")
EVENT_TAGS_SQL = f"{_ALL_TAGS}\nSELECT user_id, tag, weight FROM all_tags"
USER_TAG_WEIGHTS_SQL = f"{_ALL_TAGS}\nSELECT user_id, tag, weight FROM weights"
APPLY_TAG_RULES_SQL = f"""WITH {_EVENTS}
{(chr(10) + 'UNION ALL' + chr(10)).join(_one_tag(e) for e in _TAG_EXPRS.values())}"""
TOP_KEYWORDS_SQL = f"""
WITH {_EVENTS}, kw AS ({_KEYWORD_TAG}), reach AS (
  SELECT tag, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
  FROM kw GROUP BY tag
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY events DESC, tag) AS INTEGER) AS rank, tag, events, users
  FROM reach
)
SELECT rank, tag, events, users FROM ranked WHERE rank <= 100
"""
BUILD_USER_PROFILES_SQL = f"""{_ALL_TAGS}
SELECT user_id, '{DEFAULT_DAY}' AS day,
  string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags
FROM weights GROUP BY user_id
"""
UPSERT_PROFILES_SQL = f"""{_ALL_TAGS}, built AS (
  SELECT user_id, '{DEFAULT_DAY}' AS day,
    string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags
  FROM weights GROUP BY user_id
)
SELECT user_id, day, tags FROM built
UNION ALL
SELECT user_id, day, tags FROM profile_store p
WHERE NOT EXISTS (SELECT 1 FROM built b WHERE b.user_id = p.user_id AND b.day = p.day)
"""
_EXPLODED = """exploded AS (
  SELECT user_id, day, pieces[2 * i + 1] AS tag, CAST(pieces[2 * i + 2] AS BIGINT) AS weight
  FROM (SELECT user_id, day, pieces, unnest(range(0, len(pieces) // 2)) AS i
        FROM (SELECT user_id, day, string_split(tags, ',') AS pieces FROM profile_store
              WHERE regexp_full_match(tags, '[^,]*,[+-]?[0-9]+(,[^,]*,[+-]?[0-9]+)*')) s) p
)"""
EXPLODE_PROFILES_SQL = f"WITH {_EXPLODED} SELECT user_id, day, tag, weight FROM exploded"
CURRENT_PROFILES_SQL = f"""
WITH {_EXPLODED}, dated AS (
  SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{{8}}')
    THEN TRY_CAST(left(day, 4) || '-' || substr(day, 5, 2) || '-' || right(day, 2) AS DATE) END AS date
  FROM exploded
)
SELECT user_id, tag, sum(weight * 0.5 ** (((SELECT max(date) FROM dated) - date) / 7.0)) AS weight, max(day) AS last_day
FROM dated WHERE date IS NOT NULL GROUP BY user_id, tag
"""
USERS_PER_TAG_SQL = f"""
WITH {_EXPLODED}
SELECT day, tag, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(sum(weight) AS BIGINT) AS weight
FROM exploded GROUP BY day, tag
"""
