"""Jobs about persons: device ids linked by the log, profiles per person, reach, lookalikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import attribution, clicks, erasure, people, segments, tags
from adlens.plans import sql_text
from adlens.plans.areas import area_cache_store, run_refresh_areas
from adlens.plans.common import materialize, output_folder, tables
from adlens.plans.profiles import DEFAULT_DAY, profile_store
from adlens.schema import PERSON_PROFILES_DDL, USER_ID_PRIORITY
from adlens.sources.tables import (
    AD_LOG,
    AD_LOG_LINES,
    APP_NAMES,
    AREA_CACHE,
    GEO_RESPONSES,
    PROFILE_STORE,
    STOP_WORDS,
)
from adlens.sources.versioned import VersionedTable
from adlens.sources.writers import write_ad_log

DEFAULT_ADVERTISER = 1000
# Stands in for real erasure requests: everyone with a profile of this day.
DEFAULT_ERASED_DAY = "20260424"


def person_profile_store(root: str) -> VersionedTable:
    """Person profiles by day. A rerun replaces its day as a whole: who counts as one person can
    change with the log, so rows of an earlier run must not stay beside new ones."""
    return VersionedTable(root, PERSON_PROFILES_DDL, partition="day")


def run_build_person_profiles(
    spark: SparkSession, log: DataFrame, stop_words: DataFrame, day: str, app_names: DataFrame,
    cache: DataFrame, responses: DataFrame | None, cache_store: VersionedTable, store: VersionedTable,
    resolver=None,
) -> DataFrame:
    """The daily profile build per person, after a refresh of the area cache. Returns the day's
    profiles from ``store``. ``day`` is a label and filters nothing; ``resolver`` asks a live
    geocoder instead of using stored ``responses``."""
    areas = run_refresh_areas(spark, log, cache, responses, cache_store, resolver)
    weights = materialize(tags.event_tag_weights(log, app_names, areas, stop_words), "tag_weights")
    profiles = people.person_profiles(weights, materialize(people.link_devices(log), "people"))
    store.commit(profiles.withColumn("day", F.lit(day)), [day])
    return store.read(spark, [day])


def run_erase_people(spark: SparkSession, requests: DataFrame, log: DataFrame, lines: DataFrame,
                     profiles: DataFrame, out: str) -> DataFrame:
    """Writes copies of the typed log, the raw lines ``(line_no, value)`` and the profiles without
    the people behind ``requests`` (``user_id``) to ``log``, ``lines`` and ``profiles`` under
    ``out``, the last as a profile store. Returns what was left out for each request.

    The inputs still hold these people. Once readers use the copies, delete the inputs with all
    their older versions. Run on the copies, the same requests find nothing.
    """
    who = materialize(people.link_devices(log, count_events=True), "people")
    owners = materialize(erasure.owners_of(requests, who), "owners")
    covered = materialize(erasure.covered_ids(owners, who), "covered_ids")
    found = materialize(erasure.lines_of(lines, covered), "covered_lines")
    write_ad_log(erasure.log_without(log, covered), f"{out}/log")
    erasure.lines_without(lines, found).write.mode("errorifexists").parquet(f"{out}/lines")
    profile_store(f"{out}/profiles").commit(erasure.profiles_without(profiles, covered))
    return materialize(erasure.erasure_report(owners, found, profiles, covered), "erased")


def run_segment_people(spark: SparkSession, weights: DataFrame, k: int, out: str) -> DataFrame:
    """Divides the people of ``weights`` (``person_id, tag, weight``) into ``k`` segments, and writes
    the size and the most typical tags of each to ``out``."""
    persons, sums = segments.segment_people(weights, k)
    segments.describe_segments(persons, sums).write.mode("errorifexists").parquet(out)
    return persons


def run_predict_clicks(spark: SparkSession, log: DataFrame, model_path: str) -> DataFrame:
    """Learns from all days but the latest which ads are clicked, and scores the latest day's.

    The model is saved to ``model_path``; ``PipelineModel.load`` reads it back for
    :func:`adlens.operators.clicks.score_clicks`. Ads without a request day are learned from.
    """
    ads = materialize(clicks.shown_ads(log), "shown_ads")
    latest = F.lit(clicks.latest_day(ads))
    model = clicks.learn_clicks(ads.where(~F.col("day").eqNullSafe(latest)))
    if model is None:
        return ads.select("sessionid", "clicked", F.lit(0.0).alias("score")).limit(0)
    model.save(model_path)
    return clicks.score_clicks(ads.where(F.col("day") == latest), model)


# ---- jobs over a table folder --------------------------------------------------------

def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables(folder).read(spark, name)


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(people.link_devices(_read(spark, folder, AD_LOG)), "people")


def _person_tag_weights(spark: SparkSession, folder: str, who: DataFrame) -> DataFrame:
    areas = tags.effective_areas(_read(spark, folder, AREA_CACHE), _read(spark, folder, GEO_RESPONSES))
    weights = tags.event_tag_weights(_read(spark, folder, AD_LOG), _read(spark, folder, APP_NAMES), areas,
                                     _read(spark, folder, STOP_WORDS))
    return materialize(people.person_tag_weights(weights, who), "person_tags")


def link_device_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``(device_id, person_id)`` of every device id in the log."""
    return people.link_devices(_read(spark, folder, AD_LOG))


def build_person_profiles(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Builds and stores the day's profile of every person."""
    run = output_folder(spark, "person_profiles")
    return run_build_person_profiles(
        spark, _read(spark, folder, AD_LOG), _read(spark, folder, STOP_WORDS), day,
        _read(spark, folder, APP_NAMES), _read(spark, folder, AREA_CACHE), _read(spark, folder, GEO_RESPONSES),
        area_cache_store(f"{run}/area_cache"), person_profile_store(f"{run}/profiles"),
    ).select("person_id", "day", "merged_ids", "tags")


def advertiser_reach_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How many people saw each advertiser's ads how often, and how often they clicked."""
    return people.reach_frequency(_read(spark, folder, AD_LOG), _people(spark, folder))


def click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with the impression that led to it and the seconds between them."""
    return attribution.attribute_clicks(_read(spark, folder, AD_LOG), _people(spark, folder))


def lookalike_people(spark: SparkSession, folder: str, advertiser: int = DEFAULT_ADVERTISER) -> DataFrame:
    """Everyone who has not clicked the advertiser's ads, with the similarity to those who did."""
    who = _people(spark, folder)
    seeds = people.clickers(_read(spark, folder, AD_LOG), who, advertiser)
    return people.lookalikes(_person_tag_weights(spark, folder, who), seeds)


def erase_people(spark: SparkSession, folder: str, requests: list[str] | None = None) -> DataFrame:
    """How many rows of the log, the raw lines and the profiles were left out of the new copies
    for each request; by default, everyone with a profile of :data:`DEFAULT_ERASED_DAY` asks."""
    stored = _read(spark, folder, PROFILE_STORE)
    asked = (stored.where(F.col("day") == DEFAULT_ERASED_DAY).select("user_id") if requests is None
             else spark.createDataFrame([(r,) for r in requests], "user_id string"))
    return run_erase_people(spark, asked, _read(spark, folder, AD_LOG), _read(spark, folder, AD_LOG_LINES), stored,
                            output_folder(spark, "without_erased"))


def person_segments(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Everyone's segment, and how close they are to its mean."""
    weights = _person_tag_weights(spark, folder, _people(spark, folder))
    return run_segment_people(spark, weights, k, output_folder(spark, "segment_descriptions"))


def click_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """The latest day's impressions and clicks with the estimated chance of a click."""
    return run_predict_clicks(spark, _read(spark, folder, AD_LOG), output_folder(spark, "click_model"))


# ---- expected results as SQL over the same tables --------------------------------

# Follows links from every id. This is for small tables only: it lists all pairs of a person.
PEOPLE_CTE = f"""numbered AS (
  SELECT row_number() OVER () AS event, * FROM ad_log
), carried AS (
  SELECT event, unnest([{sql_text.device_ids()}]) AS device_id FROM numbered
), ids AS (
  SELECT DISTINCT event, device_id FROM carried WHERE device_id IS NOT NULL
), links AS (
  SELECT DISTINCT i.device_id AS a, l.least AS b
  FROM ids i JOIN (SELECT event, min(device_id) AS least FROM ids GROUP BY event) l USING (event)
), ways AS (
  SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(device_id, other) AS (
  SELECT a, a FROM links UNION SELECT b, b FROM links
  UNION
  SELECT r.device_id, w.b FROM reached r JOIN ways w ON r.other = w.a
), people AS (
  SELECT device_id, min(other) AS person_id FROM reached GROUP BY device_id
)"""
LINK_DEVICE_IDS_SQL = f"WITH RECURSIVE {PEOPLE_CTE} SELECT device_id, person_id FROM people"
ADVERTISER_REACH_FREQUENCY_SQL = f"""
WITH RECURSIVE {PEOPLE_CTE}, seen AS (
  SELECT advertisersid, {sql_text.user_id()} AS device_id,
    CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END AS shown,
    CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS clicked
  FROM ad_log
), per_person AS (
  SELECT advertisersid, person_id, sum(shown) AS frequency, sum(clicked) AS clicks
  FROM seen JOIN people USING (device_id) WHERE shown + clicked > 0 GROUP BY advertisersid, person_id
)
SELECT advertisersid, CAST(frequency AS BIGINT) AS frequency, count(*) AS people, CAST(sum(clicks) AS BIGINT) AS clicks
FROM per_person GROUP BY advertisersid, frequency
"""
_SECOND = (f"CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
           f"AND substr(requestdate, 12, 2) < '24' THEN TRY_CAST(requestdate AS TIMESTAMP) END")
CLICK_ATTRIBUTION_SQL = f"""
WITH RECURSIVE {PEOPLE_CTE}, ads AS (
  SELECT row_number() OVER () AS event, sessionid, advertisersid, requestmode, person_id, {_SECOND} AS at
  FROM (SELECT *, {sql_text.user_id()} AS device_id FROM ad_log) l LEFT JOIN people USING (device_id)
  WHERE requestmode IN (2, 3) AND iseffective = 1
), ranked AS (
  SELECT c.event, i.sessionid AS impression, date_diff('second', i.at, c.at) AS seconds,
    row_number() OVER (PARTITION BY c.event ORDER BY i.at DESC, i.sessionid ASC NULLS LAST) AS place
  FROM ads c JOIN ads i ON c.requestmode = 3 AND i.requestmode = 2 AND i.person_id = c.person_id
    AND i.advertisersid = c.advertisersid AND i.at <= c.at
)
SELECT c.sessionid, c.advertisersid, r.impression, CAST(r.seconds AS BIGINT) AS seconds
FROM ads c LEFT JOIN ranked r ON r.event = c.event AND r.place = 1
WHERE c.requestmode = 3
"""
ERASE_PEOPLE_SQL = f"""
WITH RECURSIVE {PEOPLE_CTE}, requests AS (
  SELECT DISTINCT user_id FROM profile_store WHERE day = '{DEFAULT_ERASED_DAY}'
), covered AS (
  SELECT r.user_id, coalesce(q.device_id, r.user_id) AS device_id
  FROM requests r LEFT JOIN people p ON p.device_id = r.user_id LEFT JOIN people q ON q.person_id = p.person_id
), bare AS (
  SELECT DISTINCT user_id, substr(device_id, strpos(device_id, ': ') + 2) AS id FROM covered
  WHERE split_part(device_id, ': ', 1) IN ({", ".join(sql_text.q(p) for _, p in USER_ID_PRIORITY)})
), fields AS (
  SELECT line_no, unnest(string_split(value, ',')) AS id FROM ad_log_lines
), log_rows AS (
  SELECT user_id, count(DISTINCT event) AS n FROM covered JOIN carried USING (device_id) GROUP BY user_id
), lines AS (
  SELECT user_id, count(DISTINCT line_no) AS n FROM bare JOIN fields USING (id)
  WHERE {sql_text.not_blank("id")} GROUP BY user_id
), profiles AS (
  SELECT c.user_id, count(*) AS n FROM covered c JOIN profile_store s ON s.user_id = c.device_id GROUP BY c.user_id
)
SELECT r.user_id, coalesce(g.n, 0) AS log_rows, coalesce(l.n, 0) AS lines, coalesce(p.n, 0) AS profiles
FROM requests r LEFT JOIN log_rows g USING (user_id) LEFT JOIN lines l USING (user_id) LEFT JOIN profiles p USING (user_id)
"""
