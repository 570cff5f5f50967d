"""Geohash jobs: cells of events, the area cache, its coverage and its refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import backlog, geo
from adlens.plans import sql_text
from adlens.plans.common import materialize, output_folder, tables
from adlens.schema import AREA_CACHE_DDL
from adlens.sources.readers import read_ad_log
from adlens.sources.tables import AD_LOG, AREA_CACHE, GEO_RESPONSES
from adlens.sources.versioned import VersionedTable


def area_cache_store(root: str) -> VersionedTable:
    """The geohash -> areas cache, one version per refresh."""
    return VersionedTable(root, AREA_CACHE_DDL)


def run_refresh_areas(spark: SparkSession, log: DataFrame, cache: DataFrame,
                      responses: DataFrame | None, store: VersionedTable,
                      resolver=None) -> DataFrame:
    """Resolves the missing or empty cells seen in ``log`` from ``responses`` and stores
    the whole cache as a new version of ``store``; returns that stored version.

    The log is read once and each cell is asked once: cells are reduced to one row before
    the lookup, and the answers are stored before they are merged. ``resolver`` replaces
    the stored answers with a live service (see :func:`adlens.operators.geo.resolve_cells_with`).
    """
    answers = materialize(geo.new_areas(geo.event_cells(log, keep=[]), cache, responses, resolver), "new_areas")
    store.commit(geo.merge_areas(cache, answers))
    return store.read(spark)


def run_geocode_backlog(spark: SparkSession, log: DataFrame, cache: DataFrame, responses: DataFrame | None,
                        store: VersionedTable, quota: int = 300, resolver=None) -> DataFrame:
    """Asks about at most ``quota`` unresolved cells of ``log`` and stores the areas of those
    answered, empty ones included, in a new version of the cache; failed calls store nothing
    and are left for a later run. Returns one row per unresolved cell with its outcome.
    """
    cells = backlog.backlog(geo.event_cells(log, keep=[]), cache)
    report = materialize(backlog.ask_within_quota(cells, quota, responses, resolver), "backlog")
    store.commit(geo.merge_areas(cache, geo.extract_areas(report.where("outcome = 'answered'"))))
    return report.drop("response")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_ad_log(spark, tables(folder).path(AD_LOG))


def _cache(spark: SparkSession, folder: str) -> DataFrame:
    return tables(folder).read(spark, AREA_CACHE)


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return tables(folder).read(spark, GEO_RESPONSES)


def event_cells(spark: SparkSession, folder: str) -> DataFrame:
    return geo.event_cells(_log(spark, folder))


def extract_areas(spark: SparkSession, folder: str) -> DataFrame:
    return geo.extract_areas(_responses(spark, folder))


def unresolved_cells(spark: SparkSession, folder: str) -> DataFrame:
    return geo.unresolved_cells(geo.event_cells(_log(spark, folder), keep=[]),
                                _cache(spark, folder))


def resolve_cells(spark: SparkSession, folder: str) -> DataFrame:
    return geo.resolve_cells(unresolved_cells(spark, folder), _responses(spark, folder))


def event_areas(spark: SparkSession, folder: str) -> DataFrame:
    cells = geo.event_cells(_log(spark, folder))
    return geo.event_areas(cells, _cache(spark, folder)).select("sessionid", "geohash", "areas")


def area_cache_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return geo.cache_coverage(geo.event_cells(_log(spark, folder), keep=[]),
                              _cache(spark, folder))


def refresh_area_cache(spark: SparkSession, folder: str) -> DataFrame:
    store = area_cache_store(output_folder(spark, "area_cache"))
    return run_refresh_areas(spark, _log(spark, folder), _cache(spark, folder),
                             _responses(spark, folder), store)


def geocode_backlog(spark: SparkSession, folder: str) -> DataFrame:
    store = area_cache_store(output_folder(spark, "area_cache"))
    return run_geocode_backlog(spark, _log(spark, folder), _cache(spark, folder), _responses(spark, folder), store)


# ---- expected results as SQL over the same tables --------------------------------

EVENT_CELLS_SQL = f"""
WITH {sql_text.event_cells_cte()}
SELECT sessionid, lon_v AS lon, lat_v AS lat, geohash FROM cells
"""
EXTRACT_AREAS_SQL = sql_text.extracted_areas()
UNRESOLVED_CELLS_SQL = f"""
WITH {sql_text.event_cells_cte()}, pending AS (
  SELECT * FROM cells c
  WHERE NOT EXISTS (SELECT 1 FROM area_cache a WHERE a.geohash = c.geohash AND a.areas <> '')
), lowest AS (SELECT geohash, min(lon_v) AS lon FROM pending GROUP BY geohash)
SELECT p.geohash, l.lon, min(p.lat_v) AS lat
FROM pending p JOIN lowest l ON p.geohash = l.geohash AND p.lon_v = l.lon
GROUP BY p.geohash, l.lon
"""
RESOLVE_CELLS_SQL = f"""
WITH {sql_text.event_cells_cte()}, pending AS (
  SELECT DISTINCT geohash FROM cells c
  WHERE NOT EXISTS (SELECT 1 FROM area_cache a WHERE a.geohash = c.geohash AND a.areas <> '')
)
SELECT r.geohash, r.response FROM pending p JOIN geo_responses r ON p.geohash = r.geohash
"""
EVENT_AREAS_SQL = f"""
WITH {sql_text.event_cells_cte()}
SELECT c.sessionid, c.geohash, a.areas FROM cells c LEFT JOIN area_cache a ON c.geohash = a.geohash
"""
AREA_CACHE_COVERAGE_SQL = f"""
WITH {sql_text.event_cells_cte()}, classed AS (
  SELECT c.geohash, CASE WHEN a.areas IS NULL THEN 'miss' WHEN a.areas = '' THEN 'empty'
                         ELSE 'hit' END AS status
  FROM cells c LEFT JOIN area_cache a ON c.geohash = a.geohash
)
SELECT status, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT geohash) AS BIGINT) AS cells
FROM classed GROUP BY status
"""
REFRESH_AREA_CACHE_SQL = f"""
WITH {sql_text.event_cells_cte()}, {sql_text.refreshed_cache_cte()}
SELECT geohash, areas FROM refreshed
"""
GEOCODE_BACKLOG_SQL = f"""
WITH {sql_text.event_cells_cte()}, pending AS (
  SELECT c.geohash, min({{'lon': lon_v, 'lat': lat_v}}) AS p, count(*) AS events,
         bool_or(a.geohash IS NOT NULL) AS known
  FROM cells c LEFT JOIN area_cache a ON c.geohash = a.geohash
  WHERE coalesce(a.areas, '') = '' GROUP BY c.geohash
), placed AS (
  SELECT *, row_number() OVER (ORDER BY known, events DESC, geohash) AS position FROM pending
)
SELECT p.geohash, p.p.lon AS lon, p.p.lat AS lat, p.events, p.position,
       CASE WHEN p.position > 300 THEN 'waiting' WHEN {sql_text.ANSWERED} THEN 'answered' ELSE 'failed' END AS outcome
FROM placed p LEFT JOIN geo_responses r ON p.geohash = r.geohash
"""
