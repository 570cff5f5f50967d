"""App dictionary jobs: parse, dedupe, publish to the name store, SQL lookups, stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import dictionary
from adlens.operators.sql import register_app_lookup
from adlens.plans.common import output_folder, tables
from adlens.schema import APP_NAMES_DDL
from adlens.sources.readers import read_ad_log, read_numbered_lines
from adlens.sources.tables import AD_LOG, APP_DICT_LINES, APP_NAMES, STOP_WORDS
from adlens.sources.versioned import VersionedTable


def app_name_store(root: str) -> VersionedTable:
    """The published app id -> name store, one version per publication."""
    return VersionedTable(root, APP_NAMES_DDL)


def run_publish(spark: SparkSession, dict_path: str, store: VersionedTable,
                current: DataFrame | None = None, fmt: str = "text") -> DataFrame:
    """Publishes the dictionary file into ``store``: every deduplicated entry replaces or
    adds its id; other ids stay. The new version is read only after it is complete.

    ``current`` is the store's content before publishing (default: its current version).
    """
    entries = dictionary.dedupe_dictionary(
        dictionary.parse_app_dictionary(read_numbered_lines(spark, dict_path, fmt)))
    before = store.read(spark) if current is None else current
    store.commit(dictionary.publish_entries(before, entries))
    return store.read(spark)


def parse_app_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary.parse_app_dictionary(
        read_numbered_lines(spark, tables(folder).path(APP_DICT_LINES), "parquet"))


def dedupe_app_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary.dedupe_dictionary(parse_app_dictionary(spark, folder))


def publish_app_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(folder)
    store = app_name_store(output_folder(spark, "app_names"))
    return run_publish(spark, t.path(APP_DICT_LINES), store,
                       current=t.read(spark, APP_NAMES), fmt="parquet")


def app_lookup_function(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct app id of the log with ``getname(appid)`` called from SQL."""
    fn = register_app_lookup(spark, dedupe_app_dictionary(spark, folder))
    read_ad_log(spark, tables(folder).path(AD_LOG)).select("appid").distinct() \
        .createOrReplaceTempView("log_app_ids")
    return spark.sql(f"SELECT appid, {fn}(appid) AS name FROM log_app_ids")


def load_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-word list as a set of exact words."""
    return tables(folder).read(spark, STOP_WORDS).select("word").distinct()


# ---- expected results as SQL over the same tables --------------------------------

_PARSED = """parsed AS (
  SELECT string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f, line_no
  FROM app_dict_lines
), entries AS (
  SELECT f[5] AS appid, f[2] AS appname, line_no AS seq FROM parsed WHERE len(f) >= 5
), dict AS (
  SELECT appid, arg_max(appname, seq) AS appname FROM entries GROUP BY appid
)"""

PARSE_APP_DICTIONARY_SQL = f"WITH {_PARSED} SELECT appid, appname, seq FROM entries"
DEDUPE_APP_DICTIONARY_SQL = f"WITH {_PARSED} SELECT appid, appname FROM dict"
PUBLISH_APP_DICTIONARY_SQL = f"""
WITH {_PARSED}
SELECT appid, appname FROM dict
UNION ALL
SELECT appid, appname FROM app_names n WHERE NOT EXISTS (SELECT 1 FROM dict d WHERE d.appid = n.appid)
"""
APP_LOOKUP_FUNCTION_SQL = f"""
WITH {_PARSED}, ids AS (SELECT DISTINCT appid FROM ad_log)
SELECT i.appid, coalesce(d.appname, '暂无') AS name FROM ids i LEFT JOIN dict d ON i.appid = d.appid
"""
LOAD_STOP_WORDS_SQL = "SELECT DISTINCT word FROM stop_words"
