"""Reports written as SQL over the log view, for users who prefer SQL to DataFrames."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import reports
from adlens.operators.dictionary import dedupe_dictionary, parse_app_dictionary
from adlens.operators.measures import measure_sql
from adlens.operators.sql import query_log, register_app_lookup
from adlens.plans.common import materialize, tables
from adlens.schema import APP_NAME_PLACEHOLDER, COUNT_MEASURES, MONEY_MEASURES
from adlens.sources.readers import read_ad_log, read_numbered_lines
from adlens.sources.tables import AD_LOG, APP_DICT_LINES

log_messages = logging.getLogger(__name__)

# The province and city funnel as SQL: per-event indicators in a derived table, summed
# per location outside it.
LOCATION_FUNNEL_SQL = """
SELECT provincename, cityname,
       CAST(sum(original) AS BIGINT) AS originalNumber,
       CAST(sum(effective) AS BIGINT) AS effectiveNumber,
       CAST(sum(ad) AS BIGINT) AS AdNumber,
       CAST(sum(bid) AS BIGINT) AS haveNumber,
       CAST(sum(won) AS BIGINT) AS sucessNumber,
       CAST(sum(shown) AS BIGINT) AS showNumber,
       CAST(sum(clicked) AS BIGINT) AS clickNumber,
       sum(win_amount) AS winprice,
       sum(pay_amount) AS adpay
FROM (
  SELECT provincename, cityname,
    CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END AS original,
    CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END AS effective,
    CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS ad,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END AS bid,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0
         THEN 1 ELSE 0 END AS won,
    CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END AS shown,
    CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS clicked,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
         THEN winprice / 1000.0 ELSE 0.0 END AS win_amount,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
         THEN adpayment / 1000.0 ELSE 0.0 END AS pay_amount
  FROM ad_log
) events
GROUP BY provincename, cityname
"""


_SUMS = ", ".join([f"CAST(sum({m}) AS BIGINT) AS {m}" for m in COUNT_MEASURES] + [f"sum({m}) AS {m}" for m in MONEY_MEASURES])
# The media funnel with names from getname(appid). The inner table has one row per app name and
# id to look up, so the function is not called for every event.
MEDIA_FUNNEL_SQL = f"""
SELECT name, {_SUMS}
FROM (
  SELECT CASE WHEN appname = '{APP_NAME_PLACEHOLDER}' THEN getname(lookup_id) ELSE appname END AS name, reduced.*
  FROM (
    SELECT appname, lookup_id, {_SUMS}
    FROM (
      SELECT appname, CASE WHEN appname = '{APP_NAME_PLACEHOLDER}' THEN appid END AS lookup_id,
        {", ".join(measure_sql())}
      FROM ad_log
    ) events
    GROUP BY appname, lookup_id
  ) reduced
) named
GROUP BY name
"""


def report_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that only one of two reports has, with ``side`` 'left' or 'right'; columns are
    compared by position, so key columns may have different names."""
    right = right.toDF(*left.columns)
    only = [a.exceptAll(b).withColumn("side", F.lit(side)) for a, b, side in ((left, right, "left"), (right, left, "right"))]
    return only[0].unionByName(only[1])


def media_report_sql_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The media funnel in SQL through ``getname``, checked against both media reports.

    Differences are stored, and each of their rows is named in the log of this program.
    """
    t = tables(folder)
    dictionary = dedupe_dictionary(parse_app_dictionary(read_numbered_lines(spark, t.path(APP_DICT_LINES), "parquet")))
    register_app_lookup(spark, dictionary)
    log = read_ad_log(spark, t.path(AD_LOG))
    report = materialize(query_log(spark, log, MEDIA_FUNNEL_SQL), "media_sql")
    for key in ("name", "appname"):
        differences = materialize(report_differences(report, reports.media_report(log, dictionary, key)), "media_differences")
        for row in differences.toLocalIterator():
            log_messages.warning("media report by %s differs: %s", key, row)
    return report


def sql_over_ad_log(spark: SparkSession, folder: str, sql: str = LOCATION_FUNNEL_SQL) -> DataFrame:
    """Runs ``sql`` against the log registered as the view ``ad_log``."""
    return query_log(spark, read_ad_log(spark, tables(folder).path(AD_LOG)), sql)
