"""SQL access: the log as a view, and the app-name lookup as a SQL function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import APP_NAME_MISSING


def query_log(spark: SparkSession, log: DataFrame, sql: str, view: str = "ad_log") -> DataFrame:
    """Registers ``log`` as a temporary view and runs caller-supplied SQL over it."""
    log.createOrReplaceTempView(view)
    return spark.sql(sql)


def register_app_lookup(spark: SparkSession, dictionary: DataFrame,
                        function: str = "getname", view: str = "app_dictionary") -> str:
    """Makes ``getname(appid)`` callable from SQL: the dictionary name of exactly that id,
    or '暂无' when there is none (NULL ids included).

    The function is a SQL expression over a view, not Python: Catalyst turns each call
    site into a join against the dictionary, which adaptive execution broadcasts when it
    is small. ``dictionary`` must hold one row per ``appid``.
    """
    dictionary.select("appid", "appname").createOrReplaceTempView(view)
    missing = APP_NAME_MISSING.replace("'", "''")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {function}(id STRING) RETURNS STRING "
        f"RETURN coalesce((SELECT max(d.appname) FROM {view} d WHERE d.appid = id), '{missing}')"
    )
    return function
