"""Shared wiring of jobs: table folders, output folders and report databases."""

from __future__ import annotations

from pyspark.sql import SparkSession

from adlens.session import is_local, run_folder
from adlens.sources.tables import TableFolder
from adlens.sources.working import materialize

# Database that report jobs append to when the session names none: an in-memory Derby
# database inside the Spark process, for local runs only.
JDBC_URL_CONF = "adlens.jdbc.url"
LOCAL_JDBC_URL = "jdbc:derby:memory:adlens;create=true"


def tables(folder: str) -> TableFolder:
    return TableFolder(folder)


def jdbc_url(spark: SparkSession) -> str:
    """The report database from the session setting ``adlens.jdbc.url``, required on a cluster."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    if url is None and not is_local(spark.sparkContext.master):
        raise RuntimeError(f"set {JDBC_URL_CONF} to the report database")
    return url or LOCAL_JDBC_URL


def output_folder(spark: SparkSession, name: str) -> str:
    return run_folder(spark, name)


__all__ = ["jdbc_url", "materialize", "output_folder", "tables"]
