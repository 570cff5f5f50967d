"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import (
    AD_LOG_SCHEMA,
    APP_NAMES_DDL,
    AREA_CACHE_DDL,
    PROFILE_STORE_DDL,
    struct_of,
)

AD_LOG = "ad_log"
AD_LOG_LINES = "ad_log_lines"
APP_DICT_LINES = "app_dict_lines"
APP_NAMES = "app_names"
STOP_WORDS = "stop_words"
AREA_CACHE = "area_cache"
GEO_RESPONSES = "geo_responses"
PROFILE_STORE = "profile_store"


# Schemas of the side tables, so reading them needs no footer inference.
SCHEMAS = {
    AD_LOG_LINES: "line_no bigint, value string",
    APP_DICT_LINES: "line_no bigint, value string",
    APP_NAMES: APP_NAMES_DDL,
    STOP_WORDS: "word string",
    AREA_CACHE: AREA_CACHE_DDL,
    GEO_RESPONSES: "geohash string, lon double, lat double, response string",
    PROFILE_STORE: PROFILE_STORE_DDL,
}


@dataclass(frozen=True)
class TableFolder:
    """Locates the tables of one data set under a base folder."""

    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A table by name, with its known schema when it has one."""
        if name == AD_LOG:
            return spark.read.schema(AD_LOG_SCHEMA).parquet(self.path(name))
        if name in SCHEMAS:
            return spark.read.schema(struct_of(SCHEMAS[name])).parquet(self.path(name))
        return spark.read.parquet(self.path(name))
