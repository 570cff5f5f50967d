"""The app dictionary: parsing, one name per id, publishing and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank, strip_trailing
from adlens.operators.joins import lookup
from adlens.schema import APP_NAME_MISSING, APP_NAME_PLACEHOLDER

DICTIONARY_ID_FIELD = 4
DICTIONARY_NAME_FIELD = 1
DICTIONARY_MIN_FIELDS = 5


def parse_app_dictionary(lines: DataFrame) -> DataFrame:
    """Tab-separated lines ``(line_no, value)`` to ``(appid, appname, seq)``.

    Trailing empty fields are dropped first; lines left with fewer than five fields are
    skipped. Zero-based field 4 is the id and field 1 the name, both untrimmed; ``seq``
    is the line position.
    """
    fields = F.split(strip_trailing(F.col("value"), "\t"), "\t", -1)
    return (
        lines.select(fields.alias("f"), F.col("line_no").alias("seq"))
        .where(F.size("f") >= DICTIONARY_MIN_FIELDS)
        .select(
            F.get("f", DICTIONARY_ID_FIELD).alias("appid"),
            F.get("f", DICTIONARY_NAME_FIELD).alias("appname"),
            "seq",
        )
    )


def dedupe_dictionary(entries: DataFrame) -> DataFrame:
    """One name per app id: the one on the latest line (largest ``seq``)."""
    return entries.groupBy("appid").agg(F.max_by("appname", "seq").alias("appname"))


def publish_entries(current: DataFrame, entries: DataFrame) -> DataFrame:
    """The store after publishing: all new entries plus the old ids they do not cover.

    A new name replaces the stored one even when it is ''. Both inputs are keyed by
    ``appid``; the anti-join shuffles on it (or broadcasts the new entries when small).
    """
    kept = lookup(current.select("appid", "appname"), entries.select("appid"), "appid",
                  how="left_anti")
    return entries.select("appid", "appname").unionByName(kept)


def resolve_media_name(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds ``name``: the dictionary name of ``appid`` when ``appname`` is the placeholder
    (or '暂无' on a miss); any other ``appname``, '' and NULL included, stays."""
    joined = lookup(df, dictionary.select("appid", F.col("appname").alias("dict_name")),
                    "appid", how="left")
    name = (
        F.when(F.col("appname") == APP_NAME_PLACEHOLDER,
               F.coalesce(F.col("dict_name"), F.lit(APP_NAME_MISSING)))
        .otherwise(F.col("appname"))
    )
    return joined.withColumn("name", name).drop("dict_name")


def resolve_app_name(df: DataFrame, app_names: DataFrame, missing: str = "null") -> DataFrame:
    """Adds ``app``: a non-blank ``appname`` as is; else the stored name of a non-blank
    ``appid`` (``missing`` when the store has none); else NULL."""
    joined = lookup(df, app_names.select("appid", F.col("appname").alias("stored_name")),
                    "appid", how="left")
    app = (
        F.when(not_blank("appname"), F.col("appname"))
        .when(not_blank("appid"), F.coalesce(F.col("stored_name"), F.lit(missing)))
    )
    return joined.withColumn("app", app).drop("stored_name")
