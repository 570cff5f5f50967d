"""Streaming jobs over a table folder: the log is read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.tags import effective_areas
from adlens.plans.common import output_folder, tables
from adlens.sources.tables import AD_LOG, APP_NAMES, AREA_CACHE, GEO_RESPONSES, STOP_WORDS
from adlens.streaming import running


def stream_location_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the location funnel stream over everything available, then reads the report."""
    run = output_folder(spark, "stream_location_report")
    query = running.run_stream_location_report(
        spark, tables(folder).path(AD_LOG), f"{run}/checkpoint", f"{run}/report")
    query.awaitTermination()
    return running.read_stream_location_report(spark, f"{run}/report")


def stream_user_tag_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the tag-weight stream over everything available, then reads the weights."""
    t = tables(folder)
    run = output_folder(spark, "stream_user_tag_weights")
    areas = effective_areas(t.read(spark, AREA_CACHE),
                            t.read(spark, GEO_RESPONSES))
    query = running.run_stream_user_tag_weights(
        spark, t.path(AD_LOG), t.read(spark, APP_NAMES), areas,
        t.read(spark, STOP_WORDS), f"{run}/checkpoint", f"{run}/weights")
    query.awaitTermination()
    return running.read_stream_user_tag_weights(spark, f"{run}/weights")
