"""A typed log kept by request day, to which loads of raw lines are added.

Lines travel in batches that overlap and arrive late. Lines of exactly equal text are one
event that was sent again, known by the SHA-256 of the text; an event belongs to the day that
its request date names, however late it comes, and carries the smallest number that any of
its lines has had. So the log is the same however the lines were split into loads, and in
whatever order these came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.ingest import accepted_lines, project_ad_log
from adlens.schema import AD_LOG_SCHEMA

UNKNOWN_DAY = "unknown"
EVENT_KEYS = ["line_no", "line_sha256", "day"]


def day_sql(text: str) -> str:
    """``YYYYMMDD`` if the text starts with a calendar date ``YYYY-MM-DD``, else 'unknown'."""
    date = f"substring({text}, 1, 10)"
    return (f"CASE WHEN {date} rlike r'\\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\z' AND try_cast({date} AS DATE) IS NOT NULL "
            f"THEN replace({date}, '-', '') ELSE '{UNKNOWN_DAY}' END")


def with_day(lines: DataFrame) -> DataFrame:
    """Accepted lines with their ``fields`` and ``day``."""
    request_date = f"get(fields, {AD_LOG_SCHEMA.fieldNames().index('requestdate')})"
    return accepted_lines(lines).withColumn("day", F.expr(day_sql(request_date)))


def distinct_events(lines: DataFrame) -> DataFrame:
    """``(line_sha256, day, line_no, value)``: each distinct accepted line of a load with the
    smallest of its numbers. Repeats within a task are merged before the shuffle."""
    return (with_day(lines).select(F.unhex(F.sha2("value", 256)).alias("line_sha256"), "day", "line_no", "value")
            .groupBy("line_sha256", "day").agg(F.min("line_no").alias("line_no"), F.any_value("value").alias("value")))


def unseen_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """The events of a load that change the stored log: those it lacks (``stored_no`` is NULL),
    and those it has under a larger number."""
    known = stored.select("line_sha256", F.col("line_no").alias("stored_no"))
    return events.join(known, "line_sha256", "left").where("stored_no IS NULL OR line_no < stored_no")


def typed_events(events: DataFrame) -> DataFrame:
    """The 85 typed columns of the events, with their number, hash and day."""
    return project_ad_log(accepted_lines(events), keep=EVENT_KEYS)


def renumbered(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Stored events, with the number in ``events`` for those that have one there."""
    smaller = events.select("line_sha256", F.col("line_no").alias("smaller_no"))
    return (stored.join(smaller, "line_sha256", "left")
            .withColumn("line_no", F.coalesce("smaller_no", "line_no")).drop("smaller_no"))
