"""Picking one user id per event from its device identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import ident, not_blank_sql
from adlens.schema import USER_ID_PRIORITY, USER_ID_SEPARATOR


def _written_ids(priority: list[tuple[str, str]]) -> str:
    """Each id column as its prefix, ': ' and the id, NULL when blank."""
    return ", ".join(f"CASE WHEN {not_blank_sql(col)} THEN concat('{prefix}{USER_ID_SEPARATOR}', {ident(col)}) END"
                     for col, prefix in priority)


def user_id_sql(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> str:
    return f"coalesce({_written_ids(priority)})"


def device_ids_sql(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> str:
    """All ids that an event carries, as an array."""
    return f"array_compact(array({_written_ids(priority)}))"


def has_any_id_sql(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> str:
    return "(" + " OR ".join(not_blank_sql(col) for col, _ in priority) + ")"


def user_id_column(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> Column:
    """Prefix, ': ' and the first non-blank id in priority order; NULL when all are blank.

    The id itself is neither trimmed nor case-folded.
    """
    return F.expr(user_id_sql(priority))


def has_any_id(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> Column:
    """True when some device id is not blank."""
    return F.expr(has_any_id_sql(priority))


def with_user_id(log: DataFrame) -> DataFrame:
    """Keeps identified events (repeats kept) and adds ``user_id``."""
    return log.where(has_any_id()).withColumn("user_id", user_id_column())


def user_ids(log: DataFrame) -> DataFrame:
    """``(sessionid, user_id)`` for every identified event."""
    return with_user_id(log).select("sessionid", "user_id")


def user_id_source_mix(ids: DataFrame) -> DataFrame:
    """Per id prefix: events identified by it and distinct users.

    Reduces to (prefix, user) first, so the distinct count needs no per-group set.
    """
    prefix = F.substring_index(F.col("user_id"), USER_ID_SEPARATOR, 1)
    per_user = ids.groupBy(prefix.alias("prefix"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("prefix").agg(
        F.sum("n").cast("long").alias("events"), F.count(F.lit(1)).alias("users")
    )
