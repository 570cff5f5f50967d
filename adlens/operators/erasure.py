"""Finding everything stored about people who ask for it to be erased.

A request names one device id as a ``user_id``. It covers every id of the person that the log
links to it. An id that the log does not know covers only itself. All rows that carry a covered
id are found in the typed log, in the raw lines, where a damaged line may hold it in any field,
and in the stored profiles. ``covered`` below is the table of :func:`covered_ids`, stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank_sql
from adlens.operators.identity import user_id_column
from adlens.operators.joins import lookup
from adlens.schema import USER_ID_PRIORITY, USER_ID_SEPARATOR


def owners_of(requests: DataFrame, people: DataFrame) -> DataFrame:
    """``(user_id, owner, known)`` of each distinct request: its person, or the id itself if the log
    does not know it."""
    persons = people.select(F.col("device_id").alias("user_id"), "person_id")
    return (requests.select("user_id").where("user_id IS NOT NULL").distinct().join(persons, "user_id", "left")
            .select("user_id", F.coalesce("person_id", "user_id").alias("owner"), F.expr("person_id IS NOT NULL").alias("known")))


def covered_ids(owners: DataFrame, people: DataFrame) -> DataFrame:
    """``(owner, device_id, events, bare)``: the ids that the requests of :func:`owners_of` cover.

    ``people`` comes with its ``events``, which add up to those of a person. ``bare`` is the id
    without its prefix, as raw lines hold it; NULL if the text is no device id.
    """
    persons = owners.where("known").select(F.col("owner").alias("person_id")).distinct()
    linked = lookup(people, persons, "person_id", how="left_semi")
    ids = linked.select(F.col("person_id").alias("owner"), "device_id", "events").unionByName(
        owners.where("NOT known").select("owner", F.col("user_id").alias("device_id"), F.lit(0).cast("long").alias("events")))
    prefixes = "|".join(prefix for _, prefix in USER_ID_PRIORITY)
    bare = ids.withColumn("bare", F.expr(f"regexp_extract(device_id, r'(?s)\\A(?:{prefixes}){USER_ID_SEPARATOR}(.*)\\z', 1)"))
    return bare.withColumn("bare", F.expr(f"CASE WHEN {not_blank_sql('bare')} THEN bare END"))


def log_rows_of(covered: DataFrame) -> DataFrame:
    """``(owner, log_rows)``. All ids of an event belong to one person, so the events counted at
    its ids are all of its rows."""
    return covered.groupBy("owner").agg(F.sum("events").alias("log_rows"))


def lines_of(lines: DataFrame, covered: DataFrame) -> DataFrame:
    """``(line_no, owner)`` for each line with a field that is exactly a covered id.

    ``line_no`` identifies a line. An id can be written under several prefixes, and a line can
    belong to several people.
    """
    fields = lines.select("line_no", F.explode(F.array_distinct(F.split("value", ",", -1))).alias("bare")).where("bare <> ''")
    ids = covered.where("bare IS NOT NULL").select("bare", "owner").distinct()
    return lookup(fields, ids, "bare", how="inner").select("line_no", "owner").distinct()


def profiles_of(profiles: DataFrame, covered: DataFrame) -> DataFrame:
    """``(owner, profiles)``: stored profile rows under a covered id."""
    ids = covered.select(F.col("device_id").alias("user_id"), "owner")
    return (lookup(profiles.select("user_id"), ids, "user_id", how="inner")
            .groupBy("owner").agg(F.count("*").alias("profiles")))


def erasure_report(owners: DataFrame, found_lines: DataFrame, profiles: DataFrame, covered: DataFrame) -> DataFrame:
    """``(user_id, log_rows, lines, profiles)``: what is stored about each request's person.
    ``found_lines`` comes from :func:`lines_of`. Two requests by one person show equal numbers."""
    report = owners.select("user_id", "owner")
    for counts in (log_rows_of(covered),
                   found_lines.groupBy("owner").agg(F.count("*").alias("lines")), profiles_of(profiles, covered)):
        report = report.join(counts, "owner", "left")
    return report.select("user_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("log_rows", "lines", "profiles")])


def log_without(log: DataFrame, covered: DataFrame) -> DataFrame:
    """The events that carry no covered id; events without any id stay."""
    ids = covered.select(F.col("device_id").alias("_device_id"))
    return lookup(log.withColumn("_device_id", user_id_column()), ids, "_device_id", how="left_anti").select(log.columns)


def lines_without(lines: DataFrame, found_lines: DataFrame) -> DataFrame:
    """The lines that :func:`lines_of` did not find."""
    return lookup(lines, found_lines.select("line_no"), "line_no", how="left_anti").select(lines.columns)


def profiles_without(profiles: DataFrame, covered: DataFrame) -> DataFrame:
    """The profiles of everyone else."""
    return lookup(profiles, covered.select(F.col("device_id").alias("user_id")), "user_id", how="left_anti").select(
        profiles.columns)
