"""Credits ad clicks to the impression that led to them.

A click belongs to the latest impression of the same advertiser and person that is not later.
A person's events are cut into hours, and every hour starts with the last impression before
it. So a device that produces a large share of all events is worked on hour by hour, by as
many tasks as it has hours, and only one row an hour is looked at in one go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.identity import user_id_sql
from adlens.operators.people import CLICK, IMPRESSION
from adlens.sources.working import materialize

_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
SECONDS = 3600


def seconds_sql(text: str) -> str:
    """Seconds since 1970 of a text that is exactly ``YYYY-MM-DD HH:MM:SS``, without time zone;
    NULL for any other text."""
    clock = " + ".join(f"CAST(substring({text}, {at}, 2) AS BIGINT) * {worth}" for at, worth in ((12, 3600), (15, 60), (18, 1)))
    return (f"CASE WHEN {text} rlike r'{_TIME}' THEN "
            f"unix_date(try_cast(substring({text}, 1, 10) AS DATE)) * 86400L + {clock} END")


def attribute_clicks(log: DataFrame, people: DataFrame) -> DataFrame:
    """``(sessionid, advertisersid, impression, seconds)`` for every click of the log: the session of
    the impression it is credited to and the time between the two.

    Both are NULL if there is no such impression, or if the click lacks a person, a time or an
    advertiser. Of several impressions in one second, the one with the smallest session counts.
    """
    events = log.selectExpr("sessionid", "advertisersid", f"{CLICK} AS clicked", f"{IMPRESSION} AS shown",
                            f"{seconds_sql('requestdate')} AS at", f"{user_id_sql()} AS user_id")
    return _attribute(events, people)


def _attribute(events: DataFrame, people: DataFrame) -> DataFrame:
    persons = people.withColumnRenamed("device_id", "user_id")
    events = materialize(
        events.where("clicked OR shown").join(persons, "user_id", "left")
        .select("person_id", "advertisersid", "at", F.floor(F.col("at") / SECONDS).alias("hour"), "sessionid",
                F.coalesce("clicked", F.lit(False)).alias("clicked")), "ad_events")
    complete = "person_id IS NOT NULL AND advertisersid IS NOT NULL AND at IS NOT NULL"
    keys = ["person_id", "advertisersid"]
    clicks = events.where("clicked").where(complete)
    shown = (events.where("NOT clicked").where(complete).groupBy(*keys, "hour", "at")
             .agg(F.min("sessionid").alias("impression"))
             .select(*keys, "hour", F.struct("at", "impression").alias("seen")))
    # The last impression of each hour, and so the last one before each hour with clicks.
    none = F.lit(None).cast(shown.schema["seen"].dataType)
    hours = (shown.withColumn("clicks", F.lit(False))
             .unionByName(clicks.select(*keys, "hour", none.alias("seen"), F.lit(True).alias("clicks")))
             .groupBy(*keys, "hour").agg(F.max("seen").alias("seen"), F.max("clicks").alias("clicks")))
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (hours.withColumn("seen", F.last("seen", ignorenulls=True).over(earlier))
               .where("clicks AND seen IS NOT NULL").select(*keys, "hour", "seen"))
    # Within an hour, impressions stand before the clicks of the same second.
    line = (shown.unionByName(carried).select(*keys, "hour", F.col("seen.at").alias("at"), "seen", F.lit(0).alias("kind"),
                                              F.lit(None).cast("string").alias("sessionid"))
            .unionByName(clicks.select(*keys, "hour", "at", none.alias("seen"), F.lit(1).alias("kind"), "sessionid")))
    so_far = Window.partitionBy(*keys, "hour").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    credited = (line.withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)).where("kind = 1")
                .select("sessionid", "advertisersid", F.col("seen.impression").alias("impression"),
                        (F.col("at") - F.col("seen.at")).alias("seconds")))
    rest = events.where("clicked").where(f"NOT ({complete})").select(
        "sessionid", "advertisersid", F.lit(None).cast("string").alias("impression"), F.lit(None).cast("long").alias("seconds"))
    return credited.unionByName(rest)
