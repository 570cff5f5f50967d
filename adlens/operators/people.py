"""Persons behind device ids, and what the log says about them.

An event carries up to 15 device ids of one device, and ids change over time. Ids that some
event carries together belong to one person, directly or through a chain of other ids. All
functions below take ``people``: the table ``(device_id, person_id)`` of :func:`link_devices`,
stored once and read by several steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.components import connected_components
from adlens.operators.identity import device_ids_sql, with_user_id
from adlens.operators.joins import lookup
from adlens.operators.measures import MEASURE_CONDITIONS
from adlens.operators.tags import format_tags
from adlens.sources.working import materialize

IMPRESSION = MEASURE_CONDITIONS["showNumber"]
CLICK = MEASURE_CONDITIONS["clickNumber"]


def link_devices(log: DataFrame, count_events: bool = False) -> DataFrame:
    """``(device_id, person_id)`` for every id in the log; a person is named after the least of
    its ids in code-point order.

    An event links its ids to the least of them. Equal links are dropped before the shuffle, so
    a device costs one row for each id it was seen with, however many events it has. With
    ``count_events``, a column ``events`` counts each event once, at its least id.
    """
    ids = log.select(F.expr(device_ids_sql()).alias("ids"))
    links = ids.select(F.array_min("ids").alias("b"), F.explode("ids").alias("a"))
    counts = [F.sum(F.when(F.col("a") == F.col("b"), F.col("events")).otherwise(0)).alias("events")] if count_events else []
    links = materialize(links.groupBy("a", "b").agg(F.count("*").alias("events")) if counts else links.distinct(), "id_links")
    nearest = materialize(links.groupBy("a").agg(F.min("b").alias("least"), *counts), "nearest_ids")
    # Only an id seen with several least ids ties these together, so the graph holds no others.
    ties = links.join(nearest.select("a", "least"), "a").where("b <> least").select(F.col("least").alias("a"), "b")
    linked = connected_components(ties).withColumnRenamed("node", "least")
    return (nearest.join(linked, "least", "left").withColumn("person_id", F.coalesce("component", "least"))
            .select(F.col("a").alias("device_id"), "person_id", *nearest.columns[2:]))


def with_person(events: DataFrame, people: DataFrame) -> DataFrame:
    """Adds ``person_id`` to rows with a ``user_id`` from the same log."""
    return events.join(people.withColumnRenamed("device_id", "user_id"), "user_id")


def person_tag_weights(weights: DataFrame, people: DataFrame) -> DataFrame:
    """``(person_id, tag, weight)``: tag weights of users, added up over the ids of a person."""
    return (with_person(weights, people).groupBy("person_id", "tag")
            .agg(F.sum("weight").cast("long").alias("weight")))


def person_profiles(weights: DataFrame, people: DataFrame) -> DataFrame:
    """``(person_id, merged_ids, tags)``: the profile text of each person, and how many of its
    ids are users in ``weights`` (``user_id, tag, weight``; read twice)."""
    merged = (with_person(weights.select("user_id").distinct(), people)
              .groupBy("person_id").agg(F.count(F.lit(1)).alias("merged_ids")))
    return format_tags(person_tag_weights(weights, people), "person_id").join(merged, "person_id").select(
        "person_id", "merged_ids", "tags")


def reach_frequency(log: DataFrame, people: DataFrame) -> DataFrame:
    """``(advertisersid, frequency, people, clicks)``: for each advertiser, how many people had
    that number of impressions, and how often they clicked.

    Events are added up per user before they meet the persons, then per person, so that no
    advertiser's audience is gathered anywhere. People with clicks only have frequency 0.
    """
    events = (with_user_id(log).selectExpr("user_id", "advertisersid", f"{IMPRESSION} AS shown", f"{CLICK} AS clicked")
              .where("shown OR clicked"))
    per_user = events.groupBy("advertisersid", "user_id").agg(
        F.count_if("shown").alias("frequency"), F.count_if("clicked").alias("clicks"))
    per_person = with_person(per_user, people).groupBy("advertisersid", "person_id").agg(
        F.sum("frequency").alias("frequency"), F.sum("clicks").alias("clicks"))
    return per_person.groupBy("advertisersid", "frequency").agg(
        F.count(F.lit(1)).alias("people"), F.sum("clicks").alias("clicks")).select(
        "advertisersid", "frequency", "people", "clicks")


def clickers(log: DataFrame, people: DataFrame, advertiser: int) -> DataFrame:
    """The persons ``(person_id)`` who clicked an ad of the advertiser."""
    users = with_user_id(log.where(CLICK).where(F.col("advertisersid") == advertiser)).select("user_id").distinct()
    return with_person(users, people).select("person_id").distinct()


def tag_vectors(weights: DataFrame) -> DataFrame:
    """``(person_id, tag, value)`` from ``(person_id, tag, weight)``: the weight times ln(N/n), for
    N persons of whom n have the tag. A tag that everyone has counts nothing."""
    persons = weights.select("person_id").distinct().count()
    rarity = materialize(weights.groupBy("tag").agg(F.log(persons / F.count(F.lit(1))).alias("rarity")), "tag_rarity")
    return lookup(weights, rarity, "tag", how="inner").select(
        "person_id", "tag", (F.col("weight") * F.col("rarity")).alias("value"))


def lookalikes(weights: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(person_id, score)`` for everyone who is not a seed: the mean cosine similarity to the seeds.

    The mean of a person's cosines with the seeds is its cosine with the mean of their unit
    vectors. So the seeds are first reduced to one number a tag, and nobody is compared with
    anybody. ``weights`` holds ``(person_id, tag, weight)`` and is read several times.
    """
    seeds = materialize(seeds.select("person_id").distinct(), "seeds")
    count = seeds.count()
    if not count:
        return weights.select("person_id", F.lit(0.0).alias("score")).limit(0)
    vectors = tag_vectors(weights)
    own = vectors.join(seeds, "person_id", "left_semi")
    length = own.groupBy("person_id").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length")).where("length > 0")
    mean = materialize(own.join(length, "person_id").groupBy("tag").agg(
        (F.sum(F.col("value") / F.col("length")) / count).alias("mean")), "seed_mean")
    sums = lookup(vectors.join(seeds, "person_id", "left_anti"), mean, "tag", how="left").groupBy("person_id").agg(
        F.sum(F.col("value") * F.col("mean")).alias("dot"), F.sum(F.col("value") ** 2).alias("square"))
    score = F.when(F.col("square") > 0, F.col("dot") / F.sqrt("square"))
    return sums.select("person_id", F.least(F.coalesce(score, F.lit(0.0)), F.lit(1.0)).alias("score"))
