"""Divides people into segments with similar tags.

People are clustered by the direction of their tag vectors. For that, tags are hashed to a fixed
number of dimensions, so the centres that every task holds stay small however many tags there
are. Everything reported about the segments is then computed from the full vectors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.people import tag_vectors
from adlens.sources.working import materialize

DIMENSIONS = 1 << 15
# Clusterings from different starting points, of which the tightest is kept.
STARTS = 4


def unit_vectors(weights: DataFrame) -> DataFrame:
    """``(person_id, tag, value)``: :func:`tag_vectors` scaled to length 1, without zeros. A person
    who only has tags that everyone has is missing."""
    vectors = tag_vectors(weights).where("value > 0")
    length = vectors.groupBy("person_id").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    return vectors.join(length, "person_id").select("person_id", "tag", (F.col("value") / F.col("length")).alias("value"))


def _clusters(units: DataFrame, k: int) -> DataFrame:
    """``(person_id, segment)`` by k-means on the hashed vectors; some numbers may stay unused."""
    @F.udf(VectorUDT())
    def vector(places, values):
        return Vectors.sparse(DIMENSIONS, dict(zip(places, values)))

    hashed = (units.groupBy("person_id", F.pmod(F.xxhash64("tag"), F.lit(DIMENSIONS)).cast("int").alias("place"))
              .agg(F.sum("value").alias("value"))
              .groupBy("person_id").agg(F.collect_list("place").alias("places"), F.collect_list("value").alias("values")))
    points = materialize(hashed.select("person_id", vector("places", "values").alias("features")), "person_points")
    models = [KMeans(k=k, seed=seed, maxIter=40, distanceMeasure="cosine").fit(points) for seed in range(STARTS)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(points).select("person_id", (F.col("prediction") + 1).alias("segment"))


def _fill_segments(persons: DataFrame, k: int) -> DataFrame:
    """Gives each unused number to one of the people who fit their segment least. The one who
    fits best always stays, so no segment is emptied."""
    used = {r.segment for r in persons.select("segment").distinct().collect()}
    unused = [n for n in range(1, k + 1) if n not in used]
    if not unused:
        return persons
    best = persons.groupBy("segment").agg(F.max_by("person_id", F.struct("similarity", "person_id")).alias("person_id"))
    movable = persons.join(F.broadcast(best), "person_id", "left_anti").orderBy("similarity", "person_id").limit(len(unused))
    moved = [(r.person_id, n) for r, n in zip(movable.collect(), unused)]
    if not moved:
        return persons
    to = persons.sparkSession.createDataFrame(moved, "person_id string, other int")
    return persons.join(F.broadcast(to), "person_id", "left").withColumn("segment", F.coalesce("other", "segment")).drop("other")


def segment_tags(units: DataFrame, members: DataFrame) -> DataFrame:
    """``(segment, tag, value)``: the sum of the vectors of each segment's members."""
    return units.join(members, "person_id").groupBy("segment", "tag").agg(F.sum("value").alias("value"))


def _with_similarity(units: DataFrame, members: DataFrame, sums: DataFrame) -> DataFrame:
    """Adds to ``(person_id, segment)`` the cosine of a person and the mean of its segment."""
    length = sums.groupBy("segment").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    dots = (units.join(members, "person_id").join(sums.withColumnRenamed("value", "sum"), ["segment", "tag"])
            .groupBy("person_id", "segment").agg(F.sum(F.col("value") * F.col("sum")).alias("dot"))
            .join(F.broadcast(length), "segment"))
    similarity = dots.select("person_id", F.least(F.col("dot") / F.col("length"), F.lit(1.0)).alias("similarity"))
    return members.join(similarity, "person_id", "left").select(
        "person_id", "segment", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def segment_people(weights: DataFrame, k: int = 20) -> tuple[DataFrame, DataFrame]:
    """``(person_id, segment, similarity)`` for everyone in ``weights`` (``person_id, tag, weight``;
    read several times), and ``(segment, tag, value)`` with the summed vectors of each segment.

    Segments are numbered from 1. With ``k`` people or more, none is empty. People whose vector is
    all zeros have similarity 0.
    """
    units = materialize(unit_vectors(weights), "person_vectors")
    everyone = weights.select("person_id").distinct()
    if k == 1 or units.isEmpty():
        members = everyone.withColumn("segment", F.lit(1))
    else:
        members = everyone.join(_clusters(units, k), "person_id", "left").select(
            "person_id", F.coalesce("segment", F.lit(1)).alias("segment"))
    members = materialize(members, "segment_members")
    sums = materialize(segment_tags(units, members), "segment_tags")
    rated = materialize(_with_similarity(units, members, sums), "segments")
    filled = _fill_segments(rated, k)
    if filled is rated:
        return rated, sums
    members = materialize(filled.select("person_id", "segment"), "segment_members")
    sums = materialize(segment_tags(units, members), "segment_tags")
    return materialize(_with_similarity(units, members, sums), "segments"), sums


def describe_segments(persons: DataFrame, sums: DataFrame, n: int = 10) -> DataFrame:
    """``(segment, people, tags)``: the size of each segment and its ``n`` most typical tags, those
    with the greatest mean value, most typical first."""
    ranked = sums.withColumn("place", F.expr("row_number() OVER (PARTITION BY segment ORDER BY value DESC, tag)")).where(
        F.col("place") <= n)
    tags = ranked.groupBy("segment").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "tag"))), lambda t: t["tag"]).alias("tags"))
    return (persons.groupBy("segment").agg(F.count("*").alias("people")).join(tags, "segment", "left")
            .select("segment", "people", F.coalesce("tags", F.array().cast("array<string>")).alias("tags")))
