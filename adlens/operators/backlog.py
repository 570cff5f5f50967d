"""Asking a geocoder about unresolved cells within a quota, the most useful cells first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.json_areas import is_answered
from adlens.operators.geo import resolve_cells, resolve_cells_with
from adlens.operators.joins import lookup
from adlens.sources.working import materialize


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with their ``position`` in the given order, from 1.

    Each task numbers its own range of the sorted rows; one row a task then tells how many
    rows come before each range. No task needs all rows, as one global window would.
    """
    task = F.shiftright("_place", 33).alias("_task")
    placed = materialize(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ordered")
    before = (placed.groupBy(task).agg(F.count("*").alias("_rows"))
              .selectExpr("_task", "sum(_rows) over (order by _task) - _rows as _before"))
    inside = F.col("_place") - F.shiftleft(F.col("_task"), 33)
    return (placed.select("*", task).join(F.broadcast(before), "_task")
            .withColumn("position", inside + F.col("_before") + 1).drop("_task", "_place", "_before"))


def backlog(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """``(geohash, lon, lat, events, position)`` of the cells without cached areas.

    Cells that were never answered come before those with a known empty answer, and cells
    with more events before others. ``lon`` and ``lat`` are a cell's smallest point.
    """
    per_cell = cells.groupBy("geohash").agg(F.min(F.struct("lon", "lat")).alias("p"), F.count("*").alias("events"))
    cached = cache.select("geohash", F.coalesce("areas", F.lit("")).alias("areas"))
    pending = lookup(per_cell, cached, "geohash", how="left").where("areas is null or areas = ''")
    return in_order(
        pending.select("geohash", "p.lon", "p.lat", "events", F.col("areas").isNotNull().alias("known")),
        F.col("known"), F.desc("events"), F.col("geohash")).drop("known")


def ask_within_quota(waiting: DataFrame, quota: int, responses: DataFrame | None = None,
                     resolver=None) -> DataFrame:
    """Adds ``response`` and ``outcome`` (answered, failed or waiting) to a :func:`backlog`.

    The first ``quota`` cells are asked about, each once unless its task is retried. Answers
    come from stored ``responses`` or a live ``resolver`` (see
    :func:`adlens.operators.geo.resolve_cells_with`).
    """
    if responses is None and resolver is None:
        raise ValueError("stored responses or a resolver is needed")
    asked = waiting.where(F.col("position") <= quota)
    answers = resolve_cells_with(asked, resolver) if resolver else resolve_cells(asked, responses)
    outcome = (F.when(F.col("position") > quota, "waiting")
               .when(is_answered(F.col("response")), "answered").otherwise("failed"))
    return lookup(waiting, materialize(answers, "answers"), "geohash", how="left").withColumn("outcome", outcome)
