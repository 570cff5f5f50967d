"""Placing events in geohash cells and keeping the cell -> business-area cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.geo import cell_index, geohash_bits, geohash_from_indexes, in_country_box
from adlens.functions.json_areas import areas_from_response
from adlens.functions.numbers import parse_double_text
from adlens.operators.joins import bounded_broadcast, lookup


def with_position(log: DataFrame) -> DataFrame:
    """Adds ``lon``/``lat`` read from the text columns ``longer``/``lat`` (bad text is 0)."""
    return log.withColumns({"lon": parse_double_text("longer"), "lat": parse_double_text("lat")})


def with_cell(log: DataFrame) -> DataFrame:
    """Adds ``lon``, ``lat`` and ``geohash``; ``geohash`` is NULL outside the country box.

    Positions and slice indexes are separate projections, so the parsed numbers are
    computed once per row and every geohash bit reads a plain column.
    """
    lon_bits, lat_bits = geohash_bits()
    placed = with_position(log)
    indexed = placed.withColumns({
        "_cell_x": cell_index(F.col("lon"), -180.0, 360.0, lon_bits),
        "_cell_y": cell_index(F.col("lat"), -90.0, 180.0, lat_bits),
    })
    inside = in_country_box(F.col("lon"), F.col("lat"))
    code = geohash_from_indexes("_cell_x", "_cell_y")
    return indexed.withColumn("geohash", F.when(inside, code)).drop("_cell_x", "_cell_y")


def event_cells(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Events inside the country box with their 8-character cell, repeats kept."""
    keep = ["sessionid"] if keep is None else keep
    return with_cell(log).where(F.col("geohash").isNotNull()).select(
        *keep, "lon", "lat", "geohash"
    )


def extract_areas(responses: DataFrame, missing_name: str = "null") -> DataFrame:
    """``(geohash, response)`` answers to ``(geohash, areas)`` comma-joined names."""
    return responses.select("geohash", areas_from_response(F.col("response"), missing_name)
                            .alias("areas"))


def event_areas(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Adds the cached ``areas`` of each event's cell ('' kept; NULL without an entry)."""
    return lookup(cells, cache.select("geohash", "areas"), "geohash", how="left")


def unresolved_cells(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells with no cache entry or an entry of exactly '', each with its smallest point.

    Cells are reduced to one row each before the anti-join, so a crowded venue adds
    nothing to the join.
    """
    per_cell = cells.groupBy("geohash").agg(F.min(F.struct("lon", "lat")).alias("p"))
    known = cache.where(F.col("areas") != "").select("geohash")
    return lookup(per_cell, known, "geohash", how="left_anti").select(
        "geohash", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")
    )


def resolve_cells(unresolved: DataFrame, responses: DataFrame) -> DataFrame:
    """Answers each unresolved cell from stored answers ``(geohash, response)``.

    Cells without an answer are absent; an answer of NULL is kept.
    """
    return unresolved.select("geohash").join(
        bounded_broadcast(responses.select("geohash", "response")), "geohash", "inner"
    )


def resolve_cells_with(unresolved: DataFrame, resolver) -> DataFrame:
    """Answers cells with a caller-supplied service, batch by batch on the executors.

    ``resolver`` maps a pandas DataFrame of ``geohash, lon, lat`` to a pandas Series of
    response text (NULL for a failed call). Store the result before reusing it, so each
    cell is asked once per run.
    """

    def ask(batches):
        for pdf in batches:
            out = pdf[["geohash"]].copy()
            out["response"] = list(resolver(pdf)) if len(pdf) else []
            yield out

    return unresolved.select("geohash", "lon", "lat").mapInPandas(
        ask, "geohash string, response string"
    )


def merge_areas(cache: DataFrame, resolved_areas: DataFrame) -> DataFrame:
    """The cache after a refresh: resolved cells replace or add their entry; every other
    entry stays, empty ones included."""
    kept = lookup(cache.select("geohash", "areas"), resolved_areas.select("geohash"),
                  "geohash", how="left_anti")
    return resolved_areas.select("geohash", "areas").unionByName(kept)


def new_areas(cells: DataFrame, cache: DataFrame, responses: DataFrame | None = None,
              resolver=None) -> DataFrame:
    """``(geohash, areas)`` of the missing or empty cells seen in ``cells``.

    Answers come from stored ``responses`` or, when given, from ``resolver`` (see
    :func:`resolve_cells_with`). Store them before :func:`merge_areas`, which uses them twice.
    """
    pending = unresolved_cells(cells, cache)
    if resolver is not None:
        resolved = resolve_cells_with(pending, resolver)
    elif responses is not None:
        resolved = resolve_cells(pending, responses)
    else:
        raise ValueError("stored responses or a resolver is needed")
    return extract_areas(resolved)


def cache_coverage(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Events and distinct cells per cache status: hit, empty or miss."""
    per_cell = cells.groupBy("geohash").agg(F.count(F.lit(1)).alias("n"))
    joined = lookup(per_cell, cache.select("geohash", "areas"), "geohash", how="left")
    status = (
        F.when(F.col("areas").isNull(), F.lit("miss"))
        .when(F.col("areas") == "", F.lit("empty"))
        .otherwise(F.lit("hit"))
    )
    return joined.groupBy(status.alias("status")).agg(
        F.sum("n").cast("long").alias("events"), F.count(F.lit(1)).alias("cells")
    )
