"""User tags: eleven generators, their union, weights per user and profile text.

Each generator turns an identified event (one with a ``user_id``) into zero or more
tags of weight 1. All generators run in one pass over the events: every event becomes
one array of tags, exploded once. Side tables are joined before the explode: app names
by app id and business areas by geohash cell. Keywords go a way of their own when there are
stop words to remove, so that no other tag passes that join. Tag text is exact, spaces
included.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import ident, not_blank_sql, strip_trailing_sql, utf16_length_sql
from adlens.operators.dictionary import resolve_app_name
from adlens.operators.geo import extract_areas, with_cell
from adlens.operators.identity import with_user_id
from adlens.operators.joins import lookup
from adlens.schema import (
    KEYWORD_MAX_LENGTH,
    KEYWORD_MIN_LENGTH,
    NETWORK_TAG_OTHER,
    NETWORK_TAGS,
    OS_TAG_OTHER,
    OS_TAGS,
)

TAG_DDL = "user_id string, tag string, weight bigint"


def _prefixed_unless_blank(prefix: str, col: str) -> str:
    return f"CASE WHEN {not_blank_sql(col)} THEN concat('{prefix}', {ident(col)}) END"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# ---- single-valued generators: SQL of a nullable tag per event ---------------------

def ad_slot_type_tag() -> str:
    """'LC' and the slot type on two digits at least (LC03, LC12, LC123); none for <= 0."""
    return ("CASE WHEN adspacetype >= 10 THEN concat('LC', CAST(adspacetype AS STRING)) "
            "WHEN adspacetype >= 1 THEN concat('LC0', CAST(adspacetype AS STRING)) END")


def ad_slot_name_tag() -> str:
    """'LN' and the slot name, unless blank."""
    return _prefixed_unless_blank("LN", "adspacetypename")


def app_tag(app_col: str = "app") -> str:
    """'APP' and the app name resolved by :func:`resolve_app_name`; none without one."""
    return f"CASE WHEN {ident(app_col)} IS NOT NULL THEN concat('APP', {ident(app_col)}) END"


def channel_tag() -> str:
    """'CN' and the ad platform provider id; NULL reads as 0, so always one tag."""
    return "concat('CN', CAST(coalesce(adplatformproviderid, 0) AS STRING))"


def os_tag() -> str:
    """Operating system by client code; always one tag."""
    cases = " ".join(f"WHEN {code} THEN {_lit(text)}" for code, text in OS_TAGS.items())
    return f"CASE client {cases} ELSE {_lit(OS_TAG_OTHER)} END"


def network_tag() -> str:
    """Network type, compared exactly; other non-blank names share one tag."""
    cases = " ".join(f"WHEN networkmannername = {_lit(v)} THEN {_lit(t)}"
                     for v, t in NETWORK_TAGS.items())
    other = f"WHEN {not_blank_sql('networkmannername')} THEN {_lit(NETWORK_TAG_OTHER)}"
    return f"CASE {cases} {other} END"


def carrier_tag() -> str:
    """The carrier name without prefix, unless blank."""
    return f"CASE WHEN {not_blank_sql('ispname')} THEN ispname END"


def province_tag() -> str:
    return _prefixed_unless_blank("ZP", "provincename")


def city_tag() -> str:
    return _prefixed_unless_blank("ZC", "cityname")


# ---- multi-valued generators: SQL of an array of pieces -----------------------------

def keyword_pieces(lo: int = KEYWORD_MIN_LENGTH, hi: int = KEYWORD_MAX_LENGTH) -> str:
    """Untrimmed '|'-separated keywords of ``lo`` to ``hi`` UTF-16 units, repeats kept."""
    return (f"filter(split(coalesce(keywords, ''), r'\\|', -1), "
            f"w -> {utf16_length_sql('w')} BETWEEN {lo} AND {hi})")


def area_pieces(areas_col: str = "areas") -> str:
    """Business-area names of the event's cell: trailing commas stripped, split on commas.

    A missing, blank or comma-only entry gives none.
    """
    stripped = strip_trailing_sql(areas_col, ",")
    return (f"CASE WHEN {not_blank_sql(areas_col)} AND {stripped} <> '' "
            f"THEN split({stripped}, ',', -1) ELSE CAST(array() AS ARRAY<STRING>) END")


@dataclass(frozen=True)
class Generator:
    """One tag generator: its name, what the events need, and its tags as SQL."""

    name: str
    tags: Callable[[], str]
    multi: bool = False
    keyword: bool = False
    needs_app: bool = False
    needs_areas: bool = False

    def column(self) -> Column:
        """The generator's tag (or array of tags) as a column."""
        return F.expr(self.tags())


GENERATORS: dict[str, Generator] = {
    g.name: g
    for g in [
        Generator("ad_slot_type", ad_slot_type_tag),
        Generator("ad_slot_name", ad_slot_name_tag),
        Generator("app", app_tag, needs_app=True),
        Generator("channel", channel_tag),
        Generator("os", os_tag),
        Generator("network", network_tag),
        Generator("carrier", carrier_tag),
        Generator("province", province_tag),
        Generator("city", city_tag),
        Generator("keywords", keyword_pieces, multi=True, keyword=True),
        Generator("business_areas", area_pieces, multi=True, needs_areas=True),
    ]
}

_ENTRY = "STRUCT<tag: STRING, stop: STRING>"


def _entries_sql(gen: Generator) -> str:
    """The generator's tags as ``array<struct<tag, stop>>``; ``stop`` is the raw keyword
    that the stop-word filter tests, NULL for every other tag."""
    if gen.keyword:
        return (f"transform({gen.tags()}, "
                f"w -> named_struct('tag', concat('K', w), 'stop', w))")
    if gen.multi:
        return (f"transform({gen.tags()}, "
                f"t -> named_struct('tag', t, 'stop', CAST(NULL AS STRING)))")
    return (f"CASE WHEN ({gen.tags()}) IS NOT NULL "
            f"THEN array(named_struct('tag', {gen.tags()}, 'stop', CAST(NULL AS STRING))) "
            f"ELSE CAST(array() AS ARRAY<{_ENTRY}>) END")


def effective_areas(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """What the area cache holds for any cell after a refresh, without scanning the log.

    A non-empty entry stays; a missing or empty entry takes the stored answer when there
    is one. Restricted to cells seen in the log this is exactly the refreshed cache, and
    a lookup only ever asks about a seen cell. Both inputs hold one row per cell; they
    are combined with one aggregation by cell.
    """
    none = F.lit(None).cast("string")
    cached = cache.select("geohash", F.col("areas").alias("cached"), none.alias("answer"),
                          F.lit(False).alias("answered"))
    answered = extract_areas(responses).select("geohash", none.alias("cached"),
                                               F.col("areas").alias("answer"),
                                               F.lit(True).alias("answered"))
    per_cell = cached.unionByName(answered).groupBy("geohash").agg(
        F.max("cached").alias("cached"), F.max("answer").alias("answer"),
        F.max("answered").alias("answered"))
    areas = (
        F.when(F.coalesce(F.col("cached") != "", F.lit(False)), F.col("cached"))
        .when(F.col("answered"), F.col("answer"))
        .otherwise(F.col("cached"))
    )
    return per_cell.select("geohash", areas.alias("areas"))


def prepare_events(
    log: DataFrame,
    app_names: DataFrame | None = None,
    areas: DataFrame | None = None,
) -> DataFrame:
    """Identified events with ``user_id`` and, when given, ``app`` and ``areas``."""
    events = with_user_id(log)
    if app_names is not None:
        events = resolve_app_name(events, app_names)
    if areas is not None:
        events = with_cell(events)
        events = lookup(events, areas.select("geohash", "areas"), "geohash", how="left")
    return events


def _unfiltered_tags(
    log: DataFrame,
    chosen: list[Generator],
    app_names: DataFrame | None,
    areas: DataFrame | None,
) -> DataFrame:
    """``(user_id, tag, stop)`` before stop words are removed; see :func:`_entries_sql`."""
    if any(g.needs_app for g in chosen) and app_names is None:
        raise ValueError("the app generator needs the app name store")
    if any(g.needs_areas for g in chosen) and areas is None:
        raise ValueError("the business-area generator needs the area cache")
    events = prepare_events(
        log,
        app_names if any(g.needs_app for g in chosen) else None,
        areas if any(g.needs_areas for g in chosen) else None,
    )
    arrays = [_entries_sql(g) for g in chosen]
    all_entries = arrays[0] if len(arrays) == 1 else "concat(" + ", ".join(arrays) + ")"
    return events.selectExpr("user_id", f"inline({all_entries})")


def generate_tags(
    log: DataFrame,
    generators: list[str] | None = None,
    app_names: DataFrame | None = None,
    areas: DataFrame | None = None,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """``(user_id, tag, weight)`` of the chosen generators (default: all), repeats kept.

    ``app_names`` is needed by the app generator, ``areas`` (geohash -> areas, one row per
    cell) by the business-area generator; ``stop_words`` (word) is removed from keywords.
    """
    chosen = [GENERATORS[n] for n in (generators or list(GENERATORS))]
    words = [g for g in chosen if g.keyword and stop_words is not None]
    others = [g for g in chosen if g not in words]
    parts = []
    if others:
        parts.append(_unfiltered_tags(log, others, app_names, areas).select("user_id", "tag"))
    if words:
        # Only keywords meet the stop words. Repeated stop words need no de-duplication: an
        # anti-join only asks whether a match exists.
        stops = stop_words.select(F.col("word").alias("stop"))
        parts.append(lookup(_unfiltered_tags(log, words, None, None), stops, "stop", how="left_anti")
                     .select("user_id", "tag"))
    tags = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return tags.withColumn("weight", F.lit(1).cast("long"))


def event_tags(log: DataFrame, app_names: DataFrame, areas: DataFrame,
               stop_words: DataFrame) -> DataFrame:
    """The union with duplicates of all eleven generators."""
    return generate_tags(log, None, app_names, areas, stop_words)


def user_tag_weights(tags: DataFrame) -> DataFrame:
    """Total weight per (user, tag); equal tag text from different generators merges.

    Grouping on the pair spreads a heavy user over many tasks, and partial sums before
    the shuffle shrink a hot pair to one row per task.
    """
    return tags.groupBy("user_id", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def event_tag_weights(log: DataFrame, app_names: DataFrame, areas: DataFrame,
                      stop_words: DataFrame) -> DataFrame:
    """The same rows as :func:`user_tag_weights` of :func:`event_tags`, for batch jobs.

    Tags are added up first, so the stop words meet one row per (user, tag) and not every
    tag of every event. A total keeps apart what came from keywords, because another
    generator may give the same text, which no stop word removes.
    """
    totals = (
        _unfiltered_tags(log, list(GENERATORS.values()), app_names, areas)
        .groupBy("user_id", "tag")
        .agg(F.count("*").alias("total"), F.count("stop").alias("from_keywords"))
        # A keyword's tag is 'K' and the keyword.
        .withColumn("stop", F.expr("CASE WHEN from_keywords > 0 THEN substring(tag, 2) END"))
    )
    words = stop_words.select(F.col("word").alias("stop"), F.lit(True).alias("stopped")).distinct()
    weight = F.expr("total - CASE WHEN stopped THEN from_keywords ELSE 0 END")
    return (lookup(totals, words, "stop", how="left")
            .select("user_id", "tag", weight.alias("weight")).where("weight > 0"))


def format_tags(weights: DataFrame, owner: str) -> DataFrame:
    """``(owner, tags)``: the tags of each owner as ``tag,weight,tag,weight``, sorted by tag in
    code-point order. Expects one row per (owner, tag)."""
    pairs = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(
        F.transform(pairs, lambda p: F.concat(p["tag"], F.lit(","), p["weight"].cast("string"))),
        ",",
    )
    return weights.groupBy(owner).agg(text.alias("tags"))


def format_profiles(weights: DataFrame) -> DataFrame:
    """One profile text per user, from one row per (user, tag) as :func:`user_tag_weights` gives."""
    return format_tags(weights, "user_id")


def explode_profiles(store: DataFrame) -> DataFrame:
    """Stored profile text back to ``(user_id, day, tag, weight)`` rows.

    A profile whose pieces are odd in number, or whose weight pieces are not all ASCII
    integers, gives no rows: a tag holding a comma cannot be told apart.
    """
    pieces = F.split(F.col("tags"), ",", -1)
    n = F.size(pieces)
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(n / 2 - 1, F.lit(-1)).cast("int")),
        lambda i: F.struct(
            F.get(pieces, i * 2).alias("tag"),
            F.get(pieces, i * 2 + 1).alias("w"),
        ),
    )
    valid = (n % 2 == 0) & F.forall(
        pairs, lambda p: p["w"].rlike(r"\A[+-]?[0-9]+\z") & p["w"].try_cast("long").isNotNull()
    )
    return (
        store.where(F.coalesce(valid, F.lit(False)))
        .select("user_id", "day", F.explode(pairs).alias("p"))
        .select("user_id", "day", F.col("p.tag").alias("tag"),
                F.col("p.w").cast("long").alias("weight"))
    )


def current_tag_weights(exploded: DataFrame, half_life: float = 7.0) -> DataFrame:
    """``(user_id, tag, weight, last_day)`` from the rows of :func:`explode_profiles`: the weights
    of all days added up, each halved for every ``half_life`` days before the latest day of all.

    Rows whose day is not a calendar date ``YYYYMMDD`` are left out. No tag is dropped, however
    small its weight.
    """
    date = F.expr(r"CASE WHEN day rlike r'\A[0-9]{8}\z' THEN try_to_date(day, 'yyyyMMdd') END")
    dated = exploded.withColumn("date", date).where("date IS NOT NULL")
    age = F.date_diff(dated.select(F.max("date")).scalar(), "date")
    return dated.groupBy("user_id", "tag").agg(
        F.sum(F.col("weight") * F.pow(F.lit(0.5), age / F.lit(half_life))).alias("weight"),
        F.max("day").alias("last_day"))


def apply_tag_rules(events: DataFrame, rules: list[Column]) -> DataFrame:
    """Extension point: each rule is a column of ``array<struct<tag, weight>>`` computed
    from an identified event; NULL arrays are skipped. Returns ``(user_id, tag, weight)``."""
    if not rules:
        raise ValueError("at least one rule is needed")
    typed = [F.transform(r, lambda s: F.struct(s["tag"].cast("string").alias("tag"),
                                               s["weight"].cast("long").alias("weight")))
             for r in rules]
    merged = F.flatten(F.array_compact(F.array(*typed)))
    return events.select("user_id", F.inline(merged))


def rule_from_tag(tag: Column, weight: int = 1) -> Column:
    """Wraps a nullable single tag as a rule of :func:`apply_tag_rules`."""
    return F.when(tag.isNotNull(), F.array(F.struct(tag.alias("tag"),
                                                    F.lit(weight).cast("long").alias("weight"))))
