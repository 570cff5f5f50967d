"""Data-quality and audience measures over the log and the stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.text import ident, is_blank_sql
from adlens.schema import STRING_COLUMNS

# Relative standard deviation of the distinct-user sketches. 2% (4,096 registers per
# group) puts a 5% error at about 2.9 standard deviations, so well under 1% of groups
# miss a 5% tolerance, at a quarter of the sketch size that 1% would need.
APPROX_RSD = 0.02


def blank_field_audit(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: NULL values and blank values (NULL or white space only).

    One aggregation over one scan, then unpivoted to one row per column.
    """
    columns = columns or [c for c in STRING_COLUMNS if c in log.columns]
    aggs, rows = [], []
    for c in columns:
        aggs.append(f"count_if({ident(c)} IS NULL) AS {ident(c + '__nulls')}")
        aggs.append(f"count_if({is_blank_sql(c)}) AS {ident(c + '__blanks')}")
        rows.append(f"named_struct('column_name', '{c}', "
                    f"'nulls', CAST({ident(c + '__nulls')} AS BIGINT), "
                    f"'blanks', CAST({ident(c + '__blanks')} AS BIGINT))")
    wide = log.groupBy().agg(*[F.expr(a) for a in aggs])
    return wide.selectExpr(f"inline(array({', '.join(rows)}))")


def approx_distinct_users(rows: DataFrame, keys: list[str], rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct ``user_id`` per key with a mergeable HyperLogLog++ sketch.

    Sketches are merged across tasks, so no group's users are ever gathered in one place.
    """
    return rows.groupBy(*keys).agg(F.approx_count_distinct("user_id", rsd).alias("users"))


def tag_reach(tags: DataFrame) -> DataFrame:
    """Per tag: rows and distinct users, counting (tag, user) pairs first."""
    per_user = tags.groupBy("tag", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("tag").agg(F.sum("n").cast("long").alias("events"),
                                       F.count(F.lit(1)).alias("users"))


def top_tags(reach: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tags with the most rows, ties by tag text, ranked 1..k.

    Each task keeps its own top ``k`` before the merge, so only ``k`` rows per task move,
    and the ranking window sees only the final ``k`` rows.
    """
    top = reach.orderBy(F.desc("events"), F.asc("tag")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("tag")))
    return top.select(rank.cast("int").alias("rank"), "tag", "events", "users")


def users_per_tag(exploded: DataFrame) -> DataFrame:
    """Per (day, tag): distinct users and summed weight of stored profiles."""
    per_user = exploded.groupBy("day", "tag", "user_id").agg(F.sum("weight").alias("w"))
    return per_user.groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("w").cast("long").alias("weight")
    )
