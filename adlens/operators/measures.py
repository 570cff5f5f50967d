"""The nine funnel measures of one event and their sums per report key.

Counts are 1 or 0 per event; a condition holds only when every tested column is non-NULL
and as stated, and codes other than 1 are false. Money is counted in thousandths in the
log and reported in units; a NULL amount on a won bid stays NULL and is skipped by sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.schema import COUNT_MEASURES, MEASURE_NAMES, MONEY_MEASURES


_WON = "iseffective = 1 AND isbilling = 1 AND iswin = 1"

# Condition of each counted measure, in report order.
MEASURE_CONDITIONS = {
    "originalNumber": "requestmode = 1 AND processnode >= 1",
    "effectiveNumber": "requestmode = 1 AND processnode >= 2",
    "AdNumber": "requestmode = 1 AND processnode = 3",
    "haveNumber": "iseffective = 1 AND isbilling = 1 AND isbid = 1",
    "sucessNumber": f"{_WON} AND adorderid <> 0",
    "showNumber": "requestmode = 2 AND iseffective = 1",
    "clickNumber": "requestmode = 3 AND iseffective = 1",
}
# Amount of each money measure, in units, counted only for a won bid.
MONEY_AMOUNTS = {"winprice": "winprice / 1000.0D", "adpay": "adpayment / 1000.0D"}


def measure_sql() -> list[str]:
    """Per-event measure expressions in report order: seven 0/1 longs, then two doubles."""
    counts = [f"CAST(CASE WHEN {MEASURE_CONDITIONS[n]} THEN 1 ELSE 0 END AS BIGINT) AS {n}"
              for n in COUNT_MEASURES]
    money = [f"CASE WHEN {_WON} THEN {MONEY_AMOUNTS[n]} ELSE 0.0D END AS {n}"
             for n in MONEY_MEASURES]
    return counts + money


def measure_columns() -> list[Column]:
    return [F.expr(e) for e in measure_sql()]


def event_measures(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per event: the ``keep`` columns (default ``sessionid``) and nine measures."""
    keep = ["sessionid"] if keep is None else keep
    return log.selectExpr(*[f"`{k}`" for k in keep], *measure_sql())


def measure_sums() -> list[Column]:
    """Aggregate expressions summing the per-event measures of :func:`event_measures`."""
    counts = [F.expr(f"CAST(coalesce(sum({n}), 0) AS BIGINT) AS {n}") for n in COUNT_MEASURES]
    money = [F.expr(f"sum({n}) AS {n}") for n in MONEY_MEASURES]
    return counts + money


def funnel_report(log: DataFrame, keys: list[str]) -> DataFrame:
    """Sums the nine measures per distinct key; NULL and '' keys are groups of their own.

    Partial sums are taken before the shuffle, so a hot key costs one row per task.
    """
    return event_measures(log, keep=keys).groupBy(*keys).agg(*measure_sums())


def funnel_totals(log: DataFrame) -> DataFrame:
    """Exactly one row: the nine measures summed over the whole log."""
    return event_measures(log, keep=[]).agg(*measure_sums())


__all__ = [
    "MEASURE_NAMES",
    "event_measures",
    "funnel_report",
    "funnel_totals",
    "measure_columns",
    "measure_sums",
]
