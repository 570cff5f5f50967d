"""Ingest jobs: raw log lines to typed Parquet, line checks and field audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators import audits, daily_log, ingest, reports
from adlens.plans import sql_text
from adlens.plans.common import materialize, output_folder, tables
from adlens.schema import AD_LOG_DDL, AD_LOG_FIELD_COUNT, AD_LOG_SCHEMA, NUMERIC_COLUMNS, STRING_COLUMNS
from adlens.sources.readers import read_ad_log, read_log_lines, read_numbered_lines
from adlens.sources.tables import AD_LOG, AD_LOG_LINES
from adlens.sources.versioned import VersionedTable
from adlens.sources.writers import write_ad_log


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_numbered_lines(spark, tables(folder).path(AD_LOG_LINES), "parquet")


def run_ingest(spark: SparkSession, src: str, dst: str, fmt: str = "text") -> None:
    """Raw log text (or, with ``fmt`` "parquet", a table of numbered lines) to typed Snappy
    Parquet at ``dst``."""
    lines = read_log_lines(spark, src) if fmt == "text" else read_numbered_lines(spark, src, fmt)
    write_ad_log(ingest.ingest_lines(lines), dst)


def daily_log_store(root: str) -> VersionedTable:
    """The typed log by request day. A load adds files to the days it has events for."""
    return VersionedTable(root, f"{AD_LOG_DDL}, line_no bigint, line_sha256 binary, day string", partition="day")


def run_load_lines(spark: SparkSession, lines: DataFrame, store: VersionedTable, quarantine: str) -> None:
    """Adds raw lines ``(line_no, value)`` to the daily log and writes the rejected ones to
    ``quarantine``. See :mod:`adlens.operators.daily_log` for what a repeated or late line does.

    Loading lines again changes nothing, so a load that failed or met another one
    (:class:`adlens.sources.versioned.ConcurrentCommit`) is simply repeated. Only the columns
    that identify events are read from the stored days. A day is rewritten only if a line
    came back under a smaller number; otherwise it gets new files beside the old ones.
    """
    (ingest.check_lines(lines).where("not accepted").select("line_no", F.col("rejected").alias("value"), "n_fields")
     .write.mode("errorifexists").parquet(quarantine))
    days = [r.day for r in daily_log.with_day(lines).select("day").distinct().collect()]
    since = store.snapshot(days)
    changes = materialize(daily_log.unseen_events(daily_log.distinct_events(lines), store.read(spark, days)), "load")
    per_day = changes.groupBy("day").agg(F.count("stored_no").alias("renumbered")).collect()
    added = [r.day for r in per_day if not r.renumbered]
    rewritten = [r.day for r in per_day if r.renumbered]
    # Rows of a day are brought together before they are written, so a day gets few files; a
    # day too large for one task is split.
    new = daily_log.typed_events(changes.where("stored_no IS NULL").hint("rebalance", "day"))
    if added:
        store.commit(new.where(F.col("day").isin(added)), added, since, add=True)
    if rewritten:
        old = daily_log.renumbered(store.read(spark, rewritten), changes.where("stored_no IS NOT NULL"))
        store.commit(old.unionByName(new.where(F.col("day").isin(rewritten))), rewritten, since)


def run_validate_lines(spark: SparkSession, lines_path: str, quarantine: str,
                       fmt: str = "text") -> DataFrame:
    """Checks every line and writes the rejected ones, with their position, to
    ``quarantine`` as Parquet. Returns ``(line_no, n_fields, accepted)``.

    The log is read once: the verdicts are stored with the text of rejected lines only.
    """
    checked = materialize(ingest.check_lines(read_numbered_lines(spark, lines_path, fmt)), "checked_lines")
    (checked.where("not accepted").select("line_no", F.col("rejected").alias("value"), "n_fields")
     .write.mode("errorifexists").parquet(quarantine))
    return checked.select("line_no", "n_fields", "accepted")


def ingest_ad_logs(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_lines(_lines(spark, folder))


def validate_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    quarantine = output_folder(spark, "rejected_log_lines")
    return run_validate_lines(spark, tables(folder).path(AD_LOG_LINES), quarantine, "parquet")


def load_daily_log(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_no, day, sessionid)`` of every event after loading all lines into a new daily log."""
    run = output_folder(spark, "daily_log")
    store = daily_log_store(f"{run}/log")
    run_load_lines(spark, _lines(spark, folder), store, f"{run}/rejected")
    return store.read(spark).select("line_no", "day", "sessionid")


def numeric_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.numeric_field_audit(_lines(spark, folder))


def location_report_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.location_report(ingest.ingest_lines(_lines(spark, folder)))


def blank_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.blank_field_audit(read_ad_log(spark, tables(folder).path(AD_LOG)))


# ---- expected results as SQL over the same tables --------------------------------

_ACCEPTED = f"""accepted AS (
  SELECT line_no, value, string_split(value, ',') AS pieces FROM ad_log_lines
  WHERE {sql_text.line_field_count()} >= {AD_LOG_FIELD_COUNT}
)"""

VALIDATE_LOG_LINES_SQL = f"""
SELECT line_no, CAST({sql_text.line_field_count()} AS INTEGER) AS n_fields,
  {sql_text.line_field_count()} >= {AD_LOG_FIELD_COUNT} AS accepted
FROM ad_log_lines
"""
INGEST_AD_LOGS_SQL = f"""
WITH {_ACCEPTED}
SELECT {sql_text.typed_log_columns()}
FROM accepted
"""
LOCATION_REPORT_FROM_LINES_SQL = f"""
WITH {_ACCEPTED}, ad_log AS (
  SELECT {sql_text.typed_log_columns()} FROM accepted
)
SELECT provincename, cityname,
  {sql_text.measure_sums()}
FROM ad_log GROUP BY provincename, cityname
"""


def _numeric_audit_sql() -> str:
    parts = []
    for i, f in enumerate(AD_LOG_SCHEMA.fields):
        if f.name not in NUMERIC_COLUMNS:
            continue
        text = sql_text.line_field(i)
        valid = sql_text.int_valid(text) if isinstance(f.dataType, T.IntegerType) \
            else sql_text.double_valid(text)
        parts.append(
            f"SELECT {sql_text.q(f.name)} AS column_name, "
            f"CAST(count(*) FILTER (WHERE {text} = '') AS BIGINT) AS empty, "
            f"CAST(count(*) FILTER (WHERE {text} <> '' AND NOT {valid}) AS BIGINT) AS invalid "
            f"FROM accepted")
    return f"WITH {_ACCEPTED}\n" + "\nUNION ALL\n".join(parts)


LOAD_DAILY_LOG_SQL = f"""
WITH {_ACCEPTED}, events AS (
  SELECT min(line_no) AS line_no, value, any_value(pieces) AS pieces FROM accepted GROUP BY value
), dated AS (
  SELECT line_no, {sql_text.line_field(0)} AS sessionid, left({sql_text.line_field(11)}, 10) AS date FROM events
)
SELECT line_no,
  CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL
       THEN replace(date, '-', '') ELSE 'unknown' END AS day, sessionid
FROM dated
"""
NUMERIC_FIELD_AUDIT_SQL = _numeric_audit_sql()
BLANK_FIELD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT {sql_text.q(c)} AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS nulls, CAST(count(*) FILTER (WHERE {sql_text.blank(c)}) AS BIGINT) AS blanks FROM ad_log"
    for c in STRING_COLUMNS
)
