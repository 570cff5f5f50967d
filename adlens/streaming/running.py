"""Running reports over the ad log as it arrives, with Structured Streaming.

New log files in a folder are picked up incrementally. Aggregates live in the query's
checkpointed state store, so a stopped query resumes where it left off without counting
a file twice. Each micro-batch writes the groups it changed, tagged with the batch id,
into its own folder (rewritten if the batch is replayed); the current report is, per
group, the row of the latest batch. The sink therefore costs only the changed groups
per batch, however large the state grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.operators import measures, tags
from adlens.operators.reports import LOCATION_KEYS
from adlens.schema import AD_LOG_SCHEMA, MEASURE_NAMES
from pyarrow import fs as pafs

from adlens.sources.files import filesystem, is_file
from adlens.sources.versioned import MARKER

BATCH_COLUMN = "batch_id"
# New files taken per micro-batch by default: a large backlog is worked off in bounded
# batches (an available-now run keeps going until it has caught up).
DEFAULT_MAX_FILES = 1000


def read_log_stream(spark: SparkSession, log_path: str,
                    max_files: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    """The log folder as a stream with the fixed 85-column schema.

    A path naming a single Parquet file streams that file through its folder, filtered
    to the file's name.
    """
    reader = spark.readStream.schema(AD_LOG_SCHEMA)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_file(log_path):
        folder, _, name = log_path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(log_path)


def _changed_rows_writer(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id:012d}")

    return write


def start_running_aggregate(
    aggregated: DataFrame, checkpoint: str, output: str, name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts a streaming aggregate in update mode, writing changed groups to ``output``."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changed_rows_writer(output))
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SNAPSHOTS = "_snapshots"


def _snapshots(output: str) -> dict[int, str]:
    """Committed snapshots: batch id covered -> folder (hidden from plain reads)."""
    fs, base = filesystem(f"{output}/{SNAPSHOTS}")
    found = {}
    for entry in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        if entry.type != pafs.FileType.Directory or not entry.base_name.startswith("upto="):
            continue
        if fs.get_file_info(f"{base}/{entry.base_name}/{MARKER}").type == pafs.FileType.File:
            upto = int(entry.base_name[len("upto="):].split("-", 1)[0])
            found[upto] = f"{output}/{SNAPSHOTS}/{entry.base_name}"
    return found


def _batch_ids(output: str, committed: bool = False) -> list[int]:
    """Batch ids written under ``output``; with ``committed``, only batches whose write
    job finished (Spark's ``_SUCCESS`` marker), so a batch caught mid-commit is skipped."""
    fs, base = filesystem(output)
    prefix = f"{BATCH_COLUMN}="
    ids = []
    for e in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        if e.type != pafs.FileType.Directory or not e.base_name.startswith(prefix):
            continue
        if committed and fs.get_file_info(f"{base}/{e.base_name}/_SUCCESS").type != pafs.FileType.File:
            continue
        ids.append(int(e.base_name[len(prefix):]))
    return sorted(ids)


def _current(spark: SparkSession, output: str, keys: list[str], values: list[str],
             schema: str, upto: int | None = None) -> DataFrame:
    usable = {k: v for k, v in _snapshots(output).items() if upto is None or k <= upto}
    last = max(usable) if usable else None
    batches = [b for b in _batch_ids(output, committed=True)
               if (last is None or b > last) and (upto is None or b <= upto)]
    parts = []
    if batches:
        paths = [f"{output}/{BATCH_COLUMN}={b:012d}" for b in batches]
        parts.append(spark.read.schema(f"{schema}, {BATCH_COLUMN} long")
                     .option("basePath", output).parquet(*paths))
    if last is not None:
        parts.append(spark.read.schema(schema).parquet(usable[last])
                     .withColumn(BATCH_COLUMN, F.lit(last).cast("long")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def read_running_aggregate(spark: SparkSession, output: str, keys: list[str],
                           values: list[str], schema: str) -> DataFrame:
    """The current report: for each group, its values from the latest batch.

    Reads the latest committed snapshot, if any, plus only the batches written after it.
    """
    return _current(spark, output, keys, values, schema)


def compact_running_aggregate(spark: SparkSession, output: str, keys: list[str],
                              values: list[str], schema: str) -> int | None:
    """Writes the report as of the latest written batch as a snapshot, so later reads skip
    every batch it covers. Safe while the stream keeps writing; returns the batch id."""
    batches = _batch_ids(output, committed=True)
    if not batches:
        return None
    upto = max(batches)
    if upto in _snapshots(output):
        return upto
    path = f"{output}/{SNAPSHOTS}/upto={upto:012d}-{uuid.uuid4().hex[:8]}"
    _current(spark, output, keys, values, schema, upto).write.parquet(path)
    fs, local = filesystem(path)
    with fs.open_output_stream(f"{local}/{MARKER}") as out:
        out.write(b"")
    return upto


LOCATION_REPORT_DDL = (
    "provincename string, cityname string, "
    + ", ".join(f"{m} bigint" for m in MEASURE_NAMES[:7]) + ", winprice double, adpay double"
)
TAG_WEIGHTS_DDL = "user_id string, tag string, weight bigint"


def run_stream_location_report(spark: SparkSession, log_path: str, checkpoint: str,
                               output: str,
                               max_files: int | None = DEFAULT_MAX_FILES) -> StreamingQuery:
    """Processes all log files not yet seen, updating the running location funnel."""
    stream = read_log_stream(spark, log_path, max_files)
    return start_running_aggregate(measures.funnel_report(stream, LOCATION_KEYS),
                                   checkpoint, output)


def read_stream_location_report(spark: SparkSession, output: str) -> DataFrame:
    return read_running_aggregate(spark, output, LOCATION_KEYS, MEASURE_NAMES,
                                  LOCATION_REPORT_DDL)


def run_stream_user_tag_weights(
    spark: SparkSession, log_path: str, app_names: DataFrame, areas: DataFrame,
    stop_words: DataFrame, checkpoint: str, output: str,
    max_files: int | None = DEFAULT_MAX_FILES,
) -> StreamingQuery:
    """Processes all log files not yet seen, updating running tag weights per user.

    The side tables are fixed lookups joined to each micro-batch; ``areas`` is the
    refreshed area cache (one row per cell).
    """
    stream = read_log_stream(spark, log_path, max_files)
    weights = tags.user_tag_weights(tags.event_tags(stream, app_names, areas, stop_words))
    return start_running_aggregate(weights, checkpoint, output)


def read_stream_user_tag_weights(spark: SparkSession, output: str) -> DataFrame:
    return read_running_aggregate(spark, output, ["user_id", "tag"], ["weight"],
                                  TAG_WEIGHTS_DDL)
