"""Working tables of a running job in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adlens.session import run_folder

# Lets Spark delete the shuffle files of a query when it ends, not when the driver next collects garbage.
DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Bytes of rows that Spark hands to a Python worker at once. Its bound on their number alone lets long
# texts take much memory, in the executor and in each worker.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Changes a setting of the session for the queries that run inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame, name: str = "result") -> DataFrame:
    """Computes ``df`` once into a Parquet table under the shared folder and returns a
    scan of it.

    A result that is used more than once is then computed once, its lineage is cut, and it
    survives the loss of the executors that made it. (An RDD checkpoint would run the plan
    a second time to write it.) Its shuffle files go as soon as it is written, so a job of many
    steps needs disk for one of them at a time.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    with session_setting(spark, DROP_SHUFFLE_FILES, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
