"""Round trips of the report sinks."""

import json
import time
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from adlens.sources.working import materialize


def test_working_tables_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffle_files():
        return {file for folder in folders for file in Path(str(folder)).rglob("shuffle_*")}

    before = shuffle_files()
    counts = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(100):  # Spark deletes them in the background
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert counts.agg(F.sum("count")).first()[0] == 1000
