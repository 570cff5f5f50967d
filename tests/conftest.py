import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from adlens.schema import AD_LOG_SCHEMA


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="adlens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("adlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="adlens-test-")


def make_log(spark, rows: list[dict]):
    """An ad log of the given rows; columns not given are '' or 0."""
    full = []
    for r in rows:
        row = []
        for f in AD_LOG_SCHEMA.fields:
            if f.name in r:
                row.append(r[f.name])
            elif isinstance(f.dataType, T.StringType):
                row.append("")
            elif isinstance(f.dataType, T.IntegerType):
                row.append(0)
            else:
                row.append(0.0)
        full.append(tuple(row))
    return spark.createDataFrame(full, AD_LOG_SCHEMA)
