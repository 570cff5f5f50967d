"""Helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.working import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One ``<name>.parquet`` table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes the rows to the shared folder and reads them back.

    Later steps start from the files, so a lost executor costs no recomputation and
    steps that use the rows twice compute them once.
    """
    return materialize(df, name)


def blocks(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into runs of rows whose texts add up to about ``max_bytes``,
    so that memory does not depend on how long the texts of a batch are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            limit = max_bytes + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def of_each_text(function: Callable[[str | None], object], kind: pa.DataType, text: Column) -> Column:
    """A Python function of each text as a column. Of a batch, only some texts at a time are
    turned into Python strings."""
    sql_type = {pa.string(): "string", pa.float64(): "double"}[kind]

    @F.arrow_udf(sql_type)
    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.array([function(t) for t in part.column(0).to_pylist()], kind)
                 for part in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text")]
        return pa.concat_arrays(parts or [pa.array([], kind)])

    return run(text)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch, '' for null."""
    return [t or "" for t in batch.column(column).to_pylist()]


def bytes_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a batch as UTF-8, empty for null."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def lists_of(flat: np.ndarray, lengths: Iterable[int], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from its joined values and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def fold(id_column: str, folds: int) -> Column:
    """A row's fold, from 0: the CRC-32 of its id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))
